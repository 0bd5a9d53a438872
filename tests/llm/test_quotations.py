"""Tests for reconstructing threads from quoted text alone. All messages are synthetic."""

from quirelake.llm import quotations
from quirelake.llm.quotations import link_quotations
from tests.support import assert_rows, create_df

SCHEMA = (
    "conv_id bigint, turn bigint, role string, text string, depth string, rank string"
)
QUESTION = "How do I sort a large table? It does not fit in memory."
ANSWER = "Use an external merge sort."


def build_threads(spark, rows):
    """Yield (conv_id, turn, parent turn, quote_level, position, depth, text) for each message."""
    linked = link_quotations(create_df(spark, SCHEMA, rows)).collect()
    by_id = {row.message_id: row for row in linked}
    for row in linked:
        parent = by_id.get(row.parent_id)
        assert row.thread_id == (parent.thread_id if parent else row.message_id)
        thread_fields = parent and parent.turn, row.quote_level, row.position, row.depth
        yield row.conv_id, row.turn, *thread_fields, row.text


def test_links_nested_rewrapped_and_partial_quotes_to_source_messages(spark):
    texts = [
        QUESTION,
        "An unrelated announcement, where a > b.",
        f"On Monday, Ann wrote:\r\n\r\n> HOW do I  sort a\r\n> large table?\r\n\r\n{ANSWER}",
        f"Thanks a lot.\n\nBo wrote:\n> Ann wrote:\n> > {QUESTION}\n>\n> {ANSWER}",
        ">It does not fit in memory.\nBuy more.\n> Never said by anyone.\nReally.",
        f"> A message that the archive lost.\n>> {QUESTION}\nMe too.",
        "> What a later message will say.\nToo early.",
        "What a later message will say.",
    ]
    rows = [(1, turn, "user", text) for turn, text in enumerate(texts)]
    expected = [
        (1, 0, None, None, 0, 0, QUESTION),
        (1, 1, None, None, 0, 0, texts[1]),
        (1, 2, 0, 1, 1, 1, ANSWER),
        (1, 3, 2, 1, 4, 2, "Thanks a lot."),
        (1, 4, 0, 1, 2, 1, "Buy more.\nReally."),
        (1, 5, 0, 2, 3, 1, "Me too."),
        (1, 6, None, None, 0, 0, "Too early."),
        (1, 7, None, None, 0, 0, texts[7]),
        (2, 9, None, None, 0, 0, "Elsewhere."),
    ]
    assert_rows(
        build_threads(spark, [*rows, (2, 9, "user", f"> {QUESTION}\nElsewhere.")]),
        expected,
    )


def test_long_chains_and_wide_threads(spark):
    chain = [
        (1, n, "user", f"> This is step {n - 1}.\nThis is step {n}.") for n in range(40)
    ]
    fan_out = [
        (2, n, "user", f"> {QUESTION}\nSame here." if n else QUESTION)
        for n in range(2000)
    ]
    expected = [(1, n, n - 1 if n else None, 1 if n else None, n, n) for n in range(40)]
    expected += [
        (2, n, 0 if n else None, 1 if n else None, n, min(n, 1)) for n in range(2000)
    ]
    assert_rows([row[:6] for row in build_threads(spark, chain + fan_out)], expected)


def test_edge_case_rows(spark):
    long_text = "\n".join(f"Sentence number {n}." for n in range(20_000))
    rows = [
        *[(None, 1, None, long_text)] * 2,
        (None, None, None, "> " + long_text.replace("\n", "\n> ")),
        (1, 1, "a", None),
        (1, 1, "a", ""),
        (1, 2, "a", ANSWER),
        (1, 2, "b", f"> {ANSWER}\nTie."),
    ]
    expected = [
        (None, 1, None, None, 0, 0, long_text),
        (None, None, 1, 1, 1, 1, ""),
        (1, 1, None, None, 0, 0, ""),
        (1, 2, None, None, 0, 0, ANSWER),
        (1, 2, 2, 1, 1, 1, "Tie."),
    ]
    assert_rows(build_threads(spark, rows), expected)


def test_skewed_input_with_one_heavily_duplicated_message(spark):
    rows = [(1, 0, "a", QUESTION), *[(1, 1, "b", f"> {QUESTION}\n{ANSWER}")] * 500]
    rows += [
        (1, n, "c", f">\t> {QUESTION}\n > {ANSWER}\nThanks.") for n in range(2, 1000)
    ]
    expected = [(1, 0, None, None, 0, 0, QUESTION), (1, 1, 0, 1, 1, 1, ANSWER)]
    expected += [(1, n, 1, 1, n, 2, "Thanks.") for n in range(2, 1000)]
    assert_rows(build_threads(spark, rows), expected)


def test_messages_differing_only_in_quotes_or_nulls_are_not_deduplicated(spark):
    rows = [
        (1, 0, "a", QUESTION),
        (1, 1, "a", f"As Ann said:\n{ANSWER}\n\nThat is all there is to it."),
        (1, 2, "b", f"> {QUESTION}\nAgreed."),
        (1, 2, "b", "> That is\tall there\n>  is to it.\nAgreed."),
        (7, None, "a", ANSWER),
        (None, 7, "a", ANSWER),
    ]
    expected = [
        (1, 0, None),
        (1, 1, None),
        (1, 2, 0),
        (1, 2, 1),
        (7, None, None),
        (None, 7, None),
    ]
    assert_rows([row[:3] for row in build_threads(spark, rows)], expected)


def test_empty_input(spark):
    assert link_quotations(create_df(spark, SCHEMA, [])).isEmpty()


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    plans, original_store = [], quotations.store

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_store(df)

    monkeypatch.setattr(quotations, "store", capture_plan)
    rows = [(1, 1, "a", ANSWER), (1, 2, "b", f">{ANSWER}")]
    capture_plan(link_quotations(create_df(spark, SCHEMA, rows)))
    assert not any(
        keyword in plan for plan in plans for keyword in ("Python", "Pandas", "Arrow")
    )
