"""Check that each stage's output feeds the next. The spam and email address are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quirelake.sources.inputs import input_path
from tests.llm import corpus
from tests.llm.test_packing import validated_sequence_lengths, expected_pieces
from tests.support import assert_rows, create_df

EMAIL_ADDRESS = "made.up@mail.example.com"


@pytest.fixture
def run_on(spark, tmp_path, monkeypatch):
    """Provide a function that runs the pipeline and returns its output and each stage's input."""

    def run(rows, labels):
        docs_df = corpus.documents(spark, rows).withColumn(
            "n_chars", F.length("text").cast("bigint")
        )
        docs_df.write.parquet(input_path(tmp_path, "documents"))
        labels_df = create_df(spark, "doc_id bigint, quality int", labels)
        labels_df.write.parquet(input_path(tmp_path, "labels"))
        stage_inputs = {}

        def wrap_stage(name, stage):
            def capture_input(session, input_df, data_dir):
                assert input_df.dtypes == docs_df.dtypes
                stage_inputs[name] = input_df.collect()
                return stage(session, input_df, data_dir)

            return name, capture_input

        stages = [wrap_stage(*stage) for stage in corpus_pipeline.STAGES]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run(spark, str(tmp_path)).collect(), stage_inputs

    return run


def test_pipeline_applies_every_stage(run_on):
    rng = random.Random(0)
    texts = {n: corpus.generate_text(rng, 150).replace("\n", " ") for n in range(200)}
    texts |= {n: f"BUY{n}!! " * 40 for n in range(0, 200, 4)}
    texts |= {
        201: f"{texts[1]} and more",
        202: texts[2],
        203: f"{texts[5][:99]} {EMAIL_ADDRESS}",
    }
    rows = [
        (n, f"{text}\nAll rights reserved" if n < 30 else text)
        for n, text in texts.items()
    ]
    rows += [(n, texts[7][:200]) for n in range(300, 310)]
    edge_case_labels = [(doc_id, 1) for doc_id, _ in corpus.EDGE_CASE_ROWS]
    labels = [(n, min(n % 4, 1)) for n in range(150)]
    packed, stage_inputs = run_on(
        rows + corpus.EDGE_CASE_ROWS, labels + edge_case_labels
    )

    def get_input_texts(stage):
        return {
            row.doc_id: row.text for row in stage_inputs[stage] if row.doc_id in texts
        }

    high_quality_texts = {n: text for n, text in texts.items() if n % 4}
    assert get_input_texts("line_dedup").keys() == high_quality_texts.keys()
    assert get_input_texts("jaccard_join") == high_quality_texts
    assert {row.doc_id for row in stage_inputs["line_dedup"]} - set(
        range(300, 310)
    ) == {row.doc_id for row in stage_inputs["jaccard_join"]}
    assert len(stage_inputs["line_dedup"]) - len(stage_inputs["jaccard_join"]) == 10
    assert get_input_texts("pii").keys() == high_quality_texts.keys() - {201, 202}
    assert [
        n for n, text in get_input_texts("packing").items() if text != texts[n]
    ] == [203]
    assert EMAIL_ADDRESS not in get_input_texts("packing")[203]

    final_docs = [(row.doc_id, row.text) for row in stage_inputs["packing"]]
    assert {(-5, None), (-4, ""), (None, None), (None, corpus.LONG_LINE)} <= set(
        final_docs
    )
    assert [n for n, _ in final_docs if n in (9000, 9001, -1)] == [9000]
    for row in stage_inputs["packing"]:
        assert row.n_chars == (None if row.text is None else len(row.text))
        assert {row[name] for name in corpus.COLLIDING_COLUMNS} == {"given"}
    actual = [
        (row.doc_id, row.start, row.length, row.doc_tokens, row.ids) for row in packed
    ]
    assert_rows(actual, expected_pieces(final_docs, "word_bpe_49k.json", 4096))
    assert validated_sequence_lengths(packed, 4096)


def test_empty_input(run_on):
    packed, stage_inputs = run_on([], [])
    assert packed == [] and stage_inputs == {
        name: [] for name, _ in corpus_pipeline.STAGES
    }
