"""Synthetic corpora with duplicates, shared passages and edge cases, plus reference algorithms."""

import random
import re
from collections.abc import Iterable
from fractions import Fraction
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df, read_table_rows

Document = tuple[int | None, str | None]

# Column names that the operators use internally.
COLLIDING_COLUMNS = """
    address block component_id dropped digest ids keys kept label length n_lines n_shingles offset
    place rank replaced rest row score shard size start word""".split()
LONG_LINE = "one line, the same in several rows, that is well over fifty bytes long"
EDGE_CASE_ROWS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\n\r\x0b\x0c"),
    (-2, "two words"),
    (-1, "TWO\twords "),
    (2**62, "É é 漢字 \x00 😀\n\n" * 9),
    (2**62 + 1, "é É 漢字 \x00 😀\n\n" * 9),
    (9000, LONG_LINE),
    (9000, LONG_LINE),
    (9001, LONG_LINE),
    (None, LONG_LINE),
    (None, None),
]


def generate_text(rng: random.Random, n_words: int, vocab_size: int = 3000) -> str:
    words = (f"w{int(vocab_size ** rng.random()):x}" for _ in range(n_words))
    return "".join(word + rng.choice(" " * 9 + "\n") for word in words).strip()


def mutate_text(rng: random.Random, text: str, mutation_rate: float) -> str:
    def mutate_word(match: re.Match) -> str:
        return generate_text(rng, 1) if rng.random() < mutation_rate else match[0]

    return re.sub(r"\S+", mutate_word, text)


def generate_ragged_corpus(seed: int = 0) -> list[Document]:
    """Generate random texts, exact and near duplicates, and a very long text.

    About a third of the texts are built around a shared passage.
    """
    rng = random.Random(seed)
    passage = generate_text(rng, 60)
    texts = [generate_text(rng, 30_000), "ab" * 3000, "ab" * 2000 + "c"]
    for _ in range(200):
        source_text = rng.choice(texts[3:] or [passage])
        candidates = (
            generate_text(rng, rng.randint(1, 200)),
            f" {passage} ".join(
                generate_text(rng, rng.randint(0, 9)) for _ in range(2)
            ),
            mutate_text(rng, source_text, rng.choice([0, 0.01, 0.02, 0.05])),
        )
        texts.append(rng.choice(candidates))
    texts.append(mutate_text(rng, texts[0], 0.003))
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def documents(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a documents DataFrame with extra columns to test for name collisions."""
    docs = create_df(spark, "doc_id bigint, text string", rows)
    return docs.select("*", *(F.lit("given").alias(name) for name in COLLIDING_COLUMNS))


def read_documents(data_dir: str) -> list[Document]:
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def nulls_last(row: Document) -> tuple:
    return row[0] is None, row[0], (row[1] or "").encode()


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text or ""))
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {vertex: {vertex} for vertex in ids}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in components.items()}


def jaccard_components(rows: list[Document], width: int, threshold: str) -> list[tuple]:
    """Return (doc_id, n_shingles, component_id) using all-pairs Jaccard similarity."""
    doc_shingles = [(doc_id, shingle_set(text, width)) for doc_id, text in rows]
    min_similarity = Fraction(threshold)
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in doc_shingles
        if shingles and doc_id is not None
    ]
    edges = [
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if (overlap := len(a & b))
        and overlap >= min_similarity * (len(a) + len(b) - overlap)
    ]
    component_ids = connected_components((doc_id for doc_id, _ in doc_shingles), edges)
    return [
        (doc_id, len(shingles), component_ids[doc_id])
        for doc_id, shingles in doc_shingles
    ]
