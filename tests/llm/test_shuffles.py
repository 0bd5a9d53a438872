"""Tests for block partitioning, global key counts, connected components and materialization."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quirelake.llm import arrays, blocks, components
from quirelake.llm.stored import store, store_result
from tests.llm import corpus
from tests.support import assert_rows, create_df, settings


@pytest.mark.parametrize("max_direct", [100, 2], ids=["direct", "relayed"])
def test_each_block_receives_global_key_counts(spark, monkeypatch, max_direct):
    monkeypatch.setattr(blocks, "MAX_DIRECT_ADDRESSES", max_direct)
    rows = [(n, str(0 if n % 3 == 0 else n // 2)) for n in range(3000)]
    grouped, route = blocks.partition_into_blocks(
        blocks.select_id_and_text(corpus.documents(spark, rows)), 20_000
    )

    def extract_keys(block):
        return arrays.mix(np.array(block["text"].to_pylist()).astype(np.uint64))

    def attach_counts(serialized_records, key_counts):
        block = blocks.deserialize_records(serialized_records)
        counts = blocks.look_up_counts(extract_keys(block), key_counts, route)
        return pa.table({"doc_id": block["doc_id"], "n": counts.astype(np.int64)})

    cogrouped = grouped.cogroup(blocks.count_keys(grouped, route, extract_keys))
    expected = Counter(text for _, text in rows)
    assert route.n_addresses > 9 and (route.span > 1) == (max_direct == 2)
    assert_rows(
        cogrouped.applyInArrow(attach_counts, "doc_id bigint, n bigint"),
        [(doc_id, expected[text]) for doc_id, text in rows],
    )


def test_connected_components_of_chains_and_stars_too_large_for_one_task(
    spark, monkeypatch
):
    monkeypatch.setattr(components, "MAX_LINKS_IN_MEMORY", 50)
    chain = random.Random(0).sample(range(-200, 200), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, n) for n in range(1000, 1300)),
        (7000, 7000),
    ]
    expected = corpus.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        actual = components.connected_components(
            create_df(spark, "a bigint, b bigint", edges * 2)
        )
    assert_rows(actual, [pair for pair in expected.items() if pair[0] != pair[1]])


def test_store_result_cleans_up_intermediate_files(spark):
    intermediates = []

    def job():
        intermediates.append(store(spark.range(5)))
        return intermediates[0].select(F.col("id") * 2)

    assert_rows(store_result(job), [(n * 2,) for n in range(5)])
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediates[0].inputFiles()
    )
