import zlib
from bisect import bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import shard_documents
from forecourt.llm.sharding import (
    assign_shards,
    compute_shard_capacities,
    build_hash_ring,
    ring_position,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    read_sample_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted_rows


def assert_balanced_and_gapless(sharded, n_rows: int, n_shards: int) -> None:
    expected = [
        (shard, slot)
        for shard, capacity in enumerate(compute_shard_capacities(n_rows, n_shards, 0))
        for slot in range(capacity)
    ]
    assert collect_sorted_rows(sharded, "shard", "slot") == expected


@pytest.mark.parametrize("slack", [0, 0.1])
def test_assignments_match_sequential_hash_ring_traversal(spark, slack):
    df = spark.range(500).select(
        F.col("id").alias("doc_id"), ring_position(F.col("id"), 0).alias("position")
    )
    node_positions, node_shards = zip(*build_hash_ring(spark, 5, 4, 0))
    capacities = compute_shard_capacities(500, 5, slack)
    loads = [0] * 5
    expected = []
    rows_in_ring_order = sorted(
        (bisect_right(node_positions, position) % len(node_positions), position, key)
        for key, position in df.collect()
    )
    for node, _, key in rows_in_ring_order:
        while loads[shard := node_shards[node % len(node_shards)]] == capacities[shard]:
            node += 1
        expected.append((key, shard, loads[shard]))
        loads[shard] += 1
    assert collect_sorted_rows(
        assign_shards(df, 5, virtual_nodes=4, slack=slack), "doc_id", "shard", "slot"
    ) == sorted(expected)


def test_adding_shard_reassigns_few_rows(spark):
    df = spark.range(20_000).toDF("doc_id")

    def get_reassignment_targets(slack):
        before, after = (
            collect_sorted_rows(
                assign_shards(df, n_shards, slack=slack), "doc_id", "shard"
            )
            for n_shards in (8, 9)
        )
        return [
            new_shard
            for (_, old_shard), (_, new_shard) in zip(before, after)
            if old_shard != new_shard
        ]

    assert len(get_reassignment_targets(0)) < 0.2 * 20_000
    assert set(get_reassignment_targets(0.5)) == {8}


def test_skewed_key_spans_shards_while_small_groups_stay_colocated(spark):
    df = spark.range(4000).selectExpr(
        "id AS doc_id", "IF(id < 2000, -1, id div 4) AS copy_of"
    )
    sharded = assign_shards(df, 8, key="copy_of")
    assert_balanced_and_gapless(sharded, 4000, 8)
    shards_per_key = Counter(
        key for key, _ in set(collect_sorted_rows(sharded, "copy_of", "shard"))
    )
    assert (
        shards_per_key[-1] >= 4
        and sum(count > 1 for count in shards_per_key.values()) < 20
    )
    assert collect_sorted_rows(sharded) == collect_sorted_rows(
        assign_shards(df.repartition(7), 8, key="copy_of")
    )


@pytest.mark.parametrize("n_shards", [1, 3, 40])
def test_assigns_unique_slots_to_edge_case_and_duplicate_rows(spark, n_shards):
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 2_000_000,
        (None, None),
        (None, None),
        (3, "one"),
        (3, "one"),
    ]
    docs = with_clashing_columns(documents(spark, texts)).withColumn(
        "shard", F.lit("old")
    )
    sharded = assign_shards(docs, n_shards, key="text").toArrow()
    assert_balanced_and_gapless(sharded, len(texts), n_shards)
    assert_clashing_columns_preserved(sharded)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "shards")
    )
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_job_shards_every_document_without_python_udfs(spark, sample_dir):
    sharded = shard_documents(spark, sample_dir)
    texts = {
        doc["doc_id"]: doc["text"].encode()
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assert collect_sorted_rows(sharded, "doc_id", "size", "text_crc32") == sorted(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    )
    assert_balanced_and_gapless(sharded, len(texts), 8)
    assert "Python" not in get_physical_plan(
        sharded
    ) and "SinglePartition" not in get_physical_plan(sharded)
