from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from forecourt.llm.jobs import mix_documents, build_cyclic_weights
from forecourt.llm.mixing import mix_sources, explode_copies
from tests.llm.support import (
    assert_clashing_columns_preserved,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

SIZED_DOCS_SCHEMA = "doc_id BIGINT, source STRING, size BIGINT"


def mix(spark, rows, weights, **kwargs):
    docs = (
        rows if not isinstance(rows, list) else make_df(spark, SIZED_DOCS_SCHEMA, rows)
    )
    return mix_sources(
        docs,
        make_df(spark, "source STRING, weight DOUBLE", weights),
        F.col("size"),
        **kwargs
    )


def assert_near_targets(mixed) -> None:
    rows_by_source = defaultdict(list)
    for row in mixed.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        assert max(row.copies for row in rows) - min(row.copies for row in rows) <= 1
        assert all(
            row.taken == row.copies * row.size and row.copies <= 3 for row in rows
        )


def test_redistributes_excess_until_no_source_exceeds_cap(spark):
    # An equal split of 250 each caps "a" at 30. Redistributing the excess gives 323 each, which caps "b" at 270.
    rows = [(1, "a", 10), (2, "b", 90), (3, "c", 400), (4, "d", 500)]
    mixed = mix(spark, rows, [(source, 1.0) for source in "abcd"])
    assert collect_sorted_rows(mixed, "source", "target") == [
        ("a", 30),
        ("b", 270),
        ("c", 350),
        ("d", 350),
    ]


def test_clamps_targets_when_budget_exceeds_all_caps(spark):
    mixed = mix(
        spark,
        [(1, "a", 10), (2, "b", 20), (3, "c", 5)],
        [("a", 1.0), ("b", 9.0)],
        budget_share=50.0,
    )
    assert collect_sorted_rows(mixed, "source", "target", "copies") == [
        ("a", 30, 3),
        ("b", 60, 3),
        ("c", 0, 0),
    ]
    assert collect_sorted_rows(explode_copies(mixed), "doc_id", "epoch") == [
        (1, 0),
        (1, 1),
        (1, 2),
        (2, 0),
        (2, 1),
        (2, 2),
    ]


def test_skewed_source_meets_target_regardless_of_partitioning(spark, strained):
    random = Random(0)
    rows = [
        (doc_id, random.choice(["hot", "hot", "b", None]), random.randrange(200))
        for doc_id in range(3000)
    ]
    weights = [("hot", 1.0), ("b", 2.3), (None, 0.4)]
    mixed = mix(spark, rows, weights)
    assert_near_targets(mixed)
    salted = mix(
        strained,
        with_clashing_columns(
            make_df(strained, SIZED_DOCS_SCHEMA, rows[::-1])
        ).repartition(5),
        weights,
    ).toArrow()
    assert collect_sorted_rows(mixed) == collect_sorted_rows(salted, *mixed.columns)
    assert_clashing_columns_preserved(salted)
    assert collect_sorted_rows(mixed) != collect_sorted_rows(
        mix(spark, rows, weights, seed=1)
    )


def test_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (None, "a", 4),
        (1, "a", None),
        (2, "a", 3),
        (2, "a", 3),
        (3, "void", 0),
        (4, "void", -5),
        (5, "b", 10**12),
    ]
    weights = [("a", 1.0), ("a", 1.0), ("void", 5.0), ("b", None), ("unused", 7.0)]
    mixed = mix(
        spark,
        with_clashing_columns(make_df(spark, SIZED_DOCS_SCHEMA, rows)).withColumn(
            "target", F.lit("old")
        ),
        weights,
    )
    assert Counter(collect_sorted_rows(mixed, "source", "target", "copies")) == {
        ("a", 30, 3): 4,
        ("void", 0, 0): 2,
        ("b", 0, 0): 1,
    }
    assert_clashing_columns_preserved(mixed)


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, SIZED_DOCS_SCHEMA, [])
    assert explode_copies(
        mix_sources(docs, build_cyclic_weights(docs), F.col("size"))
    ).isEmpty()


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "\uffee", "🚗", None]
    weights = build_cyclic_weights(
        make_df(spark, "source STRING", [(source,) for source in sources * 2])
    )
    assert dict(weights.collect()) == dict(zip(sources, [1, 2, 3, 1, 2, 3]))


def test_job_targets_corpus_word_count_without_python_udfs(spark, sample_dir):
    mixed = mix_documents(spark, sample_dir)
    word_counts = {
        doc["doc_id"]: len(words(doc["text"]))
        for doc in read_sample_rows(sample_dir, "documents")
    }
    assert dict(collect_sorted_rows(mixed, "doc_id", "size")) == word_counts
    assert sum(
        dict(collect_sorted_rows(mixed, "source", "target")).values()
    ) == pytest.approx(sum(word_counts.values()))
    assert_near_targets(mixed)
    assert "Python" not in get_physical_plan(mixed)
