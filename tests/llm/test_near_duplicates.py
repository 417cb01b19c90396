from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.llm import near_duplicates
from forecourt.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from forecourt.llm.jobs import find_near_duplicates
from forecourt.llm.minhash import hash_shingles, compute_signatures, sketch
from forecourt.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    documents,
    prose,
    run_duckdb,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows

FOUR_WORD_SIMILARITY = SimilarityConfig(shingle_words=4)


def make_numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{i}" for i in range(start, stop))


def assert_matches_brute_force(docs) -> None:
    expected = run_duckdb(NEAR_DUPLICATE_GROUPS_SQL, documents=docs.toArrow())
    assert_same_rows(group_near_duplicates(docs, FOUR_WORD_SIMILARITY), expected)


@pytest.fixture
def one_bucket(monkeypatch):
    """Force all documents into one LSH bucket and record the candidate edge count for each ``_confirm`` call."""
    original_confirm = near_duplicates._confirm
    edge_counts = []

    def confirm_spy(edges, *args):
        edge_counts.append(edges.select("hub", "node").distinct().count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    monkeypatch.setattr(
        near_duplicates,
        "sketch",
        lambda *args: sketch(*args).withField("buckets", F.lit([0])),
    )
    return edge_counts


@pytest.mark.parametrize("size", [6, 60, 3000])
def test_signatures_estimate_jaccard_similarity_regardless_of_empty_bins(size):
    estimates = []
    for start in range(0, 100 * 5000, 5000):
        texts = (
            make_numbered_words(start + shift, start + shift + size).encode()
            for shift in (0, size // 3)
        )
        left, right = compute_signatures(
            [hash_shingles(text, 1) for text in texts], 192
        )
        estimates.append((left == right).mean())
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.02)


def test_threshold_is_exact_and_grouping_is_transitive(spark):
    # The first two texts match on 80 of 100 shingles. The third shares only 79, but joins their group via the second.
    texts = [
        make_numbered_words(0, 103),
        make_numbered_words(0, 83).upper(),
        make_numbered_words(0, 82),
    ]
    below_threshold_texts = [
        make_numbered_words(500, 603),
        make_numbered_words(500, 582),
    ]
    grouped = group_near_duplicates(
        documents(spark, texts + below_threshold_texts), FOUR_WORD_SIMILARITY
    )
    assert collect_sorted_rows(grouped.drop("kept")) == [
        (0, 100, 0),
        (1, 80, 0),
        (2, 79, 0),
        (3, 100, 3),
        (4, 79, 4),
    ]


def test_edited_copies_near_threshold_match_brute_force(strained):
    random, texts = Random(0), []
    for n_copies in (2, 3, 8, 60):
        base_words = prose(random, 120).split()
        for _ in range(n_copies):
            edit_positions = set(random.sample(range(120), random.randrange(6)))
            texts.append(
                " ".join(
                    prose(random, 1) if i in edit_positions else word
                    for i, word in enumerate(base_words)
                )
            )
    texts += [make_numbered_words(start, start + 100) for start in range(0, 200, 8)]
    random.shuffle(texts)
    assert_matches_brute_force(documents(strained, texts))


def test_groups_near_duplicates_that_do_not_match_bucket_hub(spark, one_bucket):
    starts = (1000, 1003, 2000, 2009, 2018, 3000)
    assert_matches_brute_force(
        documents(
            spark,
            [
                "the short hub",
                *(make_numbered_words(start, start + 100) for start in starts),
            ],
        )
    )


def test_shared_passage_does_not_trigger_all_pairs_comparison(spark, one_bucket):
    texts = [
        f"{make_numbered_words(0, 85)} {make_numbered_words(100 * i, 100 * i + 15)}"
        for i in range(1, 301)
    ]
    assert group_near_duplicates(documents(spark, texts)).filter("kept").count() == 300
    assert sum(one_bucket) == 299


def test_heavily_edited_copies_do_not_trigger_all_pairs_comparison(spark, one_bucket):
    random = Random(0)
    edits_per_doc = [
        set(random.sample(range(200), doc_id % 16)) for doc_id in range(400)
    ]
    texts = [
        " ".join(
            f"x{random.randrange(30)}" if i in edit_positions else f"w{i}"
            for i in range(200)
        )
        for edit_positions in edits_per_doc
    ]
    assert_matches_brute_force(documents(spark, texts))
    assert sum(one_bucket) < 3 * 400


def test_handles_edge_case_short_and_long_texts(spark):
    long_text = make_numbered_words(0, 3000)
    assert_matches_brute_force(
        documents(
            spark,
            [
                *EDGE_CASE_TEXTS * 2,
                "ONE",
                "ünï",
                "Ünï",
                "a b",
                "b a",
                long_text,
                f"{long_text} x",
            ],
        )
    )


def test_texts_with_long_common_prefix_are_compared_in_full(spark):
    prefix = make_numbered_words(0, 150_000)
    texts = [
        prefix,
        f"{prefix} end",
        f"{prefix} {make_numbered_words(200_000, 250_000)}",
    ]
    assert collect_sorted_rows(
        group_near_duplicates(documents(spark, texts)), "doc_id", "component_id"
    ) == [(0, 0), (1, 0), (2, 2)]


def test_keeps_one_complete_row_per_group(spark):
    text = make_numbered_words(0, 50)
    rows = [(None, text), (5, text), (5, text), (7, f"{text} more"), (5, "another")]
    rows += [(8, None), (9, ""), (None, "alone")]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    ).toArrow()
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (5, "another"),
        (5, text),
        (8, None),
        (9, ""),
        (None, "alone"),
    ]
    assert_clashing_columns_preserved(deduplicated)


def test_empty_input_returns_no_rows(spark):
    assert group_near_duplicates(documents(spark, [])).isEmpty()


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_duckdb(
        NEAR_DUPLICATE_GROUPS_SQL,
        documents=pq.read_table(f"{sample_dir}/documents.parquet"),
    )
    assert_same_rows(find_near_duplicates(spark, sample_dir), expected)
