import numpy as np
import pytest

from forecourt.llm import vector_search
from forecourt.llm.jobs import search_embeddings
from forecourt.llm.prefix_forest import PrefixForest, SearchConfig
from forecourt.llm.vector_search import find_nearest_neighbours
from tests.llm.support import read_sample_rows, with_clashing_columns
from tests.support import NAN, get_data_folder, make_df, collect_sorted_rows

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def compute_cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    return cosines


def assert_neighbour_recall(result, vectors: np.ndarray, query_ids: range) -> None:
    cosines = compute_cosine_matrix(vectors)
    rows = collect_sorted_rows(result)
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert all(
        score == pytest.approx(cosines[query_id, neighbour_id], abs=1e-14)
        for query_id, _, neighbour_id, score in rows
    )
    assert (
        np.mean(
            [
                neighbour_id in np.argsort(-cosines[query_id])[:5]
                for query_id, _, neighbour_id, _ in rows
            ]
        )
        >= 0.9
    )


def test_job_achieves_90_percent_recall(spark):
    rows = sorted(
        read_sample_rows(get_data_folder("sf0.1"), "embeddings"),
        key=lambda row: row["vec_id"],
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert_neighbour_recall(
        search_embeddings(spark, get_data_folder("sf0.1")),
        vectors,
        range(0, len(rows), 50),
    )


def test_every_query_block_searches_every_index_block(strained):
    vectors = np.random.default_rng(0).standard_normal((400, 16))
    df = make_df(strained, VECTORS_SCHEMA, list(enumerate(vectors.tolist())))
    assert_neighbour_recall(
        find_nearest_neighbours(df.filter("vec_id < 200"), df, block_rows=90),
        vectors,
        range(200),
    )


@pytest.mark.parametrize(("length", "n_blocks"), [(4, 1), (16, 4)])
def test_higher_dimensional_vectors_are_partitioned_into_more_blocks(
    spark, monkeypatch, length, n_blocks
):
    monkeypatch.setattr(vector_search, "_MAX_BLOCK_NUMBERS", 400)
    schema = "id BIGINT, vector ARRAY<DOUBLE>, length INT"
    index_df = make_df(
        spark, schema, [(vec_id, [1] * length, length) for vec_id in range(100)]
    )
    query_df = make_df(
        spark, f"{schema}, floor DOUBLE", [(0, [1] * length, length, -1)]
    )
    best_per_block = vector_search._visit_blocks(
        query_df, index_df, SearchConfig(k=1), block_rows=1000, budget=np.inf
    )
    assert best_per_block.count() == n_blocks


@pytest.fixture(scope="module")
def clustered():
    random = np.random.default_rng(0)
    return np.repeat(
        random.standard_normal((300, 32)), 10, axis=0
    ) + 0.2 * random.standard_normal((3000, 32))


def test_search_scores_few_candidates_on_clustered_vectors(clustered):
    ids = np.arange(3000)
    cosines = compute_cosine_matrix(clustered)
    results = PrefixForest(ids, clustered, SearchConfig()).find(
        ids[::30], clustered[::30], np.full(100, -np.inf)
    )
    hits = [
        np.isin(np.argsort(-cosines[query_id])[:5], result.ids)
        for query_id, result in zip(ids[::30], results)
    ]
    assert (
        np.mean(hits) >= 0.95 and np.mean([result.n_scored for result in results]) < 30
    )


@pytest.mark.parametrize("trees", [1, 64])
def test_search_without_early_stopping_scores_every_vector_once(trees):
    ids = np.arange(50)
    vectors = np.random.default_rng(0).standard_normal((50, 8))
    results = PrefixForest(ids, vectors, SearchConfig(k=60, trees=trees)).find(
        ids, vectors, np.full(50, -np.inf)
    )
    assert [result.ids.tolist() for result in results] == np.argsort(
        -compute_cosine_matrix(vectors)
    )[:, :49].tolist()
    assert {result.n_scored for result in results} == {49}


def test_distinguishes_cosines_too_close_for_single_precision():
    random = np.random.default_rng(0)
    ids = np.arange(300)
    vectors = random.standard_normal(64) + 1e-5 * random.standard_normal((300, 64))
    cosines = compute_cosine_matrix(vectors)
    results = PrefixForest(ids, vectors, SearchConfig()).find(
        ids[:20], vectors[:20], np.sort(cosines[:20])[:, -6]
    )
    assert [result.ids.tolist() for result in results] == np.argsort(-cosines[:20])[
        :, :5
    ].tolist()


def test_close_neighbours_trigger_early_stopping_across_all_blocks(
    spark, clustered, monkeypatch
):
    original_visit_blocks = vector_search._visit_blocks
    query_counts = []

    def visit_blocks_spy(queries, **kwargs):
        query_counts.append(queries.count())
        return original_visit_blocks(queries, **kwargs)

    monkeypatch.setattr(vector_search, "_visit_blocks", visit_blocks_spy)
    df = make_df(spark, VECTORS_SCHEMA, list(enumerate(clustered.tolist())))
    result = find_nearest_neighbours(df.filter("vec_id % 30 = 0"), df, block_rows=200)
    assert_neighbour_recall(result, clustered, range(0, 3000, 30))
    assert query_counts == [100, 0]


def test_breaks_ties_between_duplicate_vectors_by_lowest_id(spark):
    df = make_df(
        spark,
        VECTORS_SCHEMA,
        [(n, [0.3, -0.7, 0.1] if n % 2 else [1, n, 2]) for n in range(600)],
    )
    result = find_nearest_neighbours(df.filter("vec_id = 3"), df, block_rows=100)
    assert collect_sorted_rows(result, "rank", "vec_id") == [
        (1, 1),
        (2, 5),
        (3, 7),
        (4, 9),
        (5, 11),
    ]


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, NAN],
        [float("inf"), 1.0],
    ]
    rows = [(1, [1.0, 0.0]), (2, [-1e300, 0.0]), (3, [0.0, 1e-320]), (3, [0.0, 1e-320])]
    rows += [
        (4, [0.0, 1.0]),
        (4, [2.0, 0.0]),
        (None, [1.0, 0.0]),
        (5, [1.0] * 5000),
        *enumerate(invalid_vectors, 10),
    ]
    vectors = with_clashing_columns(make_df(spark, VECTORS_SCHEMA, rows))
    neighbours = collect_sorted_rows(find_nearest_neighbours(vectors, vectors))
    assert [row for row in neighbours if row[0] == 1] == [
        (1, 1, 4, 1.0),
        (1, 2, 3, 0.0),
        (1, 3, 2, -1.0),
    ]
    assert [row[:2] for row in neighbours] == [
        (query_id, rank) for query_id in (1, 2, 3, 4) for rank in (1, 2, 3)
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    assert all(
        find_nearest_neighbours(*inputs).isEmpty()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    )
    assert collect_sorted_rows(
        find_nearest_neighbours(single_df, single_df, SearchConfig(skip_own=False))
    ) == [(1, 1, 1, 1.0)]
