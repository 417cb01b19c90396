"""Approximate nearest-neighbour search by cosine similarity, using an LSH Forest partitioned into blocks of vectors.

How far a query must ascend the trees depends on its global k-th neighbour, which is unknown within a single block.
The first pass therefore scores only the longest prefix matches in each block, resolving queries with close neighbours.
A second pass searches the remaining queries, using each one's current k-th score as a lower bound.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from forecourt.llm.prefix_forest import PrefixForest, SearchConfig
from forecourt.operators.joins import lookup
from forecourt.shipping import register_module_by_value
from forecourt.sources.folders import materialize

register_module_by_value(__name__)

_FIRST_PASS_CANDIDATES_PER_NEIGHBOUR = 2
_MAX_PARTITIONS = 100_000
# Maximum vector components per block (32 MiB in double precision).
_MAX_BLOCK_NUMBERS = 1 << 22


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    search: SearchConfig = SearchConfig(),
    block_rows: int = 16_384,
    vec_id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top k as ``query_id``, 1-based ``rank``, ``vec_id`` and exact cosine ``score``.

    Every vector is indexed, and the miss rate holds for any data distribution; closer neighbours mean fewer vectors
    are scored. Both inputs are hash-partitioned into blocks of about ``block_rows`` rows, and every query block is
    searched against every index block, so duplicates cause no skew. High-dimensional vectors use smaller blocks to
    bound task memory.

    Ties are broken by smaller id. Rows are dropped if the id is null, or the vector is null, empty, all zeros or
    contains a null or non-finite value. Only vectors of equal dimension are compared. Duplicate ids are returned
    once, with their best score. Other columns are ignored.
    """
    queries, vectors = (
        _filter_valid_vectors(df, vec_id, vector) for df in (queries, vectors)
    )
    search_blocks = partial(
        _visit_blocks, vectors=vectors, search=search, block_rows=block_rows
    )
    budget = _FIRST_PASS_CANDIDATES_PER_NEIGHBOUR * search.k
    first_pass = materialize(
        search_blocks(queries.withColumn("floor", F.lit(-math.inf)), budget=budget)
    )

    top_k = materialize(_rank_top_k(first_pass, search.k))
    min_scores = top_k.filter(F.col("rank") == search.k).selectExpr(
        "query_id AS id", "score AS floor"
    )
    coverage = first_pass.groupBy(F.col("query_id").alias("id")).agg(
        F.max("covered").alias("covered")
    )
    unresolved = (
        coverage.join(min_scores, "id", "left")
        .fillna(-math.inf, "floor")
        .filter("floor < covered")
    )
    second_pass = search_blocks(
        materialize(queries.join(unresolved.drop("covered"), "id")), budget=math.inf
    )
    return _rank_top_k(
        top_k.unionByName(second_pass, allowMissingColumns=True), search.k
    )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    df = df.select(
        F.col(vec_id).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = F.isnotnull("id") & is_finite & F.exists("vector", lambda x: x != 0)
    return materialize(
        df.filter(is_valid).distinct().withColumn("length", F.size("vector"))
    )


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    best_scores = candidates.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _visit_blocks(
    queries: DataFrame,
    vectors: DataFrame,
    search: SearchConfig,
    block_rows: int,
    budget: float,
) -> DataFrame:
    """Return each query's candidate neighbours from every index block."""

    def count_blocks(df: DataFrame, output_col: str) -> DataFrame:
        rows_per_block = F.least(
            F.lit(block_rows), F.ceil(_MAX_BLOCK_NUMBERS / F.col("length"))
        )
        return df.groupBy("length").agg(
            F.ceil(F.count("*") / rows_per_block).alias(output_col)
        )

    block_counts = count_blocks(queries, "n_query_blocks").join(
        count_blocks(vectors, "n_index_blocks"), "length"
    )
    block_counts = materialize(block_counts)
    n_block_pairs = (
        block_counts.agg(
            F.sum(F.col("n_query_blocks") * F.col("n_index_blocks"))
        ).first()[0]
        or 1
    )

    def group_by_block_pair(
        df: DataFrame, block_col: str, other_col: str
    ) -> GroupedData:
        block_id = F.pmod(F.xxhash64("id", "vector"), F.col(f"n_{block_col}s"))
        other_id = F.explode(F.sequence(F.lit(0), F.col(f"n_{other_col}s") - 1))
        replicated = lookup(df, block_counts, ["length"]).select(
            *df.columns, block_id.alias(block_col), other_id.alias(other_col)
        )
        group_keys = ["length", "query_block", "index_block"]
        # Search is compute-heavy for its input size, so use enough partitions that block pairs rarely share one.
        return replicated.repartition(
            min(4 * n_block_pairs, _MAX_PARTITIONS), *group_keys
        ).groupBy(*group_keys)

    def search_block_pair(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        query_ids, results = query_block["id"].to_numpy(), []
        if len(query_block) and len(index_block):
            forest = PrefixForest(
                index_block["id"].to_numpy(), _to_matrix(index_block), search
            )
            results = forest.find(
                query_ids,
                _to_matrix(query_block),
                query_block["floor"].to_numpy(),
                budget,
            )
        counts = np.array([len(hits.ids) for hits in results], int)
        columns = {
            "query_id": query_ids[: len(results)].repeat(counts),
            "vec_id": np.concatenate(
                [np.empty(0, np.int64), *(hits.ids for hits in results)]
            ),
            "score": np.concatenate([np.empty(0), *(hits.cosines for hits in results)]),
            "covered": np.array([hits.covered for hits in results]).repeat(counts),
        }
        return pa.table(columns)

    return (
        group_by_block_pair(queries, "query_block", "index_block")
        .cogroup(group_by_block_pair(vectors, "index_block", "query_block"))
        .applyInArrow(
            search_block_pair,
            "query_id BIGINT, vec_id BIGINT, score DOUBLE, covered DOUBLE",
        )
    )


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
