"""Connected components by randomised contraction.

In each iteration, every task merges the edges in its partition, each node is assigned the lowest-ranked root
that any task found for it, and the edges are rewritten between those roots. Ranks are regenerated in every
iteration, so even a long chain shrinks by a constant fraction each time. The result is correct for any
partitioning. Range partitioning by endpoints keeps most components in one task while still splitting a
high-degree node's millions of edges. Iteration stops when the remaining edges fit in one task's memory.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.shipping import register_module_by_value
from forecourt.sources.folders import materialize

register_module_by_value(__name__)

MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected edges with string endpoints ``a`` and ``b``.

    A component is identified by one of its nodes. Nodes with no edge to another node are omitted.
    """
    label_history = []

    def merge_within_partitions(edges: DataFrame) -> DataFrame:
        merge_fn = partial(
            _merge_in_chunks, seed=len(label_history), chunk_size=edges_in_memory
        )
        return materialize(
            edges.mapInPandas(merge_fn, "node STRING, root STRING, rank BIGINT")
        )

    edges = materialize(edges.select("a", "b").where("a <> b").distinct())
    while edges.count() > edges_in_memory:
        local_roots = merge_within_partitions(
            edges.repartitionByRange("a", "b").sortWithinPartitions("a")
        )
        labels = materialize(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("component"))
        )
        label_history.append(labels)
        contracted = lookup(
            lookup(local_roots, labels.toDF("node", "a"), ["node"]),
            labels.toDF("root", "b"),
            ["root"],
        )
        edges = materialize(contracted.select("a", "b").where("a <> b").distinct())

    components = merge_within_partitions(edges.coalesce(1)).selectExpr(
        "node", "root AS component"
    )
    for labels in reversed(label_history):
        resolved = lookup(
            labels, components.toDF("component", "final"), ["component"], "left"
        )
        components = materialize(
            resolved.select("node", F.coalesce("final", "component").alias("component"))
        )
    return components


def group_codes_by_component(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the component's ``least_code`` and ``n_codes`` to rows that map each distinct ``code`` to a ``node``."""
    labelled = lookup(members, connected_components(edges), ["node"], "left")
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "node")).drop("node")
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("code").alias("least_code"), F.count("*").alias("n_codes")
    )
    return lookup(labelled, component_stats, ["component"]).drop("component")


def _merge_in_chunks(
    batches: Iterator[pd.DataFrame], seed: int, chunk_size: int
) -> Iterator[pd.DataFrame]:
    buffer, n_buffered = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.iloc[start : start + chunk_size])
            n_buffered += len(buffer[-1])
            if n_buffered >= chunk_size:
                yield _merge(pd.concat(buffer), seed)
                buffer, n_buffered = [], 0
    if buffer:
        yield _merge(pd.concat(buffer), seed)


def _merge(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node in ``edges`` to the lowest-ranked node in its component, using union-find."""
    endpoints, nodes = pd.factorize(
        np.concatenate([edges["a"].to_numpy(object), edges["b"].to_numpy(object)])
    )
    ranks = pd.util.hash_array(nodes, hash_key=f"{seed:016d}", categorize=False).view(
        np.int64
    )
    rank_order = np.argsort(ranks)
    nodes = nodes[rank_order]
    ranks = ranks[rank_order]
    left, right = np.argsort(rank_order)[endpoints].reshape(2, -1)

    root = np.arange(len(nodes))
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root != root[root]).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "root": nodes[root], "rank": ranks[root]})
