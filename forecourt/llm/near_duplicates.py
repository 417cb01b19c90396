"""Cluster near-duplicate documents with MinHash LSH, verifying candidate pairs on their full shingle sets.

1. Documents with the same shingle set are collapsed into one node, so exact duplicates add no further cost.
2. Each bucket generates candidate edges as a star, from its hub to every other member. This is linear in bucket size.
3. Two members can be similar even if neither matches the hub. If a bucket still spans several groups, its members
   are reindexed by their rarest shingles, as in an exact similarity join with prefix and positional filtering
   (Xiao et al., 2008). In these new buckets, the members outside the largest group act as hubs. Each is compared
   with its best candidates first, and with the rest only if it is still outside that group.

Bucket sizes are not capped, and no link between two members of a bucket is lost. Documents that merely share a passage,
or are too heavily edited copies of one text, have no rare shingle in common and are not paired.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import document_key, join_unsorted
from forecourt.llm.minhash import shingle_set, sketch
from forecourt.operators.columns import unique_column_name
from forecourt.operators.components import connected_components
from forecourt.operators.joins import lookup
from forecourt.sources.folders import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, Jaccard similarity threshold and LSH banding parameters.

    Sets with Jaccard similarity s share no bucket with probability (1 - s ** band_rows) ** bands. With the defaults,
    this false negative rate is 6e-5 at the threshold and 3e-11 at a similarity of 0.9.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 32
    band_rows: int = 6

    def __post_init__(self):
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                "All settings must be positive, and min_percent at most 100."
            )

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with this overlap meet the Jaccard threshold, using integer arithmetic."""
        return (100 + self.min_percent) * overlap.cast("long") >= self.min_percent * (
            size.cast("long") + other_size
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cluster near-duplicates, returning only the id, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    ``component_id`` is the minimum id in the row's connected component; ``kept`` is true if that is the row's own id.
    A text that is null or has no words matches nothing. Duplicate rows get the same result, and different
    texts with the same id are separate documents. Null ids sort last.
    """
    doc_id = F.col("document.id")
    return _with_representatives(docs, similarity, id_col, text_col).select(
        doc_id.alias(id_col),
        "n_shingles",
        F.col("leader.id").alias("component_id"),
        doc_id.eqNullSafe(F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one full row with the minimum id per ``group_near_duplicates`` group, even if that row is duplicated."""
    key_col = unique_column_name(docs, "document")
    representatives = _with_representatives(docs, similarity, id_col, text_col).filter(
        "document = leader"
    )
    representatives = materialize(
        representatives.groupBy(F.col("document").alias(key_col)).count()
    )
    keyed_docs = docs.withColumn(key_col, document_key(id_col, text_col))
    unique_keys, duplicate_keys = (
        representatives.filter(cond).select(key_col)
        for cond in ("count = 1", "count > 1")
    )
    deduped = join_unsorted(keyed_docs, unique_keys, [key_col], "left_semi")
    if not duplicate_keys.isEmpty():
        deduped = deduped.union(
            lookup(keyed_docs, duplicate_keys, [key_col], "left_semi").dropDuplicates(
                [key_col]
            )
        )
    return deduped.drop(key_col)


def _with_representatives(
    docs: DataFrame, similarity: SimilarityConfig, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``document`` key, ``n_shingles`` and ``leader``, the minimum document key in its group."""
    texts = docs.select(
        document_key(id_col, text_col).alias("document"), F.col(text_col).alias("text")
    )
    sketch_expr = sketch(
        F.col("text"), similarity.shingle_words, similarity.bands, similarity.band_rows
    )
    sketches = materialize(
        texts.select("document", sketch_expr.alias("sketch")).select(
            "document", "sketch.*"
        )
    )
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles")
        .agg(F.min("document").alias("document"), F.first("buckets").alias("buckets"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    grouped = materialize(
        _with_groups(
            nodes.select("node", "digest", "document"),
            _cluster_nodes(nodes, texts, similarity),
        )
    )
    representatives = grouped.groupBy("group").agg(F.min("document").alias("leader"))
    representatives = lookup(grouped, materialize(representatives), ["group"]).select(
        "digest", "leader"
    )
    return lookup(sketches.drop("buckets"), representatives, ["digest"], "left").select(
        "document", "n_shingles", F.coalesce("leader", "document").alias("leader")
    )


def _cluster_nodes(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the connected component (``group``) of every ``node`` with at least one verified edge."""
    members = _get_bucket_members(nodes)
    candidates = nodes.select("document", "node").join(
        members.select("node").distinct(), "node"
    )
    candidates = join_unsorted(texts, candidates, ["document"]).dropDuplicates(
        ["document"]
    )
    sets = materialize(
        candidates.select(
            "node",
            shingle_set(F.col("text"), similarity.shingle_words).alias("shingles"),
        )
    )

    star_edges = members.filter("node <> hub")
    groups = _connect(_confirm(star_edges, sets, similarity))
    unresolved = materialize(
        sets.join(
            _find_nodes_in_mixed_buckets(_with_groups(star_edges.drop("hub"), groups)),
            "node",
        )
    )
    if unresolved.isEmpty():
        return groups
    prefix_index = _index_by_rare_shingles(unresolved, similarity)
    for exhaustive in (False, True):
        edges = _build_cross_group_edges(
            _with_groups(prefix_index, groups), similarity, exhaustive
        )
        verified_edges = _confirm(edges, unresolved.drop("group"), similarity)
        groups = _connect(
            groups.withColumnRenamed("group", "hub").unionByName(verified_edges)
        )
    return groups


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return each ``node`` of every ``bucket`` with multiple members, along with the bucket's ``hub``.

    The hub is the member whose shared buckets have the largest total size. Among edited copies of one text, this is
    the one closest to the original, and so the most likely to match the rest.
    """
    members = nodes.select("node", F.explode("buckets").alias("bucket"))
    shared_buckets = materialize(members.groupBy("bucket").count().filter("count > 1"))
    members = materialize(lookup(members, shared_buckets, ["bucket"]))
    collision_counts = members.withColumn(
        "n_met", F.sum("count").over(Window.partitionBy("node"))
    )
    hubs = materialize(
        collision_counts.groupBy("bucket").agg(F.max_by("node", "n_met").alias("hub"))
    )
    return materialize(lookup(members.drop("count"), hubs, ["bucket"]))


def _confirm(
    edges: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the distinct edges from ``hub`` to ``node`` whose full shingle sets meet the similarity threshold."""
    with_sets = lookup(
        materialize(edges.select("hub", "node").distinct()),
        sets.toDF("hub", "hub_shingles"),
        ["hub"],
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles"))
    is_similar = similarity.reached(overlap, F.size("shingles"), F.size("hub_shingles"))
    return with_sets.join(sets, "node").filter(is_similar).select("hub", "node")


def _connect(edges: DataFrame) -> DataFrame:
    components = connected_components(
        edges.selectExpr("string(node) AS a", "string(hub) AS b")
    )
    return components.selectExpr("bigint(node) AS node", "bigint(component) AS group")


def _with_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    return lookup(df, groups, ["node"], "left").withColumn(
        "group", F.coalesce("group", "node")
    )


def _find_nodes_in_mixed_buckets(members: DataFrame) -> DataFrame:
    """Return the ``node`` and ``group`` of each node that shares a bucket with a node from another group."""
    members = materialize(members)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg(_has_multiple_groups())
        .filter("spans_groups")
        .select("bucket")
    )
    return lookup(members, mixed_buckets, ["bucket"]).select("node", "group").distinct()


def _index_by_rare_shingles(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Index each set by every shingle that could be the rarest one it shares with a match in another group.

    Such a match can share only that shingle and the set's more frequent ones. Their count, ``room``, is an upper
    bound on the overlap.
    """
    shingles = sets.select(
        "node",
        "group",
        F.size("shingles").alias("size"),
        F.explode("shingles").alias("bucket"),
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        F.count("*").alias("n_owners"),
        F.min("size").alias("smallest"),
        _has_multiple_groups(),
    )
    max_overlap, size = F.col("room"), F.col("size")
    return materialize(
        lookup(shingles, materialize(shingle_stats.filter("spans_groups")), ["bucket"])
        .withColumn(
            "room",
            F.row_number().over(
                Window.partitionBy("node").orderBy(F.desc("n_owners"), "bucket")
            ),
        )
        .filter(
            similarity.reached(max_overlap, size, F.greatest(max_overlap, "smallest"))
        )
        .select("bucket", "node", size, max_overlap)
    )


def _build_cross_group_edges(
    members: DataFrame, similarity: SimilarityConfig, exhaustive: bool
) -> DataFrame:
    """Build candidate edges from members outside a bucket's largest group to members of other groups.

    The overlap bounds (``room``) of both members must allow a match. For each set size, a hub is paired with the
    member with the highest bound. If ``exhaustive``, pairing extends to all members of the sizes that passed.
    """
    buckets = members.groupBy("bucket", "group").count().groupBy("bucket")
    mixed_buckets = buckets.agg(
        F.max_by("group", "count").alias("largest"), _has_multiple_groups()
    ).filter("spans_groups")
    members = materialize(lookup(members, materialize(mixed_buckets), ["bucket"]))
    hubs = members.filter("group <> largest").selectExpr(
        "bucket",
        "node AS hub",
        "group AS hub_group",
        "size AS hub_size",
        "room AS hub_room",
    )
    best_candidates = members.groupBy("bucket", "size").agg(
        F.max(F.struct("room", "node", "group")).alias("best")
    )
    can_match = similarity.reached(
        F.least("room", "hub_room"), F.col("size"), F.col("hub_size")
    )
    edges = lookup(
        hubs, best_candidates.select("bucket", "size", "best.*"), ["bucket"]
    ).filter(can_match)
    if not exhaustive:
        return edges.filter("group <> hub_group")
    edges = lookup(
        members, edges.drop("room", "node", "group"), ["bucket", "size"]
    ).filter(can_match)
    return edges.filter("group = largest OR group > hub_group")


def _has_multiple_groups() -> Column:
    return (F.min("group") != F.max("group")).alias("spans_groups")
