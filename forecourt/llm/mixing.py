"""Mixing sources to target weights by capped water-filling, in built-in expressions only."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import with_lookup_columns, null_safe_key
from forecourt.operators.joins import lookup
from forecourt.sources.folders import materialize


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Decide how often the mix takes each document.

    The sources share ``budget_share`` of the total ``size`` by the ``weight`` that ``weights`` lists beside their
    name, but none gets more than ``max_epochs`` times its own size. Every document is repeated for its source's whole
    epochs, and a seeded draw of documents fills the fraction. That misses the target by at most half a document.

    Adds ``size``, ``source_size``, ``target`` (the source's), ``copies`` and ``taken`` (size times copies).

    Null is a source like any other. A null or negative size or weight is 0, as is a missing weight, and repeated
    weights add up. A source of size 0 gets no copies. Rows equal in id and size are drawn together, as one document.
    If the caps cannot hold the budget, every source with a weight stops at its cap.
    """
    if budget_share < 0 or max_epochs < 0:
        raise ValueError("budget_share and max_epochs must not be negative.")
    key, size = null_safe_key(F.col(source)), F.greatest(size.cast("long"), F.lit(0))
    draw = F.xxhash64(F.lit(seed), doc_id, size)
    sized = materialize(
        docs.select(key.alias("source"), draw.alias("draw"), size.alias("size"))
    )

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = weights.groupBy(key.alias("source")).agg(
        F.sum(F.greatest("weight", F.lit(0.0))).alias("weight")
    )
    sources = materialize(totals.join(weights, "source", "left").fillna(0.0, "weight"))
    sources = _allocate_capped_targets(sources, budget_share, max_epochs).withColumn(
        "epochs", F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    )
    plan = materialize(
        sources.join(_find_sampling_thresholds(sized, sources), "source", "left")
    )

    def outputs(planned: Column) -> dict[str, Column]:
        copies = planned.epochs + F.when(draw <= planned.last_draw, 1).otherwise(0)
        return {
            "size": size,
            "source_size": planned.source_size,
            "target": planned.target,
            "copies": copies.cast("int"),
            "taken": copies * size,
        }

    return with_lookup_columns(docs, key, plan, outputs)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as its ``copies`` say, with an ``epoch`` from 0."""
    return mixed.withColumn(
        "epoch", F.explode(F.expr("IF(copies > 0, sequence(0, copies - 1), NULL)"))
    )


def _allocate_capped_targets(
    sources: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add ``target``. Each pass clamps the sources that overflow and raises the level for the rest by their excess."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        clamped = weight * level > cap
        left = F.sum("source_size") * budget_share - F.sum(
            F.when(clamped, cap).otherwise(0.0)
        )
        raised = F.try_divide(left, F.sum(F.when(~clamped, weight)))
        lowest_brim = F.min(F.when(~clamped, F.try_divide(cap, weight)))
        new_level, brim = sources.agg(raised, lowest_brim).first()
        if new_level is None or new_level <= level:
            break
        level = new_level
        if level <= brim:
            break
    return sources.withColumn("target", F.least(weight * level, cap))


def _find_sampling_thresholds(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """Per source, the draw up to which documents fill the fraction of an epoch most closely.

    Draws are summed in about sqrt(rows) ranges, and only the range in which a source reaches its target is sorted.
    So no task sees more than about sqrt(rows) rows of a source, however large the source is.
    """
    range_bits = max(1, math.isqrt(sized.count()).bit_length())
    sized = sized.withColumn("range", F.shiftright("draw", 64 - range_bits))
    fractions = sources.select(
        "source",
        (F.col("target") - F.col("epochs") * F.col("source_size")).alias("wanted"),
    )

    def before(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col(
            "size"
        )

    ranges = (
        sized.groupBy("source", "range")
        .agg(F.sum("size").alias("size"))
        .join(fractions, "source")
    )
    ranges = ranges.withColumn("wanted", F.col("wanted") - before("range"))
    deciding = materialize(ranges.filter("wanted > 0 AND wanted <= size").drop("size"))
    draws = lookup(sized, deciding, ["source", "range"]).groupBy(
        "source", "wanted", "draw"
    )
    draws = draws.agg(F.sum("size").alias("size"))
    draws = draws.withColumn(
        "fits", before("draw") + F.col("size") / 2 < F.col("wanted")
    )
    last = F.coalesce(
        F.max(F.when(F.col("fits"), F.col("draw"))),
        F.try_subtract(F.min("draw"), F.lit(1)),
    )
    return draws.groupBy("source").agg(last.alias("last_draw"))
