"""Distributed suffix array over many integer sequences, used to find repeated substrings.

A suffix is identified by its ``(sequence, offset)`` pair, and is "earlier" than another if that pair is smaller.
Equal prefixes are aggregated before sorting, so arbitrarily skewed symbol frequencies are supported.
"""

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm.frames import with_row_index, with_monotonic_id
from forecourt.operators.joins import lookup
from forecourt.shipping import register_module_by_value
from forecourt.sources.folders import materialize

register_module_by_value(__name__)

_SUFFIX_KEY = ["sequence", "offset"]


def build_suffix_array(sequences: DataFrame) -> DataFrame:
    """Return every suffix with its sorted position, ``slot``, given unique ``sequence`` ids and their ``symbols``.

    Prefix doubling gives each suffix a list of ``ranks`` for its first 1, 2, 4, ... symbols. Each pass ranks pairs of
    adjacent prefixes. A suffix is resolved once its prefix is unique or complete, and a sequence is dropped once all
    its suffixes are resolved, so later passes only process long repeats. Equal suffixes are ordered by sequence.
    """
    symbols = sequences.select(
        "sequence", F.size("symbols").alias("size"), F.posexplode("symbols")
    )
    counts = materialize(symbols.groupBy("col").count())
    suffixes = lookup(symbols, counts, ["col"]).selectExpr(
        "sequence",
        "pos AS offset",
        "size - pos AS length",
        "array(col) AS ranks",
        "count > 1 AS tied",
    )
    sequence_window = Window.partitionBy("sequence").orderBy("offset")
    resolved_dfs, prefix_length = [], 1
    while True:
        suffixes = materialize(
            suffixes.withColumn(
                "onward", F.lead("ranks", prefix_length).over(sequence_window)
            )
        )
        # ``tied`` is false in the pass that resolves a suffix, and null in later passes.
        resolved_dfs.append(
            suffixes.filter("NOT tied").select(*_SUFFIX_KEY, "length", "ranks")
        )
        if suffixes.filter("tied").isEmpty():
            return with_row_index(
                reduce(DataFrame.union, resolved_dfs), ["ranks", "sequence"], "slot"
            )

        prefix_length *= 2
        pair = F.struct(
            F.element_at("ranks", -1).alias("first"), F.col("onward").alias("second")
        )
        pair_ranks = with_monotonic_id(
            suffixes.filter("tied").groupBy(pair.alias("pair")).count(),
            ["pair"],
            "rank",
        )
        reranked = lookup(
            suffixes.filter("tied").withColumn("pair", pair), pair_ranks, ["pair"]
        ).select(
            *_SUFFIX_KEY,
            "length",
            F.array_append("ranks", F.col("rank")).alias("ranks"),
            ((F.col("count") > 1) & (F.col("length") >= prefix_length)).alias("tied"),
        )
        resolved = suffixes.filter("tied IS NOT TRUE").select(
            *_SUFFIX_KEY, "length", "ranks", F.lit(None).alias("tied")
        )
        # Keep a previously resolved suffix only while a preceding tied suffix may still look up its ranks.
        is_needed = F.isnotnull("tied") | F.bool_or("tied").over(sequence_window)
        suffixes = (
            reranked.union(resolved)
            .withColumn("needed", is_needed)
            .filter("needed")
            .drop("needed")
        )


def build_lcp_array(suffix_array: DataFrame) -> DataFrame:
    """Return each ``slot`` with ``common``, its longest common prefix (LCP) length with the previous slot, if non-zero.

    The number of matching ranks gives the largest power of two that fits in two suffixes' common prefix. Both advance
    by that length and are compared again, so a prefix of n symbols takes at most log n steps.
    """
    left = suffix_array.select(
        *(
            F.col(name).alias(f"left_{name}")
            for name in (*_SUFFIX_KEY, "length", "ranks")
        ),
        "slot",
    )
    pairs = suffix_array.join(left.withColumn("slot", F.col("slot") + 1), "slot")
    max_lcp = F.least("length", "left_length")
    step = F.least(
        max_lcp,
        F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            _count_matching_ranks("ranks", "left_ranks") - 1,
        ),
    )
    step_dfs = []
    while True:
        advanced = materialize(
            pairs.filter("ranks[0] = left_ranks[0]").select(
                "slot",
                "sequence",
                "left_sequence",
                *(
                    (F.col(name) + step).cast("int").alias(name)
                    for name in ("offset", "left_offset")
                ),
                step.alias("skip"),
                ((step > 1) & (step < max_lcp)).alias("may_go_on"),
            )
        )
        step_dfs.append(advanced.select("slot", "skip"))
        pairs = advanced.filter("may_go_on")
        if pairs.isEmpty():
            return (
                reduce(DataFrame.union, step_dfs)
                .groupBy("slot")
                .agg(F.sum("skip").alias("common"))
            )
        pairs = pairs.join(suffix_array.drop("slot"), _SUFFIX_KEY).join(
            left.drop("slot"), ["left_sequence", "left_offset"]
        )


def find_longest_previous_matches(
    sequences: DataFrame, block_slots: int = 1024
) -> DataFrame:
    """Return each suffix that shares a prefix with an earlier suffix, with the longest match length as ``common``.

    Suffixes that share a prefix form an LCP interval, in which all but the earliest are duplicates. Intervals are
    resolved from the innermost outwards within each block of the array. For intervals that cross a block boundary,
    only the earliest suffix is carried into the next pass, which merges groups of ``block_slots`` blocks.
    """
    if block_slots < 2:
        raise ValueError("A block must hold at least two slots.")
    suffix_array = build_suffix_array(sequences)
    stack_expr = (
        "stack(2, slot, common, 0L, slot - 1, 0L, common) AS (slot, before, after)"
    )
    adjacent_lcps = build_lcp_array(suffix_array).selectExpr(stack_expr)
    adjacent_lcps = adjacent_lcps.groupBy("slot").agg(
        F.max("before").alias("before"), F.max("after").alias("after")
    )
    remaining = suffix_array.select("slot", *_SUFFIX_KEY).join(adjacent_lcps, "slot")
    schema = "slot BIGINT, sequence BIGINT, offset BIGINT, before BIGINT, after BIGINT, common BIGINT"
    match_dfs, block_size = [], 1
    while True:
        block_size *= block_slots
        blocks = remaining.withColumn(
            "block", F.expr(f"slot div {block_size}")
        ).groupBy("block")
        scanned = materialize(blocks.applyInArrow(_resolve_lcp_intervals, schema))
        match_dfs.append(scanned.filter("common > 0").select(*_SUFFIX_KEY, "common"))
        remaining = scanned.filter("common = 0").drop("common")
        if remaining.isEmpty():
            return reduce(DataFrame.union, match_dfs)


def _count_matching_ranks(ranks: str, other_ranks: str) -> Column:
    return F.size(
        F.filter(
            F.zip_with(ranks, other_ranks, lambda x, y: x == y),
            lambda is_equal: is_equal,
        )
    )


@dataclass(slots=True)
class _SuffixEntry:
    """A suffix and its LCP lengths with its unresolved neighbours and with an earlier suffix."""

    slot: int
    sequence: int
    offset: int
    before: int
    after: int
    common: int = 0


def _resolve_lcp_intervals(block: pa.Table) -> pa.Table:
    """Resolve and unlink suffixes whose longest match is with an earlier neighbour, until none remain.

    Unlinking is safe because any prefix another suffix shares with the removed one is also shared with that neighbour.
    """
    resolved, stack = [], []
    for row in block.drop_columns("block").sort_by("slot").to_pylist():
        right = _SuffixEntry(**row)
        while stack and right.before:
            left = stack[-1]
            if (left.sequence, left.offset) > (right.sequence, right.offset):
                if left.before > left.after:
                    break
                left.common, right.before = left.after, left.before
                resolved.append(stack.pop())
            else:
                if right.after > right.before:
                    break
                right.common, left.after = right.before, right.after
                resolved.append(right)
                right = stack.pop()
        stack.append(right)
    entries = resolved + [entry for entry in stack if entry.before or entry.after]
    return pa.table(
        {
            name: pa.array([getattr(e, name) for e in entries], pa.int64())
            for name in _SuffixEntry.__slots__
        }
    )
