"""Deduplicate runs of lines across a corpus, using a suffix array over sequences of line ids.

A unique line cannot be part of a duplicate run, so it only splits its document into segments of recurring lines.
Identical segments are added to the suffix array once, which makes duplicate documents and common footers cheap.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.llm.frames import (
    with_lookup_columns,
    document_key,
    join_unsorted,
    with_monotonic_id,
)
from forecourt.llm.suffix_array import find_longest_previous_matches
from forecourt.llm.text_statistics import has_word
from forecourt.operators.joins import lookup
from forecourt.sources.folders import materialize

# At this many occurrences or more, even a short line is treated as boilerplate rather than a coincidental duplicate.
MIN_COUNT = 10

_RUNS_TYPE = "array<struct<first_line: int, last_line: int>>"


def remove_repeated_lines(
    docs: DataFrame,
    min_chars: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Remove maximal runs of lines that also start earlier in the corpus, ordered by document id and line number.

    A run is removed if it has at least ``min_chars`` characters, or if one of its lines occurs at least ``min_count``
    times in the corpus. A common footer is thus removed at any length, and a rare short line only within such a run.
    Lines are split on line feeds and matched exactly by a 128-bit hash. Blank lines are ignored when comparing runs
    and are removed with an enclosing run. The first occurrence of every line is always kept.

    Adds ``removed_runs`` (the zero-based first and last line of each run) and ``n_removed_lines``.

    A null text stays null, and a fully removed text becomes empty. Null ids sort last. Rows with the same id and
    text count as one document and get the same result. Different texts with the same id are ordered by hash.
    """
    runs = find_repeated_runs(docs, min_chars, id_col, text_col, min_count)
    runs = runs.groupBy("document").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("runs")
    )

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = F.coalesce(match.runs, F.array().cast(_RUNS_TYPE))
        deduped = bind(
            F.split(text_col, "\n"),
            lambda lines: F.array_join(_lines_outside_runs(lines, removed), "\n"),
        )
        return {
            text_col: F.when(F.size(removed) > 0, deduped).otherwise(F.col(text_col)),
            "removed_runs": removed,
            "n_removed_lines": _count_lines_in_runs(removed),
        }

    return with_lookup_columns(
        docs,
        document_key(id_col, text_col),
        materialize(runs),
        build_output_columns,
        join_unsorted,
    )


def find_repeated_runs(
    docs: DataFrame,
    min_chars: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return ``document``, ``first_line`` and ``last_line`` for each run that ``remove_repeated_lines`` removes.

    Runs may overlap, but none is contained in another.
    """
    segments = _find_recurring_segments(docs, id_col, text_col, min_chars, min_count)
    segments = materialize(
        segments.filter(F.element_at("lines", -1).weight_after >= min_chars)
    )
    distinct_segments = segments.groupBy(F.col("lines.symbol").alias("symbols")).agg(
        F.min("place").alias("first_place")
    )
    sequences = with_monotonic_id(distinct_segments, ["first_place"], "sequence")

    # Keep only maximal matches: one that starts a line later and is a line shorter is a suffix of the previous match.
    match_end = F.col("offset") + F.col("common")
    matches = find_longest_previous_matches(sequences).withColumn(
        "reached",
        F.lag(match_end, 1, 0).over(Window.partitionBy("sequence").orderBy("offset")),
    )
    span = F.struct(
        F.col("offset").cast("int").alias("first"),
        (match_end - 1).cast("int").alias("last"),
    )
    spans = (
        matches.filter(match_end > F.col("reached"))
        .groupBy("sequence")
        .agg(F.collect_list(span).alias("spans"))
    )

    # Only a segment's first occurrence needs these spans. Later occurrences are full duplicates.
    first_occurrences = sequences.selectExpr("sequence", "first_place AS place").join(
        spans, "sequence", "left"
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("first"), (F.size("lines") - 1).alias("last"))
    )
    boundary_lines = F.transform(
        F.when(F.isnull("sequence"), full_span).otherwise(F.col("spans")),
        lambda span: F.struct(
            *(F.get("lines", span[field]).alias(field) for field in ("first", "last"))
        ),
    )
    return (
        segments.join(first_occurrences, "place", "left")
        .select("place.document", F.inline(boundary_lines))
        .filter(
            F.col("last.weight_after")
            - F.col("first.weight_after")
            + F.col("first.weight")
            >= min_chars
        )
        .selectExpr(
            "document", "first.number AS first_line", "last.number AS last_line"
        )
    )


def _find_recurring_segments(
    docs: DataFrame, id_col: str, text_col: str, min_chars: int, min_count: int
) -> DataFrame:
    """Return each contiguous segment of recurring ``lines``, with its position in the corpus as ``place``.

    A line's ``weight`` is its length, raised to ``min_chars`` if it occurs at least ``min_count`` times.
    """
    numbered = F.transform(
        F.split(text_col, "\n"),
        lambda line, i: F.struct(i.alias("number"), line.alias("text")),
    )
    lines = materialize(
        docs.select(
            document_key(id_col, text_col).alias("document"),
            F.filter(numbered, lambda line: has_word(line.text)).alias("lines"),
        )
        .select("document", F.posexplode_outer("lines").alias("index", "line"))
        .filter("index IS NOT NULL")
        .selectExpr(
            "document",
            "index",
            "line.number",
            "length(line.text) AS chars",
            "unhex(md5(line.text)) AS hash",
        )
    )
    # Duplicate rows count as one document, so they must not inflate line frequencies.
    short_lines = lines.filter(F.col("chars") < min_chars).distinct()
    frequent_lines = (
        short_lines.groupBy("hash")
        .agg((F.count("*") >= min_count).alias("frequent"))
        .filter("frequent")
    )
    line_ids = (
        lines.groupBy("hash")
        .count()
        .filter("count > 1")
        .join(frequent_lines, "hash", "left")
    )
    line_ids = materialize(
        line_ids.select(
            "hash", "frequent", F.monotonically_increasing_id().alias("symbol")
        )
    )

    doc_window = Window.partitionBy("document").orderBy("index")
    return (
        lookup(lines, line_ids, ["hash"])
        .withColumn(
            "weight", F.when(F.col("frequent"), min_chars).otherwise(F.col("chars"))
        )
        .drop("hash", "frequent", "chars")
        .distinct()
        .withColumn("stretch", F.col("index") - F.row_number().over(doc_window))
        .withColumn(
            "weight_after",
            F.sum("weight").over(
                Window.partitionBy("document", "stretch").orderBy("index")
            ),
        )
        .groupBy("document", "stretch")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("number", "symbol", "weight", "weight_after"))
            ).alias("lines")
        )
        .select(F.struct("document", "stretch").alias("place"), "lines")
    )


def _line_after_previous_run(runs: Column, index: Column) -> Column:
    """Return the first line number after the run at ``index - 1``, or 0 if there is no previous run."""
    return F.coalesce(F.get(runs, index - 1).last_line + 1, F.lit(0))


def _lines_outside_runs(lines: Column, runs: Column) -> Column:
    def slice_gap_before_run(index: Column) -> Column:
        start = _line_after_previous_run(runs, index)
        stop = F.coalesce(F.get(runs, index).first_line, F.size(lines))
        return F.slice(lines, start + 1, F.greatest(stop - start, F.lit(0)))

    return F.flatten(
        F.transform(F.sequence(F.lit(0), F.size(runs)), slice_gap_before_run)
    )


def _count_lines_in_runs(runs: Column) -> Column:
    def count_new_lines(run: Column, index: Column) -> Column:
        return (
            run.last_line
            + 1
            - F.greatest(run.first_line, _line_after_previous_run(runs, index))
        )

    return F.aggregate(
        F.transform(runs, count_new_lines),
        F.lit(0).cast("long"),
        lambda total, count: total + count,
    )
