"""Cleaning rules for prices joined with station details.

The rules apply in order: drop incomplete rows, deduplicate keeping the first row, and keep positive prices.
The deduplication key excludes both price and station code. As a result, a zero price that comes first
suppresses a valid duplicate, and two codes for the same site collapse into one.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.arrays import bind
from forecourt.functions.times import dayfirst_time, standard_time
from forecourt.operators.dedup import keep_earliest
from forecourt.operators.joins import lookup
from forecourt.operators.responses import (
    PAIR_ORDER,
    pair_positions,
    explode_pairs,
    resolve_pair,
    parse_typed_responses,
)
from forecourt.operators.skew import find_hot_keys
from forecourt.operators.timeline import Timeline, running_min
from forecourt.schemas import (
    KEY_COLUMNS,
    PRICE_FIELDS,
    RECORD_FIELDS,
    STATION_DETAILS,
    ExtraField,
    sql_type,
)
from forecourt.sources.folders import materialize

# Stations that match on these columns are the same site under different codes.
SITE_KEY = ("brand", "stationid", "address")
# Rows that match on these columns are duplicates.
DUPLICATE_KEY = (*SITE_KEY, "fueltype", "lastupdated")
KEPT = "kept"


def is_complete(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return true if none of the columns is null or NaN. Empty strings count as present."""
    dtypes = dict(df.dtypes)
    not_null_checks = [F.col(name).isNotNull() for name in columns]
    not_nan_checks = [
        ~F.isnan(name) for name in columns if dtypes[name] in ("float", "double")
    ]
    return reduce(and_, not_null_checks + not_nan_checks)


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    return df.filter(is_complete(df, df.columns))


def drop_missing_keys(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    return df.filter(is_complete(df, keys))


def keep_positive(df: DataFrame, column: str = "price") -> DataFrame:
    return df.filter((F.col(column) > 0) & ~F.isnan(column))


def clean(
    df: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    duplicate_key: Sequence[str] = DUPLICATE_KEY,
) -> DataFrame:
    """Apply the cleaning rules separately to each poll or file, identified by ``group_col``."""
    return keep_positive(
        keep_earliest(drop_incomplete_rows(df), [group_col, *duplicate_key], order_by)
    )


def clean_responses(
    responses: DataFrame, extra_fields: Sequence[ExtraField] = ()
) -> DataFrame:
    """Return the cleaned prices of each usable response, with station details and ``lastupdated`` as a string."""
    return (
        label_responses(responses, extra_fields)
        .filter(F.col("outcome") == KEPT)
        .drop("code", "outcome")
    )


def clean_exports(df: DataFrame) -> DataFrame:
    """Clean CSV export rows per ``file_id`` in ``line_id`` order, and parse their timestamps leniently.

    ``code`` is set to null for an entire file if it equals ``stationcode`` in all of that file's complete rows.
    """
    complete = materialize(drop_incomplete_rows(df))
    files_with_differing_codes = (
        complete.filter(differs("code", "stationcode")).select("file_id").distinct()
    )
    cleaned = clean(complete, "file_id", ["line_id"])
    flagged = lookup(
        cleaned,
        files_with_differing_codes.withColumn("_keep", F.lit(True)),
        ["file_id"],
        "left",
    )
    columns = {
        "code": F.when(F.col("_keep"), F.col("code")),
        "lastupdated": dayfirst_time(F.col("lastupdated")),
    }
    return flagged.withColumns(columns).select(
        "line_id", "file_id", "code", *RECORD_FIELDS
    )


def with_parsed_time(df: DataFrame, strict: bool = False) -> DataFrame:
    """Parse ``lastupdated`` as a timestamp. Non-standard formats become null, or raise an error if ``strict``."""
    text = F.col("lastupdated")
    parse_error = F.when(
        text.isNotNull(),
        F.raise_error(F.concat(F.lit("Not a standard update time: "), text)),
    )
    return df.withColumn(
        "lastupdated",
        F.coalesce(standard_time(text), parse_error) if strict else standard_time(text),
    )


def label_outcomes(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Label each row with its cleaning ``outcome`` without dropping any rows.

    The outcome is ``orphan`` (null ``code``), ``incomplete``, ``duplicate``, ``not_positive`` or ``kept``.
    The input must have ``_first``, a struct of the ``order_by`` columns of the first complete row in each
    duplicate group. Rows labelled ``duplicate`` get that value as ``duplicate_of``.
    """
    is_duplicate = F.struct(*order_by) != F.col("_first")
    return (
        df.withColumn(
            "outcome",
            _classify_outcome(
                F.col("code"),
                is_complete(df, RECORD_FIELDS),
                is_duplicate,
                F.col("price"),
            ),
        )
        .withColumn(
            "duplicate_of", F.when(F.col("outcome") == "duplicate", F.col("_first"))
        )
        .drop("_first")
    )


def label_reports(reports: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each distinct report with its ``outcome``, joined to ``stations`` (one row per ``stationcode``).

    Duplicate detection uses one canonical code per site, so station details are only joined after the last shuffle.
    """
    with_site = lookup(
        reports, _find_duplicate_stations(stations), ["stationcode"], "left"
    )
    with_site = with_site.withColumn("_site", F.coalesce("_site", "stationcode"))
    keys = [
        "poll_id",
        "_site",
        *(name for name in DUPLICATE_KEY if name not in SITE_KEY),
    ]
    if find_hot_keys(with_site, keys) is None:
        # Identical rows share a partition, so one shuffle covers both distinct() and duplicate detection.
        with_site = with_site.repartition(*keys)
        timeline = Timeline(keys, ["pos"])
    else:
        timeline = Timeline.of(with_site, keys, ["pos"])
    first_complete = running_min(
        F.when(is_complete(with_site, PRICE_FIELDS), F.struct(*timeline.order))
    )
    scanned = timeline.scan(with_site.distinct(), _first=first_complete).drop("_site")
    return label_outcomes(
        lookup(scanned, stations, ["stationcode"], "left", like=reports), timeline.order
    )


def _find_duplicate_stations(stations: DataFrame) -> DataFrame:
    """Map each duplicate station to ``_site``, the lowest code at its site. Incomplete stations are ignored."""
    complete = stations.filter(
        is_complete(stations, ["stationcode", *STATION_DETAILS])
    ).select("stationcode", *SITE_KEY)
    with_site = Timeline.of(complete, SITE_KEY, ["stationcode"]).scan(
        complete, _site=running_min(F.col("stationcode"))
    )
    return materialize(
        with_site.filter("stationcode <> _site").select("stationcode", "_site")
    )


def label_responses(
    responses: DataFrame, extra_fields: Sequence[ExtraField] = ()
) -> DataFrame:
    """Return all prices of each usable response, with station details and cleaning ``outcome``. Needs no shuffle."""
    return explode_pairs(
        parse_typed_responses(responses, extra_fields),
        labelled_pairs(),
        extra_fields,
        "outcome",
    )


def labelled_pairs() -> Column:
    """Return a response's ``pair_positions``, each with its ``outcome``. Sorting makes duplicates adjacent."""

    def with_sort_key(pair: Column) -> Column:
        price, station = resolve_pair(pair)
        values = {
            name: (price if name in PRICE_FIELDS else station)[name]
            for name in RECORD_FIELDS
        }
        not_nan_checks = (
            ~F.isnan(value)
            for name, value in values.items()
            if sql_type(name) == "DOUBLE"
        )
        has_all_fields = reduce(
            and_, [*(value.isNotNull() for value in values.values()), *not_nan_checks]
        )
        key = [values[name] for name in DUPLICATE_KEY]
        # The hash is only an optimization: it avoids most string comparisons during the sort.
        return F.struct(
            F.hash(*key),
            F.when(has_all_fields, F.array(*key)).alias("key"),
            pair.alias("pair"),
        )

    def label_entries(sorted_entries: Column) -> Column:
        def label_entry(entry: Column, index: Column) -> Column:
            key, (price, station) = entry["key"], resolve_pair(entry["pair"])
            is_duplicate = F.get(sorted_entries, index - 1)["key"] == key
            outcome = _classify_outcome(
                station["code"], key.isNotNull(), is_duplicate, price["price"]
            )
            return F.struct(
                *(entry["pair"][name].alias(name) for name in PAIR_ORDER),
                outcome.alias("outcome")
            )

        return F.transform(sorted_entries, label_entry)

    return bind(
        F.sort_array(F.transform(pair_positions(), with_sort_key)), label_entries
    )


def _classify_outcome(
    code: Column, has_all_fields: Column, is_duplicate: Column, price: Column
) -> Column:
    return (
        F.when(code.isNull(), "orphan")
        .when(~has_all_fields, "incomplete")
        .when(is_duplicate, "duplicate")
        .when(price <= 0, "not_positive")
        .otherwise(KEPT)
    )


def differs(left: str, right: str) -> Column:
    """Return true if the two columns differ or either is null."""
    return ~F.coalesce(F.col(left) == F.col(right), F.lit(False))


def all_equal(left: str, right: str) -> Column:
    """Return an aggregate that is true if two columns are equal in every row, or if there are no rows."""
    return F.count_if(differs(left, right)) == 0


def drop_if_redundant(df: DataFrame, column: str, reference_col: str) -> DataFrame:
    """Drop ``column`` if it exists and always equals ``reference_col``. The check scans the data once."""
    is_redundant = (
        column in df.columns and df.agg(all_equal(column, reference_col)).first()[0]
    )
    return df.drop(column) if is_redundant else df
