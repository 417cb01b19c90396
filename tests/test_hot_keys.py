"""Compare the operators that handle key skew with pure Python reference implementations."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from forecourt.operators.joins import as_of_join, min_over_lookback, lookup
from forecourt.operators.medians import describe_groups
from forecourt.operators.timeline import (
    Timeline,
    last_non_null,
    next_row,
    number_rows,
    aggregate_over_key,
    previous_row,
    running_count,
    running_max,
    running_min,
)
from tests.support import NOON, make_df, get_physical_plan, collect_sorted_rows

SCHEMA = "key STRING, step BIGINT, value BIGINT"
RANDOM = Random(0)
ROWS = [
    (
        RANDOM.choice(["hot", "hot", "hot", None, f"k{RANDOM.randrange(60)}"]),
        step,
        RANDOM.choice([None, None, 1, 2, step]),
    )
    for step in range(900)
]
# Add a long run of nulls so that some range buckets have no non-null value.
ROWS = [(key, step, None if 300 < step < 700 else value) for key, step, value in ROWS]


def group_rows_by_key():
    return [[row for row in ROWS if row[0] == key] for key in {row[0] for row in ROWS}]


@pytest.fixture(params=["spark", "strained"])
def session(request):
    return request.getfixturevalue(request.param)


def test_only_hot_keys_are_split_into_range_buckets(strained):
    df = make_df(strained, SCHEMA, ROWS)
    bucket_sizes = Counter(
        collect_sorted_rows(
            df.select("key", Timeline.of(df, ["key"], ["step"]).stretch)
        )
    )
    assert max(bucket_sizes.values()) < len(ROWS) / 5
    assert {key for key, bucket in bucket_sizes if bucket is not None} == {"hot", None}


def test_window_scans_span_range_buckets(session):
    df = make_df(session, SCHEMA, ROWS)
    value_col = F.col("value")
    scanned_df = Timeline.of(df, ["key"], ["step"]).scan(
        df,
        number=running_count(),
        before=previous_row("step"),
        after=next_row("step"),
        known=last_non_null(value_col),
        coming=last_non_null(value_col, backward=True, inclusive=False),
        high=running_max(value_col, inclusive=False),
        low=running_min(value_col, backward=True),
        total=aggregate_over_key(F.sum, F.col("step")),
    )
    expected = []
    for group in group_rows_by_key():
        steps = [None, *(row[1] for row in group), None]
        for index, (_, step, value) in enumerate(group):
            preceding, following = (
                [row[2] for row in frame if row[2] is not None]
                for frame in (group[:index], group[index + 1 :])
            )
            current = [] if value is None else [value]
            neighbours = (
                steps[index],
                steps[index + 2],
                [None, *preceding, *current][-1],
                [*following, None][0],
            )
            extremes = (
                max(preceding, default=None),
                min(current + following, default=None),
            )
            expected.append((step, index + 1, *neighbours, *extremes, sum(steps[1:-1])))
    columns = (
        "step",
        "number",
        "before.step a",
        "after.step b",
        "known",
        "coming",
        "high",
        "low",
        "total",
    )
    assert collect_sorted_rows(scanned_df.selectExpr(*columns)) == sorted(expected)


def test_runs_span_range_buckets(session):
    df = make_df(session, SCHEMA, ROWS)
    runs_df = Timeline.of(df, ["key"], ["step"]).runs(
        df, equal_in=["value"], marks=["step"]
    )
    expected = []
    for group in group_rows_by_key():
        runs = [list(run) for _, run in groupby(group, lambda row: row[2])]
        starts = [*(run[0][1] for run in runs), None]
        expected += [
            (starts[index], starts[index + 1], index + 1, len(run))
            for index, run in enumerate(runs)
        ]
    assert collect_sorted_rows(
        runs_df.selectExpr(
            "run_start.step a", "next_start.step b", "run_no", "run_length"
        )
    ) == sorted(expected)


def test_number_rows_avoids_single_partition_shuffle(spark):
    numbered_df = number_rows(
        make_df(spark, SCHEMA, ROWS), ["value", "step"], "number", total="total"
    )
    sorted_rows = sorted(ROWS, key=lambda row: (row[2] is not None, row[2], row[1]))
    assert collect_sorted_rows(numbered_df, "number", "step", "total") == [
        (i + 1, row[1], len(ROWS)) for i, row in enumerate(sorted_rows)
    ]
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_medians_are_exact(session):
    stats_df = describe_groups(make_df(session, SCHEMA, ROWS), ["key"], "value")
    groups = {
        group[0][0]: [row[2] for row in group if row[2] is not None]
        for group in group_rows_by_key()
    }
    assert set(
        collect_sorted_rows(stats_df, "key", "n", "lower_median", "upper_median")
    ) == {
        (
            key,
            len(values),
            statistics.median_low(values),
            statistics.median_high(values),
        )
        for key, values in groups.items()
        if values
    }


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(strained, how):
    facts_df = make_df(strained, SCHEMA, ROWS)
    dim_df = make_df(
        strained,
        "key STRING, label STRING",
        [("hot", "a"), ("k1", "b"), (None, "c"), ("unused", "d")],
    )
    joined_df = lookup(facts_df, dim_df, ["key"], how)
    assert "_salt" in get_physical_plan(
        joined_df
    ) and "Broadcast" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts_df.join(dim_df, "key", how)
    )


def test_salted_lookup_preserves_arbitrary_columns(strained):
    edge_case_columns = {
        "_salt": F.lit("own"),
        "a.b`c": F.lit(1),
        "tags": F.create_map("step", "value"),
    }
    facts_df = make_df(strained, SCHEMA, ROWS).withColumns(edge_case_columns)
    joined_df = lookup(
        facts_df, make_df(strained, "key STRING", [("hot",)]), ["key"], "left"
    )
    assert joined_df.columns == facts_df.columns and collect_sorted_rows(
        joined_df, "_salt"
    ) == [("own",)] * len(ROWS)


def generate_timestamped_rows(seed, count):
    rng = Random(seed)
    return [
        (
            rng.choice(["a", "a", "a", "b", None]),
            NOON + timedelta(seconds=rng.randrange(200)),
            i,
        )
        for i in range(count)
    ]


def test_as_of_join_selects_latest_version_at_or_before_fact_time(session):
    facts = generate_timestamped_rows(1, 300)
    versions = generate_timestamped_rows(2, 80)
    joined_df = as_of_join(
        make_df(session, "key STRING, at TIMESTAMP_NTZ, id INT", facts),
        make_df(session, "key STRING, at TIMESTAMP_NTZ, version INT", versions),
        on=["key"],
        time="at",
        tie_break="version",
        fact_id=["id"],
    )
    assert collect_sorted_rows(joined_df, "id", "version") == [
        (
            fact_id,
            max(
                (row[1:] for row in versions if key and row[0] == key and row[1] <= ts),
                default=(None, None),
            )[1],
        )
        for key, ts, fact_id in facts
    ]


def test_lookback_window_bounds_are_inclusive(session):
    probes = generate_timestamped_rows(3, 300)
    events = generate_timestamped_rows(4, 90)
    result_df = min_over_lookback(
        make_df(session, "key STRING, at TIMESTAMP_NTZ, id INT", probes),
        make_df(session, "key STRING, at TIMESTAMP_NTZ, event INT", events),
        on=["key"],
        time="at",
        lookback_seconds=10,
        value="event",
    )
    assert collect_sorted_rows(result_df, "id", "event") == [
        (
            probe_id,
            min(
                (
                    e
                    for k, t, e in events
                    if key and k == key and 0 <= (ts - t).total_seconds() <= 10
                ),
                default=None,
            ),
        )
        for key, ts, probe_id in probes
    ]
