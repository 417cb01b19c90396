"""Compare approximate aggregations with exact results, on input large enough to make the sketches lossy."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.plans.estimates import (
    QUANTILES,
    approx_active_stations,
    approx_noisy_stations,
    approx_price_quantiles,
)
from tests.support import NOON, report, write_tables


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    rng = Random(0)
    codes = (
        ["flood"] * 30_000
        + ["just over"] * 500
        + ["just under"] * 399
        + [str(n // 2) for n in range(69_101)]
    )
    rng.shuffle(codes)
    days = [NOON + timedelta(days=offset) for offset in (0, 1, 7, 8, 20)]
    rows = [
        report(1, pos, code, "R91", rng.expovariate(0.01), received_at=rng.choice(days))
        for pos, code in enumerate(codes)
    ]
    return write_tables(tmp_path_factory.mktemp("busy"), price_reports=rows)


@pytest.fixture(params=["busy_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def reports(data_dir):
    return pq.read_table(f"{data_dir}/price_reports.parquet").to_pylist()


def test_quantile_rank_error_is_within_one_percent(spark, data_dir, reports):
    groups = defaultdict(list)
    for row in reports:
        if row["fueltype"] is not None and (row["price"] or 0) > 0:
            for day in (row["received_at"].date(), None):
                groups[row["fueltype"], day].append(row["price"])
    estimates = approx_price_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n_rows for row in estimates} == {
        group: len(prices) for group, prices in groups.items()
    }
    for row in estimates:
        prices = np.array(groups[row[:2]])
        for name, quantile in QUANTILES.items():
            assert row[name] in prices
            assert (
                (prices < row[name]).mean() - 0.01
                <= quantile
                <= (prices <= row[name]).mean() + 0.01
            )


def test_active_station_counts_are_within_five_percent(spark, data_dir, reports):
    daily_codes = defaultdict(set)
    for row in reports:
        if row["fueltype"] is not None and row["stationcode"] is not None:
            daily_codes[row["fueltype"], row["received_at"].date()].add(
                row["stationcode"]
            )
    estimates = approx_active_stations(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(daily_codes)
    for fuel, day, *counts in estimates:
        for estimate, window_days in zip(counts, (1, 7, 10_000), strict=True):
            seen = (
                codes
                for (f, d), codes in daily_codes.items()
                if f == fuel and 0 <= (day - d).days < window_days
            )
            assert estimate == pytest.approx(len(set().union(*seen)), rel=0.05)


def test_approx_noisy_stations_finds_heavy_hitters_within_error_bounds(
    spark, data_dir, reports
):
    counts = Counter(
        row["stationcode"] for row in reports if row["stationcode"] is not None
    )
    total = counts.total()
    estimates = approx_noisy_stations(spark, data_dir).collect()
    assert {row.stationcode for row in estimates} >= {
        code for code, count in counts.items() if count >= 0.005 * total
    }
    for code, estimate, n_total in estimates:
        assert (
            n_total == total
            and counts[code] >= 0.004 * total
            and abs(estimate - counts[code]) <= 0.001 * total
        )
