from datetime import date, datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from forecourt.plans.models import (
    cluster_station_pricing,
    detect_price_cycles,
    forecast_next_price,
    predict_price_rise,
    station_price_index,
)
from tests.support import (
    NOON,
    get_data_folder,
    report,
    run_sql,
    collect_sorted_rows,
    write_tables,
)

PLAUSIBLE_REPORTS_SQL = """(
    SELECT DISTINCT *, received_at::DATE AS day FROM price_reports
    WHERE stationcode IS NOT NULL AND fueltype IS NOT NULL AND price BETWEEN 50 AND 500
)"""
FEATURE_COLUMNS = ["price_level", "price_swing", "active_days"]


def as_pandas(df):
    return df.toArrow().to_pandas()


def test_forecast_rmse_beats_naive_baseline_on_holdout(spark):
    predictions = as_pandas(forecast_next_price(spark, get_data_folder("sf0.01")))
    model_rmse, baseline_rmse = (
        np.sqrt(((predictions.price - predictions[name]) ** 2).mean())
        for name in ("predicted_price", "previous_price")
    )
    assert len(predictions) > 1000 and model_rmse < 0.9 * baseline_rmse


def test_price_rise_auc_exceeds_threshold_on_holdout(spark):
    predictions = as_pandas(predict_price_rise(spark, get_data_folder("sf0.01")))
    n_positive = predictions.rose.sum()
    n_negative = (~predictions.rose).sum()
    auc = (
        predictions.rise_probability.rank()[predictions.rose].sum()
        - n_positive * (n_positive + 1) / 2
    ) / (n_positive * n_negative)
    assert auc > 0.88 and predictions.rise_probability.between(0, 1).all()


@pytest.mark.parametrize(
    ("job", "estimate"),
    [
        (forecast_next_price, "predicted_price"),
        (predict_price_rise, "rise_probability"),
    ],
)
def test_future_prices_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, estimate
):
    reports = pq.read_table(f"{sample_dir}/price_reports.parquet").to_pylist()
    future_dates = tuple(f"{day}/10/2025" for day in range(18, 32))
    altered_reports = [dict(row) for row in reports]
    for row in altered_reports:
        if (row["lastupdated"] or "").startswith(future_dates) and 50 <= (
            row["price"] or 0
        ) <= 500:
            row["price"] = 400.0
    index_columns = ["stationcode", "fueltype", "updated_at"]
    before, after = (
        as_pandas(job(spark, data_dir).where("updated_at < '2025-10-18'"))
        .set_index(index_columns)[estimate]
        .sort_index()
        for data_dir in (
            sample_dir,
            write_tables(tmp_path, price_reports=altered_reports),
        )
    )
    assert len(before) > 100 and before.to_dict() == pytest.approx(
        after.to_dict(), abs=1e-6
    )


def test_models_score_exactly_the_holdout_rows(strained, awkward_dir):
    holdout_sql = f"""
        SELECT *, lag(price) OVER w AS previous_price, lead(price) OVER w > 1.05::DOUBLE * price AS rose FROM (
            SELECT stationcode, fueltype, try_strptime(lastupdated, '%d/%m/%Y %H:%M:%S') AS updated_at,
                last(price ORDER BY poll_id, pos) AS price
            FROM {PLAUSIBLE_REPORTS_SQL} WHERE length(lastupdated) = 19 AND updated_at <= received_at + INTERVAL 1 DAY GROUP BY ALL)
        WINDOW w AS (PARTITION BY stationcode, fueltype ORDER BY updated_at) QUALIFY updated_at >= '2025-10-13'"""
    for job, required_column in (
        (forecast_next_price, "previous_price"),
        (predict_price_rise, "rose"),
    ):
        result = job(strained, awkward_dir).toArrow()
        columns = result.column_names[:-1]
        expected = run_sql(
            awkward_dir, f"{holdout_sql} AND {required_column} IS NOT NULL"
        )
        assert (
            collect_sorted_rows(result, *columns)
            == collect_sorted_rows(expected, *columns)
            != []
        )
        assert np.isfinite(result.columns[-1]).all()


@pytest.mark.parametrize(
    ("session", "tables", "passes"),
    [("spark", "sample_dir", 10), ("strained", "awkward_dir", 3)],
)
def test_price_index_matches_pandas_reference(request, session, tables, passes):
    data_dir = request.getfixturevalue(tables)
    daily_close_sql = f"""
        SELECT stationcode, fueltype, day, ln(last(price ORDER BY poll_id, pos)) AS y FROM {PLAUSIBLE_REPORTS_SQL} GROUP BY ALL"""
    closes = run_sql(data_dir, daily_close_sql).to_pandas().assign(effect=0.0)
    for _ in range(passes):
        fuel_day_effect = (
            (closes.y - closes.effect)
            .groupby([closes.fueltype, closes.day])
            .transform("mean")
        )
        closes["effect"] = (
            (closes.y - fuel_day_effect).groupby(closes.stationcode).transform("mean")
        )
    station_effects = closes.groupby("stationcode").effect
    result = as_pandas(
        station_price_index(request.getfixturevalue(session), data_dir, passes)
    ).set_index("stationcode")
    assert result.n_observations.to_dict() == station_effects.size().to_dict()
    assert result.price_index.to_dict() == pytest.approx(
        (100 * np.exp(station_effects.first())).to_dict(), rel=1e-10
    )


def test_segments_explain_most_station_feature_variance(spark, sample_dir):
    relative_prices_sql = f"SELECT *, price / avg(price) OVER (PARTITION BY fueltype) AS r FROM {PLAUSIBLE_REPORTS_SQL}"
    features_sql = f"SELECT avg(r), max(r) / min(r), count(DISTINCT day) FROM ({relative_prices_sql}) GROUP BY stationcode"
    expected = run_sql(
        sample_dir, f"{features_sql} HAVING count(*) >= 10 ORDER BY stationcode"
    ).to_pandas()
    stations = as_pandas(
        cluster_station_pricing(spark, sample_dir).orderBy("stationcode")
    )
    assert stations[FEATURE_COLUMNS].to_numpy() == pytest.approx(expected.to_numpy())
    scaled = (stations[FEATURE_COLUMNS] - stations[FEATURE_COLUMNS].mean()) / stations[
        FEATURE_COLUMNS
    ].std(ddof=0)
    residuals = scaled - scaled.groupby(stations.segment).transform("mean")
    assert (
        set(stations.segment) == {0, 1, 2, 3}
        and (residuals**2).sum().sum() < 0.5 * (scaled**2).sum().sum()
    )


@pytest.mark.parametrize("prices", [[150, 150, 150], [150, 150, 190]])
def test_stations_with_identical_features_share_a_segment(spark, tmp_path, prices):
    reports = [
        report(code, pos, str(code), "R91", amount)
        for code, amount in enumerate(prices)
        for pos in range(10)
    ]
    stations = as_pandas(
        cluster_station_pricing(spark, write_tables(tmp_path, price_reports=reports))
    )
    assert len(stations) == 3 and stations.segment.nunique() == len(set(prices))


def test_detects_cycles_in_sawtooth_prices_but_not_steady_prices(spark, tmp_path):
    reports = []
    for day in range(45):
        timestamp = datetime(2025, 1, 1, 9) + timedelta(days=day)
        price_rows = [
            ("a", "R91", 190 - 2 * (day % 12)),
            ("b", "R91", 192 - 2 * ((day - 1) % 12)),
            ("a", "DSL", 180 + day % 2),
        ]
        reports += [
            report(
                day, pos, *row, f"{timestamp:%d/%m/%Y %H:%M:%S}", received_at=timestamp
            )
            for pos, row in enumerate(price_rows)
        ]
    reports.append(
        report(
            99,
            0,
            "a",
            "DSL",
            999.9,
            "20/01/2025 10:00:00",
            received_at=datetime(2025, 1, 20, 11),
        )
    )
    station_records = [
        {
            "record_id": index,
            "received_at": NOON,
            "code": code,
            "location": {"latitude": -33 - index / 100, "longitude": 151},
        }
        for index, code in enumerate("ab")
    ]
    data_dir = write_tables(
        tmp_path, price_reports=reports, station_records=station_records
    )
    steady, cyclic = detect_price_cycles(spark, data_dir).orderBy("fueltype").collect()
    assert tuple(steady) == ("a", "DSL", 0, *[None] * 6)
    assert (
        cyclic.market_code,
        cyclic.fueltype,
        cyclic.n_cycles,
        cyclic.cycle_days,
    ) == ("a", "R91", 2, 12)
    assert cyclic.trough_dates == [
        date(2025, 1, 12),
        date(2025, 1, 24),
        date(2025, 2, 5),
    ]
    assert cyclic.peak_dates == [date(2025, 1, 14), date(2025, 1, 26), date(2025, 2, 7)]
    assert cyclic.next_cheap_date == date(2025, 2, 17)
