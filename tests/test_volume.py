"""Tests for broadcast, shuffle and recomputation costs, which grow with archive size."""

import pytest
from pyspark.sql import functions as F

from forecourt.analytics import cleaned_archive
from forecourt.catalog import discover_jobs
from forecourt.operators import joins
from forecourt.operators.cleaning import label_reports
from forecourt.plans.ingest_steps import join_inner
from forecourt.schemas import STATION_DETAILS_SCHEMA
from tests.support import make_df, get_physical_plan, report, collect_sorted_rows


def make_stations_df(spark, **addresses):
    rows = [
        (code, "B", "", "Alpha", "name", address, True, -33.0, 151.0)
        for code, address in addresses.items()
    ]
    return make_df(spark, f"code STRING, {STATION_DETAILS_SCHEMA}", rows)


def make_single_poll_df(spark, *codes):
    return make_df(
        spark,
        "price_reports",
        [report(1, pos, code, "R91", 150) for pos, code in enumerate(codes)] * 2,
    )


def test_exploded_responses_are_never_broadcast(spark, awkward_dir):
    joined_df = join_inner(spark, awkward_dir)
    assert joined_df.collect() and "Broadcast" not in get_physical_plan(joined_df)


def test_correction_relabels_only_old_and_new_sites_of_moved_station(
    spark, tmp_path, monkeypatch
):
    archive = cleaned_archive.CleanedArchive(spark, str(tmp_path))
    relabelled_codes = []
    stations_df = make_stations_df(
        spark, mover="1 ST", left="1 ST", joined="2 ST", apart="3 ST"
    )
    archive.build(
        make_single_poll_df(spark, "mover", "left", "joined", "apart"), stations_df
    )

    def label_reports_spy(reports_df, stations_df):
        relabelled_codes.extend(collect_sorted_rows(reports_df, "stationcode"))
        return label_reports(reports_df, stations_df)

    monkeypatch.setattr(cleaned_archive, "label_reports", label_reports_spy)
    corrections_df = archive.correct(
        make_stations_df(spark, mover="2 ST", apart="3 ST")
    )
    assert collect_sorted_rows(corrections_df, "pos", "action") == [
        (0, "refreshed"),
        (1, "recovered"),
        (2, "withdrawn"),
    ]
    assert relabelled_codes == [("joined",), ("left",), ("mover",)]


def test_label_reports_shuffles_once_without_station_details(spark):
    stations_df = make_stations_df(spark, a="1 ST", b="1 ST", c="1 ST").withColumn(
        "stationcode", F.col("code")
    )
    stations_df = stations_df.withColumn(
        "name", F.when(F.col("code") != "a", F.col("name"))
    )
    labelled_df = label_reports(
        make_single_poll_df(spark, "a", "c", "b", "unknown", None), stations_df
    )
    shuffles = [
        line
        for line in get_physical_plan(labelled_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert len(shuffles) == 1 and "address" not in shuffles[0]
    assert collect_sorted_rows(labelled_df, "pos", "outcome") == [
        *enumerate(["incomplete", "kept", "duplicate", "orphan", "orphan"])
    ]


def test_deduplication_keeps_first_report_per_site_in_skewed_poll(strained):
    stations_df = make_stations_df(strained, a="1 ST", b="1 ST").withColumn(
        "stationcode", F.col("code")
    )
    labelled_df = label_reports(
        make_single_poll_df(strained, *"ba" * 30), stations_df
    ).selectExpr("pos", "duplicate_of.pos AS first")
    assert collect_sorted_rows(labelled_df) == [
        (0, None),
        *((pos, 0) for pos in range(1, 60)),
    ]


@pytest.fixture
def sampled_plans(monkeypatch):
    """Capture the physical plans of the DataFrames that lookup joins evaluate to detect hot keys."""
    original_find_hot_keys = joins.find_hot_keys
    plans = []

    def find_hot_keys_spy(df, keys):
        plans.append(get_physical_plan(df))
        return original_find_hot_keys(df, keys)

    monkeypatch.setattr(joins, "find_hot_keys", find_hot_keys_spy)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        "join_keep_all_prices",
        "detect_price_cycles",
        "lookup_report_stations",
        "price_rise_leaders",
        "nearby_competitors",
    ],
)
def test_final_lookup_detects_hot_keys_without_repeating_a_shuffle(
    spark, awkward_dir, sampled_plans, job
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    discover_jobs()[job](session, awkward_dir)
    assert "Exchange" not in sampled_plans[-1]
