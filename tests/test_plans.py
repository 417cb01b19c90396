"""Tests for physical plan properties that affect performance at scale."""

import re

from forecourt.operators import timeline
from forecourt.operators.cleaning import clean_responses
from forecourt.operators.messages import encode_batches, with_poll_ordinals
from forecourt.operators.responses import join_prices_to_stations
from forecourt.plans.archive import lookup_report_stations
from forecourt.plans.estimates import approx_price_quantiles
from forecourt.plans.history import price_change_log
from forecourt.plans.ingest_steps import source_csv
from forecourt.plans.market import time_weighted_prices
from forecourt.plans.messaging import decode_messages
from forecourt.plans.quality import poll_row_counts
from forecourt.sources.tables import read_table
from tests.support import get_physical_plan


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


def test_encoding_responses_uses_one_parse_and_one_shuffle(spark, sample_dir):
    cleaned_df = clean_responses(read_table(spark, sample_dir, "feed_responses"))
    messages_df = encode_batches(with_poll_ordinals(cleaned_df), ["poll_id"])
    assert (
        count_shuffles(messages_df) == 1
        and get_physical_plan(messages_df).count("from_json(") == 1
    )


def test_joining_cleaning_and_counting_use_one_parse_and_no_shuffle(
    strained, awkward_dir
):
    responses_df = read_table(strained, awkward_dir, "feed_responses")
    for df in (
        join_prices_to_stations(responses_df),
        clean_responses(responses_df),
        poll_row_counts(strained, awkward_dir),
    ):
        assert (
            count_shuffles(df) == 0 and get_physical_plan(df).count("from_json(") == 1
        )


def test_strings_are_parsed_once_without_python_udfs(spark, sample_dir):
    for job, parse_expr in (
        (decode_messages, "from_json("),
        (source_csv, "regexp_extract_all("),
        (time_weighted_prices, "RLIKE"),
    ):
        plan = get_physical_plan(job(spark, sample_dir))
        assert plan.count(parse_expr) == 1 and "Python" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(approx_price_quantiles(spark, sample_dir))
    assert "GreaterThan(price,0.0)" in plan and "lastupdated" not in plan


def test_stations_are_broadcast_only_under_the_threshold(spark, strained, sample_dir):
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_report_stations(spark, sample_dir)
    )
    assert "Broadcast" not in get_physical_plan(
        lookup_report_stations(strained, sample_dir)
    )


def test_chained_timeline_scans_share_a_shuffle(spark, sample_dir):
    assert count_shuffles(price_change_log(spark, sample_dir)) == 2


def test_chained_timeline_scans_with_hot_keys_compute_input_once(
    strained, awkward_dir, monkeypatch
):
    original_materialize = timeline.materialize
    plans = []

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(timeline, "materialize", materialize_spy)
    result_df = price_change_log(strained, awkward_dir)
    assert not any("price_reports" in file for file in result_df.inputFiles())
    assert [
        plan.count("FileScan") for plan in (*plans, get_physical_plan(result_df))
    ] == [1, 1, 2, 3]
