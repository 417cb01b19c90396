from datetime import timedelta
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from forecourt.analytics.bars import DailyBars
from forecourt.analytics.cleaned_archive import CleanedArchive
from forecourt.plans.state import upsert_saved_prices, upsert_stations
from forecourt.schemas import STATION_DETAILS_SCHEMA
from forecourt.sources import folders
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.folders import materialize, get_shared_root
from forecourt.sources.keyed_table import (
    BUCKETS_SETTING,
    KeyedTable,
    build_bucket_column,
)
from forecourt.sources.replay import replay
from forecourt.sources.response_store import ResponseStore
from tests.support import (
    NOON,
    T1,
    T2,
    assert_matches_job_sql,
    make_df,
    price,
    report,
    response,
    station,
    collect_sorted_rows,
)

SCHEMA = "key STRING, value BIGINT"


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id BIGINT")
    failing_df = spark.range(0, 10, 1, 2).select(
        F.when(F.col("id") < 9, F.col("id"))
        .otherwise(F.raise_error("stop"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stop"):
        log.append(0, failing_df)
    assert log.read().isEmpty()
    log.append(0, spark.range(2))
    log.append(0, spark.range(5))
    assert collect_sorted_rows(log.read()) == [(0,), (1,)]


@pytest.mark.parametrize(
    ("partition", "n_folders"), [(None, 2), ("nvl(key, 'none')", 4)]
)
def test_keyed_table_versions_remain_readable_after_compaction(
    spark, tmp_path, partition, n_folders
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        (),
        partition and F.expr(partition),
        compact_every=2,
    )
    state, versions = {}, []
    for batch_id, keys in enumerate([["a", None], ["a", "b"], [], [None], ["b"]]):
        versions.append(set(state.items()))
        table.upsert(
            batch_id, make_df(spark, SCHEMA, [(key, 10 - batch_id) for key in keys])
        )
        state |= dict.fromkeys(keys, 10 - batch_id)
    assert [
        set(collect_sorted_rows(table.read(before_batch_id)))
        for before_batch_id in range(5)
    ] == versions
    assert set(collect_sorted_rows(table.read())) == set(state.items())
    assert collect_sorted_rows(
        table.read(matching=make_df(spark, "key STRING", [("a",), ("c",)]))
    ) == [("a", 9)]
    assert (
        len({file.rsplit("/", 1)[0] for file in table.read().inputFiles()}) == n_folders
    )


def test_single_key_read_and_compaction_skip_other_partitions(strained, tmp_path):
    table = KeyedTable(
        strained,
        str(tmp_path),
        SCHEMA,
        ["key"],
        partition=F.length("key"),
        compact_every=2,
    )
    all_keys_df = make_df(
        strained, SCHEMA, [("a" * size, size) for size in range(1, 7)]
    )
    single_key_df = all_keys_df.filter("key = 'aaa'")
    for batch_id in range(5):
        table.upsert(
            batch_id,
            (
                single_key_df.withColumn("value", F.lit(-batch_id))
                if batch_id
                else all_keys_df
            ),
        )
        matched_df = table.read(matching=single_key_df.select("key"))
        assert all(
            "/partition=3/" in file or "/compacted/3/" in file
            for file in matched_df.inputFiles()
        )
    assert (
        collect_sorted_rows(matched_df) == [("aaa", -4)] and table.read().count() == 6
    )
    assert [len(list((tmp_path / "compacted" / name).iterdir())) for name in "23"] == [
        1,
        2,
    ]


def test_retry_completes_interrupted_compaction(spark, tmp_path, monkeypatch):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition=F.col("key"), compact_every=1
    )
    df = make_df(spark, SCHEMA, [("a", 1), ("b", 2)])
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(folders, "make_folder", lambda *_: 1 / 0)
        table.upsert(0, df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)
    table.upsert(0, df)
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df) and all(
        "/compacted/" in file for file in table.read().inputFiles()
    )


def test_bucket_count_is_preserved_when_config_changes(spark, tmp_path):
    session, counts = spark.newSession(), []
    for configured_buckets in ("3", "9"):
        session.conf.set(BUCKETS_SETTING, configured_buckets)
        counts.append(
            session.range(99)
            .select(build_bucket_column(session, str(tmp_path), ["id"]))
            .distinct()
            .count()
        )
    assert counts == [3, 3]


def test_snapshot_archives_earlier_responses_from_same_feed(spark, tmp_path):
    def make_poll_batch_df(*polls):
        payload = ([station("1")], [price("1", "R91", 1)])
        rows = (
            response(
                n, kind, *payload, requested_at=NOON + timedelta(days=n), **overrides
            )
            for n, kind, overrides in polls
        )
        return make_df(spark, "feed_responses", list(rows))

    first_df = make_poll_batch_df(
        (1, "delta", {}),
        (2, "snapshot", {}),
        (3, "delta", {}),
        (4, "snapshot", {"feed_id": 2}),
    )
    second_df = make_poll_batch_df(
        (5, "snapshot", {}), (6, "snapshot", {"http_status": 500})
    )
    store = ResponseStore(spark, str(tmp_path))
    for responses_df in (first_df, second_df, first_df, second_df):
        store.land(responses_df)
    assert collect_sorted_rows(store.live(), "poll_id") == [(4,), (5,), (6,)]
    assert collect_sorted_rows(store.archive(), "poll_id") == [(1,), (2,), (3,)]
    single_day_df = store.archive((NOON + timedelta(days=2)).date())
    assert (
        collect_sorted_rows(single_day_df, "poll_id") == [(2,)]
        and len(single_day_df.inputFiles()) == 1
    )


def test_late_station_details_move_reports_between_clean_and_reject_tables(
    spark, tmp_path
):
    def stations(**addresses):
        rows = [
            (code, "B", "", "Alpha", "name", address, True, -33.0, 151.0)
            for code, address in addresses.items()
        ]
        return make_df(spark, f"code STRING, {STATION_DETAILS_SCHEMA}", rows)

    station_prices = [("twin", 1), ("known", 1), ("moved", 1), ("free", 0), ("same", 1)]
    reports = [
        report(1, pos, code, "R91", amount)
        for pos, (code, amount) in enumerate(station_prices)
    ]
    archive = CleanedArchive(spark, str(tmp_path))
    archive.build(
        make_df(spark, "price_reports", reports * 2),
        stations(known="1 ST", moved="2 ST", same="3 ST"),
    )
    updated_stations_df = stations(twin="1 ST", moved="9 ST", free="4 ST", same="3 ST")
    assert collect_sorted_rows(
        archive.correct(updated_stations_df),
        "pos",
        "action",
        "old_outcome",
        "new_outcome",
    ) == [
        (0, "recovered", "orphan", "kept"),
        (1, "withdrawn", "kept", "duplicate"),
        (2, "refreshed", "kept", "kept"),
        (3, "reclassified", "orphan", "not_positive"),
    ]
    assert archive.correct(updated_stations_df).isEmpty()
    assert collect_sorted_rows(archive.clean(), "pos", "address") == [
        (0, "1 ST"),
        (2, "9 ST"),
        (4, "3 ST"),
    ]
    assert collect_sorted_rows(archive.rejects(), "pos") == [(1,), (3,)]


@pytest.mark.parametrize("job", [upsert_stations, upsert_saved_prices])
def test_upsert_is_idempotent(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    assert_matches_job_sql(
        job(spark, awkward_dir, str(tmp_path)), job.__name__, awkward_dir
    )


def test_bar_correction_is_preserved_when_earlier_batch_is_reloaded(spark, tmp_path):
    initial_df = make_df(
        spark,
        "price_reports",
        [report(1, 0, "1", "R91", 150, T1), report(1, 1, "1", "R91", 199, T2)],
    )
    correction_df = make_df(spark, "price_reports", [report(2, 0, "1", "R91", 149, T2)])
    bars = DailyBars(spark, str(tmp_path))
    for reports_df in (initial_df, correction_df, initial_df):
        bars.load(reports_df)
    columns = ("open_price", "high_price", "low_price", "close_price", "n_points")
    assert collect_sorted_rows(bars.read(), *columns) == [(150, 150, 149, 149, 2)]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in materialize(spark.range(3)).inputFiles()[0]
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_root_raises_on_cluster_without_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize(
    "ids",
    [
        [-(2**63), -1, 0, 7, 7, 2**63 - 1],
        [2**62 + 700 * step for step in range(9)],
        [5, 5],
    ],
)
def test_replay_writes_each_row_once_in_ascending_order(spark, tmp_path, ids):
    list(
        replay(
            make_df(spark, "id BIGINT", [(value,) for value in reversed(ids)]),
            "id",
            str(tmp_path),
            instalments=3,
        )
    )
    log = BatchLog(spark, str(tmp_path), "id BIGINT")
    batches = [
        [value for (value,) in collect_sorted_rows(log.read_batches([batch_id]))]
        for batch_id in log.batch_ids()
    ]
    assert sum(batches, []) == ids
    assert all(
        prev_batch[-1] < next_batch[0] for prev_batch, next_batch in pairwise(batches)
    )
