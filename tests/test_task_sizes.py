"""Tests that task count scales with archive size while task size stays bounded."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forecourt.catalog import discover_jobs
from forecourt.plans.sql import list_sql_jobs
from forecourt.sources.tables import read_table
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_job_sql, write_tables

N_TASKS = 8
ADVISORY_SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
JOBS = [
    "encode_batch_messages",
    "detect_price_cycles",
    "stream_change_feed",
    "stream_drop_resends",
    "forecast_next_price",
    "order_by_last_arrival",
    "merged_state",
    "daily_feed_quality",
    "lookup_report_stations",
    "weekly_state_versions",
]


@pytest.fixture(scope="module")
def archive(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("row-groups")
    write_tables(data_dir, **generate_edge_case_tables(seed=1))
    reports = pq.read_table(data_dir / "price_reports.parquet")
    pq.write_table(
        reports,
        data_dir / "price_reports.parquet",
        row_group_size=reports.num_rows // (2 * N_TASKS),
    )
    return data_dir


@pytest.fixture
def session(spark, archive):
    session = spark.newSession()
    session.conf.set(
        "spark.forecourt.taskBytes",
        (archive / "price_reports.parquet").stat().st_size // N_TASKS,
    )
    return session


def test_read_table_bounds_partition_size(session, archive):
    reports_df = read_table(session, str(archive), "price_reports")
    partition_sizes = [
        size for _, size in reports_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 2 * sum(partition_sizes) / N_TASKS
    assert int(session.conf.get("spark.sql.shuffle.partitions")) >= N_TASKS
    assert session.conf.get(ADVISORY_SIZE) == session.conf.get(
        "spark.forecourt.taskBytes"
    )


def test_read_table_preserves_config_for_finer_partitioning_or_small_tables(
    spark, session, archive
):
    session.conf.set("spark.sql.files.maxPartitionBytes", "100b")
    session.conf.set(ADVISORY_SIZE, "1KB")
    session.conf.set("spark.sql.shuffle.partitions", 500)
    for spark_session in (session, spark.newSession()):
        original_conf = spark_session.conf.getAll
        read_table(spark_session, str(archive), "price_reports")
        assert spark_session.conf.getAll == original_conf


@pytest.mark.parametrize("job", JOBS)
def test_job_splits_archive_into_tasks_of_bounded_size(session, archive, job):
    context = session.sparkContext
    tracker = session.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", job)
    try:
        result = discover_jobs()[job](session, str(archive)).toArrow()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = (
        stage_id
        for job_id in tracker.getJobIdsForGroup(job)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        >= N_TASKS
    )
    if job in list_sql_jobs():
        assert_matches_job_sql(result, job, str(archive))
