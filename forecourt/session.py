"""Spark session configuration tuned for these jobs. Results do not depend on these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Without this, a small cached table retains all its shuffle partitions and writes one file for each.
COALESCE_CACHED_SETTING = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)

# Streaming state never expires here, so store it on disk in RocksDB rather than on the heap.
STATE_STORE_SETTINGS = {
    _STORE_SETTING: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    _CHANGELOG_SETTING: "true",
}

# With changelog checkpointing, each partition's state store keeps its write buffer in memory after the task ends,
# and larger archives have more partitions. Disabling it makes every task flush that buffer to disk.
BACKFILL_SETTINGS = {_CHANGELOG_SETTING: "false"}

SETTINGS = {
    COALESCE_CACHED_SETTING: "true",
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _STORE_SETTING: STATE_STORE_SETTINGS[_STORE_SETTING],
    # A micro-batch uses more generated classes than the default codegen cache holds, and with artifact
    # isolation every streaming query would compile its own copies of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every Column makes micro-batch planning several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` under ``spark-submit``, which supplies it."""
    builder = SparkSession.builder.appName("forecourt").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply the given settings, skipping any that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
