"""Parquet tables with one current row per key, for persisting state across batches."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.dedup import keep_latest
from forecourt.sources import folders
from forecourt.sources.batch_log import (
    BatchLog,
    batch_name,
    list_batch_ids,
    list_partitions,
)

BUCKETS_SETTING = "spark.forecourt.stateBuckets"
_MAX_DEFAULT_BUCKETS = 256


class KeyedTable:
    """A merge-on-read table with upserts, partition pruning and per-partition compaction.

    An upsert writes only the incoming rows. The current row for a key has the highest ``order_by`` values, with ties
    broken by the latest batch. ``partition`` is a non-null expression over key columns, such as a week or a bucket
    from ``build_bucket_column``. Every ``compact_every`` upserts, the affected partitions are rewritten in full to
    bound read amplification. No files are deleted: older ones back ``history`` and reads of earlier versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        partition: Column | None = None,
        compact_every: int = 16,
    ):
        self.spark = spark
        self.keys = keys
        self.order = order_by
        self.partition = partition
        self.compact_every = compact_every
        self._upserts = BatchLog(
            spark, f"{path}/upserts", f"{schema}, _batch_id BIGINT", partition
        )
        self._compacted = f"{path}/compacted"
        self._compactions = f"{path}/compactions"

    def upsert(self, batch_id: int, df: DataFrame) -> None:
        """Insert new keys and update existing ones, unless the batch has already been applied."""
        self._upserts.append(batch_id, df.withColumn("_batch_id", F.lit(batch_id)))
        _, uncompacted_ids = self._layers(batch_id + 1)
        if len(uncompacted_ids) >= self.compact_every:
            self._compact(batch_id, uncompacted_ids)

    def has(self, batch_id: int) -> bool:
        return self._upserts.has(batch_id)

    def next_batch_id(self) -> int:
        return self._upserts.next_batch_id()

    def is_blank(self, before: int | None = None) -> bool:
        """Return True if there are no upserts, optionally considering only batches earlier than ``before``."""
        return not self._upserts.batch_ids(before)

    def read(
        self,
        before: int | None = None,
        matching: DataFrame | None = None,
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Return the latest row for each key, optionally considering only batches earlier than ``before``.

        ``matching`` filters rows with a semi join and prunes partitions. Its columns must be immutable per key and
        include those used by the partition expression. Columns in ``without`` are neither read nor shuffled.
        """
        df = self._rows(before, self._partitions_of(matching, before)).drop(*without)
        if matching is not None:
            df = df.join(matching, matching.columns, "left_semi").select(*df.columns)
        return self._current(df).drop("_batch_id")

    def read_near(self, df: DataFrame, before: int | None = None) -> DataFrame:
        """Return all current rows in the partitions that the rows of ``df`` map to."""
        return self._current(self._rows(before, self._partitions_of(df, before))).drop(
            "_batch_id"
        )

    def upserted(self, batch_id: int) -> DataFrame:
        """Return the rows upserted in the given batch."""
        return self._upserts.read_batches([batch_id]).drop("_batch_id")

    def history(self, before: int | None = None) -> DataFrame:
        """Return every upserted row, optionally limited to batches earlier than ``before``."""
        return self._upserts.read(before).drop("_batch_id")

    def _partitions_of(
        self, df: DataFrame | None, before: int | None
    ) -> set[str] | None:
        if df is None or self.partition is None or self.is_blank(before):
            return None
        return {
            name
            for (name,) in df.select(self.partition.cast("string")).distinct().collect()
        }

    def _layers(self, before: int | None) -> tuple[int | None, list[int]]:
        """Return the batch ID of the last completed compaction and the IDs of subsequent upserts."""
        base_id = max(
            list_batch_ids(self.spark, self._compactions, before), default=None
        )
        return base_id, [
            batch_id
            for batch_id in self._upserts.batch_ids(before)
            if base_id is None or batch_id > base_id
        ]

    def _rows(
        self, before: int | None, partitions: Collection[str] | None
    ) -> DataFrame:
        base_id, uncompacted_ids = self._layers(before)
        uncompacted_df = self._upserts.read_batches(uncompacted_ids, partitions)
        if base_id is None:
            return uncompacted_df
        compacted_paths = [
            f"{self._compacted}/{name}/{batch_name(batch_id)}"
            for name in (
                folders.list_names(self.spark, self._compacted)
                if partitions is None
                else partitions
            )
            for batch_id in list_batch_ids(
                self.spark, f"{self._compacted}/{name}", base_id + 1
            )[-1:]
        ]
        return uncompacted_df.union(self._upserts.read_folders(compacted_paths))

    def _compact(self, batch_id: int, upsert_ids: list[int]) -> None:
        dirty_partitions = (
            None
            if self.partition is None
            else {name for name, _ in self._upserts.partitions(upsert_ids)}
        )
        staging_dir = self._upserts.stage(
            self._current(self._rows(batch_id + 1, dirty_partitions))
        )
        for name, path in (
            {"all": staging_dir}
            if dirty_partitions is None
            else list_partitions(self.spark, staging_dir)
        ).items():
            if not folders.exists(
                self.spark, target := f"{self._compacted}/{name}/{batch_name(batch_id)}"
            ):
                folders.rename(self.spark, path, target)
        folders.make_folder(self.spark, f"{self._compactions}/{batch_name(batch_id)}")

    def _current(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys, [*self.order, "_batch_id"])


def build_bucket_column(
    spark: SparkSession, job_dir: str, columns: Sequence[str]
) -> Column:
    """Build a hash-bucket partition expression for the tables of the job in ``job_dir``.

    The bucket count is read from ``spark.forecourt.stateBuckets`` on first use and persisted for later runs.
    It defaults to one bucket per core, capped at ``_MAX_DEFAULT_BUCKETS``.
    """
    stored_counts = folders.list_names(spark, f"{job_dir}/buckets")
    default_buckets = min(spark.sparkContext.defaultParallelism, _MAX_DEFAULT_BUCKETS)
    num_buckets = int(
        stored_counts[0]
        if stored_counts
        else spark.conf.get(BUCKETS_SETTING, str(default_buckets))
    )
    if not stored_counts:
        folders.make_folder(spark, f"{job_dir}/buckets/{num_buckets}")
    return F.pmod(F.xxhash64(*columns), F.lit(num_buckets))
