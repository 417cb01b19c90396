"""Append-only Parquet tables with idempotent writes keyed by batch ID.

A batch is written to a staging folder and then committed by renaming it, so readers never see a partial batch.
As with a streaming checkpoint, this requires a single writer and a file system with atomic renames.
"""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from forecourt.sources import folders

# Batch ID for a table's initial rows, loaded before the stream's first batch (ID 0).
SEED_BATCH = -1

_PREFIX = "batch_"
_PARTITION = "partition"
# Commit marker containing the batch ID. Parquet readers skip folders whose names start with an underscore.
_COMMIT_FILE = "_commit/id"
_COMMIT_SPACING_MS = 60_000


class BatchLog:
    """An append-only table with one folder per batch.

    If ``partition`` is set, each batch is partitioned by that expression, which must yield a number, date or plain word.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.partition = partition

    def has(self, batch_id: int) -> bool:
        return folders.exists(self.spark, self.folder(batch_id))

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Append ``df`` as a batch, cast to the table schema, unless that batch already exists."""
        if not self.has(batch_id):
            self.adopt(batch_id, self.stage(df))

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a new, uncommitted staging folder and return its path."""
        staging_path = self.new_staging_folder()
        df = df.selectExpr(*self._typed("`{name}`"))
        if self.partition is None:
            df.write.parquet(staging_path)
        else:
            # Rebalance to limit the file count per partition while still splitting large partitions across tasks.
            rebalanced = df.withColumn(_PARTITION, self.partition).hint(
                "rebalance", _PARTITION
            )
            rebalanced.write.partitionBy(_PARTITION).parquet(staging_path)
        return staging_path

    def adopt(self, batch_id: int, staging_path: str) -> None:
        """Commit a fully written staging folder of Parquet files as a batch."""
        # The file stream source orders files by modification time, so derive it from the batch ID, not the clock.
        mtime_ms = (batch_id - SEED_BATCH + 1) * _COMMIT_SPACING_MS
        folders.write_text(
            self.spark, f"{staging_path}/{_COMMIT_FILE}", str(batch_id), mtime_ms
        )
        folders.rename(self.spark, staging_path, self.folder(batch_id))

    def new_staging_folder(self) -> str:
        return f"{self.path}/_staging_{uuid.uuid4().hex}"

    def folder(self, batch_id: int) -> str:
        return f"{self.path}/{batch_name(batch_id)}"

    def batch_ids(self, before: int | None = None) -> list[int]:
        return list_batch_ids(self.spark, self.path, before)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=SEED_BATCH) + 1

    def read(self, before: int | None = None) -> DataFrame:
        """Read all batches, or only those with an ID less than ``before``."""
        return self.read_batches(self.batch_ids(before))

    def read_batches(
        self, batch_ids: Sequence[int], partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given batches. If ``partitions`` is set, all other partitions are pruned."""
        if partitions is None:
            return self.read_folders(list(map(self.folder, batch_ids)))
        return self.read_folders(
            [path for name, path in self.partitions(batch_ids) if name in partitions]
        )

    def partitions(self, batch_ids: Sequence[int]) -> list[tuple[str, str]]:
        """Return the value and path of every partition in the given batches."""
        return [
            entry
            for batch_id in batch_ids
            for entry in list_partitions(self.spark, self.folder(batch_id)).items()
        ]

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0).limit(0).selectExpr(*self._typed("NULL"))
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def stream(self) -> DataFrame:
        """Read an unpartitioned table as a stream of rows. Each micro-batch includes all new batches."""
        reader = self.spark.readStream.schema(self.schema).option(
            "maxFileAge", "36500d"
        )
        return reader.parquet(f"{self.path}/{_PREFIX}*")

    def follow(self, max_batches: int | None = None) -> "Intake":
        """Return a streaming source that reads whole batches in order, at most ``max_batches`` per micro-batch."""
        return Intake(self, max_batches)

    def _typed(self, expr_template: str) -> list[str]:
        return [
            f"CAST({expr_template.format(name=field.name)} AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema
        ]


@dataclass(frozen=True)
class Intake:
    """A streaming source backed by a ``BatchLog``.

    Streams one commit marker per batch instead of the data files. Otherwise ``maxFilesPerTrigger`` could split a
    batch across micro-batches, and rows are not ordered across a batch's Parquet files.
    """

    log: BatchLog
    max_batches: int | None

    def commits(self) -> DataFrame:
        options = (
            {} if self.max_batches is None else {"maxFilesPerTrigger": self.max_batches}
        )
        return self.log.spark.readStream.options(**options).text(
            f"{self.log.path}/{_PREFIX}*/{_COMMIT_FILE}"
        )

    def rows(self, commits: DataFrame) -> DataFrame:
        """Read the batches referenced by a micro-batch of commit markers."""
        paths = [self.log.folder(int(commit.value)) for commit in commits.collect()]
        return commits.sparkSession.read.schema(self.log.schema).parquet(
            *paths, recursiveFileLookup=True
        )


def batch_name(batch_id: int) -> str:
    return f"{_PREFIX}{batch_id:010d}"


def list_batch_ids(
    spark: SparkSession, folder: str, before: int | None = None
) -> list[int]:
    """Return the batch IDs in a folder in ascending order."""
    ids = (
        int(name.removeprefix(_PREFIX))
        for name in folders.list_names(spark, folder)
        if name.startswith(_PREFIX)
    )
    return sorted(batch_id for batch_id in ids if before is None or batch_id < before)


def list_partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping of partition value to path for a batch or staging folder."""
    names = (
        name
        for name in folders.list_names(spark, folder)
        if name.startswith(f"{_PARTITION}=")
    )
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names}
