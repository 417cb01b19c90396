"""Base classes for streaming jobs: a working folder, checkpointing, and three run modes (start, catch up, backfill)."""

import logging
import math
import time
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.functions.json_text import allow_duplicate_json_keys
from forecourt.session import (
    BACKFILL_SETTINGS,
    COALESCE_CACHED_SETTING,
    STATE_STORE_SETTINGS,
    defaults,
)
from forecourt.sources import folders
from forecourt.sources.batch_log import BatchLog, Intake
from forecourt.sources.keyed_table import KeyedTable
from forecourt.sources.replay import replay

_log = logging.getLogger(__name__)


class StreamJob(ABC):
    """A streaming job that starts from scratch in an empty folder, or resumes from the folder's checkpoint.

    Spark retries interrupted micro-batches. To stay idempotent, ``process`` reads its tables as they
    were before the current batch and writes under the batch id.

    The source is any streaming DataFrame, or ``BatchLog.follow``, which can rate-limit input without changing results.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream before its micro-batches are passed to ``process``."""
        return stream

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of the prepared stream to the job's tables."""

    def start(
        self, source: DataFrame | Intake, interval_seconds: float = 0
    ) -> StreamingQuery:
        """Run until stopped, triggering at most one micro-batch per interval."""
        return self._start(source, processingTime=f"{interval_seconds} seconds")

    def catch_up(self, source: DataFrame | Intake) -> None:
        """Process all currently available data, then stop."""
        self._start(source, availableNow=True).awaitTermination()

    def backfill(
        self,
        archive: DataFrame,
        order_column: str,
        instalments: int = 2,
        max_batches: int | None = 1,
    ) -> None:
        """Replay an archived table as a stream, in ascending ranges of an id column, ``max_batches`` at a time."""
        inboxes = list(
            replay(archive, order_column, f"{self.folder}/inbox", instalments)
        )
        if inboxes:
            self.catch_up(inboxes[-1].follow(max_batches))

    def _start(self, source: DataFrame | Intake, **trigger) -> StreamingQuery:
        checkpoint = f"{self.folder}/checkpoint"
        tables = (
            value
            for value in vars(self).values()
            if isinstance(value, BatchLog | KeyedTable)
        )
        if not folders.exists(self.spark, checkpoint) and any(
            table.next_batch_id() > 0 for table in tables
        ):
            # Batch ids would restart from 0, and new batches would be skipped as already committed.
            raise FileNotFoundError(
                f"{self.folder} has tables but no checkpoint. Start again in a new folder."
            )

        def run_batch(batch: DataFrame, batch_id: int) -> None:
            # The query runs in a cloned session, so this does not affect the caller's configuration.
            batch.sparkSession.conf.set(COALESCE_CACHED_SETTING, "true")
            start_time = time.monotonic()
            self.process(
                (
                    self.prepare(source.rows(batch))
                    if isinstance(source, Intake)
                    else batch
                ),
                batch_id,
            )
            _log.info(
                "%s finished batch %d in %.1f s",
                type(self).__name__,
                batch_id,
                time.monotonic() - start_time,
            )

        allow_duplicate_json_keys(self.spark)
        stream = (
            source.commits() if isinstance(source, Intake) else self.prepare(source)
        )
        writer = stream.writeStream.outputMode(self.output_mode).foreachBatch(run_batch)
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )


class AggregatingJob(StreamJob):
    """A job whose ``prepare`` runs a stateful aggregation and whose batches contain the updated rows.

    The state store is RocksDB unless the session configures another provider. The source must be a streaming DataFrame.
    """

    output_mode = "update"

    def backfill(
        self, archive: DataFrame, order_column: str, instalments: int = 2
    ) -> None:
        for inbox in replay(archive, order_column, f"{self.folder}/inbox", instalments):
            with defaults(inbox.spark, BACKFILL_SETTINGS):
                self.catch_up(inbox.stream())

    def _start(self, source: DataFrame, **trigger) -> StreamingQuery:
        if isinstance(source, Intake):
            raise TypeError(
                f"{type(self).__name__} aggregates the stream itself. Pass it BatchLog.stream()."
            )
        with defaults(source.sparkSession, STATE_STORE_SETTINGS):
            return super()._start(source, **trigger)


class Timer:
    """Tracks when a periodic task is due: on the first check, then every ``seconds``, or never if that is None."""

    def __init__(self, seconds: float | None):
        self._seconds = seconds
        self._last = -math.inf

    def is_due(self) -> bool:
        due = (
            self._seconds is not None and time.monotonic() - self._last >= self._seconds
        )
        if due:
            self._last = time.monotonic()
        return due


def drain(batch: DataFrame) -> None:
    """Consume an already written batch with the noop sink. The state store commits only if the batch is evaluated."""
    batch.write.format("noop").mode("append").save()
