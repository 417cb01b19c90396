"""Two-tier storage for ingested responses: a live tier for restart recovery and a date-partitioned archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.operators.responses import classify_responses, is_snapshot, is_usable
from forecourt.schemas import TABLE_SCHEMAS
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.folders import materialize

LIVE, ARCHIVE = "live", "archive"


class ResponseStore:
    """A response store whose live tier holds each feed's latest usable snapshot and all later responses.

    Replaying the live tier rebuilds the current prices. Each load commits the new live tier and the newly archived
    rows as one batch, so an interruption cannot lose or duplicate a response. Archived files are never rewritten.
    The live partitions of earlier batches are unused and safe to delete.
    """

    def __init__(self, spark: SparkSession, folder: str):
        schema = f"{TABLE_SCHEMAS['feed_responses']}, tier STRING, poll_date DATE"
        partition = F.when(F.col("tier") == LIVE, LIVE).otherwise(
            F.col("poll_date").cast("string")
        )
        self._loads = BatchLog(spark, folder, schema, partition)

    def land(self, responses: DataFrame) -> None:
        """Ingest responses that are not already stored and archive any that are now superseded."""
        min_poll_id = responses.agg(F.min("poll_id")).first()[0]
        existing_ids = (
            self.live()
            .union(self.archive())
            .select("poll_id")
            .filter(F.col("poll_id") >= min_poll_id)
        )
        new_responses = responses.join(
            materialize(existing_ids), "poll_id", "left_anti"
        )
        candidates = new_responses.unionByName(self.live().drop("tier", "poll_date"))
        snapshots = classify_responses(candidates.filter(is_snapshot())).filter(
            is_usable()
        )
        latest_snapshot_ids = materialize(
            snapshots.groupBy("feed_id").agg(F.max("poll_id").alias("base_poll_id"))
        )
        partition_cols = {
            "tier": F.when(F.col("poll_id") >= F.col("base_poll_id"), LIVE).otherwise(
                ARCHIVE
            ),
            "poll_date": F.col("requested_at").cast("date"),
        }
        joined_df = lookup(candidates, latest_snapshot_ids, ["feed_id"], "left")
        self._loads.append(
            self._loads.next_batch_id(), joined_df.withColumns(partition_cols)
        )

    def live(self) -> DataFrame:
        return self._loads.read_batches(self._loads.batch_ids()[-1:], [LIVE])

    def archive(self, poll_date: date | None = None) -> DataFrame:
        """Return all archived responses, or read only the partition for ``poll_date`` if given."""
        batch_ids = self._loads.batch_ids()
        if poll_date:
            return self._loads.read_batches(batch_ids, [poll_date.isoformat()])
        return self._loads.read_folders(
            [path for name, path in self._loads.partitions(batch_ids) if name != LIVE]
        )
