"""Full-snapshot publisher that cleans and publishes every snapshot without change detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forecourt.operators.caching import cached
from forecourt.operators.cleaning import KEPT, label_responses
from forecourt.operators.messages import with_poll_ordinals
from forecourt.operators.responses import is_snapshot
from forecourt.schemas import build_schema
from forecourt.sources import folders
from forecourt.sources.csv_files import read_csv, write_csv_per_group
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.job import StreamJob
from forecourt.streaming.publisher import (
    PublisherSettings,
    encode_snapshots,
    get_message_log,
)


class Republisher(StreamJob):
    """Publishes each valid snapshot as array messages and writes each feed's latest snapshot to CSV.

    A feed's file is stored under ``csv/feed_id=<id>``. Other responses produce no messages and leave it unchanged.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: PublisherSettings = PublisherSettings(),
    ):
        super().__init__(spark, folder)
        self.settings = settings
        self.csv_path = f"{folder}/csv"
        self.messages = get_message_log(spark, folder)
        self.polls = KeyedTable(
            spark,
            f"{folder}/polls",
            "feed_id BIGINT, poll_id BIGINT, n_published BIGINT",
            ["feed_id"],
            ["poll_id"],
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_snapshot())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = F.col("outcome") == KEPT
        with cached(label_responses(batch_df, self.settings.extras)) as labelled_df:
            valid_df = with_poll_ordinals(labelled_df.filter(is_valid))
            self.messages.append(batch_id, encode_snapshots(valid_df, self.settings))
            counts_df = labelled_df.groupBy("poll_id", "feed_id").agg(
                F.count_if(is_valid).alias("n_published")
            )
            self.polls.upsert(batch_id, counts_df)

            upserted_polls_df = self.polls.upserted(batch_id).select("poll_id")
            latest_polls_df = self.polls.read(batch_id + 1).join(
                upserted_polls_df, "poll_id", "left_semi"
            )
            current_df = valid_df.join(
                latest_polls_df.select("poll_id"), "poll_id", "left_semi"
            )
            write_csv_per_group(
                current_df,
                latest_polls_df.select("feed_id"),
                self.csv_path,
                "ordinal",
                self.settings.columns,
            )

    def current_files(self) -> DataFrame:
        """Return the rows of every feed's CSV file."""
        schema = StructType.fromDDL(
            f"{build_schema(self.settings.fields)}, feed_id BIGINT"
        )
        if not folders.exists(self.spark, self.csv_path):
            return self.spark.createDataFrame([], schema)
        return read_csv(self.spark, self.csv_path, schema)
