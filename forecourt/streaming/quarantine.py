"""A dead-letter table for the responses and messages that other jobs skip."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.messages import find_unreadable_messages
from forecourt.operators.responses import classify_responses, is_usable
from forecourt.sources.batch_log import BatchLog
from forecourt.streaming.job import StreamJob

_REJECT_SCHEMA = "origin STRING, origin_id BIGINT, reason STRING, raw BINARY"


def find_rejects(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Return unusable responses and unreadable messages, each with its rejection reason and raw bytes."""

    def build_reject_columns(
        origin: str, id_column: str, reason_column: str, raw_column: str
    ) -> list[Column]:
        return [
            F.lit(origin).alias("origin"),
            F.col(id_column).alias("origin_id"),
            F.col(reason_column).alias("reason"),
            F.col(raw_column).cast("binary").alias("raw"),
        ]

    rejected_responses = (
        classify_responses(responses)
        .filter(~is_usable())
        .select(build_reject_columns("response", "poll_id", "status", "body"))
    )
    return rejected_responses.union(
        find_unreadable_messages(messages).select(
            build_reject_columns("message", "msg_id", "reason", "payload")
        )
    )


class Quarantine(StreamJob):
    """Appends each row of the ``find_rejects`` stream to the ``rejects`` table exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.rejects = BatchLog(spark, f"{folder}/rejects", _REJECT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.rejects.append(batch_id, batch)
