"""Batch jobs that read and write message logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators.messages import (
    RECORDS_PER_MESSAGE,
    compact_log,
    decode_payloads,
    encode_batches,
    encode_rows,
)
from forecourt.operators.timeline import number_rows
from forecourt.schemas import ARRIVAL_ORDER, PRICE_FIELDS, RECORD_FIELDS
from forecourt.sources.folders import materialize, resolve_output_folder
from forecourt.sources.tables import read_table, save_table


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode parseable payloads (JSON arrays or single objects) from all topics into typed records."""
    records = decode_payloads(read_table(spark, data_dir, "topic_messages"))
    return records.select("msg_id", "item_pos", "topic", "form", *RECORD_FIELDS)


def encode_row_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the saved state as one keyed message per row, numbered ``ordinal`` of ``n_messages``."""
    numbered = number_rows(
        read_table(spark, data_dir, "saved_prices"),
        ["row_id"],
        "ordinal",
        total="n_messages",
    )
    messages = encode_rows(numbered).select(
        "row_id", "topic", "ordinal", "n_messages", "message_key", "payload"
    )
    return _save_messages(
        messages, resolve_output_folder(spark, output, "row-messages")
    )


def encode_batch_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    size: int = RECORDS_PER_MESSAGE,
) -> DataFrame:
    """Publish the archive in arrival order as JSON array messages of up to ``size`` reports each."""
    reports = materialize(
        read_table(spark, data_dir, "price_reports")
        .select(*ARRIVAL_ORDER, *PRICE_FIELDS)
        .distinct()
    )
    first_arrival = F.min(F.struct(*ARRIVAL_ORDER))
    last_arrival = F.max(F.struct(*ARRIVAL_ORDER))
    aggregations = {
        "n_records": F.count("*"),
        **{f"first_{name}": first_arrival[name] for name in ARRIVAL_ORDER},
        **{f"last_{name}": last_arrival[name] for name in ARRIVAL_ORDER},
    }
    messages = encode_batches(
        number_rows(reports, ARRIVAL_ORDER, "ordinal"),
        summaries=[expr.alias(name) for name, expr in aggregations.items()],
        fields=PRICE_FIELDS,
        size=size,
    )
    log = messages.select("batch_no", "topic", *aggregations, "payload")
    return _save_messages(log, resolve_output_folder(spark, output, "batch-messages"))


def compact_message_log(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a log compacted to the last record per topic and key, and summarize the retained records per message.

    Replaying the compacted log produces the same subscriber state, in the same order, as replaying the full log.
    """
    compacted = compact_log(read_table(spark, data_dir, "topic_messages"))
    return save_table(
        compacted, resolve_output_folder(spark, output, "compacted-log")
    ).drop("payload")


def _save_messages(messages: DataFrame, path: str) -> DataFrame:
    return save_table(messages, path).withColumn(
        "payload", F.col("payload").cast("string")
    )
