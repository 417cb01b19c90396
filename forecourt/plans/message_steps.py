"""Standalone publish and subscribe steps for inspecting serialized messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.wire import message_key, parse_wire_records
from forecourt.operators.cleaning import clean_responses
from forecourt.operators.messages import (
    RECORDS_PER_MESSAGE,
    chunk_number,
    decode_payloads,
    encode_batches,
    encode_rows,
    with_poll_ordinals,
    filter_by_topic,
    payload_text,
)
from forecourt.operators.prices import last_reports, with_station_details
from forecourt.operators.responses import PAIR_ORDER
from forecourt.operators.timeline import number_rows
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, RECORD_FIELDS, TOPIC
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.folders import resolve_output_folder
from forecourt.sources.replay import split_by_id_range
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.publisher import decode_published_records
from forecourt.streaming.relay import TopicRecorder
from forecourt.streaming.subscriber import LatestPerTopic, Subscriber


def batch_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each cleaned price an ordinal within its poll."""
    numbered = with_poll_ordinals(
        clean_responses(read_table(spark, data_dir, "feed_responses"))
    )
    return numbered.select("poll_id", *PAIR_ORDER, *KEY_COLUMNS, "ordinal", "n_records")


def chunk_rows(
    spark: SparkSession, data_dir: str, size: int = RECORDS_PER_MESSAGE
) -> DataFrame:
    """Assign each saved row to the batch message in which it would be published."""
    numbered = number_rows(
        read_table(spark, data_dir, "saved_prices").select("row_id", *KEY_COLUMNS),
        ["row_id"],
        "ordinal",
    )
    return numbered.withColumn("batch_no", chunk_number(F.col("ordinal"), size))


def encode_row_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each key's last report, enriched with station details, as a JSON change message."""
    reports = last_reports(read_table(spark, data_dir, "price_reports"))
    messages = encode_rows(
        with_station_details(
            reports, read_table(spark, data_dir, "station_records"), how="left"
        )
    )
    return messages.select(
        *ARRIVAL_ORDER, "message_key", F.col("payload").cast("string")
    )


def encode_batch_json(
    spark: SparkSession, data_dir: str, size: int = RECORDS_PER_MESSAGE
) -> DataFrame:
    """Serialize each poll's cleaned prices as JSON array messages."""
    records = with_poll_ordinals(
        clean_responses(read_table(spark, data_dir, "feed_responses"))
    )
    messages = encode_batches(records, ["poll_id"], size=size)
    return messages.select("poll_id", "batch_no", F.col("payload").cast("string"))


def sink_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the saved state to a message log as a snapshot for late subscribers, and return its records."""
    numbered = number_rows(
        read_table(spark, data_dir, "saved_prices"), ["row_id"], "ordinal"
    )
    schema = "topic STRING, batch_no BIGINT, ordinal BIGINT, payload BINARY"
    log = BatchLog(
        spark, resolve_output_folder(spark, output, "state-messages"), schema
    )
    log.append(
        0, encode_batches(numbered, summaries=[F.min("ordinal").alias("ordinal")])
    )
    return decode_published_records(log.read()).select(
        "topic", "batch_no", "ordinal", *RECORD_FIELDS
    )


def batch_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each message. The count is null for malformed payloads."""
    n_records = F.array_size(parse_wire_records(payload_text(), ())).cast("bigint")
    return read_table(spark, data_dir, "topic_messages").select(
        "msg_id", "topic", n_records.alias("n_records")
    )


def extract_message_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the key that identifies each record in the subscriber's state. Missing fields are null."""
    records = decode_payloads(
        read_table(spark, data_dir, "topic_messages"), KEY_COLUMNS
    )
    return records.select(
        "msg_id", "item_pos", *KEY_COLUMNS, message_key().alias("message_key")
    )


def source_messages(
    spark: SparkSession, data_dir: str, output: str | None = None, topic: str = TOPIC
) -> DataFrame:
    """Subscribe to one topic of the message log and persist the incoming messages."""
    recorder = TopicRecorder(
        spark, resolve_output_folder(spark, output, "subscription")
    )
    recorder.catch_up(
        filter_by_topic(stream_table(spark, data_dir, "topic_messages"), topic)
    )
    return recorder.digests()


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instalments: int = 6,
    max_batches: int = 2,
) -> DataFrame:
    """Process a message backlog split into ``instalments`` batches, reading at most ``max_batches`` per trigger."""
    recorder = TopicRecorder(
        spark, resolve_output_folder(spark, output, "limited-subscription")
    )
    recorder.backfill(
        read_table(spark, data_dir, "topic_messages"),
        "msg_id",
        instalments,
        max_batches,
    )
    return recorder.digests()


def stream_latest_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Consume all topics, keeping the latest price per topic and key in the state store."""
    job = LatestPerTopic(
        spark, resolve_output_folder(spark, output, "latest-per-topic")
    )
    job.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return job.prices.read()


def stream_bad_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the subscriber and list the messages it quarantined."""
    subscriber = Subscriber(spark, resolve_output_folder(spark, output, "subscriber"))
    subscriber.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return subscriber.rejects.read().drop("payload")


def stream_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Resume mid-log with a new subscriber restored only from the first one's JSON export, and return its state."""
    output_dir = resolve_output_folder(spark, output, "subscriber-handover")
    export_path = f"{output_dir}/state_json"
    for index, messages in enumerate(
        split_by_id_range(read_table(spark, data_dir, "topic_messages"), "msg_id", 2)
    ):
        subscriber = Subscriber(spark, f"{output_dir}/subscriber_{index}")
        if index:
            subscriber.restore_from(export_path)
        subscriber.backfill(messages, "msg_id", instalments=1)
        state = subscriber.export_json(export_path)
    return state.select(*RECORD_FIELDS, "state_pos")
