"""Message encoding and decoding. A payload is UTF-8 JSON: a single wire record or an array of them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions.json_text import (
    allow_duplicate_json_keys,
    is_json_object,
    json_array,
)
from forecourt.functions.wire import (
    message_key,
    extract_wire_field,
    to_wire_json,
    parse_wire_records,
)
from forecourt.operators.dedup import keep_latest
from forecourt.operators.responses import PAIR_ORDER
from forecourt.schemas import KEY_COLUMNS, RECORD_FIELDS, TOPIC, Field

RECORDS_PER_MESSAGE = 2000


def filter_by_topic(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def payload_text() -> Column:
    """Return the payload as a string, or null if it is not valid UTF-8."""
    return F.try_validate_utf8(F.col("payload").cast("string"))


def find_unreadable_messages(messages: DataFrame) -> DataFrame:
    """Return messages that fail to parse, with a ``reason``: ``no_payload``, ``not_utf8`` or ``malformed``."""
    return messages.filter(parse_wire_records(payload_text(), ()).isNull()).withColumn(
        "reason", _rejection_reason()
    )


def decode_or_reject(
    messages: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Parse once into a row per record and per rejected message. Only rejected rows have a reason and payload."""
    allow_duplicate_json_keys(messages.sparkSession)
    # A successfully parsed array never contains null, so a single null can mark an unparseable payload.
    raw_records = F.coalesce(
        parse_wire_records(payload_text(), fields), F.array(F.lit(None))
    )
    is_rejected = F.isnull("_raw")
    exploded = messages.select(
        "*", F.posexplode(raw_records).alias("_index", "_raw")
    ).withColumns(
        {
            "reason": F.when(is_rejected, _rejection_reason()),
            "payload": F.when(is_rejected, F.col("payload")),
        }
    )
    return _cast_records(exploded, fields)


def decode_records(
    documents: DataFrame, column: str, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Explode a column of JSON strings into one row per record, with its 0-based ``item_pos``.

    Malformed JSON produces no rows, even for records that precede the error. Request only the
    ``fields`` you need: the others are skipped during parsing.
    """
    allow_duplicate_json_keys(documents.sparkSession)
    exploded = documents.select(
        "*",
        F.posexplode(parse_wire_records(F.col(column), fields)).alias("_index", "_raw"),
    )
    return _cast_records(exploded.drop(column), fields)


def _cast_records(exploded: DataFrame, fields: Sequence[Field]) -> DataFrame:
    typed_cols = (extract_wire_field(F.col("_raw"), field) for field in fields)
    return exploded.select(
        "*", F.col("_index").cast("bigint").alias("item_pos"), *typed_cols
    ).drop("_index", "_raw")


def _rejection_reason() -> Column:
    is_empty = F.coalesce(F.octet_length("payload"), F.lit(0)) == 0
    return (
        F.when(is_empty, "no_payload")
        .when(payload_text().isNull(), "not_utf8")
        .otherwise("malformed")
    )


def decode_payloads(
    messages: DataFrame, fields: Sequence[Field] = RECORD_FIELDS
) -> DataFrame:
    """Decode all valid payloads into records. ``form`` indicates whether the payload was an object or an array."""
    text_messages = messages.withColumn("payload", payload_text())
    form = F.when(is_json_object(F.col("payload")), "object").otherwise("array")
    return decode_records(text_messages.withColumn("form", form), "payload", fields)


def with_poll_ordinals(records: DataFrame) -> DataFrame:
    """Add each record's 1-based ``ordinal`` within its poll and the poll's total, ``n_records``."""
    poll_window = Window.partitionBy("poll_id")
    ordinal = F.row_number().over(poll_window.orderBy(*PAIR_ORDER)).cast("bigint")
    return records.withColumn("ordinal", ordinal).withColumn(
        "n_records", F.count("*").over(poll_window)
    )


def chunk_number(ordinal: Column, size: int) -> Column:
    """Return the 1-based chunk number for a 1-based ordinal, with ``size`` consecutive rows per chunk."""
    if size < 1:
        raise ValueError("A slice must hold at least one row.")
    return F.call_function("div", ordinal - 1, F.lit(size)) + 1


def encode_rows(
    records: DataFrame, fields: Sequence[Field] = RECORD_FIELDS, topic: str = TOPIC
) -> DataFrame:
    """Encode each row as a message by adding ``topic``, ``message_key`` and ``payload``."""
    return records.withColumns(
        {
            "topic": F.lit(topic),
            "message_key": message_key(),
            "payload": to_wire_json(fields).cast("binary"),
        }
    )


def encode_batches(
    records: DataFrame,
    within: Sequence[str] = (),
    summaries: Sequence[Column] = (),
    fields: Sequence[Field] = RECORD_FIELDS,
    size: int = RECORDS_PER_MESSAGE,
    topic: str = TOPIC,
) -> DataFrame:
    """Encode batches of ``size`` records as JSON array messages, by ``ordinal`` in each ``within`` group.

    Returns the ``within`` columns, ``batch_no``, any per-batch ``summaries``, ``payload`` and ``topic``.
    """
    batches = records.groupBy(
        *within, chunk_number(F.col("ordinal"), size).alias("batch_no")
    )
    payload = collect_json_array(F.col("ordinal"), to_wire_json(fields)).cast("binary")
    return batches.agg(*summaries, payload.alias("payload")).withColumn(
        "topic", F.lit(topic)
    )


def collect_json_array(position: Column, text: Column) -> Column:
    """Aggregate a message's JSON strings into a JSON array, ordered by ``position``."""
    return json_array(
        F.sort_array(
            F.collect_list(F.struct(position.alias("position"), text.alias("text")))
        )["text"]
    )


def compact_log(messages: DataFrame) -> DataFrame:
    """Compact a message log, keeping only the latest record per topic and key.

    Returns each message that still contains a record, with its original ``n_records``, ``n_kept``,
    ``kept_positions`` and the compacted ``payload``.
    """
    allow_duplicate_json_keys(messages.sparkSession)
    parsed = messages.select(
        "msg_id",
        "topic",
        is_json_object(payload_text()).alias("lone"),
        parse_wire_records(payload_text()).alias("raws"),
    )
    with_counts = parsed.withColumn("n_records", F.size("raws").cast("bigint"))
    # posexplode_outer stops the optimizer from parsing again just to filter out empty arrays.
    records = (
        with_counts.select("*", F.posexplode_outer("raws").alias("item_pos", "raw"))
        .filter(F.col("item_pos").isNotNull())
        .select(
            "*", *(extract_wire_field(F.col("raw"), name) for name in RECORD_FIELDS)
        )
        .drop("raws", "raw")
    )
    latest = keep_latest(
        records, [*KEY_COLUMNS, "topic"], ["msg_id", "item_pos"]
    ).withColumn("text", to_wire_json(keep_nan=True))
    payload = F.when(F.col("lone"), F.first("text")).otherwise(
        collect_json_array(F.col("item_pos"), F.col("text"))
    )
    compacted = latest.groupBy("msg_id", "topic", "n_records", "lone").agg(
        F.count("*").alias("n_kept"),
        F.sort_array(F.collect_list(F.col("item_pos").cast("bigint"))).alias(
            "kept_positions"
        ),
        payload.cast("binary").alias("payload"),
    )
    return compacted.drop("lone")
