"""Polling, publishing and subscribing jobs that run until all recorded input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.wire import parse_wire_records
from forecourt.operators.messages import payload_text
from forecourt.operators.responses import is_snapshot, filter_by_mode
from forecourt.operators.timeline import number_rows
from forecourt.schemas import (
    KEY_COLUMNS,
    PRICE_FIELDS,
    RECORD_FIELDS,
    SNAPSHOT,
    STATION_DETAILS,
    TOPIC,
    ExtraField,
)
from forecourt.sources.brokers import SpoolFolder
from forecourt.sources.csv_files import save_csv
from forecourt.sources.folders import materialize, resolve_output_folder
from forecourt.sources.replay import split_by_id_range, replay
from forecourt.sources.response_store import ResponseStore
from forecourt.sources.tables import read_table, stream_table
from forecourt.streaming.landing import Landing, RecordedPoller
from forecourt.streaming.publisher import (
    MESSAGE_SEQUENCE,
    DeltaPublisher,
    Publisher,
    PublisherSettings,
    decode_published_records,
)
from forecourt.streaming.quarantine import Quarantine, find_rejects
from forecourt.streaming.relay import (
    PAUSE_SECONDS,
    Relay,
    TopicRecorder,
    relay_to_folder,
)
from forecourt.streaming.republisher import Republisher
from forecourt.streaming.subscriber import Subscriber

UNIT_AND_HOURS_FIELDS = (
    ExtraField("prices", "unit"),
    ExtraField("stations", "hours.open", "DOUBLE"),
    ExtraField("stations", "hours.close", "DOUBLE"),
)


def stream_land_responses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instalments: int = 2,
    max_batches: int = 1,
) -> DataFrame:
    """Ingest each response once and flag polls where a lost delta means the feed needs a new snapshot."""
    landing = Landing(spark, resolve_output_folder(spark, output, "landing"))
    landing.backfill(
        read_table(spark, data_dir, "feed_responses"),
        "poll_id",
        instalments,
        max_batches,
    )
    return landing.polls.history().drop("lost_poll_id")


def stream_poll(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instalments: int = 2,
    max_batches: int = 1,
) -> DataFrame:
    """Poll the recorded feeds, ingest the responses, and return each poll's request type and outcome."""
    poller = _run_poller(spark, data_dir, output, instalments, max_batches)
    polls = poller.polls.history().join(
        poller.requests.read().selectExpr("poll_id", "kind AS asked"), "poll_id"
    )
    return polls.select(
        "poll_id", "feed_id", "poll_no", "asked", "status", "base_poll_id", "in_sync"
    )


def stream_resync_requests(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instalments: int = 2,
    max_batches: int = 1,
) -> DataFrame:
    """Return each poll's request type and reason. A snapshot is requested initially and after each lost delta."""
    poller = _run_poller(spark, data_dir, output, instalments, max_batches)
    requests = poller.requests.read().join(
        poller.responses.read().selectExpr("poll_id", "kind AS recorded"), "poll_id"
    )
    matches_recorded = (is_snapshot() == (F.col("recorded") == SNAPSHOT)).alias(
        "as_recorded"
    )
    request_columns = (
        is_snapshot().alias("asks_snapshot"),
        "endpoint",
        "reason",
        "lost_poll_id",
    )
    return requests.select("poll_id", "feed_id", *request_columns, matches_recorded)


def archive_landed_responses(
    spark: SparkSession, data_dir: str, output: str | None = None, loads: int = 2
) -> DataFrame:
    """Archive responses not needed for a restart, partitioned by day, and return each response's storage tier."""
    store = ResponseStore(spark, resolve_output_folder(spark, output, "response-store"))
    for responses in split_by_id_range(
        read_table(spark, data_dir, "feed_responses"), "poll_id", loads
    ):
        store.land(responses)
    stored = (
        store.live()
        .union(store.archive())
        .withColumn("body_sha256", F.sha2("body", 256))
    )
    return stored.select(
        "poll_id", "feed_id", "kind", "http_status", "tier", "poll_date", "body_sha256"
    )


def stream_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine unusable responses and unparseable messages with their rejection reason and raw content."""
    quarantine = Quarantine(spark, resolve_output_folder(spark, output, "quarantine"))
    responses, messages = (
        stream_table(spark, data_dir, name)
        for name in ("feed_responses", "topic_messages")
    )
    quarantine.catch_up(find_rejects(responses, messages))
    return (
        quarantine.rejects.read()
        .withColumn("raw_bytes", F.octet_length("raw").cast("bigint"))
        .drop("raw")
    )


def stream_republish_snapshots(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the snapshot republisher and return its records. ``is_current`` flags those in the feeds' CSV files."""
    republisher = _run_republisher(spark, data_dir, output, instalments)
    latest_polls = republisher.polls.read().select(
        "poll_id", F.lit(True).alias("is_current")
    )
    messages = (
        republisher.messages.read()
        .join(latest_polls, "poll_id", "left")
        .fillna(False, ["is_current"])
    )
    records = decode_published_records(messages)
    return records.select(
        "poll_id", "ordinal", "feed_id", "n_records", "is_current", *RECORD_FIELDS
    )


def stream_republish(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the snapshot republisher and return the final contents of the feeds' CSV files."""
    return _run_republisher(spark, data_dir, output, instalments).current_files()


def stream_publisher_state(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the incremental publisher, export its final state as CSV, and return that state."""
    publisher = _run_publisher(
        spark, data_dir, resolve_output_folder(spark, output, "publisher"), instalments
    )
    publisher.export_csv()
    return publisher.state().select(
        "feed_id", *PRICE_FIELDS, *STATION_DETAILS, "poll_id", "pos"
    )


def stream_publisher_messages(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the incremental publisher and return the records in its message log."""
    publisher = _run_publisher(
        spark, data_dir, resolve_output_folder(spark, output, "publisher"), instalments
    )
    records = decode_published_records(publisher.messages.read())
    return records.select(
        "poll_id", "ordinal", "feed_id", "form", "n_records", *RECORD_FIELDS
    )


def stream_snapshot_then_delta(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the incremental publisher and return each poll's base snapshot and its saved and published row counts."""
    return _run_publisher(
        spark, data_dir, resolve_output_folder(spark, output, "publisher"), instalments
    ).poll_report()


def stream_publish_clean_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run the publisher with deltas cleaned and inserts published, so its state can be rebuilt from its messages."""
    settings = PublisherSettings(
        clean_deltas=True, publish_inserts=True, unique_snapshot_keys=True
    )
    publisher = _run_publisher(
        spark,
        data_dir,
        resolve_output_folder(spark, output, "clean-publisher"),
        instalments,
        settings,
    )
    fields = (*PRICE_FIELDS, "brand", "name")
    records = decode_published_records(publisher.messages.read(), fields)
    return records.select(
        "poll_id",
        "feed_id",
        "op",
        *PRICE_FIELDS,
        "old_price",
        "old_lastupdated",
        "brand",
        "name",
    )


def stream_publisher_restart(
    spark: SparkSession, data_dir: str, output: str | None = None, stops: int = 1
) -> DataFrame:
    """Process the responses across publisher restarts and return each feed's final state and published record counts."""
    folder = resolve_output_folder(spark, output, "restarted-publisher")
    for input_log in replay(
        read_table(spark, data_dir, "feed_responses"),
        "poll_id",
        f"{folder}/inbox",
        stops + 1,
    ):
        Publisher(spark, folder).catch_up(input_log.follow())

    publisher = Publisher(spark, folder)
    feed_progress = (
        publisher.poll_report()
        .groupBy("feed_id")
        .agg(
            F.max("poll_id").alias("last_poll_id"),
            F.max("base_poll_id").alias("last_snapshot_id"),
        )
    )
    state_counts = (
        publisher.state().groupBy("feed_id").agg(F.count("*").alias("n_state"))
    )
    is_array_payload = F.col("form") == "array"
    published_counts = (
        decode_published_records(publisher.messages.read(), KEY_COLUMNS)
        .groupBy("feed_id")
        .agg(
            F.count_if(is_array_payload).alias("n_snapshot_records"),
            F.count_if(~is_array_payload).alias("n_change_records"),
        )
    )
    return (
        feed_progress.join(state_counts, "feed_id", "left")
        .join(published_counts, "feed_id", "left")
        .fillna(0)
    )


def stream_publisher_from_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    instalments: int = 2,
    max_batches: int = 1,
) -> DataFrame:
    """Restore a publisher from a CSV of the saved state, apply the deltas, and return its final CSV export.

    ``poll_id`` identifies the row's source delta, and ``n_published`` is the number of messages for its key.
    """
    folder = resolve_output_folder(spark, output, "delta-publisher")
    save_csv(read_table(spark, data_dir, "saved_prices"), f"{folder}/initial_csv")
    publisher = DeltaPublisher(spark, folder)
    publisher.restore(f"{folder}/initial_csv")
    publisher.backfill(
        read_table(spark, data_dir, "feed_responses"),
        "poll_id",
        instalments,
        max_batches,
    )

    counts = (
        decode_published_records(publisher.messages.read(), KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(F.count("*").alias("n_published"))
    )
    exported = publisher.export_csv().join(
        publisher.state().select(*KEY_COLUMNS, "poll_id"), list(KEY_COLUMNS)
    )
    with_counts = exported.join(counts, list(KEY_COLUMNS), "left").fillna(
        0, ["n_published"]
    )
    return with_counts.select(*PRICE_FIELDS, *STATION_DETAILS, "poll_id", "n_published")


def stream_subscriber_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the subscriber from an empty state, export the final state as JSON, and return it in last-arrival order."""
    subscriber = Subscriber(spark, resolve_output_folder(spark, output, "subscriber"))
    subscriber.catch_up(stream_table(spark, data_dir, "topic_messages"))
    return subscriber.export_json().select(
        *PRICE_FIELDS, *STATION_DETAILS, "msg_id", "item_pos", "state_pos"
    )


def stream_subscriber_resume(
    spark: SparkSession, data_dir: str, output: str | None = None, stops: int = 1
) -> DataFrame:
    """Restore the subscriber from its state files, apply the messages across restarts, and export the result."""
    folder = resolve_output_folder(spark, output, "resumed-subscriber")
    Subscriber(spark, folder).restore(read_table(spark, data_dir, "state_files"))
    for input_log in replay(
        read_table(spark, data_dir, "topic_messages"),
        "msg_id",
        f"{folder}/inbox",
        stops + 1,
    ):
        Subscriber(spark, folder).catch_up(input_log.follow())
    state = Subscriber(spark, folder).export_json()
    return state.selectExpr(
        *PRICE_FIELDS, *STATION_DETAILS, "origin", "msg_id AS origin_id", "item_pos"
    )


def stream_replica_from_feed(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Run end to end: publish all feeds to one topic and rebuild the latest prices from its messages alone."""
    folder = resolve_output_folder(spark, output, "replica")
    publisher = _run_publisher(spark, data_dir, f"{folder}/publisher", instalments)
    subscriber = Subscriber(spark, f"{folder}/subscriber", sequence=MESSAGE_SEQUENCE)
    subscriber.catch_up(publisher.messages.follow())
    return subscriber.export_json().select(
        *PRICE_FIELDS, *STATION_DETAILS, "feed_id", "poll_id"
    )


def stream_carry_extra_fields(
    spark: SparkSession, data_dir: str, output: str | None = None, instalments: int = 2
) -> DataFrame:
    """Propagate price units and station opening hours through the publisher, topic and subscriber.

    Halfway through, a new subscriber is restored from the JSON export alone, and message IDs restart at 0.
    """
    folder = resolve_output_folder(spark, output, "extra-fields")
    publisher = _run_publisher(
        spark,
        data_dir,
        f"{folder}/publisher",
        instalments,
        PublisherSettings(extras=UNIT_AND_HOURS_FIELDS),
    )
    for index, messages in enumerate(
        split_by_id_range(publisher.messages.read(), "poll_id", 2)
    ):
        subscriber = Subscriber(
            spark, f"{folder}/subscriber_{index}", extras=UNIT_AND_HOURS_FIELDS
        )
        if index:
            subscriber.restore_from(f"{folder}/state_json")
        received = number_rows(messages, MESSAGE_SEQUENCE, "msg_id").selectExpr(
            "msg_id - 1 msg_id", "topic", "payload"
        )
        subscriber.backfill(materialize(received), "msg_id", instalments=1)
        state = subscriber.export_json(f"{folder}/state_json")
    return state.select(
        *PRICE_FIELDS,
        *STATION_DETAILS,
        *(extra.column for extra in UNIT_AND_HOURS_FIELDS),
    )


def stream_broker_relay(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pause_seconds: float = PAUSE_SECONDS,
) -> DataFrame:
    """Relay the message log to a spool folder, subscribe to it, and return digests of the received messages.

    The default rate limit is ten messages per second. Order is preserved among messages whose first record has
    the same station and fuel type.
    """
    folder = resolve_output_folder(spark, output, "relay")
    spool = SpoolFolder(f"{folder}/spool")
    relay = Relay(
        spark,
        f"{folder}/relay",
        spool,
        F.get(parse_wire_records(payload_text(), KEY_COLUMNS), 0),
        pause_seconds,
    )
    relay.backfill(
        read_table(spark, data_dir, "topic_messages"), "msg_id", instalments=1
    )
    recorder = TopicRecorder(spark, f"{folder}/subscription")
    recorder.catch_up(spool.subscribe(spark, TOPIC))
    return recorder.digests().distinct()


def relay_backlog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Relay the full message log to a Parquet folder without throttling, subscribe to it, and return message digests."""
    folder = resolve_output_folder(spark, output, "relay")
    messages = stream_table(spark, data_dir, "topic_messages")
    delivered = relay_to_folder(
        messages, f"{folder}/delivered", f"{folder}/delivery_checkpoint"
    )
    recorder = TopicRecorder(spark, f"{folder}/received")
    recorder.catch_up(delivered.filter(F.col("topic") == TOPIC))
    return recorder.digests()


def _run_poller(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    instalments: int,
    max_batches: int,
) -> RecordedPoller:
    poller = RecordedPoller(spark, resolve_output_folder(spark, output, "poller"))
    poller.backfill(
        read_table(spark, data_dir, "feed_responses"),
        "poll_id",
        instalments,
        max_batches,
    )
    return poller


def _run_publisher(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    instalments: int,
    settings: PublisherSettings = PublisherSettings(),
) -> Publisher:
    publisher = Publisher(spark, folder, settings)
    publisher.backfill(
        read_table(spark, data_dir, "feed_responses"), "poll_id", instalments
    )
    return publisher


def _run_republisher(
    spark: SparkSession, data_dir: str, output: str | None, instalments: int
) -> Republisher:
    republisher = Republisher(
        spark, resolve_output_folder(spark, output, "republisher")
    )
    republisher.backfill(
        filter_by_mode(read_table(spark, data_dir, "feed_responses"), SNAPSHOT),
        "poll_id",
        instalments,
    )
    return republisher
