"""Jobs that monitor the feed for price jumps, station reporting gaps and delivery latency."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    seconds,
    time_bucket,
    interval_to_units,
)
from forecourt.operators.caching import cached
from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.dedup import keep_earliest, keep_latest
from forecourt.operators.joins import min_over_lookback, lookup
from forecourt.operators.messages import decode_payloads, filter_by_topic
from forecourt.operators.prices import get_timestamped_reports
from forecourt.operators.timeline import Timeline, running_max
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, TOPIC
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.keyed_table import KeyedTable, build_bucket_column
from forecourt.streaming.job import StreamJob

_ACCEPTED_SCHEMA = (
    "stationcode STRING, fueltype STRING, updated_at TIMESTAMP_NTZ, price DOUBLE"
)
_ALERT_SCHEMA = (
    "poll_id BIGINT, pos BIGINT, stationcode STRING, fueltype STRING, direction STRING, "
    "price DOUBLE, updated_at TIMESTAMP_NTZ, old_price DOUBLE, old_updated_at TIMESTAMP_NTZ"
)
_LAST_SEEN_SCHEMA = "stationcode STRING, last TIMESTAMP_NTZ"
_SILENCE_SCHEMA = (
    "stationcode STRING, silent_from TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ"
)
_LATENCY_JOIN_KEY = (*KEY_COLUMNS, "lastupdated")
_LATENCY_EVENT_SCHEMA = (
    "msg_id BIGINT, poll_id BIGINT, pos BIGINT, received_at TIMESTAMP_NTZ, "
    "stationcode STRING, fueltype STRING, lastupdated STRING"
)
_LATENCY_SCHEMA = (
    "msg_id BIGINT, received_at TIMESTAMP_NTZ, stationcode STRING, fueltype STRING, "
    "poll_id BIGINT, pos BIGINT, latency_ms BIGINT"
)


class PriceJumpAlerts(StreamJob):
    """Appends an alert when a key's price changes by more than ``tolerance``, as a fraction of its previous price.

    Expects complete polls in ascending ``poll_id`` order. A report is accepted only if its event time is later
    than all previous ones for its key, so late and duplicate reports do not trigger alerts.
    """

    def __init__(self, spark: SparkSession, folder: str, tolerance: float = 0.1):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        bucket = build_bucket_column(spark, folder, KEY_COLUMNS)
        self.accepted = KeyedTable(
            spark, f"{folder}/accepted", _ACCEPTED_SCHEMA, KEY_COLUMNS, partition=bucket
        )
        self.alerts = BatchLog(spark, f"{folder}/alerts", _ALERT_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        candidates = keep_earliest(
            get_timestamped_reports(batch), ["updated_at", *KEY_COLUMNS], ARRIVAL_ORDER
        )
        previous_state = self.accepted.read(
            batch_id, matching=batch.select(*KEY_COLUMNS).distinct()
        )
        # State rows have a null poll_id, so they sort first. They also take precedence over resent reports on timestamp ties.
        is_state_row = F.col("poll_id").isNull()
        with_previous = Timeline.of(batch, KEY_COLUMNS, ARRIVAL_ORDER).scan(
            candidates.unionByName(previous_state, allowMissingColumns=True),
            old=running_max(
                F.struct("updated_at", is_state_row.alias("is_held"), "price"),
                inclusive=False,
            ),
        )
        is_newer = F.col("old").isNull() | (
            F.col("updated_at") > F.col("old.updated_at")
        )
        price = F.col("price")
        old_price = F.col("old.price")
        direction = F.when(price > (1 + self.tolerance) * old_price, "up").when(
            price < (1 - self.tolerance) * old_price, "down"
        )
        change_columns = {
            "direction": direction,
            "old_price": old_price,
            "old_updated_at": F.col("old.updated_at"),
        }
        with cached(
            with_previous.filter(~is_state_row & is_newer)
            .withColumns(change_columns)
            .drop("old")
        ) as accepted:
            self.alerts.append(
                batch_id, accepted.filter(F.col("direction").isNotNull())
            )
            self.accepted.upsert(
                batch_id,
                keep_latest(
                    accepted.select(*KEY_COLUMNS, "updated_at", "price"),
                    KEY_COLUMNS,
                    ["updated_at"],
                ),
            )


class StationSilences(StreamJob):
    """Maintains a table of reporting gaps longer than ``hours`` for each station.

    Expects reports in ascending ``received_at`` order. A gap is opened once stream time (the latest
    ``received_at`` seen) passes the threshold, and closed when the station reports again.
    """

    def __init__(self, spark: SparkSession, folder: str, hours: int = 168):
        super().__init__(spark, folder)
        self.limit_seconds = hours * HOUR_SECONDS
        self.last_seen = KeyedTable(
            spark, f"{folder}/last_seen", _LAST_SEEN_SCHEMA, ["stationcode"]
        )
        self.silences = KeyedTable(
            spark, f"{folder}/silences", _SILENCE_SCHEMA, ["stationcode", "silent_from"]
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # A qualifying gap cannot fit inside a threshold-sized bucket, so only each bucket's min and max times matter.
        # Reports with a null station code are kept because they also advance stream time.
        by_bucket = batch.groupBy(
            "stationcode",
            time_bucket(F.col("received_at"), self.limit_seconds).alias("span"),
        )
        with cached(
            by_bucket.agg(
                F.min("received_at").alias("first"), F.max("received_at").alias("last")
            )
        ) as bucket_bounds:
            self.last_seen.upsert(
                batch_id,
                bucket_bounds.groupBy("stationcode").agg(F.max("last").alias("last")),
            )
            gaps = (
                bucket_bounds.unionByName(
                    self.last_seen.read(batch_id), allowMissingColumns=True
                )
                .filter(F.col("stationcode").isNotNull())
                .withColumn(
                    "resumed_at",
                    F.lead("first").over(
                        Window.partitionBy("stationcode").orderBy("first")
                    ),
                )
                .withColumnRenamed("last", "silent_from")
            )
            deadline = F.col("silent_from") + seconds(self.limit_seconds)
            resumed_at = F.col("resumed_at")
            was_open = F.coalesce(self._clock(batch_id) > deadline, F.lit(False))
            is_newly_open = (
                resumed_at.isNull() & (self._clock(batch_id + 1) > deadline) & ~was_open
            )
            self.silences.upsert(
                batch_id, gaps.filter(is_newly_open | (resumed_at > deadline))
            )

    def result(self) -> DataFrame:
        """Return all gaps with their duration in whole hours. Open gaps are measured up to the current stream time."""
        version = self.silences.next_batch_id()
        duration = F.coalesce("resumed_at", self._clock(version)) - F.col("silent_from")
        return self.silences.read(version).withColumn(
            "silent_hours", interval_to_units(duration, "1 hour")
        )

    def _clock(self, before: int) -> Column:
        return self.last_seen.read(before).agg(F.max("last")).scalar()


def build_latency_events(
    messages: DataFrame, reports: DataFrame, topic: str = TOPIC
) -> DataFrame:
    """Union a topic's change messages with the polled reports into one event stream for ``StationGapMonitor``."""
    records = decode_payloads(
        filter_by_topic(messages, topic), _LATENCY_JOIN_KEY
    ).filter(F.col("form") == "object")
    message_events = records.select("msg_id", "received_at", *_LATENCY_JOIN_KEY)
    report_events = reports.select(*ARRIVAL_ORDER, "received_at", *_LATENCY_JOIN_KEY)
    return drop_missing_keys(
        message_events.unionByName(report_events, allowMissingColumns=True),
        _LATENCY_JOIN_KEY,
    )


class StationGapMonitor(StreamJob):
    """Measures delivery latency by joining each change message to its earliest report in a ``max_seconds`` lookback.

    The join key is station, fuel type and ``lastupdated``. Either stream may lag the other: a message is written to
    ``latencies`` immediately, with nulls if unmatched, and rejoined only if a matching report arrives later. Events
    are partitioned by ``span_seconds``, and each batch reads only the partitions that overlap its rows' join windows.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_seconds: int = 600,
        span_seconds: int = DAY_SECONDS,
    ):
        super().__init__(spark, folder)
        self.max_seconds = max_seconds
        bucket = time_bucket(F.col("received_at"), max(span_seconds, max_seconds))
        keys = ["received_at", "msg_id"]
        self.sightings = KeyedTable(
            spark,
            f"{folder}/sightings",
            _LATENCY_EVENT_SCHEMA,
            [*keys, *ARRIVAL_ORDER],
            partition=bucket,
        )
        self.latencies = KeyedTable(
            spark, f"{folder}/latencies", _LATENCY_SCHEMA, keys, partition=bucket
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.sightings.upsert(batch_id, batch)
        new_events = self.sightings.upserted(batch_id)
        is_message = F.col("msg_id").isNotNull()
        new_reports = new_events.filter(~is_message)
        previous_messages = self._within_reach(
            new_reports, self.max_seconds, batch_id
        ).filter(is_message)
        affected_messages = lookup(
            previous_messages,
            new_reports.select(*_LATENCY_JOIN_KEY).distinct(),
            _LATENCY_JOIN_KEY,
            "left_semi",
        )
        with cached(
            new_events.filter(is_message).unionByName(affected_messages)
        ) as messages:
            reports = self._within_reach(
                messages, -self.max_seconds, batch_id + 1
            ).filter(~is_message)
            reports = reports.withColumn(
                "report", F.struct(*ARRIVAL_ORDER, "received_at")
            )
            matched = min_over_lookback(
                messages,
                reports,
                _LATENCY_JOIN_KEY,
                "received_at",
                self.max_seconds,
                "report",
            )
            latency_ms = interval_to_units(
                F.col("received_at") - F.col("report.received_at"), "1 millisecond"
            )
            latency_columns = {
                "poll_id": F.col("report.poll_id"),
                "pos": F.col("report.pos"),
                "latency_ms": latency_ms,
            }
            self.latencies.upsert(batch_id, matched.withColumns(latency_columns))

    def result(self) -> DataFrame:
        return self.latencies.read().drop("received_at")

    def _within_reach(
        self, events: DataFrame, offset_seconds: int, before: int
    ) -> DataFrame:
        """Read stored events in the time range of ``events``, extended by ``offset_seconds`` (backwards if negative)."""
        received_at = F.col("received_at")
        bounds = events.select(
            F.explode(
                F.array(received_at, received_at + seconds(offset_seconds))
            ).alias("received_at")
        )
        min_time, max_time = bounds.agg(
            F.min(received_at).cast("string"), F.max(received_at).cast("string")
        ).first()
        in_range = received_at.between(
            *(F.lit(bound).cast("timestamp_ntz") for bound in (min_time, max_time))
        )
        return self.sightings.read_near(bounds, before).filter(in_range)
