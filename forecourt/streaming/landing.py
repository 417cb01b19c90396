"""Poll the feeds and persist every raw response before downstream processing.

Requesting a delta advances the server-side cursor, so a lost response cannot be fetched again.
A feed is *in sync* from a usable snapshot until its next failed or malformed delta.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators.responses import (
    classify_responses,
    is_lost,
    is_snapshot,
    is_usable,
)
from forecourt.operators.timeline import (
    Timeline,
    last_non_null,
    number_rows,
    running_max,
    running_sum,
)
from forecourt.schemas import DELTA, SNAPSHOT, TABLE_SCHEMAS
from forecourt.sources.batch_log import BatchLog, Intake
from forecourt.sources.feed_api import (
    DELTA_ENDPOINT,
    SNAPSHOT_ENDPOINT,
    Credentials,
    Transport,
    credentials_from_environment,
    fetch,
    fetch_recorded,
)
from forecourt.sources.keyed_table import KeyedTable
from forecourt.streaming.job import StreamJob
from forecourt.streaming.poll_order import filter_new_polls

POLL_INTERVAL_SECONDS = 60

_POLLS_SCHEMA = (
    "poll_id BIGINT, feed_id BIGINT, poll_no BIGINT, status STRING, "
    "base_poll_id BIGINT, in_sync BOOLEAN, lost_poll_id BIGINT"
)
_CHOICE_SCHEMA = (
    "poll_id BIGINT, kind STRING, endpoint STRING, reason STRING, lost_poll_id BIGINT"
)


class Landing(StreamJob):
    """Ingests a stream of responses exactly once. Expects ascending ``poll_id`` order per feed.

    ``responses`` stores the raw responses for downstream jobs. ``polls`` stores each poll's status, sequence number
    within the feed and base snapshot, plus whether the feed is in sync afterwards or which delta it lost.
    Duplicates are skipped, and unseen responses older than their feed's latest poll are written to ``late``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.responses = BatchLog(
            spark, f"{folder}/responses", TABLE_SCHEMAS["feed_responses"]
        )
        self.late = BatchLog(spark, f"{folder}/late", TABLE_SCHEMAS["feed_responses"])
        self.polls = KeyedTable(
            spark, f"{folder}/polls", _POLLS_SCHEMA, ["feed_id"], ["poll_id"]
        )

    def start(
        self,
        source: DataFrame | Intake,
        interval_seconds: float = POLL_INTERVAL_SECONDS,
    ) -> StreamingQuery:
        return super().start(source, interval_seconds)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._land(filter_new_polls(batch, self.polls, self.late, batch_id), batch_id)

    def _land(self, responses: DataFrame, batch_id: int) -> None:
        self.responses.append(batch_id, responses)
        base_id = F.coalesce("new_base", "base_poll_id")
        lost_id = F.when(
            F.isnull("new_base") & base_id.isNotNull(),
            F.coalesce("lost_poll_id", "new_loss"),
        )
        sync_columns = {
            "base_poll_id": base_id,
            "lost_poll_id": lost_id,
            "in_sync": base_id.isNotNull() & lost_id.isNull(),
        }
        self.polls.upsert(
            batch_id,
            self._track(self.responses.read_batches([batch_id]), batch_id).withColumns(
                sync_columns
            ),
        )

    def _track(self, responses: DataFrame, batch_id: int) -> DataFrame:
        """Return each poll with its feed's prior state: the ``base_poll_id`` and the first ``lost_poll_id`` after it."""
        poll_id = F.col("poll_id")
        new_polls = classify_responses(responses).select(
            poll_id,
            "feed_id",
            "status",
            F.lit(1).alias("n_polls"),
            F.when(is_snapshot() & is_usable(), poll_id).alias("new_base"),
            F.when(~is_snapshot() & is_lost(), poll_id).alias("new_loss"),
        )
        previous_polls = self.polls.read(batch_id).selectExpr(
            "poll_id",
            "feed_id",
            "poll_no n_polls",
            "base_poll_id new_base",
            "lost_poll_id new_loss",
        )
        # The maximum of this struct is the first lost delta after the latest snapshot that has any lost deltas.
        loss_sort_key = F.struct(
            F.coalesce("new_base", "base_poll_id").alias("base"),
            F.bitwise_not("new_loss"),
            "new_loss",
        )
        tracked_polls = Timeline.of(responses, ["feed_id"], ["poll_id"]).chain(
            new_polls.unionByName(previous_polls, allowMissingColumns=True),
            lambda timeline, polls: timeline.scan(
                polls,
                poll_no=running_sum(F.col("n_polls")),
                base_poll_id=last_non_null(F.col("new_base"), inclusive=False),
            ),
            lambda timeline, polls: timeline.scan(
                polls,
                loss=running_max(
                    F.when(F.isnotnull("new_loss"), loss_sort_key), inclusive=False
                ),
            ),
        )
        lost_id = F.when(
            F.col("loss.base") == F.col("base_poll_id"), F.col("loss.new_loss")
        )
        return tracked_polls.filter(F.isnotnull("status")).withColumn(
            "lost_poll_id", lost_id
        )


def choose_request() -> dict[str, Column]:
    """Build request columns from ``base_poll_id`` and ``lost_poll_id``: a delta if in sync, otherwise a snapshot."""
    reason = F.when(F.isnull("base_poll_id"), "start").when(
        F.isnotnull("lost_poll_id"), "lost_delta"
    )
    return {
        "reason": reason,
        "kind": F.when(reason.isNull(), DELTA).otherwise(SNAPSHOT),
        "endpoint": F.when(reason.isNull(), DELTA_ENDPOINT).otherwise(
            SNAPSHOT_ENDPOINT
        ),
    }


class Poller(Landing):
    """Polls every feed once per micro-batch, using ``choose_request``, and persists the responses.

    ``feeds`` has one row per ``feed_id``, with any columns the transport needs, such as ``url``. Requests are logged
    before they are sent; if a batch is interrupted before persisting the responses, its retry requests only snapshots.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        feeds: DataFrame,
        transport: Transport,
        credentials: Callable[[], Credentials] = credentials_from_environment,
        snapshots_only: bool = False,
    ):
        super().__init__(spark, folder)
        if (
            spark.conf.get("spark.speculation", "false") == "true"
            and not transport.repeatable
        ):
            raise ValueError(
                "Turn spark.speculation off: a discarded attempt would swallow a feed's changes."
            )
        self.feeds = feeds
        self.transport = transport
        self.credentials = credentials
        self.snapshots_only = snapshots_only
        self.requests = BatchLog(
            spark,
            f"{folder}/requests",
            f"{feeds.schema.toNullable().toDDL()}, {_CHOICE_SCHEMA}",
        )

    def ticks(self) -> DataFrame:
        """Return a rate stream with one row per micro-batch, to pass to ``start``."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        is_retry = self.requests.has(batch_id)
        self.requests.append(batch_id, self._next_requests(batch_id))
        requests = self.requests.read_batches([batch_id])
        if is_retry or self.snapshots_only:
            requests = requests.withColumns(
                {"kind": F.lit(SNAPSHOT), "endpoint": F.lit(SNAPSHOT_ENDPOINT)}
            )
        self._land(fetch(requests, self.transport, self.credentials), batch_id)

    def _next_requests(self, batch_id: int) -> DataFrame:
        previous_polls = self.polls.read(batch_id)
        last_poll_id = previous_polls.agg(F.max("poll_id")).first()[0] or 0
        requests = (
            number_rows(self.feeds, ["feed_id"], "poll_id")
            .join(
                previous_polls.select("feed_id", "base_poll_id", "lost_poll_id"),
                "feed_id",
                "left",
            )
            .withColumns(
                {"poll_id": F.col("poll_id") + last_poll_id, **choose_request()}
            )
        )
        # Requests are network-bound, so repartition across all cores regardless of data size.
        return requests.repartition(
            self.spark.sparkContext.defaultParallelism, "feed_id"
        )


class RecordedPoller(Landing):
    """A poller that replays a stream of recorded responses, each representing one poll of its feed.

    Each request is derived only from the feed's earlier responses, logged, and sent through the client. Responses are
    replayed as recorded, with their original ``kind``, which allows one batch to contain many polls per feed.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.requests = BatchLog(
            spark, f"{folder}/requests", f"feed_id BIGINT, {_CHOICE_SCHEMA}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        recorded_responses = filter_new_polls(batch, self.polls, self.late, batch_id)
        self.requests.append(
            batch_id,
            self._track(recorded_responses, batch_id).withColumns(choose_request()),
        )
        requests = recorded_responses.join(
            self.requests.read_batches([batch_id]).select("poll_id", "endpoint"),
            "poll_id",
        )
        self._land(fetch_recorded(requests), batch_id)
