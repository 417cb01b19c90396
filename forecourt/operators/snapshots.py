"""Diff and reconcile consecutive snapshots of a feed. Inputs are the prices from usable responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.cleaning import drop_missing_keys
from forecourt.operators.dedup import keep_latest
from forecourt.operators.merge import DELETE, INSERT, UNCHANGED, UPDATE, diff_states
from forecourt.operators.responses import POLL_COLUMNS, is_snapshot
from forecourt.operators.timeline import Timeline, last_non_null
from forecourt.schemas import ARRIVAL_ORDER, KEY_COLUMNS, PRICE_FIELDS
from forecourt.sources.folders import materialize


def diff_snapshots(prices: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots of each feed."""
    intervals, diff = _replay_and_compare(prices.filter(is_snapshot()))
    return intervals.drop("n_deltas").join(
        diff.filter(F.col("op") != UNCHANGED), "poll_id"
    )


def reconcile(prices: DataFrame) -> DataFrame:
    """Count each snapshot's matching and mismatched keys against the previous snapshot plus intervening deltas."""
    intervals, diff = _replay_and_compare(prices)
    op_by_metric = {
        "n_matching": UNCHANGED,
        "n_different": UPDATE,
        "n_missed": INSERT,
        "n_withdrawn": DELETE,
    }
    count_exprs = (
        F.count_if(F.col("op") == op).alias(name) for name, op in op_by_metric.items()
    )
    counts = diff.groupBy("poll_id").agg(*count_exprs)
    return intervals.join(counts, "poll_id", "left").fillna(0, list(op_by_metric))


def _replay_and_compare(prices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the poll interval before each snapshot, and the diff from its replayed state to that snapshot.

    Each feed's first snapshot is skipped.
    """
    prices = materialize(prices)
    snapshot_id = F.when(is_snapshot(), F.col("poll_id"))
    polls = Timeline.of(prices, ["feed_id"], ["poll_id"]).scan(
        prices.select(*POLL_COLUMNS).distinct(),
        base=last_non_null(snapshot_id),
        target=last_non_null(snapshot_id, backward=True, inclusive=False),
    )
    replay_polls = materialize(polls.dropna(subset=["base", "target"]))
    intervals = replay_polls.groupBy(
        F.col("target").alias("poll_id"), "feed_id", F.col("base").alias("prev_poll_id")
    ).agg(F.count_if(~is_snapshot()).alias("n_deltas"))

    def build_state(source_polls: DataFrame) -> DataFrame:
        joined = (
            drop_missing_keys(prices)
            .select(*ARRIVAL_ORDER, *PRICE_FIELDS)
            .join(source_polls, "poll_id")
        )
        return keep_latest(joined, ["target", *KEY_COLUMNS], ARRIVAL_ORDER).select(
            F.col("target").alias("poll_id"), *PRICE_FIELDS
        )

    replayed_state = build_state(replay_polls.select("poll_id", "target"))
    snapshot_state = build_state(
        replay_polls.filter(is_snapshot()).selectExpr("target AS poll_id", "target")
    )
    return intervals, diff_states(
        replayed_state, snapshot_state, ["poll_id", *KEY_COLUMNS]
    )
