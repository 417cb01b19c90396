"""Filter duplicate and late polls for jobs that require ascending poll order per feed."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.operators.joins import lookup
from forecourt.sources.batch_log import BatchLog
from forecourt.sources.keyed_table import KeyedTable

_log = logging.getLogger(__name__)


def filter_new_polls(
    responses: DataFrame, polls: KeyedTable, late_log: BatchLog, batch_id: int
) -> DataFrame:
    """Return the responses newer than their feed's latest poll recorded in ``polls`` before this batch.

    Older responses found in the history of ``polls`` are dropped as duplicates. The rest are too late to apply and
    are written to ``late_log`` with a warning, since raising an error would block the stream permanently.
    """
    if polls.is_blank(batch_id):
        return responses
    latest_polls = polls.read(batch_id).selectExpr("feed_id", "poll_id AS _newest")
    joined = lookup(responses, latest_polls, ["feed_id"], "left")
    is_stale = F.coalesce(F.col("poll_id") <= F.col("_newest"), F.lit(False))
    if joined.filter(is_stale).isEmpty():
        return responses
    late_log.append(
        batch_id,
        joined.filter(is_stale).join(
            polls.history(batch_id).select("poll_id"), "poll_id", "left_anti"
        ),
    )
    if n_late := late_log.read_batches([batch_id]).count():
        _log.warning(
            "%d polls came after later ones of their feeds. They are in %s.",
            n_late,
            late_log.folder(batch_id),
        )
    return joined.filter(~is_stale).select(*responses.columns)
