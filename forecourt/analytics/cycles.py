"""Price cycle detection. A cycle is a sharp rise to a peak followed by a gradual decline to a trough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.operators.prices import RISE_FACTOR

# Days for a price jump to propagate through a market, and therefore the shortest detectable cycle.
JUMP_DAYS = 4


def find_cycles(daily_prices: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Summarise the price cycles of each series. Expects one ``price`` per series and ``price_date``.

    A peak is a local maximum above ``RISE_FACTOR`` times its trough, the minimum of the preceding ``JUMP_DAYS`` days.
    ``cycle_days`` is the median time between troughs, and ``next_cheap_date`` is the first trough expected
    after the series ends. A series with fewer than two troughs has ``n_cycles`` 0 and null for all other metrics.
    """
    day, price = F.col("price_date"), F.col("price")
    series_window = Window.partitionBy(*key_cols)
    date_window = series_window.orderBy(F.unix_date(day))
    lookback = date_window.rangeBetween(-JUMP_DAYS, -1)
    lookahead = date_window.rangeBetween(0, JUMP_DAYS)
    # Break ties on the minimum price by taking the latest date.
    trough = F.min(F.struct(price, (-F.unix_date(day)).alias("recency"), day)).over(
        lookback
    )
    is_local_max = (price > F.max(price).over(lookback)) & (
        price >= F.max(price).over(lookahead)
    )
    date_bounds = {
        "first_date": F.min(day).over(series_window),
        "last_date": F.max(day).over(series_window),
    }
    with_extrema = daily_prices.withColumns(
        {"trough": trough, "is_top": is_local_max, **date_bounds}
    )

    trough_date = F.col("trough.price_date")
    # A series may begin in the middle of a jump, so its first day does not count as a trough.
    is_jump = (price > RISE_FACTOR * F.col("trough.price")) & (
        trough_date > F.col("first_date")
    )
    peak = F.when(F.col("is_top") & is_jump, F.struct(day, price, "trough"))
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_trough = F.last("peak.trough.price_date", ignorenulls=True).over(
        preceding_window
    )
    with_gaps = with_extrema.withColumn("peak", peak).withColumn(
        "gap", F.datediff("peak.trough.price_date", prev_trough)
    )
    # Retain non-peak days as nulls so that every series appears in the output.
    cycles = (
        with_gaps.select(*key_cols, "last_date", "gap", "peak.*")
        .groupBy(*key_cols, "last_date")
        .agg(
            F.count("gap").alias("n_cycles"),
            F.median("gap").alias("cycle_days"),
            F.sort_array(F.collect_list(day)).alias("peak_dates"),
            F.sort_array(F.collect_list(trough_date)).alias("trough_dates"),
            F.avg(price).alias("mean_peak_price"),
            F.avg("trough.price").alias("mean_trough_price"),
        )
    )
    last_trough = F.array_max("trough_dates")
    cycle_days = F.col("cycle_days")
    cycles_ahead = F.floor(F.datediff("last_date", last_trough) / cycle_days) + 1
    next_trough_date = F.date_add(
        last_trough, F.ceil(cycles_ahead * cycle_days).cast("int")
    )
    cycles = cycles.withColumn("next_cheap_date", next_trough_date).drop("last_date")
    metric_cols = (
        name for name in cycles.columns if name not in (*key_cols, "n_cycles")
    )
    return cycles.withColumns(
        {name: F.when(F.col("n_cycles") > 0, F.col(name)) for name in metric_cols}
    )
