"""Models for forecasting a station's next price.

Petrol prices follow local cycles: a sharp rise, then a gradual decline. A key's position in its cycle is the
strongest predictor, so the features describe it, using only the current and earlier price points.
"""

import math
import sys
from collections.abc import Iterable

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions.times import DAY_SECONDS, interval_to_units
from forecourt.operators.prices import (
    RISE_FACTOR,
    filter_plausible_prices,
    build_price_series,
)
from forecourt.operators.timeline import (
    last_non_null,
    next_row,
    previous_row,
    running_count,
    running_min,
    running_sum,
)
from forecourt.schemas import KEY_COLUMNS
from forecourt.sources.folders import materialize

# Default cycle length for keys with fewer than two observed price jumps.
TYPICAL_CYCLE_DAYS = 14

# Fixed bucket splits for the tree's features. Sampled splits would make the model depend on the data's partitioning.
_DAY_BANDS = [
    -5,
    -3,
    -2,
    -1,
    -0.5,
    -0.2,
    -0.05,
    0.05,
    0.1,
    0.2,
    0.5,
    1,
    2,
    3,
    5,
    8,
    11,
    14,
    18,
    25,
]
_CENT_BANDS = [-15, -10, -6, -3, 0, 3, 6, 10, 15, 20, 25, 30]


def forecast_prices(reports: DataFrame, cutoff: str) -> DataFrame:
    """Predict each price point at or after ``cutoff`` from its timestamp and the key's earlier points.

    A regression tree is trained on consecutive price differences, using only points before the cutoff.
    Each key's first point is excluded because it has no history.
    """
    price = F.col("price")
    days_to_next = _interval_to_days(F.col("next_at") - F.col("updated_at"))
    days_overdue = F.col("since_jump") - F.col("cycle")
    day_features = {
        "wait": days_to_next,
        "usual_wait": F.col("usual_wait"),
        "since_jump": F.col("since_jump"),
        "overdue": days_overdue,
        "overdue_by_then": days_overdue + days_to_next,
    }
    cent_features = {
        "below_peak": F.col("peak") - price,
        "above_trough": price - F.col("trough"),
        "above_usual": price - F.col("usual"),
    }
    dataset = _with_bucketized_features(
        _with_bucketized_features(
            _build_price_transitions(reports), day_features, _DAY_BANDS
        ),
        cent_features,
        _CENT_BANDS,
    )
    dataset = _assemble_features(dataset, [*day_features, *cent_features]).withColumn(
        "label", F.col("next_price") - price
    )
    is_train = F.col("next_at") < F.lit(cutoff).cast("timestamp_ntz")
    tree = DecisionTreeRegressor(maxDepth=7, minInstancesPerNode=40, seed=0)
    return _fit_and_predict(
        tree, dataset.filter(is_train), dataset.filter(~is_train), F.col("prediction")
    ).selectExpr(
        *KEY_COLUMNS,
        "next_at AS updated_at",
        "next_price AS price",
        "price AS previous_price",
        "price + estimate AS predicted_price",
    )


def predict_rises(reports: DataFrame, cutoff: str) -> DataFrame:
    """Predict the probability that each point at or after ``cutoff`` is followed by a jump. ``rose`` is the true label.

    A logistic regression is trained only on points whose next point is also before the cutoff.
    """
    price = F.col("price")
    days_since_jump = F.col("since_jump")
    cycle_days = F.coalesce("cycle", F.lit(TYPICAL_CYCLE_DAYS))
    mean_interval = F.coalesce("usual_wait", F.lit(1))
    features = {
        "has_jumped": F.col("peak").isNotNull().cast("double"),
        "log_wait": F.log(mean_interval),
        "chance_cycle_ends_first": _clamp_to_unit_interval(
            F.exp((days_since_jump - cycle_days) / mean_interval)
        ),
        "share_of_cycle": _clamp_to_unit_interval(days_since_jump / cycle_days),
        "share_of_long_cycle": _clamp_to_unit_interval(
            days_since_jump / (1.5 * TYPICAL_CYCLE_DAYS)
        ),
        "share_of_jump_lost": _clamp_to_unit_interval(
            (F.col("peak") - price) / (F.col("peak") - F.col("trough"))
        ),
        "cheapness": _clamp_to_unit_interval(10 * (1 - price / F.col("usual"))),
        "dearness": _clamp_to_unit_interval(10 * (price / F.col("usual") - 1)),
    }
    next_is_jump = F.col("next_price") > RISE_FACTOR * price
    dataset = _assemble_features(
        _with_imputed_features(_build_price_transitions(reports), features, 0.0),
        features,
    )
    dataset = dataset.withColumn("label", next_is_jump.cast("double"))
    cutoff_ts = F.lit(cutoff).cast("timestamp_ntz")
    train_df = dataset.filter(F.col("next_at") < cutoff_ts)
    test_df = dataset.filter(F.col("updated_at") >= cutoff_ts)
    classifier = LogisticRegression(maxIter=20, regParam=1e-4)
    return _fit_and_predict(
        classifier, train_df, test_df, vector_to_array(F.col("probability"))[1]
    ).select(
        *KEY_COLUMNS,
        "updated_at",
        "price",
        next_is_jump.alias("rose"),
        F.col("estimate").alias("rise_probability"),
    )


def _build_price_transitions(reports: DataFrame) -> DataFrame:
    """Pair each point with the next time and price and the key's running statistics. Drop each key's last point."""
    points, key_timeline = build_price_series(filter_plausible_prices(reports))
    updated_at = F.col("updated_at")
    price = F.col("price")
    is_jump = F.coalesce(price > RISE_FACTOR * F.col("before.price"), F.lit(False))
    jump = F.struct(
        updated_at, price.alias("peak"), F.col("before.price").alias("trough")
    )
    with_history = key_timeline.chain(
        points,
        lambda timeline, df: timeline.scan(
            df,
            before=previous_row(price),
            after=next_row(updated_at, price),
            n_points=running_count(),
            price_sum=running_sum(price),
            first_at=running_min(updated_at),
        ),
        lambda timeline, df: timeline.scan(
            df,
            jump=last_non_null(F.when(is_jump, jump)),
            n_jumps=running_sum(is_jump.cast("int")),
            first_jump_at=running_min(F.when(is_jump, updated_at)),
        ),
    )
    transitions = with_history.filter(F.col("after").isNotNull()).select(
        *KEY_COLUMNS,
        updated_at,
        price,
        F.col("after.updated_at").alias("next_at"),
        F.col("after.price").alias("next_price"),
        "jump.peak",
        "jump.trough",
        (F.col("price_sum") / F.col("n_points")).alias("usual"),
        _interval_to_days(updated_at - F.col("jump.updated_at")).alias("since_jump"),
        F.try_divide(
            _interval_to_days(F.col("jump.updated_at") - F.col("first_jump_at")),
            F.col("n_jumps") - 1,
        ).alias("cycle"),
        F.try_divide(
            _interval_to_days(updated_at - F.col("first_at")), F.col("n_points") - 1
        ).alias("usual_wait"),
    )
    return materialize(transitions)


def _with_imputed_features(
    df: DataFrame, features: dict[str, Column], fill_value: float
) -> DataFrame:
    return df.withColumns(
        {
            f"x_{name}": F.coalesce(value, F.lit(fill_value))
            for name, value in features.items()
        }
    )


def _with_bucketized_features(
    df: DataFrame, features: dict[str, Column], splits: list[float]
) -> DataFrame:
    """Add each feature as a bucket index. Nulls get a dedicated bucket."""
    imputed = _with_imputed_features(
        df, {f"raw_{name}": value for name, value in features.items()}, -math.inf
    )
    bucketizer = Bucketizer(
        splitsArray=[[-math.inf, -sys.float_info.max, *splits, math.inf]]
        * len(features),
        inputCols=[f"x_raw_{name}" for name in features],
        outputCols=[f"x_{name}" for name in features],
    )
    return bucketizer.transform(imputed)


def _assemble_features(df: DataFrame, feature_names: Iterable[str]) -> DataFrame:
    return VectorAssembler(
        inputCols=[f"x_{name}" for name in feature_names], outputCol="features"
    ).transform(df)


def _fit_and_predict(
    estimator: Estimator, train_df: DataFrame, test_df: DataFrame, prediction: Column
) -> DataFrame:
    """Fit the model and add ``prediction`` as ``estimate``. If the label is constant, use it instead (0 if there is none)."""
    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return test_df.withColumn("estimate", F.lit(min_label or 0.0))
    return estimator.fit(train_df).transform(test_df).withColumn("estimate", prediction)


def _clamp_to_unit_interval(value: Column) -> Column:
    """Clamp a value to [0, 1], mapping null to 0."""
    return F.least(F.greatest(value, F.lit(0.0)), F.lit(1.0))


def _interval_to_days(interval: Column) -> Column:
    return interval_to_units(interval, "1 second") / DAY_SECONDS
