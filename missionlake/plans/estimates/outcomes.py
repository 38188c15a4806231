"""Predict launch success, landing success and launch delay with models trained on launches before a cutoff."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from missionlake.functions.instants import MICROS_PER_DAY, elapsed, instant_sql
from missionlake.operators.additive import LINEAR, LOGISTIC, AdditiveModel
from missionlake.runtime.scratch import materialize_with_count
from missionlake.sources import inputs
from missionlake.sources.launches import select_dated_launches

CUTOFF = "2023-01-01"

_MIN_PROBABILITY = 1e-4


def success_probabilities(launches: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the success probability of each launch on or after the cutoff from rocket, static fire and date."""
    features = select_dated_launches(
        launches, "id", "success", "rocket", "static_fire_date_utc"
    ).select(
        "id",
        "success",
        "rocket",
        F.isnotnull("static_fire_date_utc").alias("test_fired"),
        *_time_features(cutoff),
    )
    scored = _with_probability(
        features, "success", traits=["rocket", "test_fired"], trends=["years"]
    )
    return scored.select(
        "id", "success", F.col("probability").alias("success_probability")
    )


def landing_probabilities(launches: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predict landing probability for attempts on or after the cutoff from type, rocket, flight count and date."""
    core_fields = (
        f"cores.{name}"
        for name in ("landing_attempt", "landing_success", "landing_type", "flight")
    )
    features = (
        select_dated_launches(launches, "id", "rocket", *core_fields)
        .select(
            "id",
            "rocket",
            "launch_time",
            F.posexplode("cores").alias("core_index", "core"),
        )
        .filter("core.landing_attempt")
        .select(
            F.col("id").alias("launch_id"),
            "core_index",
            "core.landing_success",
            "core.landing_type",
            "rocket",
            F.expr("round(log2(greatest(core.flight, 1)), 1)").alias("experience"),
            *_time_features(cutoff),
        )
    )
    scored = _with_probability(
        features, "landing_success", ["landing_type", "rocket"], ["experience", "years"]
    )
    return scored.select(
        "launch_id",
        "core_index",
        "landing_success",
        F.col("probability").alias("landing_probability"),
    )


def delay_predictions(launches: DataFrame, cutoff: str = CUTOFF) -> DataFrame:
    """Predict the seconds between static fire and each launch on or after the cutoff from rocket, pad and crew.

    Effects are multiplicative and fitted to the median of each feature combination, which is robust to outliers.
    """
    categorical_cols = ["rocket", "launchpad", "crewed"]
    features, row_count = materialize_with_count(
        select_dated_launches(
            launches, "id", "launch_delay_seconds", "rocket", "launchpad", "crew"
        )
        .filter("launch_delay_seconds > 0")
        .select(
            "id",
            "launch_delay_seconds",
            *categorical_cols[:2],
            F.expr("array_size(crew) > 0 AS crewed"),
            *_time_features(cutoff),
        )
    )
    log_median = F.log(F.percentile_approx("launch_delay_seconds", 0.5))
    model = AdditiveModel(
        features.filter("is_past"), log_median, categorical_cols, [], LINEAR
    )
    log_predictions = model.predict(features.filter("NOT is_past"), row_count)
    return log_predictions.select(
        "id", "launch_delay_seconds", F.exp("prediction").alias("predicted_seconds")
    )


def _time_features(cutoff: str) -> list[Column]:
    """Return ``is_past`` (before the cutoff) and the ``years`` from cutoff to launch, in quarter-year steps."""
    cutoff_time = instant_sql(f"'{cutoff}'")
    quarters = elapsed(cutoff_time, "launch_time", 365 * MICROS_PER_DAY // 4)
    return [
        F.expr(f"launch_time < {cutoff_time}").alias("is_past"),
        (quarters / 4).alias("years"),
    ]


def _with_probability(
    df: DataFrame, label_col: str, traits: Sequence[str], trends: Sequence[str]
) -> DataFrame:
    success_rate = F.avg(F.col(label_col).cast("double"))
    df, row_count = materialize_with_count(df)
    model = AdditiveModel(
        df.filter(f"is_past AND {label_col} IS NOT NULL"),
        success_rate,
        traits,
        trends,
        LOGISTIC,
    )
    scored = model.predict(df.filter("NOT is_past"), row_count)
    probability = F.coalesce("prediction", F.lit(0.5))
    clipped = F.least(
        F.greatest(probability, F.lit(_MIN_PROBABILITY)), F.lit(1 - _MIN_PROBABILITY)
    )
    return scored.withColumn("probability", clipped)


def predict_launch_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a launch success model on launches before 2023 and score the later ones."""
    return success_probabilities(inputs.raw_launches(spark, data_dir))


def predict_landing_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a core landing success model on attempts before 2023 and score the later ones."""
    return landing_probabilities(inputs.raw_launches(spark, data_dir))


def predict_launch_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the delay from static fire to launch on launches before 2023 and score the later ones."""
    return delay_predictions(inputs.raw_launches(spark, data_dir))
