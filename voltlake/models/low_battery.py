"""Train a model to predict low battery within a day, and score out-of-sample hours."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import is_true
from voltlake.functions.times import (
    HOUR,
    WEEK,
    as_utc,
    add_seconds,
    time_bucket,
    time_bucket_start,
)
from voltlake.models.classifier import fit_classifier, with_probability
from voltlake.operators.readings import filter_attributable_rows

LOW_PERCENT = 20
HORIZON_HOURS = 24

# Typical feature values per class: (battery stays above the threshold, battery goes low).
_ARCHETYPES = {"headroom": (1.0, 0.0), "closeness": (0.0, 1.0), "low_habit": (0.0, 0.5)}
_REGULARIZATION = 0.02


def build_hourly_examples(silver: DataFrame) -> DataFrame:
    """Build features and the ``went_low`` label for each vehicle-hour that is not already low.

    Features use no future data: ``headroom`` is the charge above the threshold, ``closeness`` rises
    steeply near it, and ``low_habit`` is the fraction of low-battery hours in the past week. Rows
    are aggregated by hour first, so window size is bounded regardless of reporting frequency.
    """
    hourly_battery = (
        filter_attributable_rows(silver)
        .groupBy("vehicle_id", time_bucket("event_ts", HOUR).alias("hour"))
        .agg(F.min("battery_percent").alias("min_battery_percent"))
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("hour")
    horizon_window = vehicle_window.rangeBetween(1, HORIZON_HOURS)
    past_week_window = vehicle_window.rangeBetween(-WEEK // HOUR, 0)
    battery = F.col("min_battery_percent")
    margin = battery - LOW_PERCENT
    return hourly_battery.select(
        "vehicle_id",
        time_bucket_start(F.col("hour"), HOUR).alias("hour_ts"),
        "min_battery_percent",
        is_true(F.min(battery).over(horizon_window) < LOW_PERCENT).alias("went_low"),
        (margin / (100 - LOW_PERCENT)).alias("headroom"),
        F.exp(-margin / 10).alias("closeness"),
        F.avg((margin < 0).cast("int")).over(past_week_window).alias("low_habit"),
    ).filter(battery >= LOW_PERCENT)


def train_risk_model(examples: DataFrame, cutoff: datetime, model_path: str) -> None:
    """Train on examples whose label was known by ``cutoff`` and save to a new directory."""
    is_label_known = add_seconds("hour_ts", (HORIZON_HOURS + 1) * HOUR) <= F.lit(
        as_utc(cutoff)
    )
    model = fit_classifier(
        examples.filter(is_label_known), "went_low", _ARCHETYPES, _REGULARIZATION
    )
    model.save(model_path)


def score_risk(examples: DataFrame, since: datetime, model_path: str) -> DataFrame:
    """Predict ``risk`` with the saved model for every example at or after ``since``."""
    recent = examples.filter(F.col("hour_ts") >= F.lit(as_utc(since)))
    return with_probability(recent, PipelineModel.load(model_path), "risk").drop(
        *_ARCHETYPES
    )
