"""Named queries for fleet analytics: vehicle usage, battery metrics and related models."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voltlake.models import low_battery
from voltlake.models.battery_use import fit_battery_use
from voltlake.models.forecast import forecast_events
from voltlake.models.outage_or_sleep import classify_gaps
from voltlake.models.reading_anomalies import score_readings
from voltlake.models.usage_clusters import cluster_vehicles
from voltlake.operators import battery, usage
from voltlake.plans.layers import gold_vehicle_minute
from voltlake.sources.scratch import materialize, create_scratch_dir
from voltlake.sources.tables import SILVER

FORECAST_TRAINING_START = datetime(2026, 3, 2, tzinfo=UTC)
FORECAST_CUTOFF = datetime(2026, 3, 16, 8, tzinfo=UTC)
RISK_CUTOFF = datetime(2026, 3, 11, tzinfo=UTC)


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's trips, with distance, speed and battery used."""
    return usage.sessionize_trips(SILVER.read(spark, data_dir))


def vehicle_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per vehicle: active and moving minutes, closing odometer and miles."""
    return usage.compute_daily_usage(SILVER.read(spark, data_dir))


def fleet_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's last known state as of every full hour."""
    return usage.build_hourly_snapshots(SILVER.read(spark, data_dir))


def charging_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return charging sessions, with charge gained and charging rate."""
    return battery.charging_sessions(SILVER.read(spark, data_dir))


def charging_load_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    period_seconds: int = battery.LOAD_PERIOD_SECONDS,
) -> DataFrame:
    """Return the number of concurrently charging vehicles and their charging load per period."""
    return battery.compute_charging_load(
        charging_sessions(spark, data_dir), period_seconds
    )


def parked_battery_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's battery drain rate while parked and not reporting."""
    return battery.compute_parked_drain(SILVER.read(spark, data_dir))


def battery_drain_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank vehicles by battery used per 100 miles."""
    return battery.rank_vehicles_by_drain(SILVER.read(spark, data_dir))


def vehicle_minute_fill(
    spark: SparkSession,
    data_dir: str,
    *,
    max_hole_minutes: int = battery.MAX_GAP_MINUTES,
) -> DataFrame:
    """Return each vehicle's per-minute battery series with short gaps interpolated."""
    return battery.interpolate_missing_minutes(
        gold_vehicle_minute(spark, data_dir), max_hole_minutes
    )


def battery_curve_simplify(
    spark: SparkSession, data_dir: str, *, tolerance: float = battery.CURVE_TOLERANCE
) -> DataFrame:
    """Downsample each vehicle's battery curve while preserving its shape."""
    return battery.simplify_battery_curves(
        gold_vehicle_minute(spark, data_dir), tolerance
    )


def battery_use_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's actual battery use with a fleet-wide model's prediction."""
    _, comparison_df = fit_battery_use(SILVER.read(spark, data_dir))
    return comparison_df


def fleet_events_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_from: datetime = FORECAST_TRAINING_START,
    cutoff: datetime = FORECAST_CUTOFF,
) -> DataFrame:
    """Forecast ten hours of event counts with an 80 % prediction interval, alongside actuals."""
    return forecast_events(SILVER.read(spark, data_dir), train_from, cutoff)


def vehicle_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vehicle to one of four usage clusters."""
    return cluster_vehicles(SILVER.read(spark, data_dir))


def low_battery_risk(
    spark: SparkSession, data_dir: str, *, cutoff: datetime = RISK_CUTOFF
) -> DataFrame:
    """Predict the probability of low battery within a day, for hours after the training cutoff."""
    examples_df = materialize(
        low_battery.build_hourly_examples(SILVER.read(spark, data_dir))
    )
    model_path = f"{create_scratch_dir(spark, 'risk')}/model"
    low_battery.train_risk_model(examples_df, cutoff, model_path)
    return low_battery.score_risk(examples_df, cutoff, model_path)


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading against its vehicle's baseline."""
    return score_readings(SILVER.read(spark, data_dir))


def outage_or_sleep_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each telemetry gap as an outage or normal vehicle sleep."""
    return classify_gaps(SILVER.read(spark, data_dir))
