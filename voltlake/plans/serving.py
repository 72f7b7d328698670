"""Named queries that serve the dashboard from Gold computed on demand.

Each query computes only the subset of Gold it needs. If Gold is already persisted, use
:mod:`voltlake.jobs.dashboard_export` or call the operators directly.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from voltlake.operators import dashboard, gold, saved_charts
from voltlake.operators.charts import Chart, chart_query
from voltlake.plans.layers import gold_fleet_minute, gold_vehicle_minute
from voltlake.sources.scratch import materialize
from voltlake.sources.tables import SAVED_CHARTS, SILVER

# Example dashboard filter values.
ZOOM_FROM = datetime(2026, 3, 5, 6, 0, 30, tzinfo=UTC)
ZOOM_TO = datetime(2026, 3, 9, 20, tzinfo=UTC)
SELECTED_VEHICLES = ("veh-5bd1e995", "veh-fa096346", "veh-9840dcf7", "veh-retired")

_BOTH_METRICS = (dashboard.LOWEST_BATTERY, dashboard.TOTAL_EVENTS)


def _load_fleet_minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate Gold metrics by minute. Fleet-wide minimums and sums need no shuffle by vehicle."""
    return gold.aggregate_minute_metrics(SILVER.read(spark, data_dir))


def chart_battery_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's minimum battery level per minute for the battery line chart."""
    return chart_query(
        _load_fleet_minute_metrics(spark, data_dir), dashboard.BATTERY_OVER_TIME
    )


def chart_events_per_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event counts per minute for the ingestion bar chart."""
    return chart_query(
        _load_fleet_minute_metrics(spark, data_dir), dashboard.EVENTS_PER_MINUTE
    )


def chart_time_range(
    spark: SparkSession,
    data_dir: str,
    *,
    time_from: datetime | None = ZOOM_FROM,
    time_to: datetime | None = ZOOM_TO,
) -> DataFrame:
    """Return the battery and ingestion chart data, filtered to a time range."""
    chart = Chart(_BOTH_METRICS, time_from=time_from, time_to=time_to)
    silver_df = gold.filter_minute_range(
        SILVER.read(spark, data_dir), time_from, time_to
    )
    return chart_query(gold.aggregate_minute_metrics(silver_df), chart)


def chart_vehicle_filter(
    spark: SparkSession,
    data_dir: str,
    *,
    vehicle_ids: Sequence[str] = SELECTED_VEHICLES,
) -> DataFrame:
    """Return the battery and ingestion chart data, filtered to the selected vehicles."""
    chart = Chart(_BOTH_METRICS, vehicle_ids=vehicle_ids)
    return chart_query(gold_vehicle_minute(spark, data_dir), chart)


def chart_speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average speed, maximum speed and minimum battery level per minute."""
    return dashboard.speed_trend(gold_vehicle_minute(spark, data_dir))


def chart_time_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute metrics to hourly and daily grains, per vehicle and for the fleet."""
    return gold.roll_up(gold.to_single_event_metrics(SILVER.read(spark, data_dir)))


def chart_pivot_by_vehicle(
    spark: SparkSession,
    data_dir: str,
    *,
    vehicle_ids: Sequence[str] = SELECTED_VEHICLES,
) -> DataFrame:
    """Pivot the battery chart data to one column per selected vehicle."""
    return dashboard.pivot_by_vehicle(gold_vehicle_minute(spark, data_dir), vehicle_ids)


def saved_charts_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points of every valid saved chart, and log invalid definitions."""
    definitions_df = SAVED_CHARTS.read(spark, data_dir)
    saved_charts.log_invalid_definitions(definitions_df)
    gold_df = materialize(gold_vehicle_minute(spark, data_dir))
    return saved_charts.evaluate_charts(gold_df, definitions_df)


def table_vehicle_recent(
    spark: SparkSession, data_dir: str, *, limit: int = dashboard.TABLE_ROW_LIMIT
) -> DataFrame:
    """Return the most recent per-vehicle Gold rows."""
    recent_df = gold.filter_latest_minutes(SILVER.read(spark, data_dir), limit)
    return dashboard.recent_vehicle_rows(
        gold.aggregate_vehicle_minutes(recent_df), limit
    )


def table_fleet_recent(
    spark: SparkSession, data_dir: str, *, limit: int = dashboard.TABLE_ROW_LIMIT
) -> DataFrame:
    """Return the most recent fleet minute metrics."""
    return dashboard.recent_fleet_rows(gold_fleet_minute(spark, data_dir), limit)


def gold_headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Gold row counts and total events for the KPI tiles."""
    return dashboard.headline_metrics(gold_vehicle_minute(spark, data_dir))


def latest_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest minute metrics for each vehicle."""
    return gold.aggregate_vehicle_minutes(
        gold.filter_latest_minute_per_vehicle(SILVER.read(spark, data_dir))
    )


def filter_values(
    spark: SparkSession,
    data_dir: str,
    *,
    columns: Sequence[str] = dashboard.FILTER_COLUMNS,
) -> DataFrame:
    """Return the available values for the dashboard filters."""
    return dashboard.filter_values(gold_vehicle_minute(spark, data_dir), columns)


def fleet_rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet minute metrics with trailing-hour aggregates, a running total and prior-week values."""
    return dashboard.rolling_trend(gold_fleet_minute(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet activity by weekday and hour of day."""
    return dashboard.weekday_hour_heatmap(SILVER.read(spark, data_dir))
