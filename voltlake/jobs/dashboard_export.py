"""Compute every dashboard panel from the Gold tables and publish the results atomically."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.gold import Gold
from voltlake.operators import dashboard
from voltlake.operators.charts import chart_query
from voltlake.operators.gold import roll_up
from voltlake.sources.releases import BlueGreenReleases, exclusive_run


def panels(gold: Gold) -> dict[str, DataFrame]:
    """Return the DataFrame for each chart, table, tile and filter list, keyed by panel name."""
    vehicle_df = gold.vehicle_rows()
    fleet_df = gold.fleet_rows()
    return {
        "battery_over_time": chart_query(vehicle_df, dashboard.BATTERY_OVER_TIME),
        "events_per_minute": chart_query(vehicle_df, dashboard.EVENTS_PER_MINUTE),
        "speed_trend": dashboard.speed_trend(vehicle_df),
        "rolling_trend": dashboard.rolling_trend(fleet_df),
        "time_grains": roll_up(vehicle_df),
        "recent_vehicle_rows": dashboard.recent_vehicle_rows(vehicle_df),
        "recent_fleet_rows": dashboard.recent_fleet_rows(fleet_df),
        "latest_per_vehicle": dashboard.latest_per_vehicle(vehicle_df),
        "headline_metrics": dashboard.headline_metrics(vehicle_df, fleet_df),
        "filter_values": dashboard.filter_values(vehicle_df),
    }


def export_dashboard(spark: SparkSession, gold: Gold, root: str) -> str:
    """Write one table per panel, publish them as a single release, and return its path."""
    with exclusive_run(spark, root), BlueGreenReleases(
        spark, root
    ).next() as release_path:
        for name, df in panels(gold).items():
            df.write.mode("overwrite").parquet(f"{release_path}/{name}")
    return release_path
