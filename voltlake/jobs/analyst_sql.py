"""Run ad hoc SQL on both Gold tables and save the results as tables or views."""

from pyspark.sql import DataFrame, SparkSession

from voltlake.jobs.gold import FLEET_TABLE, VEHICLE_TABLE, Gold

# A two-step analysis: aggregate by vehicle and day, then compute share and rank within the fleet.
VEHICLE_DAYS_VIEW = "vehicle_days"
VEHICLE_DAYS_SQL = f"""
    SELECT vehicle.vehicle_id,
           date_from_unix_date(int(floor(unix_seconds(vehicle.minute_ts) / 86400))) AS day,
           count(*) AS active_minutes,
           sum(vehicle.event_count) AS events,
           count_if(vehicle.event_count = fleet.total_events) AS solo_minutes
    FROM {VEHICLE_TABLE} AS vehicle JOIN {FLEET_TABLE} AS fleet USING (minute_ts)
    WHERE vehicle.vehicle_id IS NOT NULL
    GROUP BY ALL
"""

# Rank each day's distinct event counts instead of its vehicles to keep window partitions small.
RANKED_VEHICLE_DAYS_SQL = f"""
    WITH fleet_days AS (
        SELECT date_from_unix_date(int(floor(unix_seconds(minute_ts) / 86400))) AS day,
               sum(total_events) AS fleet_events
        FROM {FLEET_TABLE}
        GROUP BY ALL
    ), ranks AS (
        SELECT day, events,
               int(sum(count(*)) OVER (PARTITION BY day ORDER BY events DESC) - count(*) + 1)
                   AS day_rank
        FROM {VEHICLE_DAYS_VIEW}
        GROUP BY day, events
    )
    SELECT vehicle_id, day, active_minutes, events, events / fleet_events AS fleet_share,
           solo_minutes, day_rank
    FROM {VEHICLE_DAYS_VIEW} JOIN ranks USING (day, events) JOIN fleet_days USING (day)
"""


class GoldSqlSession:
    """A Spark SQL session with both Gold tables as temp views under their serving table names."""

    def __init__(self, spark: SparkSession, gold: Gold):
        self.spark = spark
        for name, df in gold.by_name().items():
            df.createOrReplaceTempView(name)

    def query(self, sql: str) -> DataFrame:
        return self.spark.sql(sql)

    def save_view(self, name: str, sql: str) -> None:
        """Register a query as a temp view for later queries in this session."""
        self.query(sql).createOrReplaceTempView(name)

    def save_table(self, name: str, sql: str, path: str | None = None) -> DataFrame:
        """Save a query result as a new catalog table, at ``path`` or in the warehouse."""
        writer = self.query(sql).write
        (writer.option("path", path) if path else writer).saveAsTable(
            name, format="parquet"
        )
        return self.spark.table(name)
