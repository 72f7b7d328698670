"""Evaluate a table of saved chart definitions against the stored per-vehicle Gold table.

The definitions stay in a DataFrame, so the query plan does not grow with the number of charts. Gold
is first rolled up to each granularity the charts require. Each chart is then joined only to its own
granularity, so it matches barely more rows than it has output points.
"""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake import schemas
from voltlake.functions.columns import case_when, all_not_null
from voltlake.functions.times import DAY, MINUTE, floor_time
from voltlake.operators.charts import AGGREGATES
from voltlake.operators.gold import GRAINS, VEHICLE_KEY
from voltlake.operators.joins import join_lookup
from voltlake.operators.ranking import top_n_per_group

log = logging.getLogger(__name__)

METRIC_COLUMNS = [
    name for name in schemas.VEHICLE_MINUTES_SCHEMA.names if name not in VEHICLE_KEY
]

# A cell is a partial aggregate of one metric over Gold rows. Map each field to its merge function.
_CELL_AGGS = {
    "total": F.sum,
    "known": F.sum,
    "size": F.sum,
    "lowest": F.min,
    "highest": F.max,
}


def _validation_errors() -> Column:
    """Return an array of a chart definition's validation errors, empty if it is valid."""
    grain, aggregate, column = map(
        F.col, ("time_grain", "metric_aggregate", "metric_column")
    )
    errors = F.array(
        F.when(~grain.isin(*GRAINS), F.format_string("unknown time grain '%s'", grain)),
        F.when(aggregate.isNull(), "missing aggregate"),
        F.when(
            ~aggregate.isin(*AGGREGATES),
            F.format_string("unknown aggregate '%s'", aggregate),
        ),
        F.when(column.isNull() & ~aggregate.eqNullSafe("COUNT"), "missing column"),
        F.when(
            ~column.isin(METRIC_COLUMNS), F.format_string("unknown column '%s'", column)
        ),
    )
    return F.array_compact(errors)


def find_invalid_definitions(definitions_df: DataFrame) -> DataFrame:
    """Return the invalid charts, with their validation errors in ``problems``."""
    validated_df = definitions_df.select(
        "chart_id", "chart_name", _validation_errors().alias("problems")
    )
    return validated_df.filter(F.size("problems") > 0)


def log_invalid_definitions(definitions_df: DataFrame) -> None:
    """Log a warning for every chart that :func:`evaluate_charts` will skip."""
    for chart_id, name, errors in find_invalid_definitions(
        definitions_df
    ).toLocalIterator():
        log.warning("chart %s (%s) is invalid: %s", chart_id, name, "; ".join(errors))


def _prepare_valid_charts(definitions_df: DataFrame) -> DataFrame:
    """Apply defaults to valid charts and explode their vehicles into ``pick``; null means all."""
    vehicle_ids = F.array_distinct(F.array_compact("vehicle_ids"))
    vehicle_filter = F.when(F.size("vehicle_ids") > 0, vehicle_ids).otherwise(
        F.array(F.lit(None))
    )
    return definitions_df.filter(F.size(_validation_errors()) == 0).select(
        "chart_id",
        "time_grain",
        "time_from",
        "time_to",
        "metric_aggregate",
        F.coalesce("metric_column", F.lit("event_count")).alias("metric_column"),
        F.coalesce("by_vehicle", F.lit(False)).alias("by_vehicle"),
        F.coalesce("order_desc", F.lit(True)).alias("order_desc"),
        F.when(F.col("row_limit") > 0, F.col("row_limit")).alias("row_limit"),
        F.explode(vehicle_filter).alias("pick"),
    )


def _single_row_cell(value: Column) -> dict[str, Column]:
    """Return the cell fields for a single Gold row."""
    counts = {"known": value.isNotNull().cast("int"), "size": F.lit(1)}
    return dict.fromkeys(_CELL_AGGS, value.cast("double")) | counts


def _build_row_level_cells(
    vehicle_gold_df: DataFrame, charts_df: DataFrame
) -> DataFrame:
    """Join each Gold row, as a cell, to the charts that select its vehicle or all vehicles."""
    join_key = F.explode(F.array_distinct(F.array(F.lit(None), "vehicle_id")))
    value = case_when("metric_column", {name: F.col(name) for name in METRIC_COLUMNS})
    joined_df = join_lookup(
        vehicle_gold_df.withColumn("pick", join_key), charts_df, ["pick"], "weight"
    )
    return joined_df.withColumns(_single_row_cell(value))


def _build_rollup_cells(
    vehicle_gold_df: DataFrame, charts_df: DataFrame, steps: list[int]
) -> DataFrame:
    """Build per-vehicle cells for each interval in ``steps`` (seconds); the minute step is fleet-wide.

    A period in which any chart's time range starts or ends stays at minute granularity.
    """
    step, minute = F.col("step"), F.col("minute_ts")
    bounds_df = charts_df.select(
        step, F.explode(F.array("time_from", "time_to")).alias("minute_ts")
    )
    period = floor_time(minute, step).alias("period")
    partial_periods_df = bounds_df.filter(minute != period).select(
        step, period, F.lit(True).alias("is_cut")
    )

    def aggregate_metric(name: str) -> Column:
        agg_exprs = (
            _CELL_AGGS[field](value).alias(field)
            for field, value in _single_row_cell(F.col(name)).items()
        )
        return F.struct(F.lit(name).alias("metric_column"), *agg_exprs)

    cells_df = (
        vehicle_gold_df.withColumn("step", F.explode(F.lit(steps)))
        .select("*", period)
        .join(partial_periods_df.distinct(), ["step", "period"], "left")
        .groupBy(
            step,
            F.when(step > MINUTE, F.col("vehicle_id")).alias("vehicle_id"),
            F.when(F.col("is_cut"), minute)
            .otherwise(F.col("period"))
            .alias("minute_ts"),
        )
        .agg(F.array(*map(aggregate_metric, METRIC_COLUMNS)).alias("cells"))
        .select(step, *VEHICLE_KEY, F.inline("cells"))
    )
    return join_lookup(cells_df, charts_df, ["step", "metric_column"], "weight")


def _with_rollup_step(charts_df: DataFrame) -> DataFrame:
    """Add each chart's rollup interval as ``step``, or null if it needs row-level Gold data."""
    grain_seconds = F.coalesce(
        case_when("time_grain", {grain: F.lit(GRAINS[grain]) for grain in GRAINS}),
        F.lit(DAY),
    )
    step = F.when(~F.col("by_vehicle"), MINUTE).when(
        grain_seconds > MINUTE, grain_seconds
    )
    # Join weight: a fleet-wide chart matches every row; a single vehicle is negligible next to that.
    is_fleet_wide = F.isnull("pick")
    return charts_df.withColumns(
        {"step": F.when(is_fleet_wide, step), "weight": is_fleet_wide.cast("int")}
    )


def _aggregate_chart_points(cells_df: DataFrame) -> DataFrame:
    minute, start, end = map(F.col, ("minute_ts", "time_from", "time_to"))
    buckets = {grain: floor_time(minute, seconds) for grain, seconds in GRAINS.items()}
    metrics = {
        "SUM": F.col("total"),
        "MIN": F.col("lowest"),
        "MAX": F.col("highest"),
        "AVG": F.try_divide("total", "known"),
        "COUNT": F.col("size"),
    }
    return (
        cells_df.filter(
            (start.isNull() | (minute >= start)) & (end.isNull() | (minute < end))
        )
        .groupBy(
            "chart_id",
            "metric_aggregate",
            "order_desc",
            "row_limit",
            case_when("time_grain", buckets).alias("bucket_ts"),
            F.when(F.col("by_vehicle"), F.col("vehicle_id")).alias("vehicle_id"),
        )
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in _CELL_AGGS.items()))
        .withColumn("metric_value", case_when("metric_aggregate", metrics))
    )


def evaluate_charts(vehicle_gold_df: DataFrame, definitions_df: DataFrame) -> DataFrame:
    """Compute each valid chart's points: ``chart_id``, ``bucket_ts``, ``vehicle_id`` and the value.

    Metrics are unweighted aggregates over Gold rows. Ties at a chart's row limit are broken by
    earliest bucket, then lowest vehicle id, nulls last. Charts without a limit are never sorted.
    """
    charts_df = _with_rollup_step(_prepare_valid_charts(definitions_df))
    steps, max_row_limit = charts_df.agg(
        F.collect_set("step"), F.max("row_limit")
    ).first()
    cells_df = _build_row_level_cells(
        vehicle_gold_df, charts_df.filter(F.isnull("step"))
    )
    if steps:
        rollup_df = _build_rollup_cells(
            vehicle_gold_df, charts_df.filter(all_not_null("step")), sorted(steps)
        )
        cells_df = cells_df.unionByName(rollup_df, allowMissingColumns=True)
    points_df = _aggregate_chart_points(cells_df)
    point_keys = ["bucket_ts", "vehicle_id"]
    if max_row_limit:
        sort_order = [
            F.when(F.col("order_desc"), F.col("metric_value")).desc_nulls_last(),
            *map(F.asc_nulls_last, ("metric_value", *point_keys)),
        ]
        limited_df = points_df.filter(all_not_null("row_limit"))
        limit = F.col("row_limit")
        top_n_df = top_n_per_group(
            limited_df,
            "chart_id",
            sort_order,
            limit,
            max_row_limit,
            identity=point_keys,
        )
        points_df = points_df.filter(limit.isNull()).unionByName(top_n_df)
    return points_df.select("chart_id", *point_keys, "metric_value")
