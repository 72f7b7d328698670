"""Estimate and correct vehicle clock skew relative to the gateway clock.

Ingestion latency can only make a reading look older, so the lowest-latency readings show how far
ahead a vehicle's clock runs. This offset, the *lead*, is estimated per ingestion date from a high
quantile with a minimum row count, so that an outlier cannot shift valid timestamps. A slow clock is
indistinguishable from latency and is not corrected. A *glitch* is a single timestamp that neither
the lead nor latency can explain, such as one from an unset clock.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import is_true, all_not_null
from voltlake.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    seconds_between,
    utc_date,
)
from voltlake.operators.joins import join_lookup
from voltlake.sources.scratch import materialize

MAX_DRIFT_SECONDS = HOUR
MAX_DELAY_SECONDS = 365 * DAY
# Minimum support for a lead: the count and the fraction (one in N) of rows at or above it.
MIN_SUPPORT_ROWS = 3
SUPPORT_ONE_IN = 20

_CLOCK_KEY = ["vehicle_id", "day"]


def _with_clock_lead(silver: DataFrame) -> DataFrame:
    row_lead = F.floor(seconds_between("ingest_ts", "event_ts"))
    return silver.withColumns({"day": utc_date("ingest_ts"), "own_lead": row_lead})


def _is_glitch(lead: Column) -> Column:
    return is_true(
        ~F.col("own_lead").between(-MAX_DELAY_SECONDS, lead + MAX_DRIFT_SECONDS)
    )


def _estimate_daily_offsets(silver: DataFrame) -> DataFrame:
    """Estimate the clock lead per vehicle and day from a histogram of row leads in whole seconds.

    The majority's lead distinguishes a clock that is consistently hours ahead from a glitching one.
    Rows with a null or empty vehicle id come from many clocks, so no lead is estimated for them.
    """
    row_lead = F.col("own_lead")
    bin_count = F.col("count")
    day_window = Window.partitionBy(*_CLOCK_KEY)

    def lead_if_supported(is_eligible: Column, support_one_in: int) -> Column:
        row_count = F.sum(F.when(is_eligible & (F.col("vehicle_id") != ""), bin_count))
        support = row_count.over(day_window.orderBy(row_lead.desc()))
        has_support = (support >= MIN_SUPPORT_ROWS) & (
            support * support_one_in > row_count.over(day_window)
        )
        return F.when(has_support, row_lead)

    max_supported_lead = F.greatest(F.max("reached").over(day_window), F.lit(0))
    is_valid = all_not_null("own_lead") & ~_is_glitch(F.col("lead_seconds"))
    histogram = (
        _with_clock_lead(silver)
        .groupBy(*_CLOCK_KEY, "own_lead")
        .count()
        .withColumn("reached", lead_if_supported(row_lead >= -MAX_DELAY_SECONDS, 2))
        .withColumn("lead_seconds", max_supported_lead)
        .withColumn("reached", lead_if_supported(is_valid, SUPPORT_ONE_IN))
        .withColumn("lead_seconds", max_supported_lead)
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, bin_count).otherwise(0))

    return histogram.groupBy(*_CLOCK_KEY).agg(
        F.sum(bin_count).alias("row_count"),
        count_rows_where(is_valid & (row_lead > 0)).alias("ahead_rows"),
        count_rows_where(_is_glitch(F.col("lead_seconds"))).alias("glitch_rows"),
        F.max("lead_seconds").alias("lead_seconds"),
    )


def compute_clock_offsets(silver: DataFrame) -> DataFrame:
    """Compute clock lead and future-dated and glitched row counts per vehicle and ingestion date."""
    return _estimate_daily_offsets(silver.filter(all_not_null("vehicle_id")))


def repair_clocks(silver: DataFrame) -> DataFrame:
    """Correct ``event_ts`` in Silver, adding the original ``reported_ts`` and the ``repair`` type.

    Rows from a fast clock are 'shifted' back by the same offset, preserving their spacing. If the
    lead exceeds an hour, rows with a much smaller lead fall before or after the fault and are left
    unchanged. Glitched or missing timestamps are replaced with the ingestion time ('from_arrival').
    Unchanged rows have a null repair.
    """
    leads = materialize(
        _estimate_daily_offsets(silver).select(*_CLOCK_KEY, "row_count", "lead_seconds")
    )
    lead = F.col("lead_seconds")
    use_ingest_ts = _is_glitch(lead) | (
        F.isnull("event_ts") & all_not_null("ingest_ts")
    )
    is_unaffected = (lead > MAX_DRIFT_SECONDS) & (
        F.col("own_lead") < MAX_DRIFT_SECONDS // 2
    )
    correction = F.when(is_unaffected, 0).otherwise(lead) * MICROS_PER_SECOND
    shifted_ts = F.timestamp_micros(F.unix_micros("event_ts") - correction)
    repair = F.when(use_ingest_ts, "from_arrival").when(
        shifted_ts < F.col("event_ts"), "shifted"
    )
    return (
        join_lookup(_with_clock_lead(silver), leads, _CLOCK_KEY, weight="row_count")
        .withColumns({"reported_ts": F.col("event_ts"), "repair": repair})
        .withColumn(
            "event_ts", F.when(use_ingest_ts, F.col("ingest_ts")).otherwise(shifted_ts)
        )
        .select(*silver.columns, "reported_ts", "repair")
    )


def find_glitched_timestamps(silver: DataFrame) -> DataFrame:
    """Return the distinct (``vehicle_id``, ``event_ts``) pairs with a glitched timestamp.

    Rows with no ingestion time are checked against the ingestion time range of the whole input.
    """
    ingest_seconds = F.unix_seconds("ingest_ts")
    reported_seconds = F.unix_seconds("reported_ts")
    ingest_range = silver.agg(F.min(ingest_seconds), F.max(ingest_seconds)).first()
    min_ingest, max_ingest = (F.lit(bound).cast("long") for bound in ingest_range)
    is_out_of_range = ~reported_seconds.between(
        min_ingest - MAX_DELAY_SECONDS, max_ingest + MAX_DRIFT_SECONDS
    )
    is_glitch = (F.col("repair") == "from_arrival") | (
        F.isnull("ingest_ts") & is_out_of_range
    )
    glitches = repair_clocks(silver).filter(
        is_glitch & all_not_null("vehicle_id", "reported_ts")
    )
    return glitches.select(
        "vehicle_id", F.col("reported_ts").alias("event_ts")
    ).distinct()
