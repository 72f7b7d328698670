"""Telemetry coverage checks: vehicle reporting gaps, source outages and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltlake.functions.columns import all_not_null, integer_divide
from voltlake.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    seconds_between,
    time_bucket_bit,
    time_bucket,
    time_bucket_start,
    utc_date,
    is_within_seconds,
)
from voltlake.operators.readings import (
    MAX_PAUSE_SECONDS,
    POLL_SECONDS,
    filter_attributable_rows,
    vehicle_sequence_spec,
)
from voltlake.operators.sequences import explode_to_future_slots, with_neighbours
from voltlake.sources.scratch import materialize

OUTAGE_SLOT_SECONDS = 10 * MINUTE
_SLOTS_PER_DAY = DAY // OUTAGE_SLOT_SECONDS


def compute_activity_spans(
    df: DataFrame, time_column: str, bucket_seconds: int
) -> DataFrame:
    """Return the ``first_heard`` and ``last_heard`` timestamps per vehicle and time bucket."""
    return (
        df.filter(all_not_null("vehicle_id", time_column))
        .groupBy("vehicle_id", time_bucket(time_column, bucket_seconds).alias("slot"))
        .agg(
            F.min(time_column).alias("first_heard"),
            F.max(time_column).alias("last_heard"),
        )
        .drop("slot")
    )


def find_gaps_between_spans(spans: DataFrame, threshold_seconds: int) -> DataFrame:
    """Return ``gap_start`` and ``gap_end`` for gaps between spans exceeding ``threshold_seconds``."""
    exceeds_threshold = ~is_within_seconds(
        "previous.last_heard", "first_heard", threshold_seconds
    )
    return with_neighbours(
        spans, vehicle_sequence_spec("last_heard", DAY), keep=exceeds_threshold
    ).select(
        "vehicle_id",
        F.col("previous.last_heard").alias("gap_start"),
        F.col("first_heard").alias("gap_end"),
    )


def find_telemetry_gaps(
    silver: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Find gaps longer than ``max_pause_seconds`` between a vehicle's consecutive readings.

    Such a gap cannot fit inside a time bucket of that length, so the rows are pre-aggregated to the
    first and last timestamp per vehicle and bucket.
    """
    gaps = find_gaps_between_spans(
        compute_activity_spans(silver, "event_ts", max_pause_seconds), max_pause_seconds
    )
    exclusive_gap_micros = micros_between("gap_start", "gap_end") - 1
    return gaps.withColumns(
        {
            "gap_seconds": seconds_between("gap_start", "gap_end"),
            "missed_polls": integer_divide(
                exclusive_gap_micros, POLL_SECONDS * MICROS_PER_SECOND
            ),
        }
    )


def compute_reporting_completeness(silver: DataFrame) -> DataFrame:
    """Measure how many ten-second slots in active minutes have a reading, per vehicle and day."""
    slots_per_minute = MINUTE // POLL_SECONDS
    reported_slots = F.bit_count(
        F.bit_or(time_bucket_bit("event_ts", POLL_SECONDS, MINUTE))
    )
    minute_counts = (
        filter_attributable_rows(silver)
        .groupBy("vehicle_id", floor_time("event_ts", MINUTE).alias("minute_ts"))
        .agg(reported_slots.alias("heard"), F.count("*").alias("row_count"))
    )
    return minute_counts.groupBy("vehicle_id", utc_date("minute_ts").alias("day")).agg(
        F.count("*").alias("active_minutes"),
        F.count_if(F.col("heard") == slots_per_minute).alias("full_minutes"),
        F.sum("heard").alias("heard_slots"),
        (F.sum("heard") / (slots_per_minute * F.count("*"))).alias("completeness"),
        (F.sum("row_count") - F.sum("heard")).alias("surplus_rows"),
    )


def _count_arrivals(
    silver: DataFrame, slot_seconds: int, *keys: str
) -> tuple[DataFrame, int, int]:
    """Return event counts per ``keys`` and ingest-time ``slot``, plus the first and last slot."""
    counts = materialize(
        silver.filter(all_not_null(*keys, "ingest_ts"))
        .groupBy(*keys, time_bucket("ingest_ts", slot_seconds).alias("slot"))
        .agg(F.count("*").alias("events"))
    )
    first_slot, last_slot = counts.agg(F.min("slot"), F.max("slot")).first()
    return counts, first_slot or 0, last_slot or 0


def _with_time_of_day(df: DataFrame) -> DataFrame:
    return df.withColumn("time_of_day", F.pmod("slot", F.lit(_SLOTS_PER_DAY)))


def _count_time_of_day_slots(low: Column | int, high: Column | int) -> Column:
    """Count the slots from ``low`` to ``high``, inclusive, that match the row's ``time_of_day``."""

    def day_index(slot: Column | int) -> Column:
        return F.floor((slot - F.col("time_of_day")) / _SLOTS_PER_DAY)

    return day_index(high) - day_index(low - 1)


def _find_unhealthy_intervals(
    slot_health: DataFrame, first_slot: int, last_slot: int
) -> DataFrame:
    """Return the ``low`` to ``high`` intervals between ``healthy`` slots, with their event counts.

    Healthy sentinel slots just outside the observed period bound the intervals at either end.
    """
    slot, healthy, cumulative_events = map(F.col, ("slot", "healthy", "seen_so_far"))
    sources = slot_health.select("source").distinct()
    sentinels = sources.withColumn(
        "slot", F.explode(F.lit([first_slot - 1, last_slot + 1]))
    ).withColumns({"events": F.lit(0), "healthy": F.lit(True)})
    # Each window partition has at most 144 counts per day, regardless of the source's volume.
    source_window = Window.partitionBy("source").orderBy("slot")
    unhealthy_running_total = F.sum(F.when(healthy, 0).otherwise(F.col("events"))).over(
        source_window
    )
    return (
        slot_health.unionByName(sentinels)
        .withColumn("seen_so_far", unhealthy_running_total)
        .filter(healthy)
        .select(
            "source",
            (F.lag(slot).over(source_window) + 1).alias("low"),
            (slot - 1).alias("high"),
            (cumulative_events - F.lag(cumulative_events).over(source_window)).alias(
                "seen_events"
            ),
        )
    )


def detect_source_outages(
    silver: DataFrame, drop_factor: int = 10, min_slots: int = 2
) -> DataFrame:
    """Find intervals in which a source delivers at most ``1 / drop_factor`` of its baseline volume.

    The baseline for a ten-minute slot is the source's mean volume at that time of day. An empty
    slot is always unhealthy, so outages can be derived from the gaps between healthy slots without
    generating rows for the empty ones.
    """
    counts, first_slot, last_slot = _count_arrivals(
        silver, OUTAGE_SLOT_SECONDS, "source"
    )
    counts = _with_time_of_day(counts)
    baseline = counts.groupBy("source", "time_of_day").agg(
        F.sum("events").alias("total"),
        _count_time_of_day_slots(first_slot, last_slot).alias("days"),
    )
    is_healthy = drop_factor * F.col("events") * F.col("days") > F.col("total")
    slot_health = counts.join(baseline, ["source", "time_of_day"]).select(
        "source", "slot", "events", is_healthy.alias("healthy")
    )
    low, high = F.col("low"), F.col("high")
    outages = _find_unhealthy_intervals(slot_health, first_slot, last_slot).filter(
        high - low + 1 >= min_slots
    )
    # Explode only an outage's first day, then weight each slot by how often its time of day occurs.
    first_day_slots = F.explode(
        F.sequence(low, F.least(high, low + _SLOTS_PER_DAY - 1))
    )
    return (
        _with_time_of_day(outages.withColumn("slot", first_day_slots))
        .join(baseline, ["source", "time_of_day"])
        .groupBy(
            "source",
            time_bucket_start(low, OUTAGE_SLOT_SECONDS).alias("outage_start"),
            time_bucket_start(high + 1, OUTAGE_SLOT_SECONDS).alias("outage_end"),
            "seen_events",
        )
        .agg(
            F.sum(
                _count_time_of_day_slots(low, high) * F.col("total") / F.col("days")
            ).alias("usual_events")
        )
    )


def detect_volume_anomalies(
    silver: DataFrame, baseline_minutes: int = 60, deviations: int = 3
) -> DataFrame:
    """Find minutes whose ingest volume is a 'spike' or a 'drop' relative to a trailing baseline.

    Empty minutes count as 0. An empty minute with an all-zero baseline cannot be flagged, so rows
    are only generated up to ``baseline_minutes`` after an arrival. The z-score test is squared and
    scaled so that it uses only integer arithmetic.
    """
    counts, first_slot, last_slot = _count_arrivals(silver, MINUTE)
    events = F.col("events")
    in_baseline = F.col("distance") > 0
    counts = counts.withColumn(
        "square", events.cast("decimal(14,0)") * events.cast("decimal(14,0)")
    )
    minute_stats = (
        explode_to_future_slots(counts, "slot", range(baseline_minutes + 1))
        .filter(F.col("slot").between(first_slot + baseline_minutes, last_slot))
        .groupBy("slot")
        .agg(
            F.sum(F.when(in_baseline, 0).otherwise(events)).alias("event_count"),
            F.sum(F.when(in_baseline, events).otherwise(0)).alias("total"),
            F.sum(F.when(in_baseline, F.col("square")).otherwise(0)).alias("squares"),
        )
    )
    total = F.col("total").cast("decimal(18,0)")
    scaled_deviation = (baseline_minutes * F.col("event_count") - F.col("total")).cast(
        "decimal(18,0)"
    )
    scaled_variance = baseline_minutes * F.col("squares") - total * total
    return minute_stats.filter(
        scaled_deviation * scaled_deviation > deviations**2 * scaled_variance
    ).select(
        time_bucket_start(F.col("slot"), MINUTE).alias("minute_ts"),
        "event_count",
        (F.col("total") / baseline_minutes).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_minutes).alias("baseline_stddev"),
        F.when(scaled_deviation > 0, "spike").otherwise("drop").alias("direction"),
    )
