"""Classify each vehicle's telemetry gaps as outages or normal sleep.

Gaps are unlabelled, but some positives can be inferred: a vehicle that stopped reporting while
moving, or whose odometer advanced during the gap, was not asleep. A classifier is trained on these
*proven* outages, using features based on the vehicle's own activity profile. Speed and odometer are
not features, so it generalizes to outages that start while stationary. This is positive-unlabelled
(PU) learning (Elkan and Noto, 2008). A gap that starts or ends at a glitched timestamp belongs to
neither class and is excluded from training.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import is_true, fraction_where, integer_divide
from voltlake.functions.times import (
    HOUR,
    WEEK,
    hours_between,
    seconds_between,
    time_bucket,
    is_within_seconds,
)
from voltlake.models.classifier import fit_classifier, with_probability
from voltlake.operators.clocks import find_glitched_timestamps
from voltlake.operators.readings import (
    MAX_PAUSE_SECONDS,
    MAX_PLAUSIBLE_MPH,
    filter_attributable_rows,
    find_pauses,
)
from voltlake.sources.scratch import materialize

# Typical feature values per class: (sleep, outage).
_ARCHETYPES = {
    "usual_presence": (0.0, 1.0),
    "log_hours": (2.0, -1.0),
    "log_hours_over_usual": (0.0, -2.0),
}
_REGULARIZATION = 0.01
_MIN_UNSEEN_MILES = 0.5
_WEEK_HOURS = WEEK // HOUR


def _find_gaps(silver: DataFrame, max_pause_seconds: int) -> DataFrame:
    before, after = F.col("before"), F.col("after")
    hours = hours_between(before["event_ts"], after["event_ts"])
    gap_miles = after["odometer_miles"] - before["odometer_miles"]
    moved_during_gap = (before["odometer_miles"] > 0) & gap_miles.between(
        _MIN_UNSEEN_MILES, MAX_PLAUSIBLE_MPH * hours
    )
    moving_at_gap_start = (before["speed_mph"] > 0) & (
        before["speed_mph"] <= MAX_PLAUSIBLE_MPH
    )
    return (
        find_pauses(silver, max_pause_seconds)
        .filter(
            ~is_within_seconds(before["event_ts"], after["event_ts"], max_pause_seconds)
        )
        .select(
            "vehicle_id",
            before["event_ts"].alias("gap_start"),
            after["event_ts"].alias("gap_end"),
            time_bucket(before["event_ts"], HOUR).alias("first_hour"),
            time_bucket(after["event_ts"], HOUR).alias("last_hour"),
            F.log(hours).alias("log_hours"),
            is_true(moved_during_gap | moving_at_gap_start).alias("proven_outage"),
        )
    )


def _with_glitch_flag(gaps: DataFrame, glitches: DataFrame) -> DataFrame:
    for boundary in ("gap_start", "gap_end"):
        flags = glitches.toDF("vehicle_id", boundary).withColumn(
            f"{boundary}_glitch", F.lit(True)
        )
        gaps = gaps.join(flags, ["vehicle_id", boundary], "left")
    return gaps.withColumn(
        "is_glitch", is_true(F.col("gap_start_glitch") | F.col("gap_end_glitch"))
    )


def _get_active_hours(silver: DataFrame, glitches: DataFrame) -> DataFrame:
    return (
        filter_attributable_rows(silver)
        .join(glitches, ["vehicle_id", "event_ts"], "anti")
        .groupBy("vehicle_id", time_bucket("event_ts", HOUR).alias("hour"))
        .agg((F.max("speed_mph") > 0).alias("moved"))
    )


def _hour_bucket(hour: Column) -> Column:
    """Map an epoch hour to an hour-of-day bucket: 0-23 on weekdays, 24-47 on weekends."""
    # The epoch fell on a Thursday, so the weekend is the third and fourth day of its week.
    on_weekend = F.pmod(hour, F.lit(_WEEK_HOURS)).between(2 * 24, 4 * 24 - 1)
    return F.pmod(hour, F.lit(24)) + F.when(on_weekend, 24).otherwise(0)


def _build_activity_profiles(active_hours: DataFrame) -> DataFrame:
    """Build each vehicle's ``habits`` map from hour bucket (at most 48) to ``heard`` and ``days``.

    ``heard`` counts the days on which the vehicle reported in that bucket. ``days`` counts all its
    active days of the same type (weekday or weekend).
    """
    bucketed = active_hours.withColumn("cell", _hour_bucket(F.col("hour"))).withColumns(
        {"weekend": F.col("cell") >= 24, "day": F.floor(F.col("hour") / 24)}
    )
    day_counts = bucketed.groupBy("vehicle_id", "weekend").agg(
        F.count_distinct("day").alias("days")
    )
    bucket_counts = bucketed.groupBy("vehicle_id", "weekend", "cell").agg(
        F.count("*").alias("heard")
    )
    profile_entry = F.struct("cell", F.struct("heard", "days"))
    return (
        bucket_counts.join(day_counts, ["vehicle_id", "weekend"])
        .groupBy("vehicle_id")
        .agg(F.map_from_entries(F.collect_list(profile_entry)).alias("habits"))
    )


def _expected_presence() -> Column:
    """Return the fraction of other days with readings at the same hour, averaged over the gap.

    The activity profile repeats weekly, so only the gap's first week is evaluated, with each hour
    weighted by its number of occurrences.
    """
    first_hour = F.col("first_hour")
    last_hour = F.col("last_hour")

    def add_presence(acc: Column, hour: Column) -> Column:
        counts = F.try_element_at("habits", _hour_bucket(hour))
        self_count = F.when((hour == first_hour) | (hour == last_hour), 1).otherwise(0)
        presence = F.coalesce(
            (counts["heard"] - self_count) / counts["days"], F.lit(0.0)
        )
        return acc + presence * (integer_divide(last_hour - hour, _WEEK_HOURS) + 1)

    first_week = F.sequence(
        first_hour, F.least(last_hour, first_hour + _WEEK_HOURS - 1)
    )
    return F.aggregate(first_week, F.lit(0.0), add_presence) / (
        last_hour - first_hour + 1
    )


def classify_gaps(
    silver: DataFrame, max_pause_seconds: int = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Return every telemetry gap with its ``outage_probability`` and ``verdict``.

    The verdict is 'outage', 'sleep' or 'clock_fault'. Clock faults have a probability of 0.
    """
    glitches = materialize(find_glitched_timestamps(silver))
    flagged_gaps = materialize(
        _with_glitch_flag(_find_gaps(silver, max_pause_seconds), glitches)
    )
    gaps = flagged_gaps.filter(~F.col("is_glitch"))
    active_hours = materialize(_get_active_hours(silver, glitches))
    gap_baselines = gaps.groupBy("vehicle_id").agg(
        F.avg("log_hours").alias("usual_log_hours")
    )
    examples = materialize(
        gaps.join(
            _build_activity_profiles(active_hours).join(gap_baselines, "vehicle_id"),
            "vehicle_id",
        ).select(
            *gaps.columns,
            _expected_presence().alias("usual_presence"),
            (F.col("log_hours") - F.col("usual_log_hours")).alias(
                "log_hours_over_usual"
            ),
        )
    )
    model = fit_classifier(examples, "proven_outage", _ARCHETYPES, _REGULARIZATION)

    # Estimate the label frequency, P(proven | outage), as the fraction of active hours with movement.
    # An unlabelled gap's outage probability is proportional to its predicted odds of being labelled.
    label_frequency = active_hours.agg(fraction_where(F.col("moved"))).first()[0] or 0.5
    label_odds = F.col("proof_chance") / F.greatest(
        1 - F.col("proof_chance"), F.lit(1e-12)
    )
    adjusted_probability = F.least(
        label_odds * (1 - label_frequency) / label_frequency, F.lit(1.0)
    )
    probability = F.when(F.col("proven_outage"), 1.0).otherwise(adjusted_probability)
    glitch_overrides = {"proven_outage": F.lit(False), "proof_chance": F.lit(0.0)}
    scored = with_probability(examples, model, "proof_chance").unionByName(
        flagged_gaps.filter("is_glitch").withColumns(glitch_overrides),
        allowMissingColumns=True,
    )
    verdict = F.when(F.col("is_glitch"), "clock_fault").when(
        probability >= 0.5, "outage"
    )
    return scored.select(
        "vehicle_id",
        "gap_start",
        "gap_end",
        seconds_between("gap_start", "gap_end").alias("gap_seconds"),
        "usual_presence",
        "proven_outage",
        probability.alias("outage_probability"),
        verdict.otherwise("sleep").alias("verdict"),
    )
