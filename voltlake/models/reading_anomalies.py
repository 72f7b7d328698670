"""Score readings that pass the range checks but deviate from their vehicle's baseline.

The distance between two readings is estimated from their speeds. The odometer should increase, and
the battery drain, in proportion to it. Each vehicle's baseline (per-mile rates, typical driving
speed and their standard deviations) is fitted on its plausible deltas. A score is the deviation
from that baseline, in standard deviations. A frozen sensor deviates too little in any single step
to be detected, so its steps are scored together.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import all_of, is_true
from voltlake.functions.times import hours_between, is_within_seconds
from voltlake.operators.joins import join_lookup
from voltlake.operators.readings import (
    EVENT_TIME_SEQUENCE,
    MAX_PAUSE_SECONDS,
    MAX_PLAUSIBLE_MPH,
    merge_readings,
)
from voltlake.operators.sequences import with_neighbours
from voltlake.sources.scratch import materialize

ANOMALY_THRESHOLD = 6.0

_SENSOR_COLUMNS = ("speed_mph", "battery_percent", "odometer_miles")
_FROZEN_CHECK_COLUMNS = ("speed_mph", "odometer_miles")

# Approximate resolution of each sensor, used as a floor for its standard deviation.
_RESOLUTION = {"speed": 5.0, "battery": 1.0, "odometer": 0.1}
# Maximum plausible hourly change per distance-dependent sensor. Baselines exclude faster changes.
_MAX_CHANGE_PER_HOUR = {"battery": 400.0, "odometer": float(MAX_PLAUSIBLE_MPH)}
# Weight of the fleet prior, in readings. Stabilizes baselines for vehicles with little data.
_FLEET_PRIOR_WEIGHT = 20
# Cap on the baseline rate of repeated values while moving. A higher rate indicates a sensor fault.
_MAX_REPEAT_PROBABILITY = 0.1
# Standard deviation of the rounding error in the difference of two odometer values.
_ODOMETER_ROUNDING = _RESOLUTION["odometer"] / math.sqrt(6)


def _reading_delta(before: Column, after: Column) -> Column:
    """Return the deltas between two readings, or null across a pause or for an implausible speed."""
    hours = hours_between(before["event_ts"], after["event_ts"])
    is_valid = is_within_seconds(
        before["event_ts"], after["event_ts"], MAX_PAUSE_SECONDS
    ) & (F.greatest(before["speed_mph"], after["speed_mph"]) <= MAX_PLAUSIBLE_MPH)
    is_repeat = all_of(before[name] == after[name] for name in _FROZEN_CHECK_COLUMNS)
    delta = F.struct(
        hours.alias("hours"),
        ((before["speed_mph"] + after["speed_mph"]) / 2 * hours).alias("miles"),
        (before["battery_percent"] - after["battery_percent"]).alias("battery"),
        (after["odometer_miles"] - before["odometer_miles"]).alias("odometer"),
        F.when(after["speed_mph"] > 0, is_repeat).alias("is_frozen"),
    )
    return F.when(is_valid, delta)


def _with_reading_deltas(silver: DataFrame) -> DataFrame:
    current = F.struct("event_ts", *_SENSOR_COLUMNS)
    merged = merge_readings(silver, *_SENSOR_COLUMNS)
    return with_neighbours(merged, EVENT_TIME_SEQUENCE).select(
        "vehicle_id",
        "event_ts",
        *_SENSOR_COLUMNS,
        _reading_delta(F.col("previous"), current).alias("step_in"),
        _reading_delta(current, F.col("following")).alias("step_out"),
    )


def _baseline_observations() -> dict[str, Column]:
    """Return the expressions averaged to fit a baseline. Each is null for ineligible readings."""
    speed = F.col("speed_mph")
    delta = F.col("step_in")
    driving_speed = F.when((speed > 0) & (speed <= MAX_PLAUSIBLE_MPH), speed)
    observations = {
        "speed": driving_speed,
        "speed_squared": driving_speed * driving_speed,
    }
    observations["frozen"] = delta["is_frozen"].cast("int")
    for sensor, max_rate in _MAX_CHANGE_PER_HOUR.items():
        change, miles = delta[sensor], delta["miles"]
        is_plausible = (
            F.abs(change) <= 2 * _RESOLUTION[sensor] + max_rate * delta["hours"]
        )
        observations[f"{sensor}_squared"] = F.when(is_plausible, change * change)
        observations[f"{sensor}_by_miles"] = F.when(is_plausible, change * miles)
        observations[f"{sensor}_miles_squared"] = F.when(is_plausible, miles * miles)
    return observations


def _floored_stddev(variance: Column, sensor: str) -> Column:
    return F.sqrt(F.greatest(variance, F.lit(_RESOLUTION[sensor] ** 2))).alias(
        f"{sensor}_scatter"
    )


def _compute_vehicle_baselines(deltas: DataFrame) -> DataFrame:
    """Compute each vehicle's mean speed and per-mile sensor rates, with standard deviations."""
    observations = _baseline_observations()
    totals = materialize(
        deltas.groupBy("vehicle_id").agg(
            F.count("*").alias("readings"),
            *(
                F.sum(value).alias(f"{name}_sum")
                for name, value in observations.items()
            ),
            *(
                F.count(value).alias(f"{name}_count")
                for name, value in observations.items()
            ),
        )
    )
    fleet_means = totals.agg(
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count"))
            for name in observations
        )
    )
    means = {
        name: (
            F.coalesce(f"{name}_sum", F.lit(0))
            + _FLEET_PRIOR_WEIGHT * (fleet_mean or 0.0)
        )
        / (F.col(f"{name}_count") + _FLEET_PRIOR_WEIGHT)
        for name, fleet_mean in zip(observations, fleet_means.first())
    }
    baseline_cols = [
        F.least(means["frozen"], F.lit(_MAX_REPEAT_PROBABILITY)).alias("repeat_chance"),
        means["speed"].alias("usual_speed"),
        _floored_stddev(means["speed_squared"] - means["speed"] ** 2, "speed"),
    ]
    for sensor in _MAX_CHANGE_PER_HOUR:
        cross_moment = means[f"{sensor}_by_miles"]
        per_mile = F.coalesce(
            F.try_divide(cross_moment, means[f"{sensor}_miles_squared"]), F.lit(0.0)
        )
        baseline_cols += [
            per_mile.alias(f"{sensor}_per_mile"),
            _floored_stddev(
                means[f"{sensor}_squared"] - per_mile * cross_moment, sensor
            ),
        ]
    return totals.select("vehicle_id", "readings", *baseline_cols)


def _sensor_score(sensor: str) -> Column:
    """Return the smaller absolute z-score of a reading's incoming and outgoing deltas.

    A bad value distorts both of its deltas, while a valid neighbour has only one distorted.
    """
    z_scores = [
        F.abs(delta[sensor] - F.col(f"{sensor}_per_mile") * delta["miles"])
        / F.col(f"{sensor}_scatter")
        for delta in (F.col("step_in"), F.col("step_out"))
    ]
    return F.coalesce(F.least(*z_scores), F.lit(0.0))


def _with_frozen_runs(deltas: DataFrame) -> DataFrame:
    """Add the step count and miles over which each reading's speed and odometer were frozen."""
    is_frozen = F.col("step_in.is_frozen") | F.col("step_out.is_frozen")
    join_keys = ["vehicle_id", *_FROZEN_CHECK_COLUMNS]
    frozen_runs = (
        deltas.filter("step_in.is_frozen")
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("frozen_steps"),
            F.sum("step_in.miles").alias("frozen_miles"),
        )
    )
    weighted_runs = materialize(frozen_runs.withColumn("weight", F.col("frozen_steps")))
    frozen_rows = join_lookup(
        deltas.filter(is_frozen), weighted_runs, join_keys, "weight"
    )
    return frozen_rows.unionByName(
        deltas.filter(~is_true(is_frozen)), allowMissingColumns=True
    )


def _frozen_score() -> Column:
    """Score a frozen run by its unrecorded miles and the improbability of its exact repeats."""
    distance_z_score = F.col("frozen_miles") / _ODOMETER_ROUNDING
    repeat_deviance = -2 * F.col("frozen_steps") * F.log("repeat_chance")
    return F.coalesce(F.sqrt(distance_z_score**2 + repeat_deviance), F.lit(0.0))


def score_readings(
    silver: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return every reading with its per-sensor scores, their maximum and the ``suspect`` sensor.

    A reading is flagged ``is_anomaly`` and given a suspect if its maximum exceeds ``threshold``.
    The suspect 'frozen' means that speed and odometer values repeat while the vehicle is moving.
    """
    deltas = materialize(_with_reading_deltas(silver))
    speed_z_score = (F.col("speed_mph") - F.col("usual_speed")) / F.col("speed_scatter")
    scores = {"speed": F.greatest(speed_z_score, F.lit(0.0))}
    scores |= {sensor: _sensor_score(sensor) for sensor in _MAX_CHANGE_PER_HOUR}
    scores["frozen"] = _frozen_score()
    max_score = F.col("anomaly_score")
    suspect = F.coalesce(
        *(F.when(F.col(f"{name}_score") == max_score, name) for name in scores)
    )
    return (
        join_lookup(
            _with_frozen_runs(deltas),
            _compute_vehicle_baselines(deltas),
            ["vehicle_id"],
            weight="readings",
        )
        .select(
            "vehicle_id",
            "event_ts",
            *_SENSOR_COLUMNS,
            *(score.alias(f"{sensor}_score") for sensor, score in scores.items()),
            F.greatest(*scores.values()).alias("anomaly_score"),
        )
        .withColumn("is_anomaly", max_score > threshold)
        .withColumn("suspect", F.when(F.col("is_anomaly"), suspect))
    )
