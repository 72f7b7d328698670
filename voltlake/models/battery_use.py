"""Regression model of fleet battery use as a function of time, distance and speed."""

import logging
from dataclasses import astuple, dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltlake.operators.readings import MAX_PLAUSIBLE_MPH, compute_driving_steps
from voltlake.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatteryUseModel:
    """Percent used in ``h`` hours at ``v`` mph: ``per_hour*h + per_mile*h*v + drag*h*v**3``."""

    per_hour: float
    per_mile: float
    drag: float


def _aggregate_normal_equations(silver: DataFrame) -> DataFrame:
    """Aggregate each vehicle's totals and its part of the normal equations (a flat 3x4 matrix)."""
    speeds = (F.col("speed_mph"), F.col("previous.speed_mph"))
    is_driving = (F.least(*speeds) > 0) & (F.greatest(*speeds) <= MAX_PLAUSIBLE_MPH)
    hours = F.col("hours")
    mph = F.col("mean_mph")
    percent_used = F.col("percent_used")
    terms = [hours, hours * mph, hours * mph * mph * mph]
    products = [term * other for term in terms for other in [*terms, percent_used]]
    return (
        compute_driving_steps(silver, is_driving)
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("step_count"),
            F.sum(percent_used).alias("percent_used"),
            F.array(*map(F.sum, terms)).alias("terms"),
            F.array(*map(F.sum, products)).alias("equations"),
        )
    )


def _solve_normal_equations(vehicle_totals: DataFrame) -> BatteryUseModel:
    totals = vehicle_totals.agg(
        *(F.sum(F.col("equations")[i]) for i in range(12))
    ).first()
    equations = np.array([total or 0.0 for total in totals]).reshape(3, 4)
    xtx, xty = equations[:, :3], equations[:, 3]
    # The terms differ by many orders of magnitude, so rescale them before solving.
    scale = np.sqrt(np.diag(xtx))
    scale[scale == 0] = 1
    solution = np.linalg.lstsq(xtx / np.outer(scale, scale), xty / scale, rcond=1e-13)[
        0
    ]
    return BatteryUseModel(*(solution / scale).tolist())


def fit_battery_use(silver: DataFrame) -> tuple[BatteryUseModel, DataFrame]:
    """Fit a fleet-wide least-squares model and compare each vehicle's actual and expected use.

    The model is linear in its coefficients, so one pass over the driving steps yields both the fit
    and every vehicle's expected use.
    """
    vehicle_totals = materialize(_aggregate_normal_equations(silver))
    model = _solve_normal_equations(vehicle_totals)
    log.info("fitted %s", model)
    expected = sum(
        F.col("terms")[i] * coefficient for i, coefficient in enumerate(astuple(model))
    )
    return model, vehicle_totals.select(
        "vehicle_id", "step_count", "percent_used", expected.alias("percent_expected")
    )
