"""Small general-purpose column helpers."""

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*col_names: str) -> Column:
    """Return true where all the named columns are non-null."""
    return all_of(F.col(col_name).isNotNull() for col_name in col_names)


def is_true(condition: Column) -> Column:
    """Coalesce a null ``condition`` to false so that it can be negated safely."""
    return F.coalesce(condition, F.lit(False))


def case_when(col_name: str, cases: Mapping[str, Column]) -> Column:
    """Return the case whose key equals the string column ``col_name``, or null if none matches."""
    return F.coalesce(
        *(F.when(F.col(col_name) == label, value) for label, value in cases.items())
    )


def null_safe_join_condition(
    left_alias: str, right_alias: str, join_keys: Sequence[str]
) -> Column:
    """Build a join condition for two aliased DataFrames that treats null keys as equal."""
    return all_of(
        F.col(f"{left_alias}.{key}").eqNullSafe(F.col(f"{right_alias}.{key}"))
        for key in join_keys
    )


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark does not eliminate common subexpressions across the branches of a conditional, which is
    costly when the subexpression parses text.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def weighted_mean(mean_col: str, weight_col: str) -> Column:
    """Aggregate group means into a weighted mean. A single group keeps its exact value."""
    total_weight = F.sum(F.when(all_not_null(mean_col), F.col(weight_col)))
    pooled_mean = F.try_divide(F.sum(F.col(mean_col) * F.col(weight_col)), total_weight)
    return F.when(F.count(mean_col) == 1, F.max(mean_col)).otherwise(pooled_mean)


def fraction_where(condition: Column) -> Column:
    """Aggregate to the fraction of rows for which ``condition`` is true."""
    return F.try_divide(F.count_if(condition), F.count("*"))
