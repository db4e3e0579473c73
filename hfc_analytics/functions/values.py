"""Null, NaN and infinity handling. Spark sorts NaN above every number, so remove it before any comparison or max."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(*columns: str) -> Column:
    """Return whether all of the columns are non-null."""
    return reduce(operator.and_, (F.col(column).isNotNull() for column in columns))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_number(column: str) -> Column:
    """Return whether a double is neither null nor NaN. Infinities count as numbers."""
    return all_not_null(column) & ~F.isnan(column)


def is_finite(column: str) -> Column:
    """Return whether a double is neither null, NaN nor infinite."""
    return (
        all_not_null(column) & (F.col(column) > -math.inf) & (F.col(column) < math.inf)
    )


def nan_to_null(column: str) -> Column:
    """Replace NaN with null in a double column."""
    return F.when(is_number(column), F.col(column))


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinities with null in a double column."""
    return F.when(is_finite(column), F.col(column))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp ``value`` to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def snap_to_zero(value: Column, tolerance: float = 1e-9) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with zero to remove floating-point noise."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)


def code_to_name(code: Column, names: Sequence[str]) -> Column:
    """Look up the name at index ``code``, preserving nulls."""
    return F.coalesce(
        *(F.when(code == index, name) for index, name in enumerate(names))
    )
