"""Numeric expressions with explicit handling of null, NaN and infinity."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(*col_names: str) -> Column:
    """Check that all columns are finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return reduce(and_, (F.abs(col_name) < math.inf for col_name in col_names))


def finite_or_null(col_name: str) -> Column:
    """Cast the column to double, replacing NaN and infinities with null so that aggregates skip them."""
    return F.when(is_finite(col_name), F.col(col_name).cast("double"))


def exceeds(col_name: str, threshold: float) -> Column:
    """Check whether the column exceeds `threshold`, using IEEE 754 semantics: false for NaN."""
    return (F.col(col_name) > threshold) & ~F.isnan(col_name)


def null_unless(col_name: str, condition: Column) -> Column:
    """Return the column where `condition` is true and null otherwise, for conditional aggregation."""
    return F.when(condition, F.col(col_name))


def total(value: str | Column) -> Column:
    """Sum the column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def to_cents(price: str) -> Column:
    """Round a float's exact value to decimal(10,2), ties away from zero; null if it is not representable.

    Casting to double first matters: the float 1.005 is 1.00499999523..., although it prints as 1.005.
    """
    return F.col(price).cast("double").try_cast("decimal(10,2)")
