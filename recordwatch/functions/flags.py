"""Small predicate and flag expressions shared by the record operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """1 when the condition is true, 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def within_baseline(value: Column, baseline: Column) -> Column:
    """Inclusive threshold that also passes when there is no baseline."""
    return baseline.isNull() | (value <= baseline)


def valid_value(value: Column) -> Column:
    """A score counts as a result only when positive (0 no attempt, -1 DNF, -2 DNS)."""
    return value > F.lit(0)
