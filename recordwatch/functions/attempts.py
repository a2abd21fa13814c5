"""Expressions over the five attempts of a result (value1..value5).

0 means no attempt, -1 did not finish and -2 did not start; scores are lower-is-better.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ATTEMPT_COLUMNS = ["value1", "value2", "value3", "value4", "value5"]


def attempts_array() -> Column:
    """The five attempts as an array (NULL attempts kept as NULL elements)."""
    return F.array(*[F.col(c) for c in ATTEMPT_COLUMNS])


def expected_best() -> Column:
    """Smallest positive attempt; else -1 if any attempt is -1, else -2 if any is -2, else 0."""
    arr = attempts_array()
    positive = F.array_min(F.filter(arr, lambda v: v > 0))
    any_dnf = F.exists(arr, lambda v: v == -1)
    any_dns = F.exists(arr, lambda v: v == -2)
    return (
        F.when(positive.isNotNull(), positive)
        .when(any_dnf, F.lit(-1))
        .when(any_dns, F.lit(-2))
        .otherwise(F.lit(0))
    )


def attempt_count() -> Column:
    """Number of attempts that were made (not 0 and not NULL)."""
    return F.size(F.filter(attempts_array(), lambda v: v.isNotNull() & (v != 0)))


def expected_average() -> Column:
    """Expected average of a result by its format, as a DOUBLE (-1.0 when it is invalid).

    Format 'a' (average of five): two or more negative attempts give -1; otherwise drop
    the best and the worst (a negative counts as worst) and take the mean of the other
    three. Format 'm' (mean of three): -1 if any attempt is negative, else the mean.
    """
    made = F.filter(attempts_array(), lambda v: v.isNotNull() & (v != 0))
    negatives = F.size(F.filter(made, lambda v: v < 0))
    # Order with negatives last so that the worst attempt is the last element.
    as_key = F.transform(made, lambda v: F.when(v < 0, F.lit(2**40)).otherwise(v.cast("long")))
    ordered = F.array_sort(as_key)
    middle_sum = F.aggregate(
        F.slice(ordered, 2, 3), F.lit(0).cast("long"), lambda acc, v: acc + v
    )
    mean_all = F.aggregate(made, F.lit(0).cast("long"), lambda acc, v: acc + v.cast("long"))
    fmt = F.col("format_id")
    return (
        F.when((fmt == "a") & (negatives >= 2), F.lit(-1.0))
        .when(fmt == "a", middle_sum / F.lit(3.0))
        .when((fmt == "m") & (negatives >= 1), F.lit(-1.0))
        .when(fmt == "m", mean_all / F.lit(3.0))
    )
