"""Join helpers: broadcast a side only behind a check of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordwatch.sources.sinks import shared_stage

# Rows a side may have to be broadcast without further thought (tens of MB at most for
# the narrow tables this is used on).
DEFAULT_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``small`` with a broadcast hint when it holds at most ``max_rows`` rows, else unchanged.

    The side is materialized first (when the session has a checkpoint folder), so the size
    check and the join read the same rows. Beyond the bound the join stays a shuffle join,
    whose skewed partitions adaptive execution splits.
    """
    return broadcast_if_small(shared_stage(small), max_rows)


def broadcast_if_small(stored: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """The same for a side that is already stored, or cheap to count."""
    n = stored.limit(max_rows + 1).count()
    return F.broadcast(stored) if n <= max_rows else stored


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with null equal to null, keeping the key columns of ``left``.

    For rows that carry an aggregate of their own group back: a group may have a null key.
    """
    named = right.select(*[F.col(k).alias(f"_on_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    on = [F.col(k).eqNullSafe(F.col(f"_on_{k}")) for k in keys]
    return left.join(named, on, how).drop(*[f"_on_{k}" for k in keys])
