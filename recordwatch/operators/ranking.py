"""Ranks and running bests computed from aggregates, so no task holds a whole group.

``rank = 1 + number of rows with a strictly smaller value`` is computed from a value
histogram (one row per distinct value) with a running sum, then joined back. A global rank
spreads the histogram over fixed-width value buckets: bucket totals are small and are
prefix-summed in one window, and each bucket's values are summed within the bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordwatch.sources.sinks import shared_stage

RANK_BUCKETS = 4096


def grouped_rank(df: DataFrame, keys: list[str], value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + rows of the same ``keys`` with a strictly smaller ``value`` (NULL value: NULL rank)."""
    hist = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(
        *keys, value, (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias(out)
    )
    return df.join(ranks, [*keys, value], "left")


def global_rank(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = 1 + rows with a strictly smaller ``value`` over the whole table.

    The only value brought to the driver is the (min, max) pair that fixes the buckets.
    """
    # The histogram is read twice (its value range, then the ranks): materialize it once.
    hist = shared_stage(df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count("*").alias("_n")))
    bounds = hist.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return df.withColumn(out, F.lit(None).cast("long"))
    lo, hi = bounds["lo"], bounds["hi"]
    width = max(1.0, (float(hi) - float(lo) + 1.0) / RANK_BUCKETS)
    bucket = F.floor((F.col(value) - F.lit(lo)) / F.lit(width)).cast("long")
    hist = hist.withColumn("_bucket", bucket)
    totals = hist.groupBy("_bucket").agg(F.sum("_n").alias("_bn"))
    # At most RANK_BUCKETS rows: one window over them is bounded.
    before_bucket = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bn").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_prefix"),
    )
    w = Window.partitionBy("_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.join(before_bucket, "_bucket").select(
        value,
        (F.lit(1) + F.col("_prefix") + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("long").alias(out),
    )
    return df.join(ranks, value, "left")


def running_best_rows(
    rows: DataFrame, scope: list[str], date: str, value: str
) -> DataFrame:
    """Rows whose value equals the minimum of their scope over all rows on or before their date.

    The minimum per (scope, date) is aggregated first; the running minimum runs over that
    calendar-bounded table and is joined back.
    """
    daily = rows.groupBy(*scope, date).agg(F.min(value).alias("_day_min"))
    w = Window.partitionBy(*scope).orderBy(date).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = daily.select(*scope, date, F.min("_day_min").over(w).alias("_running_min"))
    return rows.join(running, [*scope, date]).where(F.col(value) == F.col("_running_min")).drop(
        "_running_min"
    )


def metric_rows(df: DataFrame, keep: list[str | Column]) -> DataFrame:
    """One row per result and metric with a valid value: (metric, value, *keep)."""
    stacked = df.select(
        *keep,
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col("best").alias("value")),
                F.struct(F.lit("average").alias("metric"), F.col("average").alias("value")),
            )
        ).alias("_m"),
    )
    cols = [c for c in stacked.columns if c != "_m"]
    return stacked.select(
        F.col("_m.metric").alias("metric"), F.col("_m.value").alias("value"), *cols
    ).where(F.col("value") > 0)
