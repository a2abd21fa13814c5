"""Places of rows in an order over the whole table, without bringing the rows to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored


def numbered(rows: DataFrame, by: list[Column | str], within: str | None = None) -> DataFrame:
    """``rows`` with a column ``place``: 0, 1, 2... in the order of ``by``, anew for each value
    of the column ``within`` (null is a value too).

    Spark deals the sorted rows to tasks by ranges. Each row's number within its task is stored
    with it; what the tasks before hold is added from one count per task and value.
    """
    within = within or "_all"
    rows = rows if within in rows.columns else rows.withColumn(within, F.lit(0))
    ordered = stored(rows.orderBy(within, *by).withColumn("_at", F.monotonically_increasing_id()), "ordered")
    task = F.shiftright("_at", 33)
    runs = ordered.groupBy(F.col(within).alias("_in"), task.alias("_task")).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    earlier = Window.partitionBy("_in").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(runs.select("_in", "_task", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift")), "starts")
    return (
        ordered.withColumn("_task", task)
        .withColumnRenamed("_task", "_of")
        .join(broadcast_if_small(starts), F.col(within).eqNullSafe(F.col("_in")) & (F.col("_of") == F.col("_task")))
        .withColumn("place", F.col("_at") + F.col("_shift"))
        .drop("_at", "_of", "_in", "_task", "_shift", "_all")
    )
