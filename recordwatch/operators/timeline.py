"""Joins along time: overlapping intervals, what came before a day, and what overtook a value later."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordwatch.operators.joins import null_safe_join

# Days from the first one on are split into blocks of 1, 2, 4... up to 2^16 days; this reaches to 2258.
BLOCK_LEVELS = 17
FIRST_DAY = "1900-01-01"


def overlapping_pairs(spans: DataFrame, key: str, name: str, start: str, end: str) -> DataFrame:
    """Pairs of a key's spans that share a day: (key, a, b, overlap_days), ``a`` and ``b`` being the
    rows as structs, ``a`` the one whose ``name`` comes first.

    The first day that two spans share is the first day of the one that starts later. Joining
    first days with covered days therefore finds each pair once, however many days it shares.
    Spans that end before they start, or lack a key or day, share no day with any.
    """
    spans = spans.where(F.col(end) >= F.col(start)).select(key, F.struct(*spans.columns).alias("span"))
    starts = spans.select(F.col(key), F.col(f"span.{start}").alias("_day"), F.col("span").alias("later"))
    covered = spans.select(F.col(key), F.explode(F.sequence(f"span.{start}", f"span.{end}")).alias("_day"), F.col("span").alias("earlier"))
    once = (F.col(f"earlier.{start}") < F.col(f"later.{start}")) | (F.col(f"earlier.{name}") < F.col(f"later.{name}"))
    pairs = starts.join(covered, [key, "_day"]).where(once & (F.col(f"earlier.{name}") != F.col(f"later.{name}")))
    in_order = F.col(f"earlier.{name}") < F.col(f"later.{name}")
    days = F.date_diff(F.least(f"earlier.{end}", f"later.{end}"), F.col("_day")) + 1
    return pairs.select(
        key, F.when(in_order, F.col("earlier")).otherwise(F.col("later")).alias("a"),
        F.when(in_order, F.col("later")).otherwise(F.col("earlier")).alias("b"), days.alias("overlap_days"),
    )


def least_before(rows: DataFrame, keys: list[str], day: str, value: str, out: str) -> DataFrame:
    """(keys, day, out): the least ``value`` of the keys on strictly earlier days, for each of their days."""
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, -1)
    daily = rows.groupBy(*keys, day).agg(F.min(value).alias("_least"))
    return daily.select(*keys, day, F.min("_least").over(earlier).alias(out))


def record_when_posted(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (keys, day, posted, value) without most of those that were never a record.

    Whatever took place and was posted on days before ``x`` both took place and was posted must not
    be better than x. One running minimum over days tests that; it never drops a value that was a
    record when it was posted.
    """
    posted = F.to_date("posted")
    known = rows.select(*keys, F.greatest("day", posted).alias("_day"), "value")
    asked = rows.select(*keys, F.least("day", posted).alias("_day"), F.lit(None).cast(rows.schema["value"].dataType).alias("value"))
    before = least_before(known.union(asked), keys, "_day", "value", "_before")
    kept = null_safe_join(rows.withColumn("_day", F.least("day", posted)), before, [*keys, "_day"])
    return kept.where(F.col("_before").isNull() | (F.col("value") <= F.col("_before"))).drop("_day", "_before")


def first_overtaken(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` (keys, day, posted, value, id) with ``by``: of the rows of the same keys and no later
    day that are strictly better, the one posted first, then the best, then the least id.

    Days up to a given one are a few blocks of 1, 2, 4... days. Each row enters one block of each
    size and asks those that make up its past, where a running minimum over values answers it. No
    pair of rows is formed. Rows must have a day between 1900 and 2258.
    """
    day = F.date_diff("day", F.lit(FIRST_DAY).cast("date"))
    levels = F.sequence(F.lit(0), F.lit(BLOCK_LEVELS - 1))
    block = lambda days: F.transform(levels, lambda k: F.struct(k.alias("level"), F.floor(days / F.pow(F.lit(2), k)).cast("long").alias("block")))
    own = F.struct("posted", "value", "id", "day").alias("entry")
    entries = rows.select(*keys, "value", F.explode(block(day)).alias("at"), own).groupBy(*keys, "value", "at").agg(F.min("entry").alias("entry"))
    # Day d's past is the d + 1 days before d + 1: one block for each 1 in the binary form of d + 1.
    past = F.filter(block(day + 1), lambda b: b["block"] % 2 == 1)
    asked = rows.select(*keys, "value", "day", F.explode(past).alias("at"))
    asked = asked.select(*keys, "value", "day", F.struct(F.col("at.level").alias("level"), (F.col("at.block") - 1).alias("block")).alias("at")).distinct()
    better = Window.partitionBy(*keys, "at").orderBy("value").rangeBetween(Window.unboundedPreceding, -1)
    both = entries.select(*keys, "value", F.lit(None).cast("date").alias("day"), "at", "entry").unionByName(asked.withColumn("entry", F.lit(None).cast(entries.schema["entry"].dataType)))
    answers = both.withColumn("entry", F.min("entry").over(better)).where(F.col("day").isNotNull())
    found = answers.groupBy(*keys, "value", "day").agg(F.min("entry").alias("by"))
    return null_safe_join(rows, found, [*keys, "value", "day"])


def numbered_runs(table: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``table`` with ``name``: the number (from 1) of the unbroken run of equal values that a row is in.

    Rows of a key are put in ``order``. Nulls equal each other.
    """
    in_order = Window.partitionBy(key).orderBy(*order)
    # The first row has no row before it, so the default of 1 starts a run there.
    starts = F.lag(F.lit(0), 1, 1).over(in_order) + (~F.col(value).eqNullSafe(F.lag(value).over(in_order))).cast("int")
    return table.withColumn(name, F.least(starts, F.lit(1))).withColumn(name, F.sum(name).over(in_order).cast("int"))
