"""Record baselines: the best value per scope before the audit year, from the history tables.

Both history tables are read in one pass and reduced to the finest grain
(country_id, continent_id, event_id) with partial (map-side) aggregation. National,
continental and world baselines are rolled up from that small table, so the history is
scanned and shuffled once however many scopes are asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

METRICS = ("single", "average")


def history_values(single_history: DataFrame, average_history: DataFrame) -> DataFrame:
    """Both history tables stacked as (metric, country_id, continent_id, event_id, year, value, ...)."""
    cols = ["id", "person_id", "event_id", "country_id", "continent_id", "year", "month", "day"]
    single = single_history.select(
        F.lit("single").alias("metric"), *cols, F.col("best").alias("value"), "value_and_id"
    )
    average = average_history.select(
        F.lit("average").alias("metric"), *cols, F.col("average").alias("value"), "value_and_id"
    )
    return single.unionByName(average)


def fine_baselines(single_history: DataFrame, average_history: DataFrame, year: int) -> DataFrame:
    """Minimum value before ``year`` per (country_id, continent_id, event_id), both metrics.

    Values are taken as stored: no positivity check and repeated rows change nothing.
    """
    hist = history_values(single_history, average_history).where(F.col("year") < F.lit(year))
    return hist.groupBy("country_id", "continent_id", "event_id").agg(
        F.min(F.when(F.col("metric") == "single", F.col("value"))).alias("single"),
        F.min(F.when(F.col("metric") == "average", F.col("value"))).alias("average"),
    )


def fine_baselines_by_year(
    single_history: DataFrame, average_history: DataFrame, years: list[int]
) -> DataFrame:
    """Like :func:`fine_baselines` for several audit years at once, keyed by ``audit_year``.

    Each history row is first reduced per (country, continent, event, year), then
    repeated for every audit year after its own year, so that a baseline of year Y is the
    minimum over history years before Y.
    """
    first, last = min(years), max(years)
    hist = history_values(single_history, average_history).where(F.col("year") < F.lit(last))
    per_year = hist.groupBy("country_id", "continent_id", "event_id", "year").agg(
        F.min(F.when(F.col("metric") == "single", F.col("value"))).alias("single"),
        F.min(F.when(F.col("metric") == "average", F.col("value"))).alias("average"),
    )
    start = F.greatest(F.col("year") + F.lit(1), F.lit(first))
    spread = per_year.where(F.col("year") + 1 <= F.lit(last)).withColumn(
        "audit_year", F.explode(F.sequence(start, F.lit(last)))
    )
    return spread.groupBy("audit_year", "country_id", "continent_id", "event_id").agg(
        F.min("single").alias("single"), F.min("average").alias("average")
    )


def scope_baselines(fine: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Roll the fine baselines up to ``keys``; columns ``<prefix>_single`` and ``<prefix>_average``."""
    return fine.groupBy(*keys).agg(
        F.min("single").alias(f"{prefix}_single"), F.min("average").alias(f"{prefix}_average")
    )


def national(fine: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(country_id, event_id, old_nr_single, old_nr_average)."""
    return scope_baselines(fine, [*by, "country_id", "event_id"], "old_nr")


def continental(fine: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(continent_id, event_id, old_cr_single, old_cr_average), by the history's own continent."""
    return scope_baselines(fine, [*by, "continent_id", "event_id"], "old_cr")


def world(fine: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """(event_id, old_wr_single, old_wr_average)."""
    return scope_baselines(fine, [*by, "event_id"], "old_wr")


def long_form(wide: DataFrame, keys: list[str], prefix: str) -> DataFrame:
    """Turn ``<prefix>_single``/``<prefix>_average`` columns into (metric, *keys, baseline) rows.

    A metric without history for a key gives no row.
    """
    stacked = wide.select(
        *keys,
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col(f"{prefix}_single").alias("baseline")),
                F.struct(
                    F.lit("average").alias("metric"), F.col(f"{prefix}_average").alias("baseline")
                ),
            )
        ).alias("b"),
    )
    return stacked.select(F.col("b.metric").alias("metric"), *keys, F.col("b.baseline").alias("baseline")).where(
        F.col("baseline").isNotNull()
    )
