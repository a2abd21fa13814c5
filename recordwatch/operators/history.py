"""The best-per-year history: each person's best valid single and average per event and year.

The history is keyed by (metric, person_id, event_id, year) and holds the result with the
smallest value, ties going to the smallest result id. Because "keep the smaller (value,
id)" is associative and idempotent, new results can be merged into a stored history
batch by batch, in any order and any number of times, and give the same table as a
full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_KEY = ["metric", "person_id", "event_id", "year"]
HISTORY_COLUMNS = [
    "metric", "id", "value", "value_and_id", "person_id", "event_id", "country_id",
    "continent_id", "year", "month", "day",
]
ID_MODULUS = 10**10


def history_candidates(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """One row per valid (positive) value of a result of a known competition, dated by its start."""
    comps = competitions.select(F.col("id").alias("competition_id"), "start_date")
    dated = results.join(comps, "competition_id")
    stacked = dated.select(
        "id", "person_id", "event_id", "country_id", "start_date",
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col("best").alias("value")),
                F.struct(F.lit("average").alias("metric"), F.col("average").alias("value")),
            )
        ).alias("m"),
    )
    return stacked.select(
        F.col("m.metric").alias("metric"),
        "id",
        F.col("m.value").alias("value"),
        "person_id",
        "event_id",
        "country_id",
        F.year("start_date").alias("year"),
        F.month("start_date").alias("month"),
        F.dayofmonth("start_date").alias("day"),
    ).where(F.col("value") > 0)


def best_per_key(rows: DataFrame, *spread_by: str) -> DataFrame:
    """Reduce rows to the smallest (value, id) per history key (partial aggregation first).

    ``spread_by`` names columns that depend on the key alone and by which the rows are partitioned.
    """
    best = rows.groupBy(*HISTORY_KEY, *spread_by).agg(
        F.min(F.struct("value", "id", "country_id", "month", "day")).alias("b")
    )
    return best.select(
        "metric", F.col("b.id").alias("id"), F.col("b.value").alias("value"),
        "person_id", "event_id", F.col("b.country_id").alias("country_id"),
        "year", F.col("b.month").alias("month"), F.col("b.day").alias("day"),
    )


def value_and_id(value, result_id):
    """value * 10^10 + id mod 10^10 as a signed 64-bit integer.

    Large packed scores overflow 64 bits; the value then wraps around (two's complement),
    as in the stored history tables. The exact sum is formed as a DECIMAL and reduced
    modulo 2^64 so that no ANSI overflow error is raised.
    """
    exact = value.cast("decimal(38,0)") * F.lit(ID_MODULUS).cast("decimal(38,0)") + F.pmod(
        result_id, F.lit(ID_MODULUS)
    ).cast("decimal(38,0)")
    half = F.lit(str(2**63)).cast("decimal(38,0)")
    full = F.lit(str(2**64)).cast("decimal(38,0)")
    return (F.pmod(exact + half, full) - half).cast("long")


def with_continent(best: DataFrame, countries: DataFrame) -> DataFrame:
    """Add value_and_id and the country's continent (NULL for unknown countries)."""
    cont = countries.select(F.col("id").alias("country_id"), "continent_id")
    return best.join(cont, "country_id", "left").select(
        "metric", "id", "value",
        value_and_id(F.col("value"), F.col("id")).alias("value_and_id"),
        "person_id", "event_id", "country_id", "continent_id", "year", "month", "day",
    )


def rebuild(results: DataFrame, competitions: DataFrame, countries: DataFrame) -> DataFrame:
    """The whole history from results."""
    return with_continent(best_per_key(history_candidates(results, competitions)), countries)


def merge(history: DataFrame, fresh: DataFrame, countries: DataFrame, slots: int) -> DataFrame:
    """The history after merging the bests of new results into it (idempotent).

    Rows of a metric and year meet in up to ``slots`` tasks, which can store them without another shuffle.
    """
    stored = history.select(*fresh.columns)
    slot = F.pmod(F.xxhash64("person_id", "event_id"), F.lit(slots))
    both = stored.unionByName(fresh).withColumn("_slot", slot).repartition("metric", "year", "_slot")
    return with_continent(best_per_key(both, "_slot"), countries)


def split_by_metric(history: DataFrame) -> dict[str, DataFrame]:
    """The history as the two stored tables: singles (column ``best``) and averages (``average``)."""
    cols = ["id", "value_and_id", "person_id", "event_id", "country_id", "continent_id", "year", "month", "day"]
    return {
        "single": history.where(F.col("metric") == "single").select(
            "id", F.col("value").alias("best"), *cols[1:]
        ),
        "average": history.where(F.col("metric") == "average").select(
            "id", F.col("value").alias("average"), *cols[1:]
        ),
    }
