"""Jobs that load results and maintain the best-per-year history tables.

Each function takes ``(spark, path)`` with ``path`` a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.operators import history
from recordwatch.operators.joins import bounded_broadcast, null_safe_join
from recordwatch.sources import ingest
from recordwatch.sources.sinks import FILES_PER_PARTITION, materialize, read_target, replace_table, shared_stage
from recordwatch.sources.tables import TableSet


def ingest_results(
    spark: SparkSession, path: str, target: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load ``<path>/results.parquet`` under the declared schema; rejected rows go to ``quarantine``."""
    return ingest.ingest_results(spark, f"{path.rstrip('/')}/results.parquet", target, quarantine)


def concise_results_rebuild(
    spark: SparkSession,
    path: str,
    single_target: str | None = None,
    average_target: str | None = None,
) -> DataFrame:
    """Rebuild the best-per-year history from results; optionally overwrite the two history tables."""
    t = TableSet.from_folder(spark, path)
    rebuilt = history.rebuild(t.results, t.competitions, t.countries)
    tables = history.split_by_metric(rebuilt)
    if single_target is not None:
        replace_table(tables["single"], single_target)
    if average_target is not None:
        replace_table(tables["average"], average_target)
    return rebuilt.select(*history.HISTORY_COLUMNS)


def merge_results_batch(
    spark: SparkSession,
    batch: DataFrame,
    competitions: DataFrame,
    countries: DataFrame,
    target: str,
) -> DataFrame:
    """Merge one batch of posted results into the stored history at ``target``.

    The stored table is partitioned by (metric, year). Only partitions the batch touches
    are read, merged and replaced (dynamic partition overwrite); the merged rows are
    checkpointed first because they are computed from the partitions being replaced.
    Rerunning a batch leaves the table unchanged. Returns the stored table.
    """
    # Read for the partitions that it touches and for the merge.
    fresh = shared_stage(history.best_per_key(history.history_candidates(batch, competitions)))
    first = history.with_continent(fresh, countries).select(*history.HISTORY_COLUMNS)
    try:
        # The declared schema also reads a table that holds no rows yet.
        stored = read_target(spark, target, first.schema).select(*history.HISTORY_COLUMNS)
        # At most one row for each metric and calendar year.
        touched = bounded_broadcast(fresh.select("metric", "year").distinct())
        current = null_safe_join(stored, touched, ["metric", "year"], "left_semi")
    except Exception as err:  # no table yet: start from an empty history
        if "PATH_NOT_FOUND" not in str(err) and "TABLE_OR_VIEW_NOT_FOUND" not in str(err):
            raise
        current = None
    by = ["metric", "year"]
    if current is None:
        return replace_table(first, target, partition_by=by, dynamic_partitions=True)
    merged = materialize(history.merge(current, fresh, countries, FILES_PER_PARTITION).select(*history.HISTORY_COLUMNS))
    return replace_table(merged, target, partition_by=by, dynamic_partitions=True, gathered=True)


def history_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored history in the column order of :data:`history.HISTORY_COLUMNS`."""
    return read_target(spark, target).select(*history.HISTORY_COLUMNS).withColumn(
        "year", F.col("year").cast("int")
    )
