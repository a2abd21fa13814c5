"""Structured Streaming jobs over results that arrive in posting order.

Every job reads results as a file stream, keeps its state in Spark's checkpointed state
store or in partitioned tables, and writes with ``foreachBatch`` in a way that is
idempotent per micro-batch: after a failure Spark replays the last batch, and replaying
a batch rewrites the same rows. Stopping and restarting therefore neither loses nor
duplicates rows.

Upserts into stored Parquet tables replace only the partitions a batch touches (dynamic
partition overwrite), after checkpointing the merged rows, because they are computed
from the partitions being replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.operators import records
from recordwatch.operators.joins import bounded_broadcast, broadcast_if_small, null_safe_join
from recordwatch.operators.ranking import metric_rows
from recordwatch.plans.audit import AUDIT_COLUMNS, AUDIT_SCHEMA, RecordAudit, finish_audit
from recordwatch.sources.sinks import materialize, read_target, replace_table
from recordwatch.sources.tables import TableSet, schema_of
from recordwatch.sources.versions import append_changes, read_changes


def results_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Results files of ``source_dir`` as a stream, oldest file first."""
    return (
        spark.readStream.schema(schema_of("results"))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _read_or_none(spark: SparkSession, target: str, schema=None) -> DataFrame | None:
    try:
        df = read_target(spark, target, schema)
        df.schema  # resolve now, so a missing table is detected here
        return df
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "TABLE_OR_VIEW_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def upsert_partitions(
    spark: SparkSession, changes: DataFrame, target: str, key: list[str], partition: list[str], merge
) -> None:
    """Merge ``changes`` into the table at ``target`` by ``key``, rewriting only touched partitions.

    ``merge(stored, changes)`` returns the merged rows of the touched partitions.
    """
    changes = materialize(changes)
    # Read with the batch's own types: inferred partition types would turn ids such as
    # '333' into numbers.
    stored = _read_or_none(spark, target, changes.schema)
    if stored is None:
        merged = changes
    else:
        touched = changes.select(*partition).distinct()
        current = null_safe_join(stored, touched, partition, "left_semi").select(*changes.columns)
        merged = merge(current, changes)
    replace_table(materialize(merged), target, partition_by=partition, dynamic_partitions=True)


# Personal bests -----------------------------------------------------------------------------


BEST_KEY = ["person_id", "event_id"]


def personal_bests_stream(
    spark: SparkSession, source_dir: str, target: str, checkpoint: str, files_per_batch: int = 1,
):
    """Keep (person_id, event_id) -> best single, best average, results current in ``target``.

    The aggregation state lives in Spark's state store; each micro-batch emits the keys it
    changed with their full current values. They are stored beside the earlier batches, which
    stay as they are; :func:`personal_bests_table` reads the newest row of each key.
    """
    stream = results_stream(spark, source_dir, files_per_batch)
    bests = stream.groupBy("person_id", "event_id").agg(
        F.min(F.when(F.col("best") > 0, F.col("best"))).alias("best_single"),
        F.min(F.when(F.col("average") > 0, F.col("average"))).alias("best_average"),
        F.count("*").alias("results"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        append_changes(batch, target, batch_id, BEST_KEY)

    return (
        bests.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def personal_bests_table(spark: SparkSession, target: str) -> DataFrame:
    """The personal bests that :func:`personal_bests_stream` keeps."""
    return read_changes(spark, target, BEST_KEY)


# Current records ----------------------------------------------------------------------------


def current_records_stream(
    spark: SparkSession,
    source_dir: str,
    competitions: DataFrame,
    countries: DataFrame,
    target: str,
    checkpoint: str,
    files_per_batch: int = 1,
):
    """Keep the current record per (metric, scope, scope_id, event_id) current in ``target``.

    The stream is joined to the static competitions (for the date) and countries (for the
    continent). State holds, per scope and distinct value, the number of results and the
    earliest date; a batch's changed (scope, value) rows are merged with the stored
    record: the smaller value wins, an equal value updates holders and first date.
    """
    comps = competitions.select(F.col("id").alias("competition_id"), "start_date")
    conts = countries.select(F.col("id").alias("country_id"), "continent_id")
    stream = results_stream(spark, source_dir, files_per_batch).join(comps, "competition_id").join(
        conts, "country_id", "left"
    )
    rows = metric_rows(stream, ["id", "event_id", "country_id", "continent_id", "start_date"])
    scoped = rows.select(
        "metric", "event_id", "value", "start_date",
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("scope"), F.col("country_id").alias("scope_id")),
                F.struct(F.lit("continent").alias("scope"), F.col("continent_id").alias("scope_id")),
                F.struct(F.lit("world").alias("scope"), F.lit("world").alias("scope_id")),
            )
        ).alias("s"),
    ).select("metric", "s.scope", "s.scope_id", "event_id", "value", "start_date").where(
        F.col("scope_id").isNotNull()
    )
    per_value = scoped.groupBy("metric", "scope", "scope_id", "event_id", "value").agg(
        F.count("*").alias("n"), F.min("start_date").alias("d")
    )
    keys = ["metric", "scope", "scope_id", "event_id"]

    def best(df: DataFrame) -> DataFrame:
        m = df.groupBy(*keys).agg(F.min("value").alias("value"))
        at_min = df.join(m, [*keys, "value"])
        return at_min.groupBy(*keys).agg(
            F.first("value").alias("record"),
            F.max("n").cast("long").alias("holders"),
            F.min("d").alias("first_date"),
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        changes = best(batch)

        def merge(current: DataFrame, changes: DataFrame) -> DataFrame:
            both = current.select(
                *keys, F.col("record").alias("value"), F.col("holders").alias("n"), F.col("first_date").alias("d")
            ).unionByName(
                changes.select(
                    *keys, F.col("record").alias("value"), F.col("holders").alias("n"), F.col("first_date").alias("d")
                )
            )
            return best(both).select(*changes.columns)

        upsert_partitions(spark, changes, target, keys, ["metric", "scope"], merge)

    return (
        per_value.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


# Records audit ------------------------------------------------------------------------------


def reaudit_events(
    tables: TableSet, results: DataFrame, events: DataFrame, target: str, year: int = 2019,
    guard_singles: bool = False,
) -> DataFrame:
    """Recompute the audit for ``events`` over ``results`` and replace those events in ``target``.

    Every record scope lies inside one event (country, continent and world records are per
    event, and so are round numbers and baselines), so the audit of an event depends only
    on that event's results and can be replaced on its own.
    """
    scoped = results.join(events, "event_id", "left_semi")
    audit = RecordAudit(tables.with_tables(results=scoped), year, guard_singles).audit
    stored = materialize(audit.select(*AUDIT_COLUMNS))
    replace_table(stored, target, partition_by=["event_id"], dynamic_partitions=True)
    return stored


# Columns of a row that holds or claims a national record, as kept in the audit table.
WIDER_INPUT = [
    "continent_id", "cr_id", "results_id", "round_date", "person_id", "country_id",
    "competition_id", "event_id", "round", "best", "average", "stored_single", "stored_average",
    "NRsingle", "NRaverage",
]


def reaudit_touched(
    tables: TableSet, new_results: DataFrame, target: str, year: int = 2019, guard_singles: bool = False
) -> DataFrame:
    """Merge newly posted results into the stored audit, recomputing only what they can change.

    ``tables.results`` already holds the new results. New results can renumber the rounds
    of their (competition, event) pairs, which re-dates every result of those pairs, so
    the national scopes (event, country) of all those results are recomputed from their
    results. The rows of untouched national scopes that hold or claim a national record
    are taken from the stored audit unchanged. Continental and world flags are then
    recomputed for the touched events over that small set of rows, and the partitions of
    the touched events are replaced.
    """
    spark = tables.spark
    results = tables.results
    # These are few beside the results: broadcast, they spare shuffles of all results by event.
    pairs = bounded_broadcast(new_results.select("competition_id", "event_id").distinct())
    scopes = bounded_broadcast(
        results.join(pairs, ["competition_id", "event_id"], "left_semi").select("event_id", "country_id").distinct()
    )
    events = broadcast_if_small(scopes.select("event_id").distinct())
    scoped = results.join(scopes, ["event_id", "country_id"], "left_semi")
    a = RecordAudit(
        tables.with_tables(results=scoped), year, guard_singles,
        round_source=results.join(events, "event_id", "left_semi"),
    )
    fresh = records.wider_rows(a.national, tables.countries).select(*WIDER_INPUT)
    stored = _read_or_none(spark, target, AUDIT_SCHEMA)
    if stored is not None:
        kept = (
            stored.join(events, "event_id", "left_semi")
            .join(scopes, ["event_id", "country_id"], "left_anti")
            .select(*WIDER_INPUT)
        )
        fresh = fresh.unionByName(kept)
    flagged = records.wider_flags(
        fresh, a.continental_baselines, a.world_baselines, guard_singles
    )
    audit = materialize(finish_audit(flagged))
    replace_table(audit, target, partition_by=["event_id"], dynamic_partitions=True)
    return audit


def incremental_records_audit(
    tables: TableSet, new_results: DataFrame, target: str, year: int = 2019
) -> DataFrame:
    """Merge newly posted results into the stored audit at ``target`` (see :func:`reaudit_touched`).

    ``tables.results`` must already contain the new results (it is the whole results
    table after posting). Returns the stored audit.
    """
    reaudit_touched(tables, new_results, target, year)
    return audit_table(tables.spark, target)


def records_audit_stream(
    spark: SparkSession,
    tables: TableSet,
    source_dir: str,
    accumulated: str,
    target: str,
    checkpoint: str,
    year: int = 2019,
    files_per_batch: int = 1,
):
    """Keep the records audit in ``target`` current while results arrive, late postings included.

    Each micro-batch is first stored under its batch id in ``accumulated`` (a replayed batch
    overwrites its own rows), then the events it touches are re-audited over all results
    received so far and their partitions in ``target`` are replaced, so a late result also
    revises the flags of results emitted earlier.
    """
    stream = results_stream(spark, source_dir, files_per_batch)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        # Partitioned by event as well, so the re-audit's joins on touched events can skip
        # the rest of the received results (dynamic partition pruning).
        replace_table(
            batch.withColumn("batch_id", F.lit(batch_id)), accumulated,
            partition_by=["event_id", "batch_id"], dynamic_partitions=True,
        )
        # The declared schema keeps event ids such as '0333' from being read as numbers.
        received = read_target(spark, accumulated, schema_of("results")).select(*schema_of("results").fieldNames())
        reaudit_touched(tables.with_tables(results=received), batch, target, year)

    return (
        stream.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def audit_table(spark: SparkSession, target: str) -> DataFrame:
    """The stored audit in its declared column order."""
    from recordwatch.plans.audit import AUDIT_SCHEMA

    return read_target(spark, target, AUDIT_SCHEMA).select(*AUDIT_COLUMNS)
