"""The whole maintenance run over posted results, shown to readers only when all of it is done."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordwatch.operators import history, reconcile
from recordwatch.operators.joins import bounded_broadcast
from recordwatch.plans.audit import DEFAULT_YEAR, RecordAudit, store_results
from recordwatch.sources.ingest import read_results_files, split_rows
from recordwatch.sources.sinks import replace_table, shared_stage
from recordwatch.sources.tables import TableSet
from recordwatch.sources.versions import new_release, publish, published

# Tables of a release.
REJECTED, RESULTS, CORRECTED, RECORDS = "rejected_results", "results", "corrected_results", "records"
HISTORY = {"single": "concise_single_results", "average": "concise_average_results"}


def records_refresh(spark: SparkSession, path: str, target: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Screen the results, rebuild the history, audit the markers and correct them.

    Every run writes a new release below ``target``: ``rejected_results`` with reasons, the accepted
    ``results`` by year, both history tables, ``records`` (the whole audit) and ``corrected_results``.
    The audit counts only valid singles, as its fixes are written back. Corrected results must pass
    the same audit; if they do not, or if the run stops anywhere, readers keep the release before
    (see :func:`released`). Returned are the audited results whose markers were wrong.
    """
    release = new_release(spark, target)
    tables = TableSet.from_folder(spark, path)
    accepted, rejected = split_rows(read_results_files(spark, f"{path.rstrip('/')}/results.parquet"))
    replace_table(rejected, f"{release}/{REJECTED}")
    results = store_results(accepted, f"{release}/{RESULTS}")

    rebuilt = shared_stage(history.rebuild(results, tables.competitions, tables.countries))
    split = history.split_by_metric(rebuilt)
    fresh = tables.with_tables(results=results, **{name: replace_table(split[m], f"{release}/{name}") for m, name in HISTORY.items()})

    records = replace_table(RecordAudit(fresh, year, guard_singles=True).audit, f"{release}/{RECORDS}")
    fixes = bounded_broadcast(reconcile.marker_fixes(records))
    corrected = store_results(reconcile.apply_marker_fixes(results, fixes), f"{release}/{CORRECTED}")

    if not RecordAudit(fresh.with_tables(results=corrected), year, guard_singles=True).report.isEmpty():
        raise RuntimeError(f"the corrected results do not pass the audit; {release} is not published")
    publish(spark, release)
    return reconcile.inconsistencies(records)


def released(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the newest complete release."""
    release = published(spark, target)
    if release is None:
        raise FileNotFoundError(f"no complete release in {target}")
    return spark.read.parquet(f"{release}/{name}")
