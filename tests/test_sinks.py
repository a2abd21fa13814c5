"""Writing jobs: replaced tables are stable on rerun, merges are idempotent, ingest quarantines."""

from __future__ import annotations

import tempfile
from pathlib import Path

from table_rows import rows_of_spark

from recordwatch.plans import audit, history
from recordwatch.plans.audit import RecordAudit
from recordwatch.sources import ingest
from recordwatch.sources.tables import TableSet, schema_of


def test_records_audit_replaces_its_table(spark, sf001):
    target = tempfile.mkdtemp(prefix="records-") + "/records"
    first = rows_of_spark(audit.records_audit(spark, sf001, target=target))
    second = rows_of_spark(audit.records_audit(spark, sf001, target=target))
    assert first == second == rows_of_spark(audit.records_audit(spark, sf001))


def test_apply_fixes_writes_a_new_table(spark, sf001):
    target = tempfile.mkdtemp(prefix="fixed-") + "/results"
    fixed = audit.apply_fixes(spark, sf001, target=target)
    assert fixed.count() == spark.read.parquet(f"{sf001}/results.parquet").count()
    assert rows_of_spark(fixed) == rows_of_spark(audit.apply_fixes(spark, sf001))


def _files(folder: str) -> set[str]:
    return {str(p.relative_to(folder)) for p in Path(folder).rglob("*.parquet")}


def test_upsert_record_markers_is_idempotent(spark, sf001):
    target = tempfile.mkdtemp(prefix="upsert-") + "/results"
    audit.store_results(spark.read.parquet(f"{sf001}/results.parquet"), target)
    before = _files(target)
    changed = audit.upsert_record_markers(spark, sf001, target=target).collect()
    assert len(changed) == audit.upsert_record_markers(spark, sf001).count() > 0
    again = audit.upsert_record_markers(spark, sf001, target=target).collect()
    assert again == []
    years = {p.split("/")[0] for p in before ^ _files(target)}
    assert years and all(int(y.split("=")[1]) >= audit.DEFAULT_YEAR for y in years)
    stored = spark.read.parquet(target).select(*audit.RESULTS_COLUMNS)
    assert rows_of_spark(stored) == rows_of_spark(audit.apply_fixes(spark, sf001))


def test_published_stages_are_views(spark, sf001):
    RecordAudit(TableSet.from_folder(spark, sf001)).publish("t_")
    assert spark.table("t_records").count() == audit.records_audit(spark, sf001).count()


def test_ingest_quarantines_null_and_repeated_rows(spark):
    # Made-up rows: two clean ones, one without a person, two sharing id 3.
    rows = [
        (1, 1, 500, 600, "A2019", "333", "f", "a", 1, 1, 1, 1, 1, "P1", " name ", "USA", None, ""),
        (2, 2, 700, 800, "A2019", "333", "f", "a", 1, 1, 1, 1, 1, "P2", None, "USA", "nr", None),
        (4, 3, 700, 800, "A2019", "333", "f", "a", 1, 1, 1, 1, 1, None, "x", "USA", None, None),
        (3, 4, 900, 950, "A2019", "333", "f", "a", 1, 1, 1, 1, 1, "P3", "y", "USA", None, None),
        (3, 4, 900, 950, "A2019", "333", "f", "a", 1, 1, 1, 1, 1, "P3", "y", "USA", None, None),
    ]
    raw = spark.createDataFrame(rows, schema_of("results"))
    accepted, rejected = ingest.split_rows(raw)
    assert sorted(r["id"] for r in accepted.collect()) == [1, 2]
    assert accepted.where("id = 1").first()["person_name"] == " name "
    reasons = sorted((r["id"], r["reason"]) for r in rejected.collect())
    assert reasons == [(3, "repeated_id"), (3, "repeated_id"), (4, "null_person_id")]


def test_screening_leaves_rows_where_they_are_read(spark, sf0001):
    """Ids alone are shuffled to find the repeated ones, however large the tables are."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plans = [t._jdf.queryExecution().executedPlan().toString() for t in ingest.split_rows(TableSet.from_folder(spark, sf0001).results)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert not any("hashpartitioning" in plan for plan in plans)


def test_ingest_writes_accepted_and_quarantine(spark, sf001):
    base = tempfile.mkdtemp(prefix="ingest-")
    out = history.ingest_results(spark, sf001, target=base + "/accepted", quarantine=base + "/rejected")
    total = spark.read.parquet(f"{sf001}/results.parquet").count()
    assert out.count() + spark.read.parquet(base + "/rejected").count() == total


def test_catalog_tables_give_the_same_audit(spark, sf001):
    from recordwatch.sources.tables import SCHEMAS

    for name in SCHEMAS:
        spark.read.parquet(f"{sf001}/{name}.parquet").createOrReplaceTempView(name)
    from_catalog = RecordAudit(TableSet.from_catalog(spark), 2019).audit
    assert rows_of_spark(from_catalog) == rows_of_spark(audit.records_audit(spark, sf001))


def test_history_rebuild_overwrites_both_tables(spark, sf001):
    base = tempfile.mkdtemp(prefix="history-")
    for _ in range(2):
        rebuilt = history.concise_results_rebuild(
            spark, sf001, single_target=base + "/single", average_target=base + "/average"
        )
    single = spark.read.parquet(base + "/single")
    average = spark.read.parquet(base + "/average")
    assert "best" in single.columns and "average" in average.columns
    assert single.count() == rebuilt.where("metric = 'single'").count()
    assert average.count() == rebuilt.where("metric = 'average'").count()


def test_history_merge_is_order_free_and_idempotent(spark, sf0001):
    from recordwatch.operators.history import HISTORY_COLUMNS

    tables = TableSet.from_folder(spark, sf0001)
    batches = tables.results.randomSplit([1.0, 1.0, 1.0], seed=7)
    target = tempfile.mkdtemp(prefix="merge-") + "/history"
    for b in (batches[2], batches[0], batches[1], batches[0]):
        history.merge_results_batch(spark, b, tables.competitions, tables.countries, target)
    merged = history.history_table(spark, target)
    rebuilt = history.concise_results_rebuild(spark, sf0001).select(*HISTORY_COLUMNS)
    assert rows_of_spark(merged) == rows_of_spark(rebuilt)


def test_history_merge_after_a_batch_without_valid_results(spark, sf0001):
    tables = TableSet.from_folder(spark, sf0001)
    target = tempfile.mkdtemp(prefix="merge-") + "/history"
    for batch in (tables.results.where("best <= 0 and average <= 0").limit(5), tables.results):
        history.merge_results_batch(spark, batch, tables.competitions, tables.countries, target)
    rebuilt = history.concise_results_rebuild(spark, sf0001)
    assert rows_of_spark(history.history_table(spark, target)) == rows_of_spark(rebuilt)


def test_history_merge_shuffles_once(spark, sf0001):
    """Rows that meet in order to be merged also lie together as they are stored."""
    from recordwatch.operators import history as bests

    t = TableSet.from_folder(spark, sf0001)
    fresh = spark.createDataFrame([], bests.best_per_key(bests.history_candidates(t.results, t.competitions)).schema)
    plan = bests.merge(fresh, fresh, t.countries, 8)._jdf.queryExecution().sparkPlan().toString()
    prepared = bests.merge(fresh, fresh, t.countries, 8)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    assert prepared.count("Exchange hashpartitioning") == 1
