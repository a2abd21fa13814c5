"""The maintenance run, the versions that readers see, and stored results by year."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, duck, rows_of_spark

from recordwatch.plans import refresh
from recordwatch.plans.audit import RecordAudit, store_results
from recordwatch.plans.refresh_oracle import RECORDS_REFRESH_SQL
from recordwatch.sources.stages import new_folder
from recordwatch.sources.tables import TableSet
from recordwatch.sources.versions import append_changes, published, read_changes


@pytest.fixture(scope="module")
def release(spark, sf001):
    """A folder with one release, and the disagreements that its run reported."""
    target = new_folder(spark, "releases")
    return target, refresh.records_refresh(spark, sf001, target)


def test_refresh_reports_what_sql_finds(spark, sf001, odd, release):
    assert_same_rows(release[1], duck(sf001), RECORDS_REFRESH_SQL)
    assert_same_rows(refresh.records_refresh(spark, odd, new_folder(spark, "releases")), duck(odd), RECORDS_REFRESH_SQL)


def test_a_stopped_run_leaves_the_old_tables(spark, sf001, release, monkeypatch):
    target, _ = release
    before, held = published(spark, target), rows_of_spark(refresh.released(spark, target, "records"))

    def stop(*_, **__):
        raise OSError("the cluster went away")

    monkeypatch.setattr(refresh, "store_results", lambda rows, path: stop() if path.endswith("corrected_results") else store_results(rows, path))
    with pytest.raises(OSError):
        refresh.records_refresh(spark, sf001, target)
    assert published(spark, target) == before
    assert rows_of_spark(refresh.released(spark, target, "records")) == held
    monkeypatch.undo()
    refresh.records_refresh(spark, sf001, target)
    assert published(spark, target) > before


def test_released_tables_hold_together(spark, sf001, release):
    table = lambda name: refresh.released(spark, release[0], name)
    total = spark.read.parquet(f"{sf001}/results.parquet").count()
    assert table("results").count() + table("rejected_results").count() == total == table("corrected_results").count() + table("rejected_results").count()
    with pytest.raises(FileNotFoundError):
        refresh.released(spark, new_folder(spark, "nothing"), "records")


def test_the_audit_skips_stored_years(spark, sf001):
    tables = TableSet.from_folder(spark, sf001)
    by_year = tables.with_tables(results=store_results(tables.results, new_folder(spark, "by-year")))
    plan = RecordAudit(by_year, 2019).dated._jdf.queryExecution().executedPlan().toString()
    filters = [line for line in plan.splitlines() if "PartitionFilters" in line and "competition_year" in line]
    assert len(filters) == 2 and all("(competition_year" in f.split("PartitionFilters")[1] and ">= 2019" in f for f in filters)
    assert rows_of_spark(RecordAudit(by_year, 2019).audit) == rows_of_spark(RecordAudit(tables, 2019).audit)


def test_newest_rows_survive_compaction_and_replays(spark):
    target, want = new_folder(spark, "changes"), {}
    for number in (0, 1, 2, 2, 3, 4, 5):
        rows = {(k, "e"): number * 10 + len(str(k)) for k in (None, "p1", f"p{number}")}
        want |= rows
        append_changes(spark.createDataFrame([(*k, v) for k, v in rows.items()], "p string, e string, v int"), target, number, ["p", "e"], compact_every=2)
    assert {(r.p, r.e): r.v for r in read_changes(spark, target, ["p", "e"]).collect()} == want


def test_results_stored_by_year_are_not_shuffled_again(spark, sf0001, monkeypatch):
    by_year = store_results(TableSet.from_folder(spark, sf0001).results, new_folder(spark, "by-year"))

    def stop(*_):
        raise AssertionError("results are shuffled")

    monkeypatch.setattr(type(by_year), "repartition", stop)
    again = store_results(by_year, new_folder(spark, "again"))
    assert rows_of_spark(again) == rows_of_spark(by_year)
