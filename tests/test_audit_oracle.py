"""Every audit stage agrees with its plain-SQL statement, on clean and on odd data."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, duck

from recordwatch.plans import audit
from recordwatch.plans.audit_oracle import STAGE_QUERIES, audit_sql

STAGES = sorted(STAGE_QUERIES)


@pytest.mark.parametrize("name", STAGES)
def test_stage_matches_sql_sf001(spark, sf001, name):
    df = getattr(audit, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), audit_sql(name), name)


@pytest.mark.parametrize("name", ["records_audit", "records_audit_guarded", "day_bests", "round_dates"])
def test_stage_matches_sql_odd(spark, odd, name):
    df = getattr(audit, name)(spark, odd)
    assert_same_rows(df, duck(odd), audit_sql(name), name)


def test_audit_other_year(spark, sf001):
    df = audit.records_audit(spark, sf001, year=2012)
    assert_same_rows(df, duck(sf001), audit_sql("records_audit", year=2012), "records_audit 2012")


def test_year_sweep_equals_separate_audits(spark, sf001):
    from recordwatch.plans.audit import RecordAudit
    from recordwatch.sources.tables import TableSet

    years = range(2016, 2021)
    sweep = {r["year"]: tuple(r)[1:] for r in audit.audit_year_sweep(spark, sf001, years).collect()}
    tables = TableSet.from_folder(spark, sf001)
    for y in years:
        report = RecordAudit(tables, y).report
        expected = (
            report.count(),
            report.where("single_action IS NOT NULL").count(),
            report.where("average_action IS NOT NULL").count(),
        )
        assert sweep[y] == expected, y


def test_record_blockers_name_a_strictly_better_earlier_result(spark, sf001):
    blockers = audit.record_blockers(spark, sf001).collect()
    removals = audit.marker_actions(spark, sf001).where(
        "single_action LIKE 'single: remove%' OR average_action LIKE 'average: remove%'"
    )
    n_removals = sum(
        (r["single_action"] or "").startswith("single: remove") + (r["average_action"] or "").startswith("average: remove")
        for r in removals.collect()
    )
    assert len(blockers) == n_removals
    dated = {r["results_id"]: r for r in audit.dated_results(spark, sf001).collect()}
    for b in blockers:
        if b["reason"] == "blocked":
            blocker = dated[b["blocker_id"]]
            assert blocker["round_date"] <= b["round_date"]
            assert blocker["event_id"] == b["event_id"] and blocker["country_id"] == b["country_id"]
            assert b["blocker_value"] < b["value"]



@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_record_blockers_match_brute_force(spark, folder, request):
    """Each removal's reason and blocker, recomputed row by row in Python from the kept rows."""
    from recordwatch.plans.audit import RecordAudit
    from recordwatch.sources.tables import TableSet

    path = request.getfixturevalue(folder)

    a = RecordAudit(TableSet.from_folder(spark, path))
    kept = a.national.select(
        "results_id", "event_id", "country_id", "round_date", "best", "average",
        "old_nr_single", "old_nr_average",
    ).collect()
    audited = a.audit.select("results_id", "single_action", "average_action").collect()
    by_id = {r["results_id"]: r for r in kept}
    by_scope = {}
    for r in kept:
        by_scope.setdefault((r["event_id"], r["country_id"]), []).append(r)
    want = []
    for row in audited:
        for metric, value, base in (("single", "best", "old_nr_single"), ("average", "average", "old_nr_average")):
            if not (row[f"{metric}_action"] or "").startswith(f"{metric}: remove"):
                continue
            r = by_id[row["results_id"]]
            v, baseline = r[value], r[base]
            eligible = [
                (o[value], o["round_date"], o["results_id"])
                for o in by_scope[(r["event_id"], r["country_id"])]
                if o["round_date"] <= r["round_date"] and (metric == "single" or o[value] > 0)
                and (o[base] is None or o[value] <= o[base])
            ]
            blocker = min(eligible) if eligible else None
            blocked = v > 0 and blocker is not None and blocker[0] < v
            if v <= 0:
                reason = "invalid_value"
            elif blocked:
                reason = "blocked"
            elif baseline is not None and v > baseline:
                reason = "above_baseline"
            else:
                reason = "not_a_day_best"
            want.append((
                r["results_id"], metric, reason, baseline,
                blocker[2] if blocked else None, blocker[0] if blocked else None, blocker[1] if blocked else None,
            ))
    got = audit.record_blockers(spark, path).select(
        "results_id", "metric", "reason", "baseline", "blocker_id", "blocker_value", "blocker_date"
    ).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert want


def test_dropped_results_match_sql(spark, sf001):
    from recordwatch.plans.audit_oracle import AUDIT_DROPPED_RESULTS_SQL

    assert_same_rows(audit.audit_dropped_results(spark, sf001), duck(sf001), AUDIT_DROPPED_RESULTS_SQL, "dropped")


def test_year_sweep_matches_sql(spark, sf001):
    from recordwatch.plans.audit_oracle import audit_year_sweep_sql

    years = range(2017, 2021)
    df = audit.audit_year_sweep(spark, sf001, years)
    assert_same_rows(df, duck(sf001), audit_year_sweep_sql(years), "sweep")
