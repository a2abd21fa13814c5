"""A small hand-worked audit and its edge cases, built in memory.

All names, ids and scores below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest

from recordwatch.plans.audit import RecordAudit, record_blockers
from recordwatch.sources.tables import TableSet, schema_of
from table_rows import TABLES

COUNTRIES = [
    ("USA", "USA", "_North America"),
    ("Canada", "Canada", "_North America"),
    ("Germany", "Germany", "_Europe"),
    ("France", "France", "_Europe"),
    ("Japan", "Japan", "_Asia"),
    ("Kenya", "Kenya", "_Africa"),
]
HISTORY = {  # country: (single, average) before 2019
    "USA": (500, 700), "Canada": (600, 800), "Germany": (550, 750), "France": (650, 850), "Japan": (450, 650),
}
COMPETITIONS = {
    "Z2018": dt.date(2018, 12, 1), "A2019": dt.date(2019, 1, 5), "B2019": dt.date(2019, 2, 2),
    "C2019": dt.date(2019, 2, 28), "D2020": dt.date(2020, 1, 4),
}
# id, competition, round type, country, best, average, stored single, stored average
RESULTS = [
    (1, "A2019", "f", "Canada", 590, 810, "NR", None),
    (2, "A2019", "f", "France", 650, -1, None, None),
    (3, "A2019", "f", "Germany", 540, 740, "NR", "ER"),
    (4, "A2019", "f", "Germany", 545, 745, "ER", None),
    (5, "B2019", "f", "USA", 440, 690, "WR", None),
    (6, "B2019", "f", "Japan", 440, 0, "AsR", None),
    (7, "B2019", "f", "Kenya", 1200, 1500, None, None),
    (8, "B2019", "f", "Canada", 595, 820, None, None),
    (9, "C2019", "1", "USA", 430, 660, "WR", "NAR"),
    (10, "C2019", "f", "USA", 420, 640, "WR", "NAR"),
    (11, "D2020", "f", "France", 700, 900, None, "NR"),
    (12, "Z2018", "f", "Japan", 450, 650, "WR", "WR"),
    (13, "D2020", "f", "Atlantis", 100, 200, "WR", None),
]
ACTIVITIES = [
    ("333-r1", dt.datetime(2019, 3, 2, 2, 0)),
    ("333-r2-g1", dt.datetime(2019, 3, 2, 3, 0)),
    ("333-r2-g2", dt.datetime(2019, 3, 2, 20, 0)),
    ("other-awards", dt.datetime(2019, 3, 3, 20, 0)),
]


def build(spark, results=RESULTS, zone="America/Los_Angeles", countries=COUNTRIES, activities=ACTIVITIES,
          events=None):
    res = [
        (i, 1, b, a, c, "333", rt, "a", b, b, b, b, b, f"P{i}", f"Person {i}", k, s, av)
        for i, c, rt, k, b, a, s, av in results
    ]
    comps = [(c, c, "City", "USA", d, d, None) for c, d in COMPETITIONS.items()]
    ce = events if events is not None else [(c, "333", 0) for c in COMPETITIONS]
    continent = {c[0]: c[2] for c in COUNTRIES}
    single = [(i, s, 0, f"H{i}", "333", k, continent[k], 2018, 1, 1) for i, (k, (s, _)) in enumerate(HISTORY.items())]
    average = [(i, a, 0, f"H{i}", "333", k, continent[k], 2018, 1, 1) for i, (k, (_, a)) in enumerate(HISTORY.items())]
    frames = {
        "results": spark.createDataFrame(res, schema_of("results")),
        "competitions": spark.createDataFrame(comps, schema_of("competitions")),
        "competition_events": spark.createDataFrame(ce, schema_of("competition_events")),
        "competition_venues": spark.createDataFrame([(1, "C2019", "Hall", zone)], schema_of("competition_venues")),
        "venue_rooms": spark.createDataFrame([(1, 1, "Main")], schema_of("venue_rooms")),
        "schedule_activities": spark.createDataFrame(
            [(1, code, code, end, end) for code, end in activities], schema_of("schedule_activities")
        ),
        "concise_single_results": spark.createDataFrame(single, schema_of("concise_single_results")),
        "concise_average_results": spark.createDataFrame(average, schema_of("concise_average_results")),
        "countries": spark.createDataFrame(countries, schema_of("countries")),
        "disciplines": spark.createDataFrame([("333", "Cube", 10, "time")], schema_of("disciplines")),
        "round_types": spark.createDataFrame(
            [("1", 10, "First round", False), ("f", 99, "Final", True)], schema_of("round_types")
        ),
    }
    return TableSet.from_frames(spark, frames)


def audit_rows(spark, guard=False, **kw):
    rows = RecordAudit(build(spark, **kw), 2019, guard).audit.collect()
    return {r["results_id"]: r for r in rows}


EXPECTED = {
    # id: (round, round_date, calculated_single, calculated_average, single_action, average_action)
    1: (1, dt.date(2019, 1, 5), "NR", "", None, None),
    2: (1, dt.date(2019, 1, 5), "NR", "", "single: add NR", None),
    3: (1, dt.date(2019, 1, 5), "ER", "ER", "single: replace NR with ER", None),
    4: (1, dt.date(2019, 1, 5), "", "", "single: remove ER", None),
    5: (1, dt.date(2019, 2, 2), "WR", "NAR", None, "average: add NAR"),
    6: (1, dt.date(2019, 2, 2), "WR", "", "single: replace AsR with WR", None),
    7: (1, dt.date(2019, 2, 2), "AfR", "AfR", "single: add AfR", "average: add AfR"),
    9: (1, dt.date(2019, 3, 1), "WR", "NAR", None, None),
    10: (2, dt.date(2019, 3, 2), "WR", "WR", None, "average: replace NAR with WR"),
    11: (1, dt.date(2020, 1, 4), "", "", None, "average: remove NR"),
}


def test_golden_audit(spark):
    got = audit_rows(spark)
    assert set(got) == set(EXPECTED)
    for rid, (rnd, day, cs, ca, sa, aa) in EXPECTED.items():
        r = got[rid]
        assert (r["round"], r["round_date"], r["calculated_single"], r["calculated_average"],
                r["single_action"], r["average_action"]) == (rnd, day, cs, ca, sa, aa), rid
    assert got[1]["Query"] == "" and got[9]["Query"] == ""
    assert got[4]["Query"] == "UPDATE results SET regional_single_record = NULL WHERE id = 4; "
    assert got[7]["Query"] == (
        "UPDATE results SET regional_single_record = 'AfR' WHERE id = 7; "
        "UPDATE results SET regional_average_record = 'AfR' WHERE id = 7; "
    )


def test_golden_report(spark):
    report = RecordAudit(build(spark), 2019).report.select("results_id").collect()
    assert sorted(r[0] for r in report) == [2, 3, 4, 5, 6, 7, 10, 11]


def test_invalid_marked_single_blocks_others(spark):
    extra = [*RESULTS, (14, "A2019", "f", "France", -1, -1, "NR", None)]
    got = audit_rows(spark, results=extra)
    assert got[14]["calculated_single"] == "WR"
    assert got[3]["calculated_single"] == "NR"
    assert [got[i]["calculated_single"] for i in (5, 9, 10)] == ["NAR", "NAR", "NAR"]
    assert got[6]["calculated_single"] == "AsR"
    assert 2 not in got
    same = [i for i in EXPECTED if i != 2]
    assert {i: got[i]["calculated_average"] for i in same} == {i: EXPECTED[i][3] for i in same}


def test_invalid_marked_single_is_named_as_blocker(spark, tmp_path):
    extra = [*RESULTS, (14, "A2019", "f", "France", -1, -1, "NR", None), (20, "B2019", "f", "France", 600, -1, "NR", None)]
    tables = build(spark, results=extra)
    for name in TABLES:
        getattr(tables, name).write.parquet(f"{tmp_path}/{name}.parquet")
    found = {r.results_id: r for r in record_blockers(spark, str(tmp_path)).where("metric = 'single'").collect()}
    assert (found[20].reason, found[20].blocker_id, found[20].blocker_value) == ("blocked", 14, -1)


def test_guarded_singles(spark):
    extra = [*RESULTS, (14, "A2019", "f", "France", -1, -1, "NR", None)]
    got = audit_rows(spark, guard=True, results=extra)
    assert got[14]["single_action"] == "single: remove NR"
    for rid, e in EXPECTED.items():
        assert (got[rid]["calculated_single"], got[rid]["single_action"]) == (e[2], e[4]), rid


def test_utc_venue_moves_round_one(spark):
    got = audit_rows(spark, zone="UTC")
    assert got[9]["round_date"] == dt.date(2019, 3, 2)
    assert got[9]["single_action"] == "single: remove WR"
    assert got[9]["average_action"] == "average: remove NAR"


def test_unknown_zone_falls_back_to_start_date(spark):
    got = audit_rows(spark, zone="Mars/Base")
    assert got[9]["round_date"] == got[10]["round_date"] == dt.date(2019, 2, 28)
    assert got[9]["single_action"] == "single: remove WR"


def test_later_equal_result_is_a_record(spark):
    got = audit_rows(spark, results=[*RESULTS, (15, "D2020", "f", "Japan", 420, 0, None, None)])
    assert got[15]["single_action"] == "single: add WR"


def test_round_ten_reads_as_round_one(spark):
    acts = [*ACTIVITIES, ("333-r10", dt.datetime(2019, 3, 5, 20, 0))]
    got = audit_rows(spark, activities=acts)
    assert got[9]["round_date"] == dt.date(2019, 3, 5)
    assert got[9]["single_action"] == "single: remove WR"


def test_unlisted_continent_keeps_null_label(spark):
    countries = [*COUNTRIES, ("XM", "XM", "_Other")]
    got = audit_rows(spark, countries=countries,
                     results=[*RESULTS, (16, "D2020", "f", "XM", 900, 0, None, None)])
    r = got[16]
    assert r["CRsingle"] == 1 and r["calculated_single"] is None
    assert r["single_action"] is None and r["Query"] == ""
    report = RecordAudit(build(spark, countries=countries,
                               results=[*RESULTS, (16, "D2020", "f", "XM", 900, 0, None, None)]), 2019).report
    assert 16 not in [x[0] for x in report.select("results_id").collect()]


def test_unlisted_competition_event_drops_result(spark):
    events = [(c, "333", 0) for c in COMPETITIONS if c != "D2020"]
    assert 11 not in audit_rows(spark, events=events)


def test_lower_case_marker_needs_no_action(spark):
    res = [(1, "A2019", "f", "Canada", 590, 810, "nr", None), *RESULTS[1:]]
    got = audit_rows(spark, results=res)
    assert got[1]["single_action"] is None and got[1]["Query"] == ""


def test_suffix_without_year_is_out_of_scope(spark):
    got = audit_rows(spark, results=[*RESULTS, (17, "OpenABCD", "f", "USA", 100, 100, "WR", None)])
    assert 17 not in got


def test_empty_results_give_empty_audit(spark):
    audit = RecordAudit(build(spark, results=[]), 2019).audit
    assert audit.count() == 0
    assert len(audit.columns) == 24


@pytest.mark.parametrize("year", [2019, 2020])
def test_apply_fixes_leaves_nothing_to_report(spark, year):
    from recordwatch.operators.reconcile import apply_marker_fixes

    tables = build(spark)
    a = RecordAudit(tables, year)
    fixed = apply_marker_fixes(tables.results, a.fixes)
    again = RecordAudit(tables.with_tables(results=fixed), year).report
    assert again.count() == 0


def test_results_without_continent_or_date_are_kept(spark):
    """Only missing competitions, events, rounds and countries drop a result, not unknown details."""
    results = [
        (1, "A2019", "f", "Canada", 590, 810, "NR", None), (2, "A2019", "f", "France", 640, 840, None, None),
        (3, "B2019", "f", "Canada", 585, 800, "NR", None), (4, "B2019", "f", "Germany", 400, 600, "WR", None),
    ]
    tables = build(spark, results, countries=[("Canada", "Canada", None), *COUNTRIES[2:]])
    undated = [(c, c, "City", "USA", None if c == "A2019" else d, d, None) for c, d in COMPETITIONS.items()]
    tables = tables.with_tables(competitions=spark.createDataFrame(undated, schema_of("competitions")))
    rows = {r["results_id"]: r for r in RecordAudit(tables, 2019).audit.collect()}
    assert set(rows) == {1, 2, 3, 4}
    assert rows[1]["round_date"] is None and rows[1]["NRsingle"] == 1 and rows[1]["continent_id"] is None
    assert rows[3]["NRsingle"] == 1 and rows[4]["calculated_single"] == "WR"
