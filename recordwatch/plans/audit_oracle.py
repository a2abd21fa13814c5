"""Plain-SQL statements of the audit stages, for checking the Spark plan against DuckDB.

Each constant is a complete DuckDB query over views named after the input tables
(``results``, ``competitions``, ..., ``disciplines``); :func:`audit_sql` fills in the
year and whether invalid singles are kept out of the single minima.
"""

from __future__ import annotations

from pathlib import Path

AUDIT_STAGES_SQL = (Path(__file__).with_name("audit_stages.sql")).read_text()

ROUND_DATES_SQL = "SELECT competition_id, event_id, round, round_date FROM rd"

ROUND_NUMBERS_SQL = "SELECT competition_id, event_id, round_type_id, round FROM rn"

DATED_RESULTS_SQL = "SELECT * FROM dated"

NATIONAL_BASELINES_SQL = """
SELECT 'single' AS metric, country_id, event_id, v AS baseline FROM nat_s
UNION ALL SELECT 'average', country_id, event_id, v FROM nat_a
"""

CONTINENTAL_BASELINES_SQL = """
SELECT 'single' AS metric, continent_id, event_id, v AS baseline FROM con_s
UNION ALL SELECT 'average', continent_id, event_id, v FROM con_a
"""

WORLD_BASELINES_SQL = """
SELECT 'single' AS metric, event_id, v AS baseline FROM wor_s
UNION ALL SELECT 'average', event_id, v FROM wor_a
"""

ALL_SCOPE_BASELINES_SQL = """
SELECT 'single' AS metric, 'country' AS scope, country_id AS scope_id, event_id, v AS baseline FROM nat_s
UNION ALL SELECT 'average', 'country', country_id, event_id, v FROM nat_a
UNION ALL SELECT 'single', 'continent', continent_id, event_id, v FROM con_s
UNION ALL SELECT 'average', 'continent', continent_id, event_id, v FROM con_a
UNION ALL SELECT 'single', 'world', 'world', event_id, v FROM wor_s
UNION ALL SELECT 'average', 'world', 'world', event_id, v FROM wor_a
"""

RECORD_CANDIDATES_SQL = "SELECT * FROM cand"

DAY_BESTS_SQL = """
SELECT results_id, country_id, event_id, round_date, best, average, day_best_single, day_best_average
FROM kept
"""

NATIONAL_RECORDS_SQL = "SELECT results_id, NRsingle, NRaverage FROM nr"

WIDER_RECORDS_SQL = """
SELECT results_id, continent_id, cr_id, CRsingle, CRaverage, WRsingle, WRaverage FROM wide
"""

RECORD_LABELS_SQL = "SELECT results_id, calculated_single, calculated_average FROM labelled"

MARKER_ACTIONS_SQL = "SELECT results_id, single_action, average_action FROM audit"

FIX_STATEMENTS_SQL = "SELECT results_id, Query FROM audit"

AUDIT_COLUMNS_SQL = """
continent_id, cr_id, results_id, round_date, person_id, country_id, competition_id, event_id,
round, best, average, stored_single, stored_average, NRsingle, NRaverage, CRsingle, CRaverage,
WRsingle, WRaverage, calculated_single, calculated_average, single_action, average_action, Query
"""

RECORDS_AUDIT_SQL = f"SELECT {AUDIT_COLUMNS_SQL} FROM audit"

INCONSISTENCY_REPORT_SQL = (
    f"SELECT {AUDIT_COLUMNS_SQL} FROM audit WHERE single_differs OR average_differs"
)

APPLY_FIXES_SQL = """
SELECT
    r.id, r.pos, r.best, r.average, r.competition_id, r.event_id, r.round_type_id, r.format_id,
    r.value1, r.value2, r.value3, r.value4, r.value5, r.person_id, r.person_name, r.country_id,
    CASE WHEN a.single_differs THEN nullif(a.calculated_single, '') ELSE r.regional_single_record END
        AS regional_single_record,
    CASE WHEN a.average_differs THEN nullif(a.calculated_average, '') ELSE r.regional_average_record END
        AS regional_average_record
FROM results r
LEFT JOIN audit a ON a.results_id = r.id
"""

UPSERT_RECORD_MARKERS_SQL = """
SELECT * FROM (
    SELECT
        r.id,
        r.regional_single_record AS old_single,
        r.regional_average_record AS old_average,
        CASE WHEN a.single_differs THEN nullif(a.calculated_single, '') ELSE r.regional_single_record END
            AS new_single,
        CASE WHEN a.average_differs THEN nullif(a.calculated_average, '') ELSE r.regional_average_record END
            AS new_average
    FROM results r
    JOIN audit a ON a.results_id = r.id
) c
WHERE new_single IS DISTINCT FROM old_single OR new_average IS DISTINCT FROM old_average
"""

STAGE_QUERIES = {
    "round_dates": ROUND_DATES_SQL,
    "round_numbers": ROUND_NUMBERS_SQL,
    "dated_results": DATED_RESULTS_SQL,
    "national_baselines": NATIONAL_BASELINES_SQL,
    "continental_baselines": CONTINENTAL_BASELINES_SQL,
    "world_baselines": WORLD_BASELINES_SQL,
    "all_scope_baselines": ALL_SCOPE_BASELINES_SQL,
    "record_candidates": RECORD_CANDIDATES_SQL,
    "day_bests": DAY_BESTS_SQL,
    "national_records": NATIONAL_RECORDS_SQL,
    "wider_records": WIDER_RECORDS_SQL,
    "record_labels": RECORD_LABELS_SQL,
    "marker_actions": MARKER_ACTIONS_SQL,
    "fix_statements": FIX_STATEMENTS_SQL,
    "records_audit": RECORDS_AUDIT_SQL,
    "records_audit_guarded": RECORDS_AUDIT_SQL,
    "inconsistency_report": INCONSISTENCY_REPORT_SQL,
    "apply_fixes": APPLY_FIXES_SQL,
    "upsert_record_markers": UPSERT_RECORD_MARKERS_SQL,
}


def over_audit(query: str, year: int = 2019, guard_singles: bool = False) -> str:
    """The DuckDB statement for a query over the stages of the audit."""
    stages = AUDIT_STAGES_SQL.replace("{year}", str(year)).replace("{single_guard_y}", "AND y.best > 0" if guard_singles else "")
    return stages + query


def audit_sql(name: str, year: int = 2019, guard_singles: bool | None = None) -> str:
    """The full DuckDB statement for audit stage ``name``."""
    if guard_singles is None:
        guard_singles = name == "records_audit_guarded"
    return over_audit(STAGE_QUERIES[name], year, guard_singles)


AUDIT_DROPPED_RESULTS_SQL = """
SELECT r.id, r.competition_id, r.event_id, r.round_type_id, r.country_id,
       CASE WHEN r.competition_id NOT IN (SELECT id FROM competitions) THEN 'no_competition'
            WHEN NOT EXISTS (SELECT 1 FROM competition_events e
                             WHERE e.competition_id = r.competition_id AND e.event_id = r.event_id)
                THEN 'no_competition_event'
            WHEN r.round_type_id NOT IN (SELECT id FROM round_types) THEN 'no_round_type'
            WHEN r.country_id NOT IN (SELECT id FROM countries) THEN 'no_country'
       END AS reason,
       coalesce(rtrim(r.regional_single_record) <> '', false)
           OR coalesce(rtrim(r.regional_average_record) <> '', false) AS has_marker
FROM results r
WHERE TRY_CAST(right(r.competition_id, 4) AS INTEGER) >= 2019 AND reason IS NOT NULL
"""


def audit_year_sweep_sql(years=range(2003, 2027)) -> str:
    """One inconsistency-report count per audit year, each a full run of the audit statement."""
    parts = [
        f"SELECT {y} AS year, count(*) AS report_rows, count(single_action) AS single_actions, "
        f"count(average_action) AS average_actions FROM ({audit_sql('inconsistency_report', y)}) r{y}"
        for y in years
    ]
    return "\nUNION ALL\n".join(parts)


COMPETITION_RECORD_SUMMARY_SQL = """
SELECT competition_id, metric, kind, count(*) AS records,
       count(*) FILTER (WHERE lower(strip_accents(rtrim(stored))) = lower(strip_accents(rtrim(label)))) AS already_marked
FROM (
    SELECT competition_id, 'single' AS metric, calculated_single AS label, stored_single AS stored,
           CASE WHEN calculated_single IN ('NR', 'WR') THEN calculated_single ELSE 'CR' END AS kind
    FROM audit WHERE calculated_single <> ''
    UNION ALL
    SELECT competition_id, 'average', calculated_average, stored_average,
           CASE WHEN calculated_average IN ('NR', 'WR') THEN calculated_average ELSE 'CR' END
    FROM audit WHERE calculated_average <> ''
) x
GROUP BY 1, 2, 3
"""
STAGE_QUERIES["competition_record_summary"] = COMPETITION_RECORD_SUMMARY_SQL
