"""Plain-SQL (DuckDB) statements of the review jobs, for checking the Spark plans.

They compare all pairs of rows that a definition speaks of.
"""

from __future__ import annotations

from recordwatch.plans.audit_oracle import over_audit

_SCOPED = """
dated AS (
    SELECT r.*, c.start_date, c.results_posted_at AS posted FROM results r JOIN competitions c ON c.id = r.competition_id
),
mrows AS (
    SELECT 'single' AS metric, id, event_id, country_id, start_date, posted, best AS value FROM dated WHERE best > 0
    UNION ALL
    SELECT 'average', id, event_id, country_id, start_date, posted, average FROM dated WHERE average > 0
),
scoped AS (
    SELECT metric, 'country' AS scope, country_id AS scope_id, event_id, id, value, start_date, posted FROM mrows
    UNION ALL
    SELECT m.metric, 'continent', k.continent_id, m.event_id, m.id, m.value, m.start_date, m.posted
    FROM mrows m JOIN countries k ON k.id = m.country_id
    UNION ALL
    SELECT metric, 'world', 'world', event_id, id, value, start_date, posted FROM mrows
)
"""

CONTINENTAL_RECORD_PROGRESSION_SQL = f"""
WITH {_SCOPED},
reached AS (
    SELECT x.metric, x.scope_id AS continent_id, x.event_id, x.value, x.start_date, x.id
    FROM scoped x
    WHERE x.scope = 'continent' AND x.scope_id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM scoped y
        WHERE y.scope = 'continent' AND y.metric = x.metric AND y.scope_id = x.scope_id AND y.event_id = x.event_id
          AND y.start_date <= x.start_date AND y.value < x.value)
)
SELECT metric, continent_id, event_id, value, start_date AS record_date, list(id ORDER BY id) AS ids
FROM reached r
WHERE start_date = (SELECT min(start_date) FROM reached f WHERE f.metric = r.metric AND f.continent_id = r.continent_id
                    AND f.event_id = r.event_id AND f.value = r.value)
GROUP BY 1, 2, 3, 4, 5
"""

RECORDS_LOST_TO_LATE_POSTINGS_SQL = f"""
WITH {_SCOPED},
beaten AS (
    SELECT x.id, x.metric, x.scope, x.scope_id, x.event_id, x.value, x.start_date, x.posted,
           min(row(y.posted, y.value, y.id, y.start_date)) AS b
    FROM scoped x JOIN scoped y
      ON y.metric = x.metric AND y.scope = x.scope AND y.scope_id = x.scope_id AND y.event_id = x.event_id
     AND y.value < x.value AND y.start_date <= x.start_date AND y.posted IS NOT NULL
    WHERE x.posted IS NOT NULL
    GROUP BY ALL
)
SELECT id, metric, scope, scope_id, event_id, value, start_date AS record_date, posted AS posted_at,
       b[3] AS beaten_by, b[2] AS beaten_value, b[4] AS beaten_date, b[1] AS beaten_posted_at
FROM beaten WHERE b[1] > posted
"""

OVERLAPPING_ATTENDANCE_SQL = """
WITH attended AS (
    SELECT r.person_id, c.id, c.start_date, c.end_date, count(*) AS n,
           bool_or(coalesce(trim(regional_single_record), '') <> '' OR coalesce(trim(regional_average_record), '') <> '') AS marked
    FROM results r JOIN competitions c ON c.id = r.competition_id
    WHERE r.best <> -2 AND c.end_date >= c.start_date
    GROUP BY ALL
)
SELECT a.person_id, a.id AS competition_a, b.id AS competition_b,
       (least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1)::INTEGER AS overlap_days,
       a.n AS results_a, b.n AS results_b, a.marked OR b.marked AS marked
FROM attended a JOIN attended b
  ON a.person_id = b.person_id AND a.id < b.id AND a.start_date <= b.end_date AND b.start_date <= a.end_date
"""

RECORD_PLAUSIBILITY_SQL = """
SELECT m.results_id, m.metric, m.person_id, m.event_id, m.label, m.value, p.previous_best,
       CASE WHEN coalesce(d.format, '') <> 'multi' THEN m.value::DOUBLE / p.previous_best END AS ratio,
       CASE WHEN m.metric = 'single'
            THEN list_sort(list_filter([r.value1, r.value2, r.value3, r.value4, r.value5], lambda v: v > 0))[2] END AS next_attempt
FROM (
    SELECT results_id, 'single' AS metric, person_id, event_id, competition_id, calculated_single AS label, best AS value
    FROM audit WHERE 1 IN (NRsingle, CRsingle, WRsingle)
    UNION ALL
    SELECT results_id, 'average', person_id, event_id, competition_id, calculated_average, average
    FROM audit WHERE 1 IN (NRaverage, CRaverage, WRaverage)
) m
JOIN results r ON r.id = m.results_id
JOIN competitions c ON c.id = m.competition_id
LEFT JOIN disciplines d ON d.id = m.event_id
LEFT JOIN (
    SELECT x.results_id, x.metric, min(x.v) AS previous_best
    FROM (
        SELECT a.results_id, 'single' AS metric, e.best AS v, e.competition_id, a.competition_id AS own
        FROM audit a JOIN results e ON e.person_id = a.person_id AND e.event_id = a.event_id
        UNION ALL
        SELECT a.results_id, 'average', e.average, e.competition_id, a.competition_id
        FROM audit a JOIN results e ON e.person_id = a.person_id AND e.event_id = a.event_id
    ) x
    JOIN competitions o ON o.id = x.own JOIN competitions f ON f.id = x.competition_id
    WHERE x.v > 0 AND f.start_date < o.start_date
    GROUP BY 1, 2
) p ON p.results_id = m.results_id AND p.metric = m.metric
"""

# A stint is named by the last result before it that was for another country.
COUNTRY_SWITCHES_SQL = """
WITH dated AS (
    SELECT r.person_id, r.country_id, r.id, c.start_date,
           coalesce(trim(regional_single_record), '') <> '' OR coalesce(trim(regional_average_record), '') <> '' AS marked
    FROM results r JOIN competitions c ON c.id = r.competition_id
),
placed AS (
    SELECT x.person_id, x.country_id, x.id, x.start_date, x.marked, max(row(y.start_date, y.id)) AS other
    FROM dated x LEFT JOIN dated y
      ON y.person_id = x.person_id AND y.country_id <> x.country_id
     AND (y.start_date < x.start_date OR y.start_date = x.start_date AND y.id < x.id)
    GROUP BY ALL
),
stints AS (
    SELECT person_id, country_id, min(start_date) AS first_date, max(start_date) AS last_date, min(row(start_date, id)) AS begins,
           count(*) AS results, count(*) FILTER (marked) AS marked
    FROM placed GROUP BY person_id, country_id, other
),
numbered AS (
    SELECT *, (SELECT count(*) FROM stints b WHERE b.person_id = a.person_id AND b.begins <= a.begins)::INTEGER AS stint FROM stints a
)
SELECT n.person_id, n.stint, n.country_id, n.first_date, n.last_date, n.results, n.marked,
       coalesce(b.country_id = f.country_id, false) AS suspect
FROM numbered n
LEFT JOIN numbered b ON b.person_id = n.person_id AND b.stint = n.stint - 1
LEFT JOIN numbered f ON f.person_id = n.person_id AND f.stint = n.stint + 1
WHERE b.stint IS NOT NULL OR f.stint IS NOT NULL
"""

ORACLES = {
    "country_switches": COUNTRY_SWITCHES_SQL,
    "record_plausibility": over_audit(RECORD_PLAUSIBILITY_SQL, guard_singles=True),
    "continental_record_progression": CONTINENTAL_RECORD_PROGRESSION_SQL,
    "records_lost_to_late_postings": RECORDS_LOST_TO_LATE_POSTINGS_SQL,
    "overlapping_attendance": OVERLAPPING_ATTENDANCE_SQL,
}
