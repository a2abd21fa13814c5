"""Plain-SQL (DuckDB) statements of the statistics queries, for checking the Spark plans.

They read views named after the input tables and follow each query's definition directly
(correlated NOT EXISTS for running bests, rank() for ranks).
"""

from __future__ import annotations

_DATED = """
dated AS (
    SELECT r.*, c.start_date
    FROM results r JOIN competitions c ON c.id = r.competition_id
),
mrows AS (
    SELECT 'single' AS metric, id, person_id, event_id, country_id, start_date, best AS value
    FROM dated WHERE best > 0
    UNION ALL
    SELECT 'average', id, person_id, event_id, country_id, start_date, average
    FROM dated WHERE average > 0
)
"""

CURRENT_RECORDS_SQL = f"""
WITH {_DATED},
scoped AS (
    SELECT metric, 'country' AS scope, country_id AS scope_id, event_id, id, value, start_date FROM mrows
    UNION ALL
    SELECT m.metric, 'continent', k.continent_id, m.event_id, m.id, m.value, m.start_date
    FROM mrows m JOIN countries k ON k.id = m.country_id
    UNION ALL
    SELECT metric, 'world', 'world', event_id, id, value, start_date FROM mrows
),
best AS (
    SELECT metric, scope, scope_id, event_id, min(value) AS record FROM scoped GROUP BY 1, 2, 3, 4
)
SELECT b.metric, b.scope, b.scope_id, b.event_id, b.record,
       count(DISTINCT s.id) AS holders, min(s.start_date) AS first_date
FROM best b
JOIN scoped s ON s.metric = b.metric AND s.scope = b.scope AND s.scope_id = b.scope_id
             AND s.event_id = b.event_id AND s.value = b.record
GROUP BY 1, 2, 3, 4, 5
"""

RECORD_PROGRESSION_SQL = f"""
WITH {_DATED},
scoped AS (
    SELECT metric, 'country' AS scope, country_id AS scope_id, event_id, id, value, start_date FROM mrows
    UNION ALL
    SELECT m.metric, 'continent', k.continent_id, m.event_id, m.id, m.value, m.start_date
    FROM mrows m JOIN countries k ON k.id = m.country_id
    UNION ALL
    SELECT metric, 'world', 'world', event_id, id, value, start_date FROM mrows
)
SELECT x.id, x.metric, x.scope, x.scope_id, x.event_id, x.value, x.start_date AS record_date
FROM scoped x
WHERE NOT EXISTS (
    SELECT 1 FROM scoped y
    WHERE y.metric = x.metric AND y.scope = x.scope AND y.scope_id = x.scope_id
      AND y.event_id = x.event_id AND y.start_date <= x.start_date AND y.value < x.value
)
"""

PERSONAL_BESTS_SQL = """
SELECT person_id, event_id,
       min(CASE WHEN best > 0 THEN best END) AS best_single,
       min(CASE WHEN average > 0 THEN average END) AS best_average,
       count(*) AS results
FROM results GROUP BY 1, 2
"""

PERSONAL_BEST_PROGRESSION_SQL = f"""
WITH {_DATED}
SELECT x.id, x.metric, x.person_id, x.event_id, x.value, x.start_date
FROM mrows x
WHERE NOT EXISTS (
    SELECT 1 FROM mrows y
    WHERE y.metric = x.metric AND y.person_id = x.person_id AND y.event_id = x.event_id
      AND y.start_date <= x.start_date AND y.value < x.value
)
"""

_PBS = """
pbs AS (
    SELECT 'single' AS metric, person_id, event_id, min(best) AS value FROM results WHERE best > 0 GROUP BY 2, 3
    UNION ALL
    SELECT 'average', person_id, event_id, min(average) FROM results WHERE average > 0 GROUP BY 2, 3
),
home AS (SELECT person_id, arg_max(country_id, id) AS country_id FROM results GROUP BY 1),
people AS (
    SELECT p.*, h.country_id, k.continent_id
    FROM pbs p JOIN home h USING (person_id) LEFT JOIN countries k ON k.id = h.country_id
)
"""

PERSON_RANKINGS_SQL = f"""
WITH {_PBS}
SELECT metric, person_id, event_id, value, country_id,
       rank() OVER (PARTITION BY metric, event_id ORDER BY value) AS world_rank,
       CASE WHEN continent_id IS NOT NULL
            THEN rank() OVER (PARTITION BY metric, event_id, continent_id ORDER BY value) END AS continent_rank,
       rank() OVER (PARTITION BY metric, event_id, country_id ORDER BY value) AS country_rank
FROM people
"""

SUM_OF_RANKS_SQL = """
WITH ev AS (SELECT DISTINCT event_id FROM results WHERE event_id IN (SELECT id FROM disciplines)),
pb AS (
    SELECT person_id, event_id, min(best) AS value
    FROM results WHERE best > 0 AND event_id IN (SELECT event_id FROM ev) GROUP BY 1, 2
),
rk AS (SELECT *, rank() OVER (PARTITION BY event_id ORDER BY value) AS world_rank FROM pb),
cnt AS (SELECT e.event_id, count(r.person_id) AS ranked FROM ev e LEFT JOIN rk r USING (event_id) GROUP BY 1),
persons AS (SELECT DISTINCT person_id FROM rk),
grid AS (
    SELECT p.person_id, c.event_id, coalesce(r.world_rank, 1 + c.ranked) AS r, r.world_rank IS NOT NULL AS hit
    FROM persons p CROSS JOIN cnt c
    LEFT JOIN rk r ON r.person_id = p.person_id AND r.event_id = c.event_id
),
tot AS (SELECT person_id, sum(r) AS total, count(*) FILTER (WHERE hit) AS events_ranked FROM grid GROUP BY 1)
SELECT person_id, CAST(total AS BIGINT) AS total, events_ranked,
       rank() OVER (ORDER BY total) AS overall_rank
FROM tot
"""

COMPETITION_PODIUMS_SQL = """
SELECT r.competition_id, r.event_id, r.pos, r.id, r.person_id, r.country_id, r.best, r.average
FROM results r
WHERE r.pos BETWEEN 1 AND 3 AND r.best > 0
  AND r.round_type_id IN (SELECT id FROM round_types WHERE final)
"""

MEDAL_TABLE_SQL = f"""
SELECT country_id,
       count(*) FILTER (WHERE pos = 1) AS gold,
       count(*) FILTER (WHERE pos = 2) AS silver,
       count(*) FILTER (WHERE pos = 3) AS bronze,
       count(*) AS total
FROM ({COMPETITION_PODIUMS_SQL}) p
GROUP BY 1
"""

COMPETITION_SUMMARY_SQL = """
SELECT c.id AS competition_id, c.start_date, c.country_id,
       (SELECT count(DISTINCT person_id) FROM results r WHERE r.competition_id = c.id) AS competitors,
       (SELECT count(*) FROM results r WHERE r.competition_id = c.id) AS results,
       (SELECT count(DISTINCT event_id) FROM results r WHERE r.competition_id = c.id) AS events_with_results,
       (SELECT count(DISTINCT event_id) FROM competition_events e WHERE e.competition_id = c.id) AS events_listed
FROM competitions c
"""

NEWCOMERS_PER_YEAR_SQL = f"""
WITH {_DATED},
first AS (
    SELECT person_id, min(start_date) AS d FROM dated GROUP BY 1
),
home AS (
    SELECT f.person_id, f.d, arg_min(x.country_id, x.id) AS country_id
    FROM first f JOIN dated x ON x.person_id = f.person_id AND x.start_date = f.d
    GROUP BY 1, 2
)
SELECT CAST(year(d) AS INTEGER) AS year, country_id, count(*) AS newcomers FROM home GROUP BY 1, 2
"""

EVENT_PARTICIPATION_TRENDS_SQL = f"""
WITH {_DATED}
SELECT event_id, CAST(year(start_date) AS INTEGER) AS year, count(DISTINCT person_id) AS persons,
       count(*) AS results, count(DISTINCT competition_id) AS competitions
FROM dated GROUP BY 1, 2
"""

DNF_RATES_SQL = f"""
WITH {_DATED},
att AS (
    SELECT event_id, CAST(year(start_date) AS INTEGER) AS year, v
    FROM dated, unnest([value1, value2, value3, value4, value5]) AS t(v)
    WHERE v IS NOT NULL AND v <> 0
)
SELECT event_id, year, count(*) AS attempts,
       count(*) FILTER (WHERE v = -1) AS dnf, count(*) FILTER (WHERE v = -2) AS dns,
       CAST(count(*) FILTER (WHERE v = -1) AS DOUBLE) / count(*) AS dnf_rate
FROM att GROUP BY 1, 2
"""

STORED_RECORDS_PER_COUNTRY_YEAR_SQL = f"""
WITH {_DATED},
marks AS (
    SELECT country_id, CAST(year(start_date) AS INTEGER) AS year, 'single' AS metric,
           trim(regional_single_record) AS m FROM dated
    UNION ALL
    SELECT country_id, CAST(year(start_date) AS INTEGER), 'average', trim(regional_average_record) FROM dated
)
SELECT country_id, year, metric,
       CASE upper(m)
           WHEN 'NR' THEN 'NR' WHEN 'WR' THEN 'WR' WHEN 'AFR' THEN 'AfR' WHEN 'ASR' THEN 'AsR'
           WHEN 'ER' THEN 'ER' WHEN 'NAR' THEN 'NAR' WHEN 'OCR' THEN 'OcR' WHEN 'SAR' THEN 'SAR'
           ELSE upper(m)
       END AS marker,
       count(*) AS n
FROM marks WHERE m <> '' GROUP BY 1, 2, 3, 4
"""

COMPETITION_CALENDAR_SQL = """
SELECT country_id, CAST(year(start_date) AS INTEGER) AS year, CAST(month(start_date) AS INTEGER) AS month,
       count(DISTINCT id) AS competitions,
       CAST(sum(date_diff('day', start_date, end_date) + 1) AS BIGINT) AS competition_days
FROM competitions GROUP BY 1, 2, 3
"""

LATE_POSTINGS_SQL = """
SELECT id AS competition_id, end_date, results_posted_at,
       CAST(date_diff('day', end_date, CAST(results_posted_at AS DATE)) AS INTEGER) AS delay_days
FROM competitions
WHERE results_posted_at IS NOT NULL AND date_diff('day', end_date, CAST(results_posted_at AS DATE)) > 60
"""

ORACLES = {
    "current_records": CURRENT_RECORDS_SQL,
    "record_progression": RECORD_PROGRESSION_SQL,
    "personal_bests": PERSONAL_BESTS_SQL,
    "personal_best_progression": PERSONAL_BEST_PROGRESSION_SQL,
    "person_rankings": PERSON_RANKINGS_SQL,
    "sum_of_ranks": SUM_OF_RANKS_SQL,
    "competition_podiums": COMPETITION_PODIUMS_SQL,
    "medal_table": MEDAL_TABLE_SQL,
    "competition_summary": COMPETITION_SUMMARY_SQL,
    "newcomers_per_year": NEWCOMERS_PER_YEAR_SQL,
    "event_participation_trends": EVENT_PARTICIPATION_TRENDS_SQL,
    "dnf_rates": DNF_RATES_SQL,
    "stored_records_per_country_year": STORED_RECORDS_PER_COUNTRY_YEAR_SQL,
    "competition_calendar": COMPETITION_CALENDAR_SQL,
    "late_postings": LATE_POSTINGS_SQL,
}
