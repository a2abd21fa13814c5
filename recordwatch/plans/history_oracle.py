"""Plain-SQL (DuckDB) statements of the history and ingest jobs, for checking the Spark plans."""

from __future__ import annotations

CONCISE_RESULTS_REBUILD_SQL = """
WITH dated AS (
    SELECT r.*, c.start_date FROM results r JOIN competitions c ON c.id = r.competition_id
),
vals AS (
    SELECT 'single' AS metric, id, best AS value, person_id, event_id, country_id, start_date
    FROM dated WHERE best > 0
    UNION ALL
    SELECT 'average', id, average, person_id, event_id, country_id, start_date
    FROM dated WHERE average > 0
),
ranked AS (
    SELECT *, CAST(year(start_date) AS INTEGER) AS year,
           row_number() OVER (PARTITION BY metric, person_id, event_id, year(start_date)
                              ORDER BY value, id) AS rn
    FROM vals
)
SELECT r.metric, r.id, r.value,
       CAST((CAST(r.value AS HUGEINT) * 10000000000 + r.id % 10000000000 + 9223372036854775808)
            % 18446744073709551616 - 9223372036854775808 AS BIGINT) AS value_and_id,
       r.person_id, r.event_id, r.country_id, k.continent_id,
       r.year, CAST(month(r.start_date) AS INTEGER) AS month, CAST(day(r.start_date) AS INTEGER) AS day
FROM ranked r LEFT JOIN countries k ON k.id = r.country_id
WHERE r.rn = 1
"""

INGEST_RESULTS_SQL = """
SELECT * FROM results
WHERE id IS NOT NULL AND competition_id IS NOT NULL AND event_id IS NOT NULL
  AND round_type_id IS NOT NULL AND person_id IS NOT NULL AND country_id IS NOT NULL
  AND best IS NOT NULL AND average IS NOT NULL
  AND id IN (SELECT id FROM results GROUP BY id HAVING count(*) = 1)
"""
