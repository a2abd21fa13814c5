"""Plain-SQL (DuckDB) statement of what the maintenance run returns."""

from __future__ import annotations

from recordwatch.plans.audit_oracle import audit_sql
from recordwatch.plans.history_oracle import CONCISE_RESULTS_REBUILD_SQL, INGEST_RESULTS_SQL

_COLUMNS = "value_and_id, person_id, event_id, country_id, continent_id, year, month, day"

# The guarded audit over accepted results, with the history that they give.
RECORDS_REFRESH_SQL = audit_sql("inconsistency_report", guard_singles=True).replace(
    "WITH\n",
    f"""WITH
results AS ({INGEST_RESULTS_SQL}),
rebuilt AS ({CONCISE_RESULTS_REBUILD_SQL}),
concise_single_results AS (SELECT id, value AS best, {_COLUMNS} FROM rebuilt WHERE metric = 'single'),
concise_average_results AS (SELECT id, value AS average, {_COLUMNS} FROM rebuilt WHERE metric = 'average'),
""",
    1,
)
