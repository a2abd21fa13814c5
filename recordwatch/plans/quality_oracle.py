"""Plain-SQL (DuckDB) statements of the data-quality checks, for checking the Spark plans."""

from __future__ import annotations

_ZONES = "zones AS (SELECT DISTINCT name FROM pg_timezone_names())"

_ROUND_CHAR = """
CASE WHEN strpos(activity_code, '-r') > 0
     THEN substr(activity_code, length(activity_code) - strpos(reverse(activity_code), 'r-') + 2, 1)
     ELSE substr(activity_code, 1, 1) END
"""

BEST_VALUE_CHECK_SQL = """
WITH e AS (
    SELECT id, event_id, best,
           list_filter([value1, value2, value3, value4, value5], lambda v: v IS NOT NULL) AS vs
    FROM results
),
x AS (
    SELECT id, event_id, best,
           CASE WHEN list_min(list_filter(vs, lambda v: v > 0)) IS NOT NULL THEN list_min(list_filter(vs, lambda v: v > 0))
                WHEN list_contains(vs, -1) THEN -1
                WHEN list_contains(vs, -2) THEN -2
                ELSE 0 END AS expected_best
    FROM e
)
SELECT id, event_id, best, expected_best FROM x WHERE best IS DISTINCT FROM expected_best
"""

AVERAGE_VALUE_CHECK_SQL = """
WITH e AS (
    SELECT id, event_id, format_id, average,
           list_filter([value1, value2, value3, value4, value5], lambda v: v IS NOT NULL AND v <> 0) AS vs
    FROM results
    WHERE event_id NOT IN ('333fm', '333mbf')
),
c AS (
    SELECT *, len(list_filter(vs, lambda v: v < 0)) AS neg FROM e
    WHERE (format_id = 'a' AND len(vs) = 5) OR (format_id = 'm' AND len(vs) = 3)
),
x AS (
    SELECT id, event_id, format_id, average,
           CASE WHEN format_id = 'a' AND neg >= 2 THEN -1.0
                WHEN format_id = 'a'
                    THEN CAST(list_sum(list_slice(list_sort(list_transform(vs, lambda v: CASE WHEN v < 0 THEN 1099511627776 ELSE v END)), 2, 4)) AS DOUBLE) / 3.0
                WHEN neg >= 1 THEN -1.0
                ELSE CAST(list_sum(vs) AS DOUBLE) / 3.0 END AS expected_average
    FROM c
)
SELECT * FROM x
WHERE (average = -1 AND expected_average <> -1)
   OR (average <> -1 AND expected_average = -1)
   OR (average > 0 AND expected_average <> -1 AND abs(average - expected_average) > 1)
"""

DUPLICATE_RESULT_CHECK_SQL = """
SELECT competition_id, event_id, round_type_id, person_id, count(*) AS n, list_sort(list(id)) AS ids
FROM results GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

_REFS = [
    ("results", "competition_id", "competitions", "id"),
    ("competition_events", "competition_id", "competitions", "id"),
    ("competition_venues", "competition_id", "competitions", "id"),
    ("results", "event_id", "disciplines", "id"),
    ("competition_events", "event_id", "disciplines", "id"),
    ("results", "round_type_id", "round_types", "id"),
    ("results", "country_id", "countries", "id"),
    ("competitions", "country_id", "countries", "id"),
    ("venue_rooms", "competition_venue_id", "competition_venues", "id"),
    ("schedule_activities", "venue_room_id", "venue_rooms", "id"),
    ("concise_single_results", "id", "results", "id"),
    ("concise_average_results", "id", "results", "id"),
]

REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}.{cc}' AS child, '{p}.{pc}' AS parent,
       count({cc}) AS child_rows,
       count(*) FILTER (WHERE {cc} IS NOT NULL AND {cc} NOT IN (SELECT {pc} FROM {p} WHERE {pc} IS NOT NULL)) AS dangling_rows,
       count(*) FILTER (WHERE {cc} IS NULL) AS null_rows
FROM {c}"""
    for c, cc, p, pc in _REFS
)

SCHEDULE_CODE_CHECK_SQL = f"""
WITH {_ZONES}
SELECT a.venue_room_id, a.activity_code, a.end_time,
       CASE WHEN r.id IS NULL THEN 'no_room'
            WHEN v.id IS NULL THEN 'no_venue'
            WHEN split_part(a.activity_code, '-', 1) NOT IN (SELECT id FROM disciplines) THEN 'not_event'
            WHEN NOT regexp_matches(a.activity_code, '-r[0-9]') THEN 'bad_round'
            WHEN regexp_matches(a.activity_code, '-r[0-9][0-9]') THEN 'round_over_9'
            WHEN v.timezone_id IS NULL OR v.timezone_id NOT IN (SELECT name FROM zones) THEN 'bad_zone'
       END AS reason
FROM schedule_activities a
LEFT JOIN venue_rooms r ON r.id = a.venue_room_id
LEFT JOIN competition_venues v ON v.id = r.competition_venue_id
WHERE reason IS NOT NULL
"""

_MARKERS = """
marks AS (
    SELECT id, 'single' AS metric, regional_single_record AS marker FROM results WHERE regional_single_record IS NOT NULL
    UNION ALL
    SELECT id, 'average', regional_average_record FROM results WHERE regional_average_record IS NOT NULL
)
"""

MARKER_VOCABULARY_CHECK_SQL = f"""
WITH {_MARKERS}
SELECT id, metric, marker,
       CASE WHEN trim(marker) = '' THEN 'empty'
            WHEN upper(trim(marker)) IN ('NR', 'WR', 'AFR', 'ASR', 'ER', 'NAR', 'OCR', 'SAR') THEN 'case_or_space'
            ELSE 'unknown' END AS kind
FROM marks
WHERE marker NOT IN ('NR', 'WR', 'AfR', 'AsR', 'ER', 'NAR', 'OcR', 'SAR')
"""

COLLATED_MARKER_EQUALITY_SQL = f"""
WITH {_MARKERS},
k AS (SELECT *, lower(strip_accents(rtrim(marker))) AS key FROM marks)
SELECT id, metric, marker,
       CASE key WHEN '' THEN '' WHEN 'nr' THEN 'NR' WHEN 'wr' THEN 'WR' WHEN 'afr' THEN 'AfR'
                WHEN 'asr' THEN 'AsR' WHEN 'er' THEN 'ER' WHEN 'nar' THEN 'NAR' WHEN 'ocr' THEN 'OcR'
                WHEN 'sar' THEN 'SAR' END AS canonical
FROM k
"""

HISTORY_CONTINENT_CHECK_SQL = """
SELECT DISTINCT 'single' AS metric, h.id, h.country_id, h.continent_id, k.continent_id AS country_continent_id
FROM concise_single_results h JOIN countries k ON k.id = h.country_id
WHERE h.continent_id <> k.continent_id
UNION
SELECT DISTINCT 'average', h.id, h.country_id, h.continent_id, k.continent_id
FROM concise_average_results h JOIN countries k ON k.id = h.country_id
WHERE h.continent_id <> k.continent_id
"""

HISTORY_VS_RESULTS_CHECK_SQL = """
WITH h AS (
    SELECT DISTINCT 'single' AS metric, id, person_id, event_id, best AS value FROM concise_single_results
    UNION
    SELECT DISTINCT 'average', id, person_id, event_id, average FROM concise_average_results
)
SELECT h.metric, h.id, h.person_id, h.event_id, h.value,
       CASE WHEN r.id IS NULL THEN 'no_result'
            WHEN h.value IS DISTINCT FROM (CASE WHEN h.metric = 'single' THEN r.best ELSE r.average END)
              OR h.person_id IS DISTINCT FROM r.person_id
              OR h.event_id IS DISTINCT FROM r.event_id THEN 'mismatch' END AS reason
FROM h LEFT JOIN results r ON r.id = h.id
WHERE reason IS NOT NULL
"""

ACTIVITY_CODE_PARTS_SQL = f"""
SELECT activity_code,
       split_part(activity_code, '-', 1) AS prefix,
       {_ROUND_CHAR} AS round_char,
       CASE WHEN regexp_full_match({_ROUND_CHAR}, '[0-9]') THEN CAST({_ROUND_CHAR} AS INTEGER) END AS round,
       CASE WHEN strpos(activity_code, '-g') > 0
             AND regexp_full_match(substr(activity_code, length(activity_code) - strpos(reverse(activity_code), 'g-') + 2), '[0-9]+')
            THEN TRY_CAST(substr(activity_code, length(activity_code) - strpos(reverse(activity_code), 'g-') + 2) AS INTEGER)
       END AS group_no
FROM schedule_activities
"""

LOCAL_ACTIVITY_TIMES_SQL = f"""
WITH {_ZONES},
loc AS (
    SELECT v.competition_id, a.activity_code, a.end_time, v.timezone_id,
           CASE WHEN z.name IS NOT NULL
                THEN timezone(coalesce(z.name, 'UTC'), timezone('UTC', a.end_time)) END AS local_end
    FROM schedule_activities a
    JOIN venue_rooms r ON r.id = a.venue_room_id
    JOIN competition_venues v ON v.id = r.competition_venue_id
    LEFT JOIN zones z ON z.name = v.timezone_id
)
SELECT competition_id, activity_code, end_time, timezone_id, local_end, CAST(local_end AS DATE) AS local_date
FROM loc
"""

COMPETITION_SUFFIX_YEARS_SQL = """
SELECT id AS competition_id,
       CASE WHEN regexp_full_match(right(id, 4), '[0-9]{4}') THEN CAST(right(id, 4) AS INTEGER) END AS suffix_year,
       CAST(year(start_date) AS INTEGER) AS start_year,
       CASE WHEN regexp_full_match(right(id, 4), '[0-9]{4}') THEN CAST(right(id, 4) AS INTEGER) = year(start_date) END
           AS agrees
FROM competitions
"""

MULTI_ZONE_ROUNDS_SQL = f"""
WITH {_ZONES},
loc AS (
    SELECT v.competition_id, split_part(a.activity_code, '-', 1) AS event_id,
           {_ROUND_CHAR.replace('activity_code', 'a.activity_code')} AS round_char,
           a.end_time,
           CASE WHEN z.name IS NOT NULL
                THEN timezone(coalesce(z.name, 'UTC'), timezone('UTC', a.end_time)) END AS local_end
    FROM schedule_activities a
    JOIN venue_rooms r ON r.id = a.venue_room_id
    JOIN competition_venues v ON v.id = r.competition_venue_id
    LEFT JOIN zones z ON z.name = v.timezone_id
),
kept AS (
    SELECT * FROM loc
    WHERE event_id IN (SELECT id FROM disciplines) AND regexp_full_match(round_char, '[0-9]')
),
per AS (
    SELECT competition_id, event_id, CAST(round_char AS INTEGER) AS round,
           CAST(max(local_end) AS DATE) AS local_date,
           CAST(arg_max(local_end, end_time) AS DATE) AS instant_date
    FROM kept GROUP BY 1, 2, 3
)
SELECT * FROM per WHERE local_date <> instant_date
"""

ORACLES = {
    "best_value_check": BEST_VALUE_CHECK_SQL,
    "average_value_check": AVERAGE_VALUE_CHECK_SQL,
    "duplicate_result_check": DUPLICATE_RESULT_CHECK_SQL,
    "referential_integrity_report": REFERENTIAL_INTEGRITY_REPORT_SQL,
    "schedule_code_check": SCHEDULE_CODE_CHECK_SQL,
    "marker_vocabulary_check": MARKER_VOCABULARY_CHECK_SQL,
    "collated_marker_equality": COLLATED_MARKER_EQUALITY_SQL,
    "history_continent_check": HISTORY_CONTINENT_CHECK_SQL,
    "history_vs_results_check": HISTORY_VS_RESULTS_CHECK_SQL,
    "activity_code_parts": ACTIVITY_CODE_PARTS_SQL,
    "local_activity_times": LOCAL_ACTIVITY_TIMES_SQL,
    "competition_suffix_years": COMPETITION_SUFFIX_YEARS_SQL,
    "multi_zone_rounds": MULTI_ZONE_ROUNDS_SQL,
}
