-- Record-marker audit written out as plain SQL (DuckDB dialect), one CTE per stage.
-- It restates the rules directly: running minima are correlated subqueries over
-- "same scope, same or earlier day", so it shares no window logic with the Spark plan.
-- {year} is the audit year.
WITH
act AS (
    SELECT
        v.competition_id,
        v.timezone_id,
        a.end_time,
        split_part(a.activity_code, '-', 1) AS event_id,
        CASE
            WHEN strpos(a.activity_code, '-r') > 0
            THEN substr(a.activity_code, length(a.activity_code) - strpos(reverse(a.activity_code), 'r-') + 2, 1)
            ELSE substr(a.activity_code, 1, 1)
        END AS round_char
    FROM schedule_activities a
    JOIN venue_rooms r ON a.venue_room_id = r.id
    JOIN competition_venues v ON r.competition_venue_id = v.id
),
zones AS (SELECT DISTINCT name FROM pg_timezone_names()),
rd AS (
    SELECT
        a.competition_id,
        a.event_id,
        CAST(a.round_char AS INTEGER) AS round,
        CAST(max(CASE WHEN z.name IS NOT NULL
                      THEN timezone(coalesce(z.name, 'UTC'), timezone('UTC', a.end_time)) END) AS DATE) AS round_date
    FROM act a
    LEFT JOIN zones z ON z.name = a.timezone_id
    WHERE a.event_id IN (SELECT id FROM disciplines)
      AND regexp_full_match(a.round_char, '[0-9]')
    GROUP BY 1, 2, 3
),
rn AS (
    SELECT
        t.competition_id,
        t.event_id,
        t.round_type_id,
        CAST(row_number() OVER (PARTITION BY t.competition_id, t.event_id
                                ORDER BY rt.rank, t.round_type_id) AS INTEGER) AS round
    FROM (SELECT DISTINCT competition_id, event_id, round_type_id
          FROM results
          WHERE TRY_CAST(right(competition_id, 4) AS INTEGER) >= {year}) t
    JOIN round_types rt ON rt.id = t.round_type_id
),
dated AS (
    SELECT
        r.id AS results_id,
        coalesce(rd.round_date, c.start_date) AS round_date,
        r.person_id,
        r.country_id,
        r.competition_id,
        r.event_id,
        rn.round,
        r.best,
        r.average,
        coalesce(r.regional_single_record, '') AS stored_single,
        coalesce(r.regional_average_record, '') AS stored_average
    FROM results r
    JOIN competitions c ON c.id = r.competition_id
    JOIN rn ON rn.competition_id = r.competition_id
           AND rn.event_id = r.event_id
           AND rn.round_type_id = r.round_type_id
    LEFT JOIN rd ON rd.competition_id = r.competition_id
                AND rd.event_id = r.event_id
                AND rd.round = rn.round
    WHERE TRY_CAST(right(r.competition_id, 4) AS INTEGER) >= {year}
      AND EXISTS (SELECT 1 FROM competition_events ce
                  WHERE ce.competition_id = r.competition_id AND ce.event_id = r.event_id)
),
hist_s AS (SELECT * FROM concise_single_results WHERE year < {year}),
hist_a AS (SELECT * FROM concise_average_results WHERE year < {year}),
nat_s AS (SELECT country_id, event_id, min(best) AS v FROM hist_s GROUP BY 1, 2),
nat_a AS (SELECT country_id, event_id, min(average) AS v FROM hist_a GROUP BY 1, 2),
con_s AS (SELECT continent_id, event_id, min(best) AS v FROM hist_s GROUP BY 1, 2),
con_a AS (SELECT continent_id, event_id, min(average) AS v FROM hist_a GROUP BY 1, 2),
wor_s AS (SELECT event_id, min(best) AS v FROM hist_s GROUP BY 1),
wor_a AS (SELECT event_id, min(average) AS v FROM hist_a GROUP BY 1),
cand AS (
    SELECT d.*, ns.v AS old_nr_single, na.v AS old_nr_average
    FROM dated d
    LEFT JOIN nat_s ns ON ns.country_id = d.country_id AND ns.event_id = d.event_id
    LEFT JOIN nat_a na ON na.country_id = d.country_id AND na.event_id = d.event_id
    WHERE (d.best > 0 AND (ns.v IS NULL OR d.best <= ns.v))
       OR (d.average > 0 AND (na.v IS NULL OR d.average <= na.v))
       OR rtrim(d.stored_single) <> ''
       OR rtrim(d.stored_average) <> ''
),
ranked AS (
    SELECT
        c.*,
        CAST(1 + (SELECT count(*) FROM cand y
                  WHERE y.country_id = c.country_id AND y.event_id = c.event_id
                    AND y.round_date = c.round_date
                    AND (CASE WHEN y.best > 0 THEN y.best ELSE 9223372036854775807 END)
                      < (CASE WHEN c.best > 0 THEN c.best ELSE 9223372036854775807 END)) AS INTEGER)
            AS day_best_single,
        CAST(1 + (SELECT count(*) FROM cand y
                  WHERE y.country_id = c.country_id AND y.event_id = c.event_id
                    AND y.round_date = c.round_date
                    AND (CASE WHEN y.average > 0 THEN y.average ELSE 9223372036854775807 END)
                      < (CASE WHEN c.average > 0 THEN c.average ELSE 9223372036854775807 END)) AS INTEGER)
            AS day_best_average
    FROM cand c
),
kept AS (
    SELECT * FROM ranked
    WHERE day_best_single = 1 OR day_best_average = 1
       OR rtrim(stored_single) <> '' OR rtrim(stored_average) <> ''
),
nr AS (
    SELECT
        x.*,
        CASE WHEN (SELECT min(y.best) FROM kept y
                   WHERE y.event_id = x.event_id AND y.country_id = x.country_id
                     AND y.round_date <= x.round_date
                     AND (y.old_nr_single IS NULL OR y.best <= y.old_nr_single)
                     {single_guard_y}) = x.best
             THEN 1 ELSE 0 END AS NRsingle,
        CASE WHEN (SELECT min(y.average) FROM kept y
                   WHERE y.event_id = x.event_id AND y.country_id = x.country_id
                     AND y.round_date <= x.round_date AND y.average > 0
                     AND (y.old_nr_average IS NULL OR y.average <= y.old_nr_average)) = x.average
             THEN 1 ELSE 0 END AS NRaverage
    FROM kept x
),
t3 AS (
    SELECT
        n.*,
        k.continent_id,
        CASE k.continent_id
            WHEN '_Africa' THEN 'AfR'
            WHEN '_Asia' THEN 'AsR'
            WHEN '_Europe' THEN 'ER'
            WHEN '_Oceania' THEN 'OcR'
            WHEN '_North America' THEN 'NAR'
            WHEN '_South America' THEN 'SAR'
        END AS cr_id,
        cs.v AS old_cr_single, ca.v AS old_cr_average, ws.v AS old_wr_single, wa.v AS old_wr_average
    FROM nr n
    JOIN countries k ON k.id = n.country_id
    LEFT JOIN con_s cs ON cs.continent_id = k.continent_id AND cs.event_id = n.event_id
    LEFT JOIN con_a ca ON ca.continent_id = k.continent_id AND ca.event_id = n.event_id
    LEFT JOIN wor_s ws ON ws.event_id = n.event_id
    LEFT JOIN wor_a wa ON wa.event_id = n.event_id
    WHERE n.NRsingle = 1 OR n.NRaverage = 1
       OR rtrim(n.stored_single) <> '' OR rtrim(n.stored_average) <> ''
),
wide AS (
    SELECT
        x.*,
        CASE WHEN (SELECT min(y.best) FROM t3 y
                   WHERE y.event_id = x.event_id AND y.continent_id = x.continent_id
                     AND y.round_date <= x.round_date
                     AND (y.old_cr_single IS NULL OR y.best <= y.old_cr_single)
                     {single_guard_y}) = x.best
             THEN 1 ELSE 0 END AS CRsingle,
        CASE WHEN (SELECT min(y.average) FROM t3 y
                   WHERE y.event_id = x.event_id AND y.continent_id = x.continent_id
                     AND y.round_date <= x.round_date AND y.average > 0
                     AND (y.old_cr_average IS NULL OR y.average <= y.old_cr_average)) = x.average
             THEN 1 ELSE 0 END AS CRaverage,
        CASE WHEN (SELECT min(y.best) FROM t3 y
                   WHERE y.event_id = x.event_id
                     AND y.round_date <= x.round_date
                     AND (y.old_wr_single IS NULL OR y.best <= y.old_wr_single)
                     {single_guard_y}) = x.best
             THEN 1 ELSE 0 END AS WRsingle,
        CASE WHEN (SELECT min(y.average) FROM t3 y
                   WHERE y.event_id = x.event_id
                     AND y.round_date <= x.round_date AND y.average > 0
                     AND (y.old_wr_average IS NULL OR y.average <= y.old_wr_average)) = x.average
             THEN 1 ELSE 0 END AS WRaverage
    FROM t3 x
),
labelled AS (
    SELECT
        w.*,
        CASE WHEN WRsingle = 1 THEN 'WR' WHEN CRsingle = 1 THEN cr_id
             WHEN NRsingle = 1 THEN 'NR' ELSE '' END AS calculated_single,
        CASE WHEN WRaverage = 1 THEN 'WR' WHEN CRaverage = 1 THEN cr_id
             WHEN NRaverage = 1 THEN 'NR' ELSE '' END AS calculated_average
    FROM wide w
),
cmp AS (
    SELECT
        l.*,
        lower(strip_accents(rtrim(stored_single))) AS ks,
        lower(strip_accents(rtrim(calculated_single))) AS kcs,
        lower(strip_accents(rtrim(stored_average))) AS ka,
        lower(strip_accents(rtrim(calculated_average))) AS kca
    FROM labelled l
),
audit AS (
    SELECT
        continent_id, cr_id, results_id, round_date, person_id, country_id, competition_id,
        event_id, round, best, average, stored_single, stored_average,
        NRsingle, NRaverage, CRsingle, CRaverage, WRsingle, WRaverage,
        calculated_single, calculated_average,
        CASE
            WHEN ks <> '' AND kcs <> '' AND ks <> kcs
                THEN 'single: replace ' || stored_single || ' with ' || calculated_single
            WHEN ks = '' AND kcs <> '' THEN 'single: add ' || calculated_single
            WHEN ks <> '' AND kcs = '' THEN 'single: remove ' || stored_single
        END AS single_action,
        CASE
            WHEN ka <> '' AND kca <> '' AND ka <> kca
                THEN 'average: replace ' || stored_average || ' with ' || calculated_average
            WHEN ka = '' AND kca <> '' THEN 'average: add ' || calculated_average
            WHEN ka <> '' AND kca = '' THEN 'average: remove ' || stored_average
        END AS average_action,
        CASE
            WHEN kcs <> '' AND ks <> kcs
                THEN 'UPDATE results SET regional_single_record = ''' || calculated_single
                     || ''' WHERE id = ' || CAST(results_id AS VARCHAR) || '; '
            WHEN kcs = '' AND ks <> ''
                THEN 'UPDATE results SET regional_single_record = NULL WHERE id = '
                     || CAST(results_id AS VARCHAR) || '; '
            ELSE ''
        END
        || CASE
            WHEN kca <> '' AND ka <> kca
                THEN 'UPDATE results SET regional_average_record = ''' || calculated_average
                     || ''' WHERE id = ' || CAST(results_id AS VARCHAR) || '; '
            WHEN kca = '' AND ka <> ''
                THEN 'UPDATE results SET regional_average_record = NULL WHERE id = '
                     || CAST(results_id AS VARCHAR) || '; '
            ELSE ''
        END AS Query,
        coalesce(ks <> kcs, false) AS single_differs,
        coalesce(ka <> kca, false) AS average_differs
    FROM cmp
)
