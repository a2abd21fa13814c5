"""Data-quality checks over the results database.

Each check reads the tables and returns the offending rows (or counts) with a reason, so
that a data team can fix the inputs before they reach the record audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.functions.attempts import attempt_count, expected_average, expected_best
from recordwatch.functions.codes import (
    activity_event,
    activity_group,
    activity_round,
    activity_round_char,
    suffix_digits_year,
)
from recordwatch.functions.markers import CANONICAL_MARKERS, canonical_marker
from recordwatch.functions.zones import utc_instant, utc_to_local, valid_zone
from recordwatch.operators.baselines import history_values
from recordwatch.operators.rounds import located_activities
from recordwatch.sources.tables import TableSet


def _tables(spark: SparkSession, path: str) -> TableSet:
    return TableSet.from_folder(spark, path)


def _marker_rows(results: DataFrame) -> DataFrame:
    """(id, metric, marker) for every non-NULL stored marker."""
    return results.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col("regional_single_record").alias("marker")),
                F.struct(F.lit("average").alias("metric"), F.col("regional_average_record").alias("marker")),
            )
        ).alias("m"),
    ).select("id", "m.metric", "m.marker").where(F.col("marker").isNotNull())


def best_value_check(spark: SparkSession, path: str) -> DataFrame:
    """Results whose stored best is not the best of their attempts."""
    r = _tables(spark, path).results
    return r.select("id", "event_id", "best", expected_best().alias("expected_best")).where(
        ~F.col("best").eqNullSafe(F.col("expected_best"))
    )


def average_value_check(spark: SparkSession, path: str) -> DataFrame:
    """Complete average-of-5 and mean-of-3 results whose stored average disagrees with the attempts."""
    r = _tables(spark, path).results
    n = attempt_count()
    considered = r.where(
        (((F.col("format_id") == "a") & (n == 5)) | ((F.col("format_id") == "m") & (n == 3)))
        & ~F.col("event_id").isin("333fm", "333mbf")
    ).select("id", "event_id", "format_id", "average", expected_average().alias("expected_average"))
    avg, exp = F.col("average"), F.col("expected_average")
    wrong = (
        ((avg == -1) & (exp != -1))
        | ((avg != -1) & (exp == -1))
        | ((avg > 0) & (exp != -1) & (F.abs(avg - exp) > 1))
    )
    return considered.where(wrong)


def duplicate_result_check(spark: SparkSession, path: str) -> DataFrame:
    """Persons entered more than once in the same round, with all their result ids."""
    r = _tables(spark, path).results
    keys = ["competition_id", "event_id", "round_type_id", "person_id"]
    repeated = r.groupBy(*keys).agg(F.count("*").alias("n")).where(F.col("n") > 1)
    # Ids are gathered only for groups already known to repeat.
    return (
        r.join(repeated, keys, "left_semi")
        .groupBy(*keys)
        .agg(F.count("*").alias("n"), F.array_sort(F.collect_list("id")).alias("ids"))
    )


REFERENCES = [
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


def referential_integrity_report(spark: SparkSession, path: str) -> DataFrame:
    """Per reference between tables: child rows, rows pointing at nothing, and NULL references.

    Each child table is scanned once: it is left-joined to the distinct keys of all the
    parents it references, and one aggregate counts every reference of that child.
    """
    t = _tables(spark, path)
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, ccol, parent, pcol in REFERENCES:
        by_child.setdefault(child, []).append((ccol, parent, pcol))
    out = None
    for child, refs in by_child.items():
        joined = t[child].select(*{ccol for ccol, _, _ in refs})
        aggs = []
        for i, (ccol, parent, pcol) in enumerate(refs):
            hit = f"_hit{i}"
            keys = t[parent].select(F.col(pcol).alias(ccol)).distinct().withColumn(hit, F.lit(True))
            joined = joined.join(keys, ccol, "left")
            aggs += [
                F.count(ccol).alias(f"c{i}"),
                F.count_if(F.col(ccol).isNotNull() & F.col(hit).isNull()).alias(f"d{i}"),
                F.count_if(F.col(ccol).isNull()).alias(f"n{i}"),
            ]
        counts = joined.agg(*aggs)
        entries = [
            F.struct(
                F.lit(f"{child}.{ccol}").alias("child"), F.lit(f"{parent}.{pcol}").alias("parent"),
                F.col(f"c{i}").alias("child_rows"), F.col(f"d{i}").alias("dangling_rows"),
                F.col(f"n{i}").alias("null_rows"),
            )
            for i, (ccol, parent, pcol) in enumerate(refs)
        ]
        rows = counts.select(F.explode(F.array(*entries)).alias("r")).select("r.*")
        out = rows if out is None else out.unionByName(rows)
    return out


def schedule_code_check(spark: SparkSession, path: str) -> DataFrame:
    """Scheduled activities that round dating ignores or misreads, with the first reason."""
    t = _tables(spark, path)
    rooms = t.venue_rooms.select(F.col("id").alias("venue_room_id"), "competition_venue_id", F.lit(True).alias("_room"))
    venues = t.competition_venues.select(
        F.col("id").alias("competition_venue_id"), "timezone_id", F.lit(True).alias("_venue")
    )
    events = t.disciplines.select(F.col("id").alias("_event"), F.lit(True).alias("_known"))
    code = F.col("activity_code")
    j = (
        t.schedule_activities.join(rooms, "venue_room_id", "left")
        .join(venues, "competition_venue_id", "left")
        .join(events, activity_event(code) == F.col("_event"), "left")
    )
    reason = (
        F.when(F.col("_room").isNull(), F.lit("no_room"))
        .when(F.col("_venue").isNull(), F.lit("no_venue"))
        .when(F.col("_known").isNull(), F.lit("not_event"))
        .when(~code.rlike("-r[0-9]"), F.lit("bad_round"))
        .when(code.rlike("-r[0-9][0-9]"), F.lit("round_over_9"))
        .when(valid_zone("timezone_id").isNull(), F.lit("bad_zone"))
    )
    return j.select(
        "venue_room_id", "activity_code", utc_instant("end_time").alias("end_time"), reason.alias("reason")
    ).where(
        F.col("reason").isNotNull()
    )


def marker_vocabulary_check(spark: SparkSession, path: str) -> DataFrame:
    """Stored markers not written in canonical form: empty, wrong case/spacing, or unknown."""
    rows = _marker_rows(_tables(spark, path).results).where(~F.col("marker").isin(*CANONICAL_MARKERS))
    trimmed = F.trim(F.col("marker"))
    kind = (
        F.when(trimmed == "", F.lit("empty"))
        .when(F.upper(trimmed).isin(*[m.upper() for m in CANONICAL_MARKERS]), F.lit("case_or_space"))
        .otherwise(F.lit("unknown"))
    )
    return rows.select("id", "metric", "marker", kind.alias("kind"))


def collated_marker_equality(spark: SparkSession, path: str) -> DataFrame:
    """Each stored marker with the canonical label it equals ignoring case, accents and trailing spaces."""
    rows = _marker_rows(_tables(spark, path).results)
    return rows.select("id", "metric", "marker", canonical_marker("marker").alias("canonical"))


def history_continent_check(spark: SparkSession, path: str) -> DataFrame:
    """History rows whose continent differs from their (known) country's continent."""
    t = _tables(spark, path)
    hist = history_values(t.concise_single_results, t.concise_average_results)
    countries = t.countries.select(F.col("id").alias("country_id"), F.col("continent_id").alias("country_continent_id"))
    return (
        hist.join(countries, "country_id")
        .where(F.col("continent_id") != F.col("country_continent_id"))
        .select("metric", "id", "country_id", "continent_id", "country_continent_id")
        .distinct()
    )


def history_vs_results_check(spark: SparkSession, path: str) -> DataFrame:
    """History rows that no result supports: missing result, or differing value, person or event."""
    t = _tables(spark, path)
    hist = history_values(t.concise_single_results, t.concise_average_results).select(
        "metric", "id", "person_id", "event_id", "value"
    ).distinct()
    res = t.results.select(
        "id",
        F.lit(True).alias("_found"),
        F.col("person_id").alias("r_person"),
        F.col("event_id").alias("r_event"),
        F.col("best").alias("r_best"),
        F.col("average").alias("r_average"),
    )
    j = hist.join(res, "id", "left")
    r_value = F.when(F.col("metric") == "single", F.col("r_best")).otherwise(F.col("r_average"))
    same = (
        F.col("value").eqNullSafe(r_value)
        & F.col("person_id").eqNullSafe(F.col("r_person"))
        & F.col("event_id").eqNullSafe(F.col("r_event"))
    )
    reason = F.when(F.col("_found").isNull(), F.lit("no_result")).when(~same, F.lit("mismatch"))
    return j.select("metric", "id", "person_id", "event_id", "value", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def activity_code_parts(spark: SparkSession, path: str) -> DataFrame:
    """Every activity code split into event prefix, round character, round and group."""
    a = _tables(spark, path).schedule_activities
    code = F.col("activity_code")
    return a.select(
        "activity_code",
        activity_event(code).alias("prefix"),
        activity_round_char(code).alias("round_char"),
        activity_round(code).alias("round"),
        activity_group(code).alias("group_no"),
    )


def local_activity_times(spark: SparkSession, path: str) -> DataFrame:
    """Each located activity's end time in its venue's local time, and the local date."""
    t = _tables(spark, path)
    located = located_activities(t.schedule_activities, t.venue_rooms, t.competition_venues)
    local = utc_to_local("end_time", "timezone_id")
    return located.select(
        "competition_id", "activity_code", utc_instant("end_time").alias("end_time"), "timezone_id",
        local.alias("local_end"), F.to_date(local).alias("local_date"),
    )


def competition_suffix_years(spark: SparkSession, path: str) -> DataFrame:
    """The year in each competition id's last four characters against its start date."""
    c = _tables(spark, path).competitions
    suffix = suffix_digits_year("id")
    return c.select(
        F.col("id").alias("competition_id"),
        suffix.alias("suffix_year"),
        F.year("start_date").alias("start_year"),
        (suffix == F.year("start_date")).alias("agrees"),
    )


def multi_zone_rounds(spark: SparkSession, path: str) -> DataFrame:
    """Rounds whose latest local end time falls on another date than their latest instant."""
    t = _tables(spark, path)
    located = located_activities(t.schedule_activities, t.venue_rooms, t.competition_venues)
    parsed = located.select(
        "competition_id",
        activity_event("activity_code").alias("event_id"),
        activity_round("activity_code").alias("round"),
        "end_time",
        utc_to_local("end_time", "timezone_id").alias("local_end"),
    ).where(F.col("round").isNotNull())
    known = parsed.join(t.disciplines.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    per_round = known.groupBy("competition_id", "event_id", "round").agg(
        F.to_date(F.max("local_end")).alias("local_date"),
        F.to_date(F.max_by("local_end", "end_time")).alias("instant_date"),
    )
    return per_round.where(F.col("local_date") != F.col("instant_date"))
