"""Dating and numbering of rounds, and the dated results the record audit works on.

Results carry a round *type*; schedules carry a round *number*. Rounds are numbered
1..n per competition and event by round-type rank, which bridges the two. A round is
dated by the latest local end time of its scheduled activities; unscheduled rounds count
on the competition's start date.

All per-round work happens on small per-round tables (one row per round) before the
single join with the results fact table, so the fact table is shuffled at most once here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordwatch.functions.codes import activity_event, activity_round, suffix_year
from recordwatch.functions.zones import utc_to_local
from recordwatch.sources.tables import YEAR_PARTITION


def located_activities(activities: DataFrame, rooms: DataFrame, venues: DataFrame) -> DataFrame:
    """Activities with the competition and time zone of their room's venue (inner joins).

    Rooms and venues are joined first: that table has one row per room, far smaller
    than the schedule, so the schedule meets it in a single join.
    """
    room_venue = rooms.select(
        F.col("id").alias("venue_room_id"), F.col("competition_venue_id")
    ).join(
        venues.select(
            F.col("id").alias("competition_venue_id"), "competition_id", "timezone_id"
        ),
        "competition_venue_id",
    )
    return activities.where(F.col("venue_room_id").isNotNull()).join(room_venue, "venue_room_id")


def round_dates(
    activities: DataFrame, rooms: DataFrame, venues: DataFrame, disciplines: DataFrame
) -> DataFrame:
    """One row per scheduled (competition_id, event_id, round) with its local round date.

    The event is the code's prefix and must be a known discipline; the round is the digit
    after the last '-r'. End times are converted to the venue's zone before the maximum is
    taken, so with venues in several zones this is the latest wall clock. Unknown zones
    give NULL local times, which the maximum ignores.
    """
    located = located_activities(activities, rooms, venues)
    parsed = located.select(
        "competition_id",
        activity_event("activity_code").alias("event_id"),
        activity_round("activity_code").alias("round"),
        utc_to_local("end_time", "timezone_id").alias("local_end"),
    ).where(F.col("round").isNotNull())
    known = parsed.join(disciplines.select(F.col("id").alias("event_id")), "event_id", "left_semi")
    return known.groupBy("competition_id", "event_id", "round").agg(
        F.to_date(F.max("local_end")).alias("round_date")
    )


def audited_results(results: DataFrame, year: int) -> DataFrame:
    """Results whose competition id ends in a year at least ``year`` (e.g. '...2019').

    Stored results that are partitioned by that year are read from ``year`` on only.
    """
    if YEAR_PARTITION in results.columns:
        results = results.where(F.col(YEAR_PARTITION) >= F.lit(year))
    return results.where(suffix_year("competition_id") >= F.lit(year))


def round_numbers(results: DataFrame, round_types: DataFrame, year: int) -> DataFrame:
    """Number the rounds that have results 1..n per competition and event by round-type rank.

    Distinct (competition, event, round type) triples are taken first (partial
    aggregation keeps this cheap), so the window sees at most one row per round type.
    Equal ranks are ordered by round type id.
    """
    triples = (
        audited_results(results, year)
        .select("competition_id", "event_id", "round_type_id")
        .distinct()
    )
    typed = triples.join(
        round_types.select(F.col("id").alias("round_type_id"), F.col("rank").alias("rt_rank")),
        "round_type_id",
    )
    w = Window.partitionBy("competition_id", "event_id").orderBy("rt_rank", "round_type_id")
    return typed.select(
        "competition_id",
        "event_id",
        "round_type_id",
        F.row_number().over(w).cast("int").alias("round"),
    )


def competition_rounds(
    results: DataFrame,
    competitions: DataFrame,
    competition_events: DataFrame,
    round_types: DataFrame,
    dates: DataFrame,
    year: int,
) -> DataFrame:
    """One row per audited round: (competition_id, event_id, round_type_id, round, round_date).

    Keeps rounds of existing competitions whose event is listed for the competition, and
    dates each by its schedule when known, else by the competition's start date.
    """
    numbers = round_numbers(results, round_types, year)
    listed = competition_events.select("competition_id", "event_id")
    comps = competitions.select(F.col("id").alias("competition_id"), "start_date")
    return (
        numbers.join(comps, "competition_id")
        .join(listed, ["competition_id", "event_id"], "left_semi")
        .join(dates, ["competition_id", "event_id", "round"], "left")
        .select(
            "competition_id",
            "event_id",
            "round_type_id",
            "round",
            F.coalesce(F.col("round_date"), F.col("start_date")).alias("round_date"),
        )
    )


DATED_COLUMNS = [
    "results_id",
    "round_date",
    "person_id",
    "country_id",
    "competition_id",
    "event_id",
    "round",
    "best",
    "average",
    "stored_single",
    "stored_average",
]


def dated_results(results: DataFrame, rounds: DataFrame, year: int) -> DataFrame:
    """Audited results with round number, counting date and stored markers ('' for NULL)."""
    facts = audited_results(results, year).select(
        F.col("id").alias("results_id"),
        "person_id",
        "country_id",
        "competition_id",
        "event_id",
        "round_type_id",
        "best",
        "average",
        F.coalesce(F.col("regional_single_record"), F.lit("")).alias("stored_single"),
        F.coalesce(F.col("regional_average_record"), F.lit("")).alias("stored_average"),
    )
    return facts.join(rounds, ["competition_id", "event_id", "round_type_id"]).select(
        *DATED_COLUMNS
    )
