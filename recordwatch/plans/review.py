"""Jobs for reviewing results before their markers are assigned: doubtful entries and fallen records.

Each function takes ``(spark, path)`` with ``path`` a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordwatch.functions.attempts import attempts_array
from recordwatch.functions.markers import is_marked
from recordwatch.operators.joins import broadcast_if_small, null_safe_join
from recordwatch.operators.ranking import metric_rows
from recordwatch.operators.timeline import first_overtaken, least_before, numbered_runs, overlapping_pairs, record_when_posted
from recordwatch.plans.analytics import dated_by_start
from recordwatch.plans.audit import DEFAULT_YEAR, RecordAudit
from recordwatch.sources.sinks import shared_stage
from recordwatch.sources.tables import TableSet


def continental_record_progression(spark: SparkSession, path: str) -> DataFrame:
    """Each value that was ever a continental record, with the day it was first reached and by which results.

    A day's best value is a new record if it is strictly better than all earlier days of its
    continent and event. Countries without a continent take no part.
    """
    t = TableSet.from_folder(spark, path)
    continents = t.countries.where("continent_id is not null").select(F.col("id").alias("country_id"), "continent_id")
    keys = ["metric", "continent_id", "event_id"]
    rows = metric_rows(dated_by_start(t).join(continents, "country_id"), ["id", "event_id", "continent_id", "start_date"])
    daily = rows.groupBy(*keys, "start_date").agg(F.min("value").alias("value"))
    daily = daily.join(least_before(rows, keys, "start_date", "value", "before"), [*keys, "start_date"])
    records = shared_stage(daily.where("before is null or value < before").drop("before"))
    return (
        rows.join(broadcast_if_small(records), [*keys, "start_date", "value"])
        .groupBy(*keys, "value", F.col("start_date").alias("record_date"))
        .agg(F.array_sort(F.collect_list("id")).alias("ids"))
    )


def country_switches(spark: SparkSession, path: str) -> DataFrame:
    """The stints of each person who competed for more than one country, in order of time.

    A stint between two stints for one same country is ``suspect``: a result was probably entered
    under the wrong country, where it takes or loses national records. ``marked`` counts the
    results with a record marker. All steps share one shuffle, by person.
    """
    marked = is_marked("regional_single_record") | is_marked("regional_average_record")
    rows = dated_by_start(TableSet.from_folder(spark, path)).select("id", "person_id", "country_id", "start_date", marked.alias("marked"))
    stints = numbered_runs(rows, "person_id", ["start_date", "id"], "country_id", "stint").groupBy("person_id", "stint").agg(
        F.first("country_id").alias("country_id"), F.min("start_date").alias("first_date"), F.max("start_date").alias("last_date"),
        F.count("*").alias("results"), F.count_if("marked").alias("marked"),
    )
    person = Window.partitionBy("person_id")
    by_time = person.orderBy("stint")
    between = F.coalesce(F.lag("country_id").over(by_time) == F.lead("country_id").over(by_time), F.lit(False))
    return stints.withColumn("suspect", between).withColumn("stints", F.max("stint").over(person)).where("stints > 1").drop("stints")


def overlapping_attendance(spark: SparkSession, path: str) -> DataFrame:
    """Persons with results at two competitions on the same days: one row per person and pair.

    A person attended a competition if they started there at least once. Results often turn out to
    be entered under the wrong person; ``marked`` tells whether a record marker is at stake.
    """
    t = TableSet.from_folder(spark, path)
    attended = (
        t.results.where("best <> -2")
        .groupBy("person_id", "competition_id")
        .agg(F.count("*").alias("n"), F.max(is_marked("regional_single_record") | is_marked("regional_average_record")).alias("marked"))
        .join(t.competitions.select(F.col("id").alias("competition_id"), "start_date", "end_date"), "competition_id")
    )
    pairs = overlapping_pairs(attended, "person_id", "competition_id", "start_date", "end_date")
    return pairs.select(
        "person_id", F.col("a.competition_id").alias("competition_a"), F.col("b.competition_id").alias("competition_b"),
        "overlap_days", F.col("a.n").alias("results_a"), F.col("b.n").alias("results_b"), (F.col("a.marked") | F.col("b.marked")).alias("marked"),
    )


def record_plausibility(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each calculated record beside its holder's earlier best and next-best attempt.

    A mistyped time is often a record by far: much better than what the person did at earlier
    competitions (``ratio``), or than their other attempts of the round. Only valid singles count
    as records here. Packed scores of multi-puzzle events have no ratio.
    """
    t = TableSet.from_folder(spark, path)
    labelled = RecordAudit(t, year, guard_singles=True).labelled
    metrics = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.col(f"calculated_{m}").alias("label"), F.col(v).alias("value"),
            (F.greatest(f"NR{m}", f"CR{m}", f"WR{m}") == 1).alias("held"),
        )
        for m, v in (("single", "best"), ("average", "average"))
    ]))
    records = labelled.select("results_id", "person_id", "event_id", "competition_id", metrics.alias("m"))
    records = shared_stage(records.where("m.held").select("results_id", "person_id", "event_id", "competition_id", "m.metric", "m.label", "m.value"))

    # Of all results, only those of the holders in their events are needed, in one pass.
    holders = broadcast_if_small(shared_stage(records.select("person_id", "event_id").distinct()))
    held = null_safe_join(dated_by_start(t), holders, ["person_id", "event_id"], "left_semi")
    held = shared_stage(held.select("id", "person_id", "event_id", "start_date", "best", "average", F.get(F.array_sort(F.filter(attempts_array(), lambda v: v > 0)), F.lit(1)).alias("next")))
    keys = ["metric", "person_id", "event_id"]
    before = least_before(metric_rows(held, ["person_id", "event_id", "start_date"]), keys, "start_date", "value", "previous_best")
    ratio = F.when(F.coalesce(F.col("format"), F.lit("")) != "multi", F.col("value") / F.col("previous_best"))
    return (
        records.join(held.select(F.col("id").alias("results_id"), "start_date", "next"), "results_id")
        .join(before, [*keys, "start_date"], "left")
        .join(t.disciplines.select(F.col("id").alias("event_id"), "format"), "event_id", "left")
        .select("results_id", "metric", "person_id", "event_id", "label", "value", "previous_best", ratio.alias("ratio"), F.when(F.col("metric") == "single", F.col("next")).alias("next_attempt"))
    )


def records_lost_to_late_postings(spark: SparkSession, path: str) -> DataFrame:
    """Records that were right when posted but fell later to a result of the same or an earlier day.

    Two clocks run: the day on which a value was reached and the time at which it was posted. A
    value fell if something strictly better, reached no later, was posted only after it. Records
    that fell to results of later days are not listed. Competitions without a posting time take no part.
    """
    t = TableSet.from_folder(spark, path)
    comps = t.competitions.where("results_posted_at is not null").select(
        F.col("id").alias("competition_id"), F.col("start_date").alias("day"), F.col("results_posted_at").alias("posted")
    )
    continents = t.countries.select(F.col("id").alias("country_id"), "continent_id")
    rows = metric_rows(t.results.join(comps, "competition_id").join(continents, "country_id", "left"), ["id", "event_id", "country_id", "continent_id", "day", "posted"])
    scopes = F.explode(F.array(*[
        F.struct(F.lit(scope).alias("scope"), scope_id.alias("scope_id"))
        for scope, scope_id in (("country", F.col("country_id")), ("continent", F.col("continent_id")), ("world", F.lit("world")))
    ]))
    keys = ["metric", "scope", "scope_id", "event_id"]

    # What is posted together competes first: only the best of it can be a record or overtake one.
    best = rows.groupBy("metric", "event_id", "country_id", "continent_id", "day", "posted").agg(F.min(F.struct("value", "id")).alias("b"))
    scoped = best.select("metric", "event_id", scopes.alias("s"), "day", "posted", "b").where("s.scope_id is not null")
    scoped = scoped.groupBy("metric", "s.scope", "s.scope_id", "event_id", "day", "posted").agg(F.min("b").alias("b"))
    scoped = scoped.select(*keys, "day", "posted", F.col("b.value").alias("value"), F.col("b.id").alias("id"))
    likely = shared_stage(record_when_posted(shared_stage(scoped), keys))
    fallen = shared_stage(first_overtaken(likely, keys).where("by.posted > posted").drop("id"))

    # Every result with such a value, posted at that time for that day, held the record.
    found = rows.select("id", "metric", "event_id", "day", "posted", "value", scopes.alias("s")).select("id", "metric", "event_id", "day", "posted", "value", "s.*")
    return found.join(broadcast_if_small(fallen), [*keys, "day", "posted", "value"]).select(
        "id", "metric", "scope", "scope_id", "event_id", "value", F.col("day").alias("record_date"), F.col("posted").alias("posted_at"),
        F.col("by.id").alias("beaten_by"), F.col("by.value").alias("beaten_value"), F.col("by.day").alias("beaten_date"), F.col("by.posted").alias("beaten_posted_at"),
    )
