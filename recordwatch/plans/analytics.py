"""Statistics over competition results: records, personal bests, rankings, podiums, trends.

Every function takes ``(spark, path)`` with ``path`` a folder of Parquet tables. Results
are dated by their competition's start date where a date is needed (results of unknown
competitions are dropped then); only positive scores count as results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordwatch.functions.attempts import attempts_array
from recordwatch.functions.markers import canonical_case
from recordwatch.functions.zones import utc_instant
from recordwatch.operators.joins import bounded_broadcast
from recordwatch.operators.ranking import global_rank, grouped_rank, metric_rows, running_best_rows
from recordwatch.sources.sinks import shared_stage
from recordwatch.sources.tables import TableSet


def _tables(spark: SparkSession, path: str) -> TableSet:
    return TableSet.from_folder(spark, path)


def dated_by_start(t: TableSet) -> DataFrame:
    """Results with their competition's start_date (inner join on competition_id)."""
    comps = t.competitions.select(F.col("id").alias("competition_id"), "start_date")
    return t.results.join(comps, "competition_id")


def _continents(t: TableSet) -> DataFrame:
    return t.countries.select(F.col("id").alias("country_id"), "continent_id")


def current_records(spark: SparkSession, path: str) -> DataFrame:
    """Current record per (metric, scope, scope_id, event): value, number of holders, first date.

    Rows are reduced per (metric, event, country, value) first; each coarser scope is a
    roll-up of the finer one, so no step sees individual results of a whole event.
    """
    t = _tables(spark, path)
    rows = metric_rows(dated_by_start(t), ["id", "event_id", "country_id", "start_date"])
    # Result ids are unique, so counting rows counts distinct holders and stays a
    # partial (map-side) aggregation.
    per_value = rows.groupBy("metric", "event_id", "country_id", "value").agg(
        F.count("*").alias("n"), F.min("start_date").alias("d")
    )

    def best_entry(df: DataFrame, keys: list[str]) -> DataFrame:
        # One row per key: the entry with the smallest value (values are unique per key here).
        m = F.min(F.struct("value", "n", "d"))
        return df.groupBy(*keys).agg(m.alias("b")).select(
            *keys,
            F.col("b.value").alias("record"),
            F.col("b.n").cast("long").alias("holders"),
            F.col("b.d").alias("first_date"),
        )

    country = best_entry(per_value, ["metric", "event_id", "country_id"])
    as_values = country.select(
        "metric", "event_id", "country_id",
        F.col("record").alias("value"), F.col("holders").alias("n"), F.col("first_date").alias("d"),
    )

    def roll_up(df: DataFrame, keys: list[str]) -> DataFrame:
        summed = df.groupBy(*keys, "value").agg(F.sum("n").alias("n"), F.min("d").alias("d"))
        return best_entry(summed, keys)

    continent = roll_up(as_values.join(_continents(t), "country_id"), ["metric", "event_id", "continent_id"])
    world = roll_up(as_values, ["metric", "event_id"])
    cols = ["metric", "scope", "scope_id", "event_id", "record", "holders", "first_date"]
    return (
        country.select(F.lit("country").alias("scope"), F.col("country_id").alias("scope_id"), "*")
        .select(*cols)
        .unionByName(
            continent.select(F.lit("continent").alias("scope"), F.col("continent_id").alias("scope_id"), "*").select(*cols)
        )
        .unionByName(world.select(F.lit("world").alias("scope"), F.lit("world").alias("scope_id"), "*").select(*cols))
    )


def record_progression(spark: SparkSession, path: str) -> DataFrame:
    """Every result that set or equalled the record of its country, continent or the world on its day.

    Only the country scope reads every result. A result that equals the running best of
    its continent or the world on its day also equals that of its country (the wider
    minimum is never larger), and each scope's running best is set by rows that hold
    their country's record, so the wider scopes run over the country hits alone.
    """
    t = _tables(spark, path)
    rows = metric_rows(
        dated_by_start(t).join(_continents(t), "country_id", "left"),
        ["id", "event_id", "country_id", "continent_id", "start_date"],
    )
    # Read by all three scopes.
    country_hits = shared_stage(
        running_best_rows(rows, ["metric", "event_id", "country_id"], "start_date", "value")
    )
    scopes = [
        ("country", "country_id", country_hits),
        ("continent", "continent_id", country_hits.where(F.col("continent_id").isNotNull())),
        ("world", None, country_hits),
    ]
    out = None
    for scope, scope_col, scoped in scopes:
        keys = ["metric", "event_id"] + ([scope_col] if scope_col else [])
        hits = scoped if scope == "country" else running_best_rows(scoped, keys, "start_date", "value")
        hits = hits.select(
            "id", "metric", F.lit(scope).alias("scope"),
            (F.col(scope_col) if scope_col else F.lit("world")).alias("scope_id"),
            "event_id", "value", F.col("start_date").alias("record_date"),
        )
        out = hits if out is None else out.unionByName(hits)
    return out


def personal_bests(spark: SparkSession, path: str) -> DataFrame:
    """Best single, best average and number of results per person and event."""
    r = _tables(spark, path).results
    return r.groupBy("person_id", "event_id").agg(
        F.min(F.when(F.col("best") > 0, F.col("best"))).alias("best_single"),
        F.min(F.when(F.col("average") > 0, F.col("average"))).alias("best_average"),
        F.count("*").alias("results"),
    )


def personal_best_progression(spark: SparkSession, path: str) -> DataFrame:
    """Results with which a person improved or equalled their own best in an event.

    A person has few results in an event, so one window over the results themselves does.
    """
    t = _tables(spark, path)
    rows = metric_rows(dated_by_start(t), ["id", "person_id", "event_id", "start_date"])
    rows = rows.dropna(subset=["person_id", "event_id", "start_date"])
    # Results of the same day count together.
    so_far = (
        Window.partitionBy("metric", "person_id", "event_id").orderBy("start_date")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    hits = rows.withColumn("_best", F.min("value").over(so_far)).where(F.col("value") == F.col("_best"))
    return hits.select("id", "metric", "person_id", "event_id", "value", "start_date")


def _person_country(t: TableSet) -> DataFrame:
    """Each person's country: that of their result with the largest id."""
    return t.results.groupBy("person_id").agg(F.max_by("country_id", "id").alias("country_id"))


def person_rankings(spark: SparkSession, path: str) -> DataFrame:
    """World, continental and national rank of every person's best per metric and event.

    All three ranks come from one histogram of the bests by country, with one row per
    distinct value. Persons without a known continent or country have no rank there.
    """
    t = _tables(spark, path)
    pbs = metric_rows(t.results, ["person_id", "event_id"]).groupBy("metric", "person_id", "event_id").agg(
        F.min("value").alias("value")
    )
    # Read for the histogram and for the join with its ranks.
    people = shared_stage(pbs.join(_person_country(t), "person_id").join(_continents(t), "country_id", "left"))
    place = ["metric", "event_id", "continent_id", "country_id", "value"]
    counts = people.groupBy(*place).agg(F.count("*").alias("_n"))

    def rank(*scope: str) -> Column:
        smaller = (
            Window.partitionBy("metric", "event_id", *scope).orderBy("value")
            .rangeBetween(Window.unboundedPreceding, -1)
        )
        return (F.lit(1) + F.coalesce(F.sum("_n").over(smaller), F.lit(0))).cast("long")

    ranks = counts.select(
        *[F.col(c).alias(f"_{c}") for c in place],
        rank().alias("world_rank"),
        F.when(F.col("continent_id").isNotNull(), rank("continent_id")).alias("continent_rank"),
        F.when(F.col("country_id").isNotNull(), rank("country_id")).alias("country_rank"),
    )
    return people.join(ranks, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place]).select(
        "metric", "person_id", "event_id", "value", "country_id", "world_rank", "continent_rank", "country_rank"
    )


def sum_of_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Sum of each person's world single ranks over all events, with a penalty for missing events.

    A missing event costs 1 + the number of persons ranked in it, so
    ``total = sum over events of (1 + ranked_e) - sum over ranked events of (1 + ranked_e - rank)``,
    which needs no person x event product.
    """
    t = _tables(spark, path)
    # There are few events with many results each: broadcast them, so that no task gets a whole event.
    events = bounded_broadcast(t.results.select("event_id").distinct().join(
        t.disciplines.select(F.col("id").alias("event_id")), "event_id", "left_semi"
    ))
    pbs = (
        t.results.where(F.col("best") > 0)
        .join(events, "event_id", "left_semi")
        .groupBy("person_id", "event_id")
        .agg(F.min("best").alias("value"))
    )
    # Read for the per-event counts, the penalty total and the per-person sums.
    ranked = shared_stage(grouped_rank(pbs, ["event_id"], "value", "world_rank"))
    per_event = ranked.groupBy("event_id").agg(F.count("*").alias("ranked"))
    penalty = bounded_broadcast(events.join(per_event, "event_id", "left").select(
        (F.lit(1) + F.coalesce(F.col("ranked"), F.lit(0))).alias("penalty"), "event_id"
    ))
    # One number: the total a person ranked in no event would get.
    all_penalties = penalty.agg(F.sum("penalty")).first()[0] or 0
    per_person = (
        ranked.join(penalty, "event_id")
        .groupBy("person_id")
        .agg(
            F.sum(F.col("penalty") - F.col("world_rank")).alias("saved"),
            F.count("*").alias("events_ranked"),
        )
    )
    totals = per_person.select(
        "person_id",
        (F.lit(all_penalties) - F.col("saved")).cast("long").alias("total"),
        F.col("events_ranked").cast("long").alias("events_ranked"),
    )
    return global_rank(totals, "total", "overall_rank").select(
        "person_id", "total", "events_ranked", "overall_rank"
    )


def competition_podiums(spark: SparkSession, path: str) -> DataFrame:
    """Places 1-3 of every final round, as stored."""
    t = _tables(spark, path)
    finals = t.round_types.where(F.col("final")).select(F.col("id").alias("round_type_id"))
    return (
        t.results.where(F.col("pos").between(1, 3) & (F.col("best") > 0))
        .join(finals, "round_type_id", "left_semi")
        .select("competition_id", "event_id", "pos", "id", "person_id", "country_id", "best", "average")
    )


def medal_table(spark: SparkSession, path: str) -> DataFrame:
    """Gold, silver and bronze podium places per country."""
    pod = competition_podiums(spark, path)
    return pod.groupBy("country_id").agg(
        F.count_if(F.col("pos") == 1).alias("gold"),
        F.count_if(F.col("pos") == 2).alias("silver"),
        F.count_if(F.col("pos") == 3).alias("bronze"),
        F.count("*").alias("total"),
    )


def competition_summary(spark: SparkSession, path: str) -> DataFrame:
    """Competitors, results, events with results and listed events per competition."""
    t = _tables(spark, path)
    res = t.results.groupBy("competition_id").agg(
        F.count_distinct("person_id").alias("competitors"),
        F.count("*").alias("results"),
        F.count_distinct("event_id").alias("events_with_results"),
    )
    listed = t.competition_events.groupBy("competition_id").agg(
        F.count_distinct("event_id").alias("events_listed")
    )
    comps = t.competitions.select(F.col("id").alias("competition_id"), "start_date", "country_id")
    zero = F.lit(0).cast("long")
    return (
        comps.join(res, "competition_id", "left")
        .join(listed, "competition_id", "left")
        .select(
            "competition_id", "start_date", "country_id",
            F.coalesce("competitors", zero).alias("competitors"),
            F.coalesce("results", zero).alias("results"),
            F.coalesce("events_with_results", zero).alias("events_with_results"),
            F.coalesce("events_listed", zero).alias("events_listed"),
        )
    )


def newcomers_per_year(spark: SparkSession, path: str) -> DataFrame:
    """First-time competitors per year and country (country of the first day's smallest result id)."""
    t = _tables(spark, path)
    first = dated_by_start(t).groupBy("person_id").agg(
        F.min(F.struct("start_date", "id", "country_id")).alias("f")
    )
    return first.groupBy(
        F.year("f.start_date").alias("year"), F.col("f.country_id").alias("country_id")
    ).agg(F.count("*").alias("newcomers"))


def event_participation_trends(spark: SparkSession, path: str) -> DataFrame:
    """Persons, results and competitions per event and year."""
    t = _tables(spark, path)
    return dated_by_start(t).groupBy("event_id", F.year("start_date").alias("year")).agg(
        F.count_distinct("person_id").alias("persons"),
        F.count("*").alias("results"),
        F.count_distinct("competition_id").alias("competitions"),
    )


def dnf_rates(spark: SparkSession, path: str) -> DataFrame:
    """Attempts, DNFs, DNSs and DNF share per event and year."""
    t = _tables(spark, path)
    arr = attempts_array()
    per_row = dated_by_start(t).select(
        "event_id",
        F.year("start_date").alias("year"),
        F.size(F.filter(arr, lambda v: v.isNotNull() & (v != 0))).alias("a"),
        F.size(F.filter(arr, lambda v: v == -1)).alias("f"),
        F.size(F.filter(arr, lambda v: v == -2)).alias("s"),
    )
    agg = per_row.groupBy("event_id", "year").agg(
        F.sum("a").cast("long").alias("attempts"),
        F.sum("f").cast("long").alias("dnf"),
        F.sum("s").cast("long").alias("dns"),
    )
    return agg.where(F.col("attempts") > 0).withColumn(
        "dnf_rate", F.col("dnf").cast("double") / F.col("attempts")
    )


def stored_records_per_country_year(spark: SparkSession, path: str) -> DataFrame:
    """Stored record markers per country, year, metric and (normalised) marker."""
    t = _tables(spark, path)
    rows = dated_by_start(t).select(
        "country_id",
        F.year("start_date").alias("year"),
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col("regional_single_record").alias("m")),
                F.struct(F.lit("average").alias("metric"), F.col("regional_average_record").alias("m")),
            )
        ).alias("x"),
    ).where(F.trim(F.col("x.m")) != "")
    return rows.groupBy(
        "country_id", "year", F.col("x.metric").alias("metric"), canonical_case(F.col("x.m")).alias("marker")
    ).agg(F.count("*").alias("n"))


def competition_calendar(spark: SparkSession, path: str) -> DataFrame:
    """Competitions and days of competition per country and month."""
    c = _tables(spark, path).competitions
    return c.groupBy(
        "country_id", F.year("start_date").alias("year"), F.month("start_date").alias("month")
    ).agg(
        F.count_distinct("id").alias("competitions"),
        F.sum(F.datediff("end_date", "start_date") + 1).cast("long").alias("competition_days"),
    )


def late_postings(spark: SparkSession, path: str, days: int = 60) -> DataFrame:
    """Competitions whose results were posted more than ``days`` after they ended."""
    c = _tables(spark, path).competitions
    delay = F.datediff(F.to_date("results_posted_at"), F.col("end_date"))
    return c.where(F.col("results_posted_at").isNotNull() & (delay > days)).select(
        F.col("id").alias("competition_id"), "end_date",
        utc_instant("results_posted_at").alias("results_posted_at"), delay.alias("delay_days")
    )


def approx_distinct_competitors(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct competitors per country and year from mergeable HLL sketches.

    The sketch keeps exact coupons while a group is small, so small counts are exact,
    and switches to a 2^12-register HLL (about 1.6% relative error) beyond that.
    """
    t = _tables(spark, path)
    return (
        dated_by_start(t)
        .groupBy("country_id", F.year("start_date").alias("year"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", 12)).alias("persons_approx"))
    )


def approx_result_percentiles(spark: SparkSession, path: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of valid singles per event and year (rank error < 0.01%)."""
    t = _tables(spark, path)
    q = F.percentile_approx("best", [0.25, 0.5, 0.75, 0.9], 10000)
    agg = (
        dated_by_start(t)
        .where(F.col("best") > 0)
        .groupBy("event_id", F.year("start_date").alias("year"))
        .agg(F.count("*").alias("n"), q.alias("p"))
    )
    return agg.select(
        "event_id", "year", "n",
        *[F.col("p")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p90"])],
    )

