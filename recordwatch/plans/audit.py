"""The record-marker audit as one lazy Spark plan, and a query function per stage.

From the audit year on, every result is dated (by its round's latest local end time, or
its competition's start date), national, continental and world records are recomputed
for singles and averages from the history before that year, and the recomputed labels
are compared with the stored markers. The audit table lists every audited result that
holds a stored or recomputed record, with the action and the UPDATE text that would fix
its markers; the inconsistency report keeps the rows that disagree.

Each query function takes ``(spark, path)`` where ``path`` is a folder of Parquet tables
named after the inputs, plus keyword parameters with the documented defaults.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordwatch.functions.codes import suffix_year
from recordwatch.functions.markers import is_marked, markers_differ
from recordwatch.operators import baselines as base
from recordwatch.operators import reconcile, records, rounds
from recordwatch.operators.joins import bounded_broadcast
from recordwatch.sources.sinks import materialize, named_stage, read_target, replace_table, shared_stage
from recordwatch.sources.tables import YEAR_PARTITION, TableSet

DEFAULT_YEAR = 2019

AUDIT_COLUMNS = [
    "continent_id", "cr_id", "results_id", "round_date", "person_id", "country_id",
    "competition_id", "event_id", "round", "best", "average", "stored_single", "stored_average",
    "NRsingle", "NRaverage", "CRsingle", "CRaverage", "WRsingle", "WRaverage",
    "calculated_single", "calculated_average", "single_action", "average_action", "Query",
]

AUDIT_SCHEMA = (
    "continent_id STRING, cr_id STRING, results_id BIGINT, round_date DATE, person_id STRING, "
    "country_id STRING, competition_id STRING, event_id STRING, round INT, best INT, average INT, "
    "stored_single STRING, stored_average STRING, NRsingle INT, NRaverage INT, CRsingle INT, "
    "CRaverage INT, WRsingle INT, WRaverage INT, calculated_single STRING, calculated_average STRING, "
    "single_action STRING, average_action STRING, Query STRING"
)

RESULTS_COLUMNS = [
    "id", "pos", "best", "average", "competition_id", "event_id", "round_type_id", "format_id",
    "value1", "value2", "value3", "value4", "value5", "person_id", "person_name", "country_id",
    "regional_single_record", "regional_average_record",
]


class RecordAudit:
    """The stages of the audit over one set of tables, built lazily and shared.

    ``guard_singles=True`` lets only valid singles (best > 0) count towards the single
    minima, as averages already do; by default a marked invalid single counts, as the
    stored markers were assigned that way.
    """

    def __init__(
        self,
        tables: TableSet,
        year: int = DEFAULT_YEAR,
        guard_singles: bool = False,
        round_source: DataFrame | None = None,
    ):
        self.tables = tables
        self.year = year
        self.guard_singles = guard_singles
        # Results that number the rounds; all results by default. A caller auditing a
        # subset of results passes every result of the competitions and events involved.
        self.round_source = round_source

    # Rounds and dates -------------------------------------------------------------------
    @cached_property
    def round_dates(self) -> DataFrame:
        t = self.tables
        return rounds.round_dates(
            t.schedule_activities, t.venue_rooms, t.competition_venues, t.disciplines
        )

    @cached_property
    def round_numbers(self) -> DataFrame:
        source = self.round_source if self.round_source is not None else self.tables.results
        return rounds.round_numbers(source, self.tables.round_types, self.year)

    @cached_property
    def competition_rounds(self) -> DataFrame:
        t = self.tables
        source = self.round_source if self.round_source is not None else t.results
        return rounds.competition_rounds(
            source, t.competitions, t.competition_events, t.round_types,
            self.round_dates, self.year,
        )

    @cached_property
    def dated(self) -> DataFrame:
        return rounds.dated_results(self.tables.results, self.competition_rounds, self.year)

    # Baselines --------------------------------------------------------------------------
    @cached_property
    def fine_baselines(self) -> DataFrame:
        t = self.tables
        # Small (one row per country, continent and event) and read by three scopes.
        return shared_stage(
            base.fine_baselines(t.concise_single_results, t.concise_average_results, self.year)
        )

    @cached_property
    def national_baselines(self) -> DataFrame:
        # One row per country and event: broadcast to the results once its size is checked.
        return bounded_broadcast(base.national(self.fine_baselines))

    @cached_property
    def continental_baselines(self) -> DataFrame:
        return base.continental(self.fine_baselines)

    @cached_property
    def world_baselines(self) -> DataFrame:
        return base.world(self.fine_baselines)

    # Records ----------------------------------------------------------------------------
    @cached_property
    def candidates(self) -> DataFrame:
        # Read twice by the national step (daily aggregate and join back).
        return shared_stage(records.record_candidates(self.dated, self.national_baselines))

    @cached_property
    def national(self) -> DataFrame:
        return records.national_records(self.candidates, self.guard_singles)

    @cached_property
    def wider(self) -> DataFrame:
        return records.wider_records(
            self.national, self.tables.countries, self.continental_baselines,
            self.world_baselines, self.guard_singles,
        )

    @cached_property
    def labelled(self) -> DataFrame:
        return records.record_labels(self.wider)

    @cached_property
    def audit(self) -> DataFrame:
        return finish_audit(self.wider)

    @cached_property
    def report(self) -> DataFrame:
        return reconcile.inconsistencies(self.audit)

    @cached_property
    def fixes(self) -> DataFrame:
        # Only disagreeing results: broadcast when small, so the results table is not shuffled.
        return bounded_broadcast(reconcile.marker_fixes(self.audit))

    def publish(self, prefix: str = "") -> dict[str, DataFrame]:
        """Register every stage as a session view (``<prefix>round_dates``, ...), replacing old ones."""
        stages = {
            "round_dates": self.round_dates,
            "round_numbers": self.round_numbers,
            "national_baselines": self.national_baselines,
            "continental_baselines": self.continental_baselines,
            "world_baselines": self.world_baselines,
            "dated_results": self.dated,
            "record_candidates": self.candidates,
            "national_records": self.national,
            "wider_records": self.wider,
            "record_labels": self.labelled,
            "records": self.audit,
        }
        return {name: named_stage(df, prefix + name) for name, df in stages.items()}

    def day_ranks(self) -> DataFrame:
        """Kept day bests and marked rows with their rank within (country, event, day).

        Rank is 1 plus the number of candidates of the day with a strictly better value
        (invalid values tie last). Ranks come from a per-day value histogram - one row per
        distinct value, not per result - joined back to the kept rows.
        """
        kept = self.national
        day = ["country_id", "event_id", "round_date"]
        out = kept
        for metric, value in (("single", "best"), ("average", "average")):
            key = records.valid_key(F.col(value))
            hist = self.candidates.groupBy(*day, key.alias("_key")).agg(F.count("*").alias("_n"))
            w = Window.partitionBy(*day).orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
            ranked = hist.select(
                *day, "_key", (F.lit(1) + F.coalesce(F.sum("_n").over(w), F.lit(0))).cast("int").alias(f"day_best_{metric}")
            )
            out = out.drop(f"day_best_{metric}").withColumn("_key", key).join(ranked, [*day, "_key"]).drop("_key")
        return out


def finish_audit(wider: DataFrame) -> DataFrame:
    """Labels, actions and fix statements for rows with all record flags; the 24 audit columns."""
    out = reconcile.fix_statements(reconcile.marker_actions(records.record_labels(wider)))
    return out.select(*AUDIT_COLUMNS)


def _audit(spark: SparkSession, path: str, year: int, guard_singles: bool = False) -> RecordAudit:
    return RecordAudit(TableSet.from_folder(spark, path), year, guard_singles)


# Query functions ---------------------------------------------------------------------------


def round_dates(spark: SparkSession, path: str) -> DataFrame:
    """Each scheduled round dated by the latest local end time of its activities."""
    return _audit(spark, path, DEFAULT_YEAR).round_dates.select(
        "competition_id", "event_id", "round", "round_date"
    )


def round_numbers(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Rounds with results numbered 1..n per competition and event by round-type rank."""
    return _audit(spark, path, year).round_numbers


def national_baselines(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Best national single and average before the year: (metric, country_id, event_id, baseline)."""
    a = _audit(spark, path, year)
    return base.long_form(a.national_baselines, ["country_id", "event_id"], "old_nr")


def continental_baselines(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Best continental single and average before the year, by the history's continent."""
    a = _audit(spark, path, year)
    return base.long_form(a.continental_baselines, ["continent_id", "event_id"], "old_cr")


def world_baselines(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Best world single and average before the year: (metric, event_id, baseline)."""
    a = _audit(spark, path, year)
    return base.long_form(a.world_baselines, ["event_id"], "old_wr")


def all_scope_baselines(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """National, continental and world baselines in one table keyed by (metric, scope, scope_id, event_id)."""
    a = _audit(spark, path, year)
    nat = base.long_form(a.national_baselines, ["country_id", "event_id"], "old_nr").select(
        "metric", F.lit("country").alias("scope"), F.col("country_id").alias("scope_id"), "event_id", "baseline"
    )
    cont = base.long_form(a.continental_baselines, ["continent_id", "event_id"], "old_cr").select(
        "metric", F.lit("continent").alias("scope"), F.col("continent_id").alias("scope_id"), "event_id", "baseline"
    )
    wor = base.long_form(a.world_baselines, ["event_id"], "old_wr").select(
        "metric", F.lit("world").alias("scope"), F.lit("world").alias("scope_id"), "event_id", "baseline"
    )
    return nat.unionByName(cont).unionByName(wor)


def dated_results(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Audited results with round number, counting date and stored markers."""
    return _audit(spark, path, year).dated


def record_candidates(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Audited results within their national baseline on either metric, or carrying a marker."""
    return _audit(spark, path, year).candidates.select(
        *rounds.DATED_COLUMNS, "old_nr_single", "old_nr_average"
    )


def day_bests(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each country's best candidates of a day per event, plus marked candidates, with day ranks."""
    return _audit(spark, path, year).day_ranks().select(
        "results_id", "country_id", "event_id", "round_date", "best", "average",
        "day_best_single", "day_best_average",
    )


def national_records(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """National record flags of the kept day bests and marked results."""
    return _audit(spark, path, year).national.select("results_id", "NRsingle", "NRaverage")


def wider_records(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Continental and world record flags of national-record or marked results."""
    return _audit(spark, path, year).wider.select(
        "results_id", "continent_id", "cr_id", "CRsingle", "CRaverage", "WRsingle", "WRaverage"
    )


def record_labels(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The widest record each audited result holds, per metric."""
    return _audit(spark, path, year).labelled.select(
        "results_id", "calculated_single", "calculated_average"
    )


def marker_actions(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Per audited result and metric: add, replace or remove the stored marker, or nothing."""
    return _audit(spark, path, year).audit.select("results_id", "single_action", "average_action")


def fix_statements(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """UPDATE statements that would repair each audited result's markers."""
    return _audit(spark, path, year).audit.select("results_id", "Query")


def records_audit(
    spark: SparkSession, path: str, year: int = DEFAULT_YEAR, target: str | None = None,
    guard_singles: bool = False,
) -> DataFrame:
    """The whole audit (24 columns). With ``target``, replace that stored table and return it."""
    audit = _audit(spark, path, year, guard_singles).audit
    if target is None:
        return audit
    return replace_table(audit, target)


def records_audit_guarded(
    spark: SparkSession, path: str, year: int = DEFAULT_YEAR, target: str | None = None
) -> DataFrame:
    """The whole audit with invalid singles kept out of every single minimum."""
    return records_audit(spark, path, year, target, guard_singles=True)


def inconsistency_report(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Audited results whose stored markers disagree with the recomputed ones."""
    return _audit(spark, path, year).report


def apply_fixes(
    spark: SparkSession, path: str, year: int = DEFAULT_YEAR, target: str | None = None
) -> DataFrame:
    """The results table with the audit's marker fixes applied.

    With ``target``, the corrected table is written there (a new table; the input is
    never modified) and returned.
    """
    a = _audit(spark, path, year)
    fixed = reconcile.apply_marker_fixes(a.tables.results.select(*RESULTS_COLUMNS), a.fixes)
    if target is None:
        return fixed
    return replace_table(fixed, target)


def store_results(results: DataFrame, target: str) -> DataFrame:
    """Store a results table partitioned by the year in the competition id.

    The audit then skips earlier years, and :func:`upsert_record_markers` replaces only those it changes.
    Results from a table that is stored this way lie together by year and are written as they come.
    """
    gathered = YEAR_PARTITION in results.columns
    return replace_table(_with_year(results.select(*RESULTS_COLUMNS)), target, partition_by=[YEAR_PARTITION], gathered=gathered)


def _with_year(results: DataFrame) -> DataFrame:
    return results.withColumn(YEAR_PARTITION, F.coalesce(suffix_year("competition_id"), F.lit(0)).cast("int"))


def upsert_record_markers(
    spark: SparkSession, path: str, year: int = DEFAULT_YEAR, target: str | None = None
) -> DataFrame:
    """Merge the audit's marker fixes into a stored results table by id.

    Returns the rows whose markers change: (id, old_single, old_average, new_single,
    new_average). Without ``target`` the changes are computed against the input results.
    ``target`` is a table that :func:`store_results` wrote. Only its partitions with changes
    are read again and replaced; a rerun changes nothing and returns no rows.
    """
    a = _audit(spark, path, year)
    fixes = a.fixes
    if target is None:
        return reconcile.marker_changes(a.tables.results, fixes)
    current = read_target(spark, target)
    changes = materialize(reconcile.marker_changes(current, fixes))
    # At most one short row for each calendar year.
    years = [r[0] for r in current.join(bounded_broadcast(changes.select("id")), "id", "left_semi").select(YEAR_PARTITION).distinct().collect()]
    if not years:
        return changes
    merged = reconcile.apply_marker_fixes(
        current.where(F.col(YEAR_PARTITION).isin(years)).select(*RESULTS_COLUMNS),
        bounded_broadcast(
            changes.select(
                "id",
                F.lit(True).alias("fix_single"), F.col("new_single"),
                F.lit(True).alias("fix_average"), F.col("new_average"),
            )
        ),
    )
    replace_table(materialize(_with_year(merged)), target, partition_by=[YEAR_PARTITION], dynamic_partitions=True)
    return changes


def audit_dropped_results(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Audited-year results that the audit's inner joins drop, with the first reason that applies."""
    t = TableSet.from_folder(spark, path)
    res = rounds.audited_results(t.results, year)
    comps = t.competitions.select(F.col("id").alias("competition_id"), F.lit(True).alias("_c"))
    pairs = t.competition_events.select("competition_id", "event_id").distinct().withColumn("_e", F.lit(True))
    rtypes = t.round_types.select(F.col("id").alias("round_type_id"), F.lit(True).alias("_r"))
    ctry = t.countries.select(F.col("id").alias("country_id"), F.lit(True).alias("_k"))
    j = (
        res.join(comps, "competition_id", "left")
        .join(pairs, ["competition_id", "event_id"], "left")
        .join(rtypes, "round_type_id", "left")
        .join(ctry, "country_id", "left")
    )
    reason = (
        F.when(F.col("_c").isNull(), F.lit("no_competition"))
        .when(F.col("_e").isNull(), F.lit("no_competition_event"))
        .when(F.col("_r").isNull(), F.lit("no_round_type"))
        .when(F.col("_k").isNull(), F.lit("no_country"))
    )
    return j.select(
        "id", "competition_id", "event_id", "round_type_id", "country_id",
        reason.alias("reason"),
        (is_marked("regional_single_record") | is_marked("regional_average_record")).alias("has_marker"),
    ).where(F.col("reason").isNotNull())


def record_blockers(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Explain each marker removal: which result of the same event and country blocked it.

    For every audited result told to remove a stored marker, per metric: ``reason`` is
    'invalid_value' (the value is not a valid result), 'blocked' (an audited result of the
    same event and country on the same or an earlier day sorts before it; it is named, the
    least and earliest such; an invalid single sorts before all valid ones), 'above_baseline'
    (worse than the national best before the audit year, which is given), or
    'not_a_day_best' (none of these). The blocker comes from a running minimum of
    (value, date, id) over the per-day table, so no scope is gathered into one task.
    """
    a = _audit(spark, path, year)
    kept = a.national
    out = None
    for metric, value, base_col in (("single", "best", "old_nr_single"), ("average", "average", "old_nr_average")):
        v = F.col(value)
        # The default audit lets an invalid single block later ones, so it can be the blocker.
        counts = F.lit(True) if metric == "single" else v > 0
        eligible = counts & (F.col(base_col).isNull() | (v <= F.col(base_col)))
        # Every kept day gets a row (removals are kept rows), so each removal finds the
        # running minimum of its own day even when none of that day's rows is eligible.
        best_of_day = F.when(
            eligible, F.struct(v.alias("value"), F.col("round_date").alias("date"), F.col("results_id").alias("id"))
        )
        daily = kept.groupBy("event_id", "country_id", "round_date").agg(F.min(best_of_day).alias("day_best"))
        w = Window.partitionBy("event_id", "country_id").orderBy("round_date").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        running = daily.select("event_id", "country_id", "round_date", F.min("day_best").over(w).alias("blocker"))
        removals = a.audit.where(F.col(f"{metric}_action").startswith(f"{metric}: remove")).select(
            "results_id", "event_id", "country_id", "round_date", F.col(f"stored_{metric}").alias("stored_marker"),
            F.col(value).alias("value"),
        )
        baselines = kept.select("results_id", F.col(base_col).alias("baseline"))
        explained = (
            removals.join(baselines, "results_id", "left")
            .join(running, ["event_id", "country_id", "round_date"], "left")
        )
        blocked = F.col("blocker.value") < F.col("value")
        reason = (
            F.when(F.col("value") <= 0, F.lit("invalid_value"))
            .when(blocked, F.lit("blocked"))
            .when(F.col("baseline").isNotNull() & (F.col("value") > F.col("baseline")), F.lit("above_baseline"))
            .otherwise(F.lit("not_a_day_best"))
        )
        rows = explained.select(
            "results_id", F.lit(metric).alias("metric"), "stored_marker", "event_id", "country_id",
            "round_date", "value", reason.alias("reason"), "baseline",
            F.when(blocked & (F.col("value") > 0), F.col("blocker.id")).alias("blocker_id"),
            F.when(blocked & (F.col("value") > 0), F.col("blocker.value")).alias("blocker_value"),
            F.when(blocked & (F.col("value") > 0), F.col("blocker.date")).alias("blocker_date"),
        )
        out = rows if out is None else out.unionByName(rows)
    return out


SWEEP_YEARS = range(2003, 2027)


def audit_year_sweep(spark: SparkSession, path: str, years=SWEEP_YEARS) -> DataFrame:
    """Run the inconsistency report for every audit year and count disagreements per year.

    A result's round number and date do not depend on the audit year (the year filter
    keeps or drops whole competitions), so results are dated once. Each is repeated only for
    the audit years in which it could be a record or carries a marker. Baselines are built per
    audit year from one pass over the history. All record scopes are then split by
    ``audit_year`` as well, so the whole sweep is one audit plan over the repeated rows.
    """
    years = list(years)
    first, last = min(years), max(years)
    by = ("audit_year",)
    a = RecordAudit(TableSet.from_folder(spark, path), first)
    fine = shared_stage(base.fine_baselines_by_year(a.tables.concise_single_results, a.tables.concise_average_results, years))
    candidates = records.record_candidates_by_year(a.dated, base.national(fine, by), first, last)
    national = records.national_records(candidates, False, by)
    wider = records.wider_records(
        national, a.tables.countries, base.continental(fine, by), base.world(fine, by), False, by
    )
    audited = reconcile.marker_actions(records.record_labels(wider))
    report = reconcile.inconsistencies(audited)
    counts = report.groupBy("audit_year").agg(
        F.count("*").alias("report_rows"),
        F.count("single_action").alias("single_actions"),
        F.count("average_action").alias("average_actions"),
    )
    every_year = spark.range(first, last + 1).select(F.col("id").cast("int").alias("audit_year"))
    zero = F.lit(0).cast("long")
    return every_year.join(counts, "audit_year", "left").select(
        F.col("audit_year").cast("int").alias("year"),
        F.coalesce("report_rows", zero).alias("report_rows"),
        F.coalesce("single_actions", zero).alias("single_actions"),
        F.coalesce("average_actions", zero).alias("average_actions"),
    )


def competition_record_summary(spark: SparkSession, path: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Recomputed records set or equalled at each competition from the audit year on.

    One row per (competition_id, metric, kind) with kind 'NR', 'CR' (any continental code)
    or 'WR', counting audited results whose recomputed label is of that kind, with the
    number of those that already carry the same stored marker.
    """
    a = _audit(spark, path, year).audit
    rows = a.select(
        "competition_id",
        F.explode(
            F.array(
                F.struct(F.lit("single").alias("metric"), F.col("calculated_single").alias("label"),
                         F.col("stored_single").alias("stored")),
                F.struct(F.lit("average").alias("metric"), F.col("calculated_average").alias("label"),
                         F.col("stored_average").alias("stored")),
            )
        ).alias("m"),
    ).select("competition_id", "m.metric", "m.label", "m.stored").where(
        F.col("label").isNotNull() & (F.col("label") != "")
    )
    kind = F.when(F.col("label").isin("NR", "WR"), F.col("label")).otherwise(F.lit("CR"))
    return rows.groupBy("competition_id", "metric", kind.alias("kind")).agg(
        F.count("*").alias("records"),
        F.count_if(F.coalesce(~markers_differ(F.col("stored"), F.col("label")), F.lit(False))).alias(
            "already_marked"
        ),
    )
