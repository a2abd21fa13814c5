"""Running records: which results set or equalled the best value of their scope on their day.

For one metric and one scope (event and country, event and continent, or event), a
result is a record exactly when

1. it is no worse than the scope's best before the audit year, if there is one, and
2. no audited row of the scope on the same or an earlier day has a strictly smaller
   value (rows with invalid values count for singles, as stored, but not for averages).

A window ordered by date over all audited rows of a scope would put a whole scope - one
country can hold a sixth of all results - into one task. The national step therefore
first aggregates the candidates to one row per (event, country, day) with partial
aggregation, runs the running minimum over that calendar-bounded table, and joins it
back on (event, country, day); Spark broadcasts the daily table when its measured size
allows and otherwise sort-merge joins it with skewed keys split by adaptive execution.
Only rows holding or claiming a national record reach the wider scopes. Stored markers
can sit on any result, so that set is not bounded by the number of records either; the
wider scopes use the same per-day aggregation, keyed by (event, continent, day) and
(event, day).

Because the baseline of a scope is the same for all of its rows, "the minimum over rows
within the baseline equals x" is the same as "x is within the baseline and the minimum
over all rows equals x": rows above the baseline cannot undercut a row within it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordwatch.functions.codes import suffix_year
from recordwatch.functions.flags import flag, valid_value, within_baseline
from recordwatch.functions.markers import is_marked, record_code
from recordwatch.operators.joins import bounded_broadcast, null_safe_join
from recordwatch.sources.sinks import shared_stage

# Sort key for invalid values: larger than any score, so invalid values tie for last.
INVALID_KEY_VALUE = 1 << 62


def invalid_key() -> Column:
    return F.lit(INVALID_KEY_VALUE)


def valid_key(value: Column) -> Column:
    """The value as a sort key in which every invalid value ties after all valid ones."""
    return F.when(valid_value(value), value.cast("long")).otherwise(invalid_key())


def marked() -> Column:
    """True when either stored marker (``stored_single``, ``stored_average``) is non-empty."""
    return is_marked("stored_single") | is_marked("stored_average")


def record_candidates(dated: DataFrame, national: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Rows that could be national records (within the national baseline) or carry a marker.

    ``by`` names extra key columns (such as an audit year) that every scope is split by.
    """
    best, average = F.col("best"), F.col("average")
    base_s, base_a = F.col("old_nr_single"), F.col("old_nr_average")
    keep = (
        (valid_value(best) & within_baseline(best, base_s))
        | (valid_value(average) & within_baseline(average, base_a))
        | marked()
    )
    return dated.join(national, [*by, "country_id", "event_id"], "left").where(keep)


def record_candidates_by_year(dated: DataFrame, national: DataFrame, first: int, last: int) -> DataFrame:
    """:func:`record_candidates` for all audit years from ``first`` to ``last`` at once, by ``audit_year``.

    ``national`` holds the national baselines of each audit year. A result meets one row with all
    baselines of its country and event, and is repeated only for the years in which it is a candidate.
    """
    entry = lambda metric: F.array(*[F.max(F.when(F.col("audit_year") == y, F.col(f"old_nr_{metric}"))) for y in range(first, last + 1)])
    series = national.groupBy("country_id", "event_id").agg(entry("single").alias("_single"), entry("average").alias("_average"))
    before = lambda metric, year: F.get(f"_{metric}", year - first)

    def open_in(year: Column) -> Column:
        tests = [valid_value(F.col(v)) & within_baseline(F.col(v), before(m, year)) for m, v in (("single", "best"), ("average", "average"))]
        return tests[0] | tests[1] | marked()

    years = F.sequence(F.lit(first), F.least(suffix_year("competition_id"), F.lit(last)))
    rows = dated.join(bounded_broadcast(series), ["country_id", "event_id"], "left").withColumn("audit_year", F.explode(F.filter(years, open_in)))
    return rows.withColumns({f"old_nr_{m}": before(m, F.col("audit_year")) for m in ("single", "average")}).drop("_single", "_average")


def _running_min(daily: DataFrame, keys: list[str], cols: dict[str, str]) -> DataFrame:
    """Add running minima over days to a table with one row per (keys, round_date)."""
    w = (
        Window.partitionBy(*keys)
        .orderBy("round_date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return daily.withColumns({out: F.min(src).over(w) for out, src in cols.items()})


NATIONAL_DAY = ["event_id", "country_id", "round_date"]


def national_daily(candidates: DataFrame, guard_singles: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Per (event, country, day): the day's best keys and the minima the national window uses.

    ``day_key_single``/``day_key_average`` are the smallest sort keys of the day; a row is
    a day best when its key equals them (all invalid rows tie when none is valid).
    ``day_min_single``/``day_min_average`` are the minima over the rows that survive the
    day-best filter (day bests of either metric and marked rows), computed without the
    rows themselves: among day bests of a metric the other metric's minimum is taken with
    a (key, value) struct minimum.
    """
    best, average = F.col("best"), F.col("average")
    bkey, akey = valid_key(best), valid_key(average)
    is_marked_row = marked()
    day = [*by, *NATIONAL_DAY]
    daily = candidates.groupBy(*day).agg(
        F.min(bkey).alias("day_key_single"),
        F.min(akey).alias("day_key_average"),
        F.min(best).alias("_min_best_all"),
        F.min(F.struct(akey.alias("k"), best.alias("v"))).getField("v").alias("_best_of_avg_days"),
        F.min(F.when(is_marked_row, best)).alias("_best_of_marked"),
    )
    has_valid_single = F.col("day_key_single") < invalid_key()
    has_valid_average = F.col("day_key_average") < invalid_key()
    valid_single_min = F.when(has_valid_single, F.col("day_key_single").cast("int"))
    if guard_singles:
        day_min_single = valid_single_min
    else:
        # Day bests of singles: the valid minimum, or every row when none is valid.
        of_single_days = F.coalesce(valid_single_min, F.col("_min_best_all"))
        day_min_single = F.least(of_single_days, F.col("_best_of_avg_days"), F.col("_best_of_marked"))
    return daily.select(
        *day,
        "day_key_single",
        "day_key_average",
        day_min_single.alias("day_min_single"),
        F.when(has_valid_average, F.col("day_key_average").cast("int")).alias("day_min_average"),
    )


def national_records(candidates: DataFrame, guard_singles: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """Keep day bests and marked rows and flag national records: adds day flags, NRsingle, NRaverage.

    Output keeps the candidate columns and adds ``day_best_single``/``day_best_average``
    (1 when the row is among the day's best, else 0) and the two national flags.
    """
    daily = _running_min(
        national_daily(candidates, guard_singles, by),
        [*by, "event_id", "country_id"],
        {"nr_min_single": "day_min_single", "nr_min_average": "day_min_average"},
    )
    best, average = F.col("best"), F.col("average")
    # A competition without dates has results of an unknown day, before all others.
    joined = null_safe_join(candidates, daily, [*by, *NATIONAL_DAY])
    is_day_best_single = valid_key(best) == F.col("day_key_single")
    is_day_best_average = valid_key(average) == F.col("day_key_average")
    kept = joined.where(is_day_best_single | is_day_best_average | marked())
    single_ok = within_baseline(best, F.col("old_nr_single"))
    if guard_singles:
        single_ok = single_ok & valid_value(best)
    average_ok = valid_value(average) & within_baseline(average, F.col("old_nr_average"))
    return kept.withColumns(
        {
            "day_best_single": flag(is_day_best_single),
            "day_best_average": flag(is_day_best_average),
            "NRsingle": flag(single_ok & (best == F.col("nr_min_single"))),
            "NRaverage": flag(average_ok & (average == F.col("nr_min_average"))),
        }
    ).drop("day_key_single", "day_key_average", "day_min_single", "day_min_average",
           "nr_min_single", "nr_min_average")


def wider_rows(national_flagged: DataFrame, countries: DataFrame) -> DataFrame:
    """Rows that hold or claim a national record, with their country's continent and its code.

    Rows of countries missing from ``countries`` are dropped.
    """
    return national_flagged.where(
        (F.col("NRsingle") == 1) | (F.col("NRaverage") == 1) | marked()
    ).join(
        countries.select(F.col("id").alias("country_id"), "continent_id"), "country_id"
    ).withColumn("cr_id", record_code("continent_id"))


def wider_flags(
    rows: DataFrame,
    continental: DataFrame,
    world: DataFrame,
    guard_singles: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Add CRsingle, CRaverage, WRsingle, WRaverage to the rows of :func:`wider_rows`.

    The continental minima are aggregated per (event, continent, day) and the world minima
    from those per (event, day); running minima over these calendar-bounded tables are
    joined back, so no task holds a whole event however many rows claim a record. A
    running minimum over days equals the SQL default RANGE frame, which sees the whole
    current day.
    """
    best, average = F.col("best"), F.col("average")
    single_value = F.when(valid_value(best), best) if guard_singles else best
    average_value = F.when(valid_value(average), average)
    event = [*by, "event_id"]
    # Read twice (daily minima, then the join back): written once rather than recomputed.
    rows = shared_stage(rows)
    continent_day = rows.groupBy(*event, "continent_id", "round_date").agg(
        F.min(single_value).alias("cr_min_single"), F.min(average_value).alias("cr_min_average")
    )
    world_day = continent_day.groupBy(*event, "round_date").agg(
        F.min("cr_min_single").alias("wr_min_single"), F.min("cr_min_average").alias("wr_min_average")
    )
    minima = null_safe_join(
        _running_min(continent_day, [*event, "continent_id"], {c: c for c in ("cr_min_single", "cr_min_average")}),
        _running_min(world_day, event, {c: c for c in ("wr_min_single", "wr_min_average")}),
        [*event, "round_date"],
    )
    rows = rows.join(continental, [*by, "continent_id", "event_id"], "left").join(world, event, "left")
    rows = null_safe_join(rows, minima, [*event, "continent_id", "round_date"])

    def single_flag(base: str, minimum: str) -> Column:
        ok = within_baseline(best, F.col(base))
        if guard_singles:
            ok = ok & valid_value(best)
        return flag(ok & (best == F.col(minimum)))

    def average_flag(base: str, minimum: str) -> Column:
        ok = valid_value(average) & within_baseline(average, F.col(base))
        return flag(ok & (average == F.col(minimum)))

    return rows.withColumns(
        {
            "CRsingle": single_flag("old_cr_single", "cr_min_single"),
            "CRaverage": average_flag("old_cr_average", "cr_min_average"),
            "WRsingle": single_flag("old_wr_single", "wr_min_single"),
            "WRaverage": average_flag("old_wr_average", "wr_min_average"),
        }
    ).drop("cr_min_single", "cr_min_average", "wr_min_single", "wr_min_average")


def wider_records(
    national_flagged: DataFrame,
    countries: DataFrame,
    continental: DataFrame,
    world: DataFrame,
    guard_singles: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Flag continental and world records among national-record or marked rows."""
    return wider_flags(wider_rows(national_flagged, countries), continental, world, guard_singles, by)


def record_labels(flagged: DataFrame) -> DataFrame:
    """The widest record per metric: WR, else the continental code, else NR, else ''.

    A continental record in a continent without a code keeps the NULL label.
    """

    def label(metric: str) -> Column:
        return (
            F.when(F.col(f"WR{metric}") == 1, F.lit("WR"))
            .when(F.col(f"CR{metric}") == 1, F.col("cr_id"))
            .when(F.col(f"NR{metric}") == 1, F.lit("NR"))
            .otherwise(F.lit(""))
        )

    return flagged.withColumns(
        {"calculated_single": label("single"), "calculated_average": label("average")}
    )
