"""Physical plans stay on the JVM and never gather a whole table into one task."""

from __future__ import annotations

import re

import pytest

from recordwatch.plans import analytics, audit, quality
from recordwatch.sources.tables import TableSet

QUERIES = [
    audit.records_audit, audit.inconsistency_report, audit.day_bests, audit.apply_fixes,
    analytics.current_records, analytics.record_progression, analytics.person_rankings,
    analytics.personal_best_progression, quality.multi_zone_rounds,
]


def formatted(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.mark.parametrize("fn", QUERIES, ids=lambda f: f.__name__)
def test_plan_shape(spark, sf001, fn):
    plan = formatted(fn(spark, sf001))
    for banned in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, banned
    # An unpartitioned window or global sort would show up as a single-partition exchange.
    assert "SinglePartition" not in plan


def test_history_filter_reaches_the_scan(spark, sf001):
    from recordwatch.operators.baselines import fine_baselines

    t = TableSet.from_folder(spark, sf001)
    plan = formatted(fine_baselines(t.concise_single_results, t.concise_average_results, 2019))
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(year,2019\)", plan)
    read = re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)
    assert read and all("person_id" not in r for r in read)


AGGREGATE_NODES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")
PASS_THROUGH_NODES = ("Sort", "Project", "Filter", "Exchange", "WholeStageCodegen", "InputAdapter")


def window_inputs(df) -> list[str]:
    """For each Window in the physical plan, the first node below it that is not a sort, projection or filter."""
    found, stack = [], [df._jdf.queryExecution().sparkPlan()]
    while stack:
        node = stack.pop()
        children = [node.children().apply(i) for i in range(node.children().size())]
        stack.extend(children)
        if node.nodeName() != "Window":
            continue
        below = children[0]
        while below.nodeName() in PASS_THROUGH_NODES or below.nodeName() == "Window":
            below = below.children().apply(0)
        found.append(below.nodeName())
    return found


@pytest.mark.parametrize(
    "fn",
    [audit.records_audit, audit.records_audit_guarded, audit.day_bests, audit.record_blockers,
     audit.audit_year_sweep, analytics.record_progression, analytics.person_rankings],
    ids=lambda f: f.__name__,
)
def test_windows_run_over_aggregates(spark, sf001, fn):
    """Windows see one row per day or per distinct value, never every result of a scope."""
    inputs = window_inputs(fn(spark, sf001))
    assert inputs
    assert all(name in AGGREGATE_NODES for name in inputs), inputs


def test_personal_best_progression_reads_results_once(spark, sf001):
    """A person's own results are few: one window over them, and no join back to the results."""
    plan = formatted(analytics.personal_best_progression(spark, sf001))
    assert len(re.findall(r"Location: [^\n]*/results\.parquet", plan)) == 1
    assert len(re.findall(r"\n\(\d+\) Window", plan)) == 1


def test_sum_of_ranks_spreads_the_persons_of_an_event(spark, sf0001):
    """However large the tables are, no task gets all persons of an event."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = formatted(analytics.sum_of_ranks(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "hashpartitioning(person_id" in plan
    assert "hashpartitioning(event_id" not in plan


def test_new_results_do_not_shuffle_all_others(spark, sf0001, monkeypatch):
    """The results that new ones can change are found where they are stored."""
    from recordwatch.streaming import jobs

    plans = []

    def look(tables, *_, round_source):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in (tables.results, round_source))
        raise InterruptedError

    monkeypatch.setattr(jobs, "RecordAudit", look)
    tables = TableSet.from_folder(spark, sf0001)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with pytest.raises(InterruptedError):
            jobs.reaudit_touched(tables, tables.results.limit(20), "unused")
        assert len(plans) == 2 and not any("SortMergeJoin" in plan for plan in plans)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
