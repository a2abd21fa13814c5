"""Statistics and data-quality queries agree with their plain-SQL statements."""

from __future__ import annotations

import pytest
from table_rows import assert_same_rows, duck

from recordwatch.plans import analytics, quality
from recordwatch.plans.analytics_oracle import ORACLES as ANALYTICS_SQL
from recordwatch.plans.quality_oracle import ORACLES as QUALITY_SQL


@pytest.mark.parametrize("name", sorted(ANALYTICS_SQL))
def test_analytics_matches_sql(spark, sf001, name):
    df = getattr(analytics, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), ANALYTICS_SQL[name], name)


@pytest.mark.parametrize("name", sorted(QUALITY_SQL))
def test_quality_matches_sql(spark, sf001, name):
    df = getattr(quality, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), QUALITY_SQL[name], name)


@pytest.mark.parametrize(
    "name", ["current_records", "person_rankings", "sum_of_ranks", "newcomers_per_year", "record_progression"]
)
def test_analytics_odd(spark, odd, name):
    df = getattr(analytics, name)(spark, odd)
    assert_same_rows(df, duck(odd), ANALYTICS_SQL[name], name)


@pytest.mark.parametrize(
    "name", ["schedule_code_check", "referential_integrity_report", "duplicate_result_check", "multi_zone_rounds"]
)
def test_quality_odd(spark, odd, name):
    df = getattr(quality, name)(spark, odd)
    assert_same_rows(df, duck(odd), QUALITY_SQL[name], name)


@pytest.mark.parametrize("name", ["concise_results_rebuild", "ingest_results"])
def test_history_matches_sql(spark, sf001, name):
    from recordwatch.plans import history
    from recordwatch.plans.history_oracle import CONCISE_RESULTS_REBUILD_SQL, INGEST_RESULTS_SQL

    sql = {"concise_results_rebuild": CONCISE_RESULTS_REBUILD_SQL, "ingest_results": INGEST_RESULTS_SQL}[name]
    df = getattr(history, name)(spark, sf001)
    assert_same_rows(df, duck(sf001), sql, name)
