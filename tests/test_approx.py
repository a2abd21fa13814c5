"""Approximate queries stay within their stated error against exact answers."""

from __future__ import annotations

import math

from table_rows import duck

from recordwatch.plans import analytics


def test_distinct_competitors_estimate(spark, sf001):
    got = {(r[0], r[1]): r[2] for r in analytics.approx_distinct_competitors(spark, sf001).collect()}
    exact = dict(
        ((c, y), n)
        for c, y, n in duck(sf001).execute(
            "SELECT r.country_id, CAST(year(c.start_date) AS INTEGER), count(DISTINCT r.person_id) "
            "FROM results r JOIN competitions c ON c.id = r.competition_id GROUP BY 1, 2"
        ).fetchall()
    )
    assert set(got) == set(exact)
    close = 0
    for key, n in exact.items():
        if n < 100:
            assert got[key] == n, key
        close += abs(got[key] - n) <= 0.05 * n
    assert close >= 0.95 * len(exact)


def test_result_percentiles_ranks(spark, sf001):
    rows = analytics.approx_result_percentiles(spark, sf001).collect()
    values = {}
    for event, year, best in duck(sf001).execute(
        "SELECT r.event_id, CAST(year(c.start_date) AS INTEGER), r.best "
        "FROM results r JOIN competitions c ON c.id = r.competition_id WHERE r.best > 0"
    ).fetchall():
        values.setdefault((event, year), []).append(best)
    assert len(rows) == len(values)
    for r in rows:
        vals = sorted(values[(r["event_id"], r["year"])])
        n = len(vals)
        assert r["n"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = r[name]
            assert v in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n
