"""Review jobs agree with their plain-SQL statements, and joins along time with comparing all pairs."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from table_rows import assert_same_rows, duck

from recordwatch.operators import timeline
from recordwatch.plans import review
from recordwatch.plans.review_oracle import ORACLES

DAY = dt.date(2020, 1, 1)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_review_matches_sql(spark, sf001, odd, name):
    for path in (sf001, odd):
        assert_same_rows(getattr(review, name)(spark, path), duck(path), ORACLES[name], name)


def test_overlaps_come_once_however_long(spark):
    draw = random.Random(2)
    spans = [(draw.choice("ab"), f"c{i}", DAY + dt.timedelta(draw.randrange(40)), draw.choice([-1, 0, 0, 2, 30])) for i in range(60)]
    spans = [(k, n, s, s + dt.timedelta(d)) for k, n, s, d in spans] + [(None, "x", DAY, DAY), (None, "y", DAY, DAY), ("a", "z", None, DAY)]
    table = spark.createDataFrame(spans, "who string, name string, first date, last date")
    got = [(r.who, r.a.name, r.b.name, r.overlap_days) for r in timeline.overlapping_pairs(table, "who", "name", "first", "last").collect()]
    whole = [s for s in spans if s[0] and s[2] and s[3] >= s[2]]
    want = [
        (a[0], a[1], b[1], days) for a in whole for b in whole
        if a[0] == b[0] and a[1] < b[1] and (days := (min(a[3], b[3]) - max(a[2], b[2])).days + 1) > 0
    ]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("seed", range(3))
def test_values_overtaken_later(spark, seed):
    """Values of random days and posting times, some posted before their day."""
    draw = random.Random(seed)
    rows = {}
    for i in range(250):
        day = DAY + dt.timedelta(draw.randrange(60))
        posted = dt.datetime.combine(day, dt.time(draw.randrange(3))) + dt.timedelta(draw.choice([-5, 0, 1, 1, 2, 40]))
        rows[draw.choice(["x", "y", None]), day, posted] = (draw.randrange(30, 90), i)
    table = spark.createDataFrame([(*k, *v) for k, v in rows.items()], "event string, day date, posted timestamp_ntz, value int, id long")

    def first_better(event, day, posted, value):
        return min(((p, v, i, d) for (e, d, p), (v, i) in rows.items() if e == event and d <= day and v < value), default=None)

    lost = {i: first_better(*k, v) for k, (v, i) in rows.items()}
    every = {r.id: r.by and tuple(r.by) for r in timeline.first_overtaken(table, ["event"]).collect()}
    assert every == lost

    likely = timeline.record_when_posted(table, ["event"])
    fell = {r.id: tuple(r.by) for r in timeline.first_overtaken(likely, ["event"]).where("by.posted > posted").collect()}
    posted = {i: k[2] for k, (_, i) in rows.items()}
    assert fell == {i: by for i, by in lost.items() if by and by[0] > posted[i]}


def test_runs_are_numbered(spark):
    draw = random.Random(4)
    rows = [(draw.choice("ab"), i, draw.choice(["x", "x", "y", None])) for i in range(80)]
    table = spark.createDataFrame(rows, "who string, at int, value string")
    got = {r["at"]: r.run for r in timeline.numbered_runs(table, "who", ["at"], "value", "run").collect()}
    want = {}
    for who in "ab":
        runs = itertools.groupby((r for r in rows if r[0] == who), lambda r: r[2])
        want |= {r[1]: n for n, (_, run) in enumerate(runs, 1) for r in run}
    assert got == want
