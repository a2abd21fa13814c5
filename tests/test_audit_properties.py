"""Properties of the audit on small generated tables (all rows are made up for the test)."""

from __future__ import annotations

import datetime as dt

import duckdb
import pandas as pd
from table_rows import rows_of_spark
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recordwatch.plans.audit import RecordAudit
from recordwatch.plans.audit_oracle import audit_sql
from recordwatch.sources.tables import TableSet, schema_of

COUNTRIES = [("A", "A", "_Europe"), ("B", "B", "_Europe"), ("C", "C", "_Asia")]
COMPS = [("X2018", dt.date(2018, 5, 1)), ("X2019", dt.date(2019, 3, 1)), ("Y2019", dt.date(2019, 3, 1)),
         ("Z2020", dt.date(2020, 7, 4))]
MARKERS = [None, "", "NR", "ER", "AsR", "WR", "nr"]

result_rows = st.lists(
    st.tuples(
        st.sampled_from([c for c, _ in COMPS]),
        st.sampled_from(["1", "f"]),
        st.sampled_from([c[0] for c in COUNTRIES] + ["Q"]),
        st.sampled_from([-1, 300, 310, 320, 330, 400]),
        st.sampled_from([-1, 0, 350, 360, 370, 450]),
        st.sampled_from(MARKERS),
        st.sampled_from(MARKERS),
    ),
    min_size=1,
    max_size=14,
)
history_rows = st.lists(
    st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from([305, 325, 500]), st.sampled_from([355, 380])),
    max_size=3,
)


def frames(rows, hist):
    results = [
        (i + 1, 1, b, a, c, "333", rt, "a", b, b, b, b, b, f"P{i}", None, k, s, av)
        for i, (c, rt, k, b, a, s, av) in enumerate(rows)
    ]
    cont = {c[0]: c[2] for c in COUNTRIES}
    single = [(i, s, 0, f"H{i}", "333", k, cont[k], 2017, 1, 1) for i, (k, s, _) in enumerate(hist)]
    average = [(i, a, 0, f"H{i}", "333", k, cont[k], 2017, 1, 1) for i, (k, _, a) in enumerate(hist)]
    return {
        "results": results,
        "competitions": [(c, c, "T", "A", d, d, None) for c, d in COMPS],
        "competition_events": [(c, "333", 0) for c, _ in COMPS],
        "competition_venues": [(1, "X2019", "H", "Asia/Tokyo")],
        "venue_rooms": [(1, 1, "R")],
        "schedule_activities": [(1, "333-r1", "r1", dt.datetime(2019, 3, 1, 16), dt.datetime(2019, 3, 1, 16))],
        "concise_single_results": single,
        "concise_average_results": average,
        "countries": COUNTRIES,
        "disciplines": [("333", "Cube", 1, "time")],
        "round_types": [("1", 10, "First", False), ("f", 99, "Final", True)],
    }


def duck_of(data):
    con = duckdb.connect()
    for name, rows in data.items():
        cols = [f.name for f in schema_of(name).fields]
        df = pd.DataFrame(rows, columns=cols)
        for f in schema_of(name).fields:
            t = f.dataType.simpleString()
            if t in ("int", "bigint"):
                df[f.name] = df[f.name].astype("Int64")
            elif t == "date":
                df[f.name] = pd.to_datetime(df[f.name]).dt.date
            elif t == "string":
                df[f.name] = df[f.name].astype("object")
        con.register(f"_{name}", df)
        casts = ", ".join(
            f"CAST({f.name} AS {'TIMESTAMP' if f.dataType.simpleString() == 'timestamp_ntz' else f.dataType.simpleString().upper().replace('STRING', 'VARCHAR')}) AS {f.name}"
            for f in schema_of(name).fields
        )
        con.execute(f"CREATE VIEW {name} AS SELECT {casts} FROM _{name}")
    return con


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(result_rows, history_rows, st.booleans())
def test_audit_matches_sql_and_nests(spark, rows, hist, guard):
    data = frames(rows, hist)
    spark_frames = {k: spark.createDataFrame(v, schema_of(k)) for k, v in data.items()}
    audit = RecordAudit(TableSet.from_frames(spark, spark_frames), 2019, guard).audit
    got = rows_of_spark(audit)
    con = duck_of(data)
    want = rows_of_spark_like(con.execute(audit_sql("records_audit", guard_singles=guard)).fetchall())
    assert got == want
    # Averages never count invalid values, nor do guarded singles: then WR => CR => NR.
    nested = ("single", "average") if guard else ("average",)
    for r in got:
        row = dict(zip(audit.columns, r))
        for m in nested:
            assert row[f"WR{m}"] <= row[f"CR{m}"] <= row[f"NR{m}"], row
    shuffled = {k: spark.createDataFrame(list(reversed(v)), schema_of(k)).repartition(3) for k, v in data.items()}
    again = RecordAudit(TableSet.from_frames(spark, shuffled), 2019, guard).audit
    assert rows_of_spark(again) == got


def rows_of_spark_like(rows):
    from collections import Counter

    from table_rows import _norm

    return Counter(tuple(_norm(v) for v in r) for r in rows)
