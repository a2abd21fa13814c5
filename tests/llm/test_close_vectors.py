"""The range join of embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from recordwatch.llm import close_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, id long, cell int, n int"


def by_hand(rows):
    """(id, links, least linked id, kept) per row, from all pairs."""
    usable = [k for k, (i, v, label) in enumerate(rows) if None not in (i, v, label) and v and None not in v and np.isfinite(v).all() and any(v)]
    near = {k: [] for k in usable}
    unit = {k: np.array(rows[k][1], float) / np.linalg.norm(np.array(rows[k][1], float)) for k in usable}
    for a in usable:
        for b in usable:
            if a != b and rows[a][2] == rows[b][2] and len(unit[a]) == len(unit[b]) and unit[a] @ unit[b] >= 0.98:
                near[a].append(b)
    out = []
    for k, (i, _, _) in enumerate(rows):
        seen, todo = {k}, [k]
        while todo:
            new = [x for x in near.get(todo.pop(), []) if x not in seen]
            seen.update(new)
            todo += new
        least = i if i is None else min(rows[x][0] for x in seen)
        out.append((i, len(near.get(k, [])), least, None if i is None else least == i))
    return sorted(out, key=str)


def found(spark, rows):
    table = spark.createDataFrame([(i, v, label, 1, 2, 3) for i, v, label in rows], SCHEMA)
    return sorted(map(tuple, close_vectors.close_vectors(table.repartition(3)).collect()), key=str)


def made_up():
    """Chains and crowds around a few directions, so that pairs lie on both sides of the limit."""
    draw = np.random.default_rng(4)
    rows = []
    for k in range(300):
        centre = np.eye(8)[draw.integers(0, 4)] + draw.choice([0, 0.1, 0.2]) * np.eye(8)[5]
        vector = (centre + draw.normal(0, 0.05, 8)) * draw.choice([1, 3])
        rows.append((int(draw.permutation(10**6)[0]) * 1000 + k, np.float32(vector).tolist(), int(draw.integers(0, 2))))
    same = np.float32([1, 2, 3, 4, 5, 6, 7, 8]).tolist()
    nan, endless = float("nan"), float("inf")
    return rows + [
        *((k, same, 1) for k in range(40)), (50, same, None), (51, None, 1), (52, [], 1), (53, [0.0] * 8, 1), (54, [None, *same[1:]], 1),
        (55, [nan] * 8, 1), (56, [endless, *same[1:]], 1), (57, same[:4], 1), (58, same[:4], 1), (3, rows[0][1], rows[0][2]), (None, same, 1),
    ]


@pytest.mark.parametrize("cell", [2048, 30])
def test_links_equal_all_pairs(spark, monkeypatch, cell):
    """With 30 vectors a cell there are pivots, visits and blocks."""
    monkeypatch.setattr(close_vectors, "CELL", cell)
    rows = made_up()
    assert found(spark, rows) == by_hand(rows)


def test_empty_table(spark):
    assert found(spark, []) == []
