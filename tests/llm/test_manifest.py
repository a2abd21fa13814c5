"""The Merkle manifest against one made with plain loops, and what it says about changed records."""

from __future__ import annotations

import hashlib
import random

import pytest

from recordwatch.llm.manifest import folded_root, manifest, proof_digest, record_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place int, tree string, digest string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row) -> str:
    return sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]])


def tree_of(leaves: list[str], fanout: int):
    """The root, and for each leaf its siblings (before, after) from the bottom up."""
    proofs, places, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i : i + fanout] for i in range(0, len(level), fanout)]
        for k, place in enumerate(places):
            run, own = runs[place // fanout], place % fanout
            proofs[k].append(("".join(run[:own]), "".join(run[own + 1 :])))
            places[k] = place // fanout
        level = [sha(*run) for run in runs]
    return level[0], proofs


def by_hand(rows, fanout: int):
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == x), key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))) for x in langs]
    trees = [tree_of([leaf_of(r) for r in group], fanout) for group in groups]
    root, upper = tree_of([t[0] for t in trees], fanout)
    return sorted(
        (str(r[0]), leaf_of(r), subroot, root, sha(*[a + b for a, b in [*proof, *up]]))
        for group, (subroot, proofs), up in zip(groups, trees, upper, strict=True)
        for r, proof in zip(group, proofs, strict=True)
    )


def made_up(n: int):
    draw = random.Random(n)
    langs = [None, "", "de", "en", "en", "en", "é", "z"]
    rows = [(i * 3 % 101 + i // 101, draw.choice(["a", None]), draw.choice(langs), draw.choice([None, i]), draw.choice(["", None, "x" * i, "ü1:"]), 1, "t", "d") for i in range(n)]
    return rows + [(None, "a", "en", 1, "no id", 1, "t", "d")] * 2 + [(7, "b", "en", 2, "same id", 1, "t", "d")]


@pytest.mark.parametrize(("n", "fanout"), [(60, 2), (100, 3)])
def test_manifest_equals_plain_loops(spark, n, fanout):
    rows = made_up(n)
    got = manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), fanout=fanout)
    found = got.select("doc_id", "leaf", "subroot", "root", proof_digest()).collect()
    assert sorted((str(r[0]), *r[1:]) for r in found) == by_hand(rows, fanout)


def test_changed_records_lead_to_another_root(spark):
    docs = spark.createDataFrame(made_up(40), SCHEMA)
    held = manifest(docs, keep={"seen": record_digest("doc_id", "source", "lang", "n_chars", "source")})
    rows = held.select("leaf", "seen", "root", folded_root("leaf").alias("same"), folded_root("seen").alias("other")).collect()
    assert all(r.same == r.root for r in rows)
    assert all((r.other == r.root) == (r.seen == r.leaf) for r in rows)


def test_small_tables(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).collect() == []
    (only,) = manifest(spark.createDataFrame([(1, "s", "en", 3, "abc", 1, "t", "d")], SCHEMA)).collect()
    assert only.leaf == only.subroot == only.root and only.proof == []
