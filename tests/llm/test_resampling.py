"""Importance resampling against plain loops, its checksums and its search for the cut."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordwatch.llm import resampling
from recordwatch.llm.crc import checksums

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def test_checksums_equal_zlib():
    draw = random.Random(3)
    runs = [draw.randbytes(n) for n in (1, 2, 3, 255, 256, 257, 65_535, 70_000, 5_000_000, 4)]
    ends = np.cumsum([len(r) for r in runs])
    got = checksums(np.frombuffer(b"".join(runs), np.uint8), ends - [len(r) for r in runs], ends)
    assert got.tolist() == [zlib.crc32(r) for r in runs]


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def by_hand(docs, target, percent):
    held = [(i, *features(text)) for i, text in docs]
    corpus, wanted = [0] * 10_000, [0] * 10_000
    for counts, texts in ((corpus, [f for _, _, f in held]), (wanted, [features(t)[1] for t in target])):
        for bucket in (b for f in texts for b in f):
            counts[bucket] += 1
    s, t = sum(corpus) + 10_000, sum(wanted) + 10_000
    gains = [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus, wanted, strict=True)]
    out = {}
    for i, n, f in held:
        weight, drawn = sum(gains[b] for b in f), int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32))), None]
    able = sorted((i for i, n, _ in held if n >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[: percent * len(able) // 100], 1):
        out[i][3] = rank
    return {i: tuple(v) for i, v in out.items()}


def test_resampling_equals_plain_loops(spark):
    draw = random.Random(8)
    vocabulary = ["Alpha", "beta2", "ÉCOLE", "naïve", "x-y", "日本", "a\x7fb", "Z", "under_score", " ", "long" * 90]
    docs = [(i, " ".join(draw.choices(vocabulary, k=draw.choice([1, 2, 19, 20, 40])))) for i in range(150)]
    docs += [(200, None), (201, ""), (202, " ,.; "), (203, "one"), (204, "word " * 60_000), (-5, docs[3][1])]
    target = ["Alpha beta2 alpha", None, "x y z"]
    table = spark.createDataFrame([(i, t, 1, "r", 0) for i, t in docs], "doc_id long, text string, score int, rank string, row int")
    got = resampling.resample(table.repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), percent=30)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == by_hand(docs, target, 30)


def test_rows_without_id_and_empty_tables(spark):
    text, schema = "many words " * 20, "doc_id long, text string"
    docs, none = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], schema), spark.createDataFrame([], schema)
    rows = resampling.resample(docs, none, percent=67).collect()
    assert len(rows) == 4 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2]
    assert [r["score"] for r in rows if r.doc_id is None] == [None]
    assert resampling.resample(none, docs).collect() == []


@pytest.mark.parametrize("k", [0, 1, 7, 50, 51, 99, 100, 300])
def test_the_cut_takes_exactly_so_many_rows(spark, k):
    rows = spark.range(100).select((F.col("id") % 3 - 2**40).alias("a"), (F.col("id") % 7).alias("b"), "id").persist()
    taken = [tuple(r) for r in rows.filter(resampling.first_rows(rows, k, ["a", "b", "id"])).collect()]
    assert sorted(taken) == sorted(map(tuple, rows.collect()))[:k]
