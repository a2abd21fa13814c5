"""Document operators on small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordwatch.llm import decontamination, language_id, licences, near_duplicates, quality_rules, repeated_passages

SCHEMA = "doc_id long, text string, lang string, source string, id string, key int, host string"


def prose(seed: int, n: int) -> list[str]:
    """Invented words, for texts that share nothing by chance."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghijklmnop") for _ in range(draw.randint(3, 9))) for _ in range(n)]


def frame(spark, texts, **other):
    """A table of these (id, text) rows with extra columns whose names the operators use inside."""
    rows = [(i, t, other.get("lang", "en"), other.get("source", "s"), "x", 1, None) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 300)
    near = base[:150] + ["changed"] + base[151:]
    return [
        (1, " ".join(base)), (2, "\n".join(base)), (3, " ".join(near)), (4, " ".join(prose(2, 200))),
        (5, None), (6, ""), (7, " \n\t "), (8, "two words"), (9, "two words"), (10, "a " * 40_000),
        (11, " ".join(prose(3, 80) + base[100:180] + prose(4, 80))), (11, " ".join(prose(3, 80) + base[100:180] + prose(4, 80))),
        (None, " ".join(base)),
    ]


def test_near_duplicates_of_odd_rows(spark, odd_texts):
    rows = near_duplicates.near_duplicate_classes(frame(spark, odd_texts)).collect()
    assert len(rows) == len(odd_texts)
    classes = {r.doc_id: r.class_id for r in rows}
    assert classes == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, None: None}
    kept = near_duplicates.keep_one_of_each(frame(spark, odd_texts))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 8, 10, 11, 11]
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_near_duplicates_match_all_pairs(spark):
    """Classes equal those of comparing every pair, also near the limit and along chains."""
    texts, draw = {}, random.Random(5)
    for group in range(12):
        words = prose(100 + group, 150)
        for copy in range(8):
            own = list(words)
            for _ in range(draw.choice([0, 1, 2, 4, 6])):
                own[draw.randrange(len(own))] = "".join(draw.sample("qrstuvwxyz", 6))
            texts[group * 8 + copy] = own
    sets = {i: Counter(tuple(w[k : k + 5]) for k in range(len(w) - 4)) for i, w in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in texts:
        for b in range(a + 1, len(texts)):
            both = sum((sets[a] & sets[b]).values())
            if both >= 0.8 * (sets[a].total() + sets[b].total() - both):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    rows = near_duplicates.near_duplicate_classes(frame(spark, [(i, " ".join(w)) for i, w in texts.items()])).collect()
    assert {r.doc_id: r.class_id for r in rows} == {i: find(i) for i in texts}


def test_near_duplicates_in_a_crowd(spark):
    """Near copies of one text that are mostly under the limit to each other: few pairs link them."""
    base, draw, n = prose(7, 200), random.Random(8), 2000
    texts, held = [], np.ones((n, 196), np.float32)
    for i in range(n):
        own = list(base)
        for at in draw.sample(range(200), 4):
            own[at] = f"changed{i}x{at}"
            held[i, max(0, at - 4) : at + 1] = 0
        texts.append((i, " ".join(own)))
    both = held @ held.T
    similar = both >= 0.8 * (2 * 196 - both)
    least = np.arange(n)
    while (now := np.where(similar, least, n).min(axis=1)).tolist() != least.tolist():
        least = now
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    # A pair at the limit shares no key in 1 of 20,000 cases.
    assert sum(r.class_id != least[r.doc_id] for r in rows) <= 1


def test_repeated_passages_match_direct_search(spark, odd_texts):
    texts = odd_texts[:11]
    words = {i: (t or "").encode().split() for i, t in texts}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    rows = {r.doc_id: r for r in repeated_passages.without_repeats(frame(spark, texts)).collect()}
    for i, own in words.items():
        gone = {j for k in range(len(own) - 49) if first[tuple(own[k : k + 50])] < i for j in range(k, k + 50)}
        rest = b" ".join(w for j, w in enumerate(own) if j not in gone)
        assert (rows[i].n_words, rows[i].n_removed) == (len(own), len(gone))
        assert hashlib.sha256(rows[i].kept_text.encode()).digest() == hashlib.sha256(rest).digest()
    assert rows[11].n_removed == 80 and rows[2].n_removed == 300


def test_contamination(spark, odd_texts):
    item, other = prose(3, 80)[10:40], prose(9, 30)
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (4, "too short"), (1, " ".join(item))], "item_id long, text string")
    found = decontamination.contaminated(frame(spark, odd_texts), items).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(11, 1, 1.0)]
    assert decontamination.without_contaminated(frame(spark, odd_texts), items).count() == len(odd_texts) - 2


def test_contamination_in_other_case_and_punctuation(spark):
    item = prose(3, 30)
    docs = frame(spark, [(1, " ".join(item).upper()), (2, "(" + ", ".join(item) + ")."), (3, " -- ".join(item)), (4, "-" * 300_000)])
    items = spark.createDataFrame([(1, " ".join(item).capitalize() + "?")], "item_id long, text string")
    assert {(r.doc_id, r.containment) for r in decontamination.contaminated(docs, items).collect()} == {(1, 1.0), (2, 1.0), (3, 1.0)}


def test_quality(spark, odd_texts):
    rows = {r.doc_id: r for r in quality_rules.judge(frame(spark, odd_texts)).collect()}
    assert {i for i, r in rows.items() if r.kept} == {1, 2, 3, 4, 11, None}
    assert (rows[5].n_words, rows[7].n_words, rows[8].word_chars, rows[10].n_repeat_words) == (0, 0, 8, 40_000)


def test_shared_lines_go_but_copies_stay(spark):
    menu = " ".join(prose(50, 90))
    texts = [(i, menu + "\n" + " ".join(prose(1000 + i, 60 if i else 10))) for i in range(60)]
    texts += [(100 + i, "\n".join(" ".join(prose(70 + k, 20)) for k in range(5))) for i in range(60)]
    docs = frame(spark, texts)
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    assert rows[0].n_removed_words == 0 and all(rows[i].removed_lines == [0] for i in range(1, 60))
    assert all(rows[100 + i].n_removed_words == 0 for i in range(60))
    kept = {r.doc_id: r.text for r in quality_rules.keep_good(docs).collect()}
    assert kept[5] == texts[5][1].split("\n")[1] and len(kept) == 120


def test_documents_of_mostly_shared_lines_are_rejected(spark):
    menu = "\n".join(" ".join(prose(50 + k, 30)) for k in range(9))
    docs = frame(spark, [(i, menu + "\n" + " ".join(prose(1000 + i, 30))) for i in range(60)])
    rows = quality_rules.judge(docs).collect()
    assert {r.doc_id for r in rows if r.kept} == {0} and all(r.n_removed_words == 270 for r in rows if r.doc_id)


def test_languages(spark):
    draw = random.Random(3)
    stems = {"aa": ["kalo", "mita", "suro", "peni"], "bb": ["schtz", "grum", "vorst", "klemp"]}
    text = lambda lang: " ".join(draw.choice(stems[lang]) + draw.choice(["", "a", "en"]) for _ in range(60))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.filter("doc_id < 80"))
    found = {r.doc_id: r for r in language_id.identify(docs.filter("doc_id >= 80"), model).collect()}
    assert all(found[i].nearest == lang for i, _, lang in rows[80:])
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (4, "x" * 300_000)], "doc_id long, text string")
    got = {r.doc_id: (r.nearest, r.lang) for r in language_id.identify(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", "und") and got[4][1] == "und"
    nothing = language_id.learn(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.nearest for r in language_id.identify(odd, nothing).collect()} == {"und"}


def test_any_number_of_languages(spark):
    """Each made-up language has a few words of its own."""
    rows = [(3 * i + n, " ".join(prose(i, 20 + n)), f"l{i}") for i in range(230) for n in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs)
    assert len(set(model.languages)) == 230
    found = {r.doc_id: r.nearest for r in language_id.identify(docs, model).collect()}
    assert found == {i: lang for i, _, lang in rows}


def test_licence_notices(spark):
    texts = [
        (1, "Some text.\nLicensed under the Apache License, Version 2.0.\nMore text."), (2, "released UNDER the mit license"),
        (3, "The license plate was under the car."), (4, None), (5, ""), (6, "All"),
        (7, " ".join(prose(1, 5000)) + " All rights reserved. " + " ".join(prose(2, 50)) + " Licensed under CC BY-NC 4.0."),
    ]
    found = licences.licence_notices(frame(spark, texts)).orderBy("doc_id", "first_word").collect()
    assert [(r.doc_id, r.licence, r.dice) for r in found] == [
        (1, "Apache-2.0", 1.0), (2, "MIT", 1.0), (7, "all-rights-reserved", 1.0), (7, "CC-BY-NC-4.0", 1.0),
    ]


def test_licence_notices_side_by_side(spark):
    apache, mit, released = "Licensed under the Apache License, Version 2.0.", "Licensed under the MIT License.", "Released under the MIT License."
    gnu = {name: text for name, text in licences.TEMPLATES if "free software" in text}
    texts = [(1, f"{mit} {apache}"), (2, f"{apache} {released}"), (3, f"{apache} {mit}"), (4, " ".join(gnu.values()))]
    texts.append((5, "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License"
                  " as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."))
    found = licences.licence_notices(frame(spark, texts)).orderBy("doc_id", "first_word").collect()
    names = {i: [r.licence for r in found if r.doc_id == i] for i, _ in texts}
    assert names == {1: ["MIT", "Apache-2.0"], 2: ["Apache-2.0", "MIT"], 3: ["Apache-2.0", "MIT"], 4: list(gnu), 5: ["GPL-2.0"]}


def test_empty_tables(spark):
    docs = frame(spark, [])
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        near_duplicates.near_duplicate_classes(docs), repeated_passages.without_repeats(docs), repeated_passages.cut_repeats(docs),
        decontamination.contaminated(docs, items), quality_rules.judge(docs), licences.licence_notices(docs),
        language_id.identify(docs, language_id.learn(docs)),
    ):
        assert result.collect() == []
