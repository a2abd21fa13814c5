"""Licence notices in documents, by the Dice coefficient over word bigrams.

Texts and templates are normalised alike: ASCII letters in lower case, digits, and every other
ASCII character a gap between words. Every passage between two bigrams of a template is
compared with it. Sizes alone bound the coefficient, so templates much longer or shorter than the passage
are not compared at all. A few words set licences of one family apart: a notice must have those of
its template and no others.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.words import Words, split_words, window_hashes, word_hashes

DICE = 0.8

# Words that set licences of one family apart. Versions count only where a template names one, as
# clauses are numbered too.
TELLING = ["nc", "noncommercial", "nd", "noderivatives", "noderivs", "sa", "sharealike", "lesser", "affero", "endorse"]
VERSIONS = ["1", "2", "3", "4"]

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
    "in the documentation and/or other materials provided with the distribution."
)


def _creative_commons() -> list[tuple[str, str]]:
    """Short and long notices of the Creative Commons licences, versions 3.0 and 4.0."""
    terms = {"BY": "Attribution", "SA": "ShareAlike", "NC": "NonCommercial", "ND": "NoDerivatives"}
    out = []
    for version, reach in (("3.0", "Unported"), ("4.0", "International")):
        for code in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
            name, long = f"CC-{code}-{version}", "-".join(terms[c] for c in code.split("-"))
            out.append((name, f"Licensed under CC {code} {version}."))
            out.append((name, f"This work is licensed under a Creative Commons {long} {version} {reach} License."))
    return out


# Licence notices as they are usually written.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction'),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation."),
    ("LGPL-2.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-2.1", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 3 of the License, or (at your option) any later version."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("BSD-2-Clause", _BSD),
    ("BSD-3-Clause", f"{_BSD} Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    *_creative_commons(),
    ("all-rights-reserved", "All rights reserved."),
]

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[:128] = ord(" ")
for _span in (b"az", b"09"):
    _PLAIN[_span[0] : _span[1] + 1] = np.arange(_span[0], _span[1] + 1)
_PLAIN[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FACTOR = 0xD6E8FEB86659FD93


def _bigrams(words: Words) -> np.ndarray:
    return window_hashes(word_hashes(words), 2, _FACTOR)


def _of_text(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a text's words and of its bigrams."""
    (words,) = split_words(pa.array([text]), plain=_PLAIN)
    return word_hashes(words), _bigrams(words)


class Templates:
    """Templates as bigram sets, with the words that a notice must have and must not have."""

    def __init__(self, templates: list[tuple[str, str]]):
        self.names = [name for name, _ in templates]
        self.sets, self.telling = [], []
        telling, versions = (frozenset(_of_text(" ".join(words))[0].tolist()) for words in (TELLING, VERSIONS))
        for _, text in templates:
            words, bigrams = _of_text(text)
            self.sets.append(frozenset(bigrams.tolist()))
            own = frozenset(words.tolist())
            looked_at = telling | versions if own & versions else telling
            self.telling.append((looked_at, own & looked_at))
        self.all = np.unique(np.array(sorted(set().union(*self.sets)), np.uint64))

    def matches(self, words: np.ndarray, bigrams: np.ndarray, known: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Best passages of one text, as (template, first bigram, bigrams, Dice coefficient).

        ``known`` holds the places of the bigrams that some template has. Of passages that overlap,
        the one that has most of its template stays, then the one with the least besides.
        """
        found = []
        values = bigrams[known].tolist()
        for t, wanted in enumerate(self.sets):
            looked_at, own = self.telling[t]
            hits = [(p, v) for p, v in zip(known.tolist(), values) if v in wanted]
            least, most = DICE / (2 - DICE) * len(wanted), (2 - DICE) / DICE * len(wanted)
            at = [p for p, _ in hits]
            for i, start in enumerate(at):
                end = bisect_right(at, start + most - 1)
                if end - i < least:
                    continue
                # Every passage from this hit to a later one: stray hits at its ends cost nothing.
                held, shared, done = set(), set(), start
                for p, v in hits[i:end]:
                    held.update(bigrams[done : p + 1].tolist())
                    shared.add(v)
                    done = p + 1
                    dice = 2 * len(shared) / (len(held) + len(wanted))
                    if dice >= DICE and looked_at.intersection(words[start : done + 1].tolist()) == own:
                        found.append((len(shared), dice, -t, -start, done))
        starts: list[int] = []
        best: list[tuple[int, int, int, float]] = []
        for _, dice, t, start, end in sorted(found, reverse=True):
            place = bisect_right(starts, -start)
            if (place == 0 or best[place - 1][1] + best[place - 1][2] <= -start) and (place == len(best) or end <= starts[place]):
                starts.insert(place, -start)
                best.insert(place, (-t, -start, end + start, dice))
        return best


def licence_notices(docs: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Notices found in the texts: (id_col, licence, dice, first_word, n_words).

    Word numbers count from 0 in the normalised text. Null, empty and one-word texts hold no
    notice. Every row is searched for itself, whatever its id.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Templates(templates))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = shared.value
        for batch in batches:
            for words in split_words(batch.column(1), plain=_PLAIN):
                hashes, bigrams = word_hashes(words), _bigrams(words)
                slot = np.minimum(np.searchsorted(index.all, bigrams), len(index.all) - 1)
                known = np.flatnonzero(index.all[slot] == bigrams) if len(index.all) else np.zeros(0, int)
                text = words.text_of()
                known = known[text[known] == text[known + 1]]
                cuts = np.flatnonzero(np.diff(text[known])) + 1
                rows = []
                for own in np.split(known, cuts) if len(known) else []:
                    t = text[own[0]]
                    for template, at, n, dice in index.matches(hashes, bigrams, own):
                        rows.append((words.at + t, index.names[template], dice, at - words.first[t], n + 1))
                if rows:
                    at, name, dice, first, n = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(at, pa.int64())), pa.array(name), pa.array(dice, pa.float64()), pa.array(first, pa.int32()), pa.array(n, pa.int32())],
                        ["id", "licence", "dice", "first_word", "n_words"],
                    )

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(scan, "id long, licence string, dice double, first_word int, n_words int").withColumnRenamed("id", id_col)


def document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licence notices in every document of ``documents``."""
    return licence_notices(spark.read.parquet(f"{tables}/documents.parquet"))
