"""Passages of fifty words that documents repeat from earlier ones.

Two passes over the texts. The first fills a count-min sketch: each task counts the anchors of
its own texts, the partial sketches are added up, and the sum never counts too low. The second
pass looks every window up and sends only those whose anchor may occur in two documents on to
exact grouping. A window that does repeat is never lost; a window that seems to repeat only
because cells are shared costs work, not correctness.

An anchor is the run of 25 words within a window that has the least hash. Equal windows have
equal anchors, and neighbouring windows mostly share theirs, so that the sketch holds about one
entry for every 13 windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.columns import unused
from recordwatch.llm.words import Words, mix, split_words, window_hashes, windows_within, word_hashes
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

WINDOW_WORDS = 50
ANCHOR_WORDS = 25
SKETCH_ROWS = 2
SLICE_CELLS = 1 << 20
# The sketch grows with the texts up to this many cells a row: two bitmaps of 64 MB. Beyond
# that more windows that occur once reach the exact grouping.
MOST_CELLS = 1 << 29

_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


def sketch_cells(text_length: int) -> int:
    """Cells in each row of the sketch for that many characters of text, a power of two."""
    return 1 << int(np.clip(np.ceil(np.log2(max(1, text_length / 10))), 20, np.log2(MOST_CELLS)))


def _anchors(hashes: np.ndarray) -> np.ndarray:
    """For each run of 50 words, the hash of its anchor."""
    least = window_hashes(hashes, ANCHOR_WORDS, _FACTORS[0])
    span, size = WINDOW_WORDS - ANCHOR_WORDS + 1, 1
    n = len(hashes) - WINDOW_WORDS + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return np.minimum(least[:n], least[span - size : span - size + n])


def _cells(anchors: np.ndarray, row: int, cells: int) -> np.ndarray:
    return (mix(anchors + np.uint64(row)) & np.uint64(cells - 1)).astype(np.int64)


def _partial_sketch(cells: int):
    """Counts of one task's anchors, each once per text, cut into slices of the sketch."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for words in split_words(batch.column(0)):
                at = windows_within(words, WINDOW_WORDS)
                if not len(at):
                    continue
                text, anchor = words.text_of()[at], _anchors(word_hashes(words))[at]
                new = np.ones(len(at), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                text, anchor = text[new], anchor[new]
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
                held.append(anchor[new])
            if sum(map(len, held)) > 4_000_000:
                yield from parts(np.concatenate(held))
                held = []
        if held:
            yield from parts(np.concatenate(held))

    def parts(anchors: np.ndarray) -> Iterator[pa.RecordBatch]:
        for row in range(SKETCH_ROWS):
            cell, n = np.unique(_cells(anchors, row, cells), return_counts=True)
            edges = np.searchsorted(cell, np.arange(0, cells + 1, SLICE_CELLS))
            full = np.flatnonzero(np.diff(edges))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row * (cells // SLICE_CELLS) + full, pa.int64()),
                    pa.array([(cell[edges[i] : edges[i + 1]] % SLICE_CELLS).astype(np.uint32).tobytes() for i in full], pa.binary()),
                    pa.array([np.minimum(n[edges[i] : edges[i + 1]], 2).astype(np.uint8).tobytes() for i in full], pa.binary()),
                ],
                ["slice", "cells", "counts"],
            )

    return count


def _merged(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the partial sketches of one slice; a bit says whether a cell counts two or more."""
    total = np.zeros(SLICE_CELLS, np.uint8)
    for batch in batches:
        for cells, counts in zip(batch.column("cells"), batch.column("counts")):
            at = np.frombuffer(cells.as_buffer(), np.uint32)
            total[at] = np.minimum(total[at] + np.frombuffer(counts.as_buffer(), np.uint8), 2)
    yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()]), pa.array([np.packbits(total > 1).tobytes()])], ["slice", "bits"])


def repeated_sketch(texts: DataFrame, cells: int) -> np.ndarray:
    """Bitmaps, one per row of the sketch, of the cells that count two documents or more."""
    merged = (
        texts.mapInArrow(_partial_sketch(cells), "slice long, cells binary, counts binary")
        .groupBy("slice")
        .applyInArrow(_merged, "slice long, bits binary")
    )
    out = np.zeros((SKETCH_ROWS * (cells // SLICE_CELLS), SLICE_CELLS // 8), np.uint8)
    for row in merged.toLocalIterator():
        out[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(SKETCH_ROWS, cells // 8)


def _candidates(shared, cells: int):
    """Windows whose anchor is estimated to occur in two documents: (id, place, 128-bit hash)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in split_words(batch.column(1)):
                at = windows_within(words, WINDOW_WORDS)
                if not len(at):
                    continue
                hashes = word_hashes(words)
                anchor = _anchors(hashes)[at]
                for row in range(SKETCH_ROWS):
                    cell = _cells(anchor, row, cells)
                    seen = (bits[row][cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1
                    at, anchor = at[seen], anchor[seen]
                if not len(at):
                    continue
                text = words.text_of()[at]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[words.at + text]),
                        pa.array((at - words.first[text]).astype(np.int32)),
                        *(pa.array(window_hashes(hashes, WINDOW_WORDS, f)[at].view(np.int64)) for f in _FACTORS[1:]),
                    ],
                    ["id", "place", "h1", "h2"],
                )

    return find


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows of 50 words that also start in a document of a smaller id, as (id, places).

    ``places`` lists, per document, the positions of their first words. It is null for a
    document whose whole text an earlier one has: every window of it repeats.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")

    # The first of equal texts stands for all of them, so copies add no windows.
    digests = stored(source.filter("text is not null").select("id", F.unhex(F.md5("text")).alias("digest"), F.length("text").alias("length")), "digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    copies = stored(digests.join(firsts, "digest").filter("id > first").select("id").distinct(), "copies")
    originals = source.join(broadcast_if_small(copies), "id", "left_anti")

    cells = sketch_cells(digests.agg(F.sum("length")).first()[0] or 0)
    shared = spark.sparkContext.broadcast(repeated_sketch(originals.select("text"), cells))
    windows = stored(originals.mapInArrow(_candidates(shared, cells), "id long, place int, h1 long, h2 long"), "windows")
    first = windows.groupBy("h1", "h2").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    later = windows.join(first.drop("last"), ["h1", "h2"]).filter("id > first")
    found = later.groupBy("id").agg(F.collect_set("place").alias("places"))
    return found.union(copies.select("id", F.lit(None).cast("array<int>")))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the words that the listed windows cover, or all windows' words of a copy."""
    for batch in batches:
        lists = batch.column(2)
        copied = batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
        lists = lists.fill_null([]) if lists.null_count else lists
        places, ends = lists.flatten().to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        ends = ends - ends[0]
        for words in split_words(batch.column(1)):
            n, total = len(words), len(words.starts) + 1
            own = places[ends[words.at] : ends[words.at + n]].astype(np.int64)
            begin = own + np.repeat(words.first[:-1], np.diff(ends[words.at : words.at + n + 1]))
            change = np.bincount(begin, minlength=total) - np.bincount(begin + WINDOW_WORDS, minlength=total)
            counts = words.counts()
            whole = copied[words.at : words.at + n] & (counts >= WINDOW_WORDS)
            kept = (np.cumsum(change)[: total - 1] == 0) & ~np.repeat(whole, counts)
            data, texts, removed = words.data.tobytes(), [], []
            for t in range(n):
                a, b = words.first[t], words.first[t + 1]
                own_kept = kept[a:b]
                part = data[words.bounds[t] : words.bounds[t + 1]].split()
                gone = len(part) - int(own_kept.sum())
                removed.append(gone)
                texts.append(b" ".join(part if not gone else [w for w, k in zip(part, own_kept.tolist()) if k]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.at, n),
                    pa.array(words.counts(), pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(texts, pa.binary()).cast(pa.string()),
                ],
                ["id", "n_words", "n_removed", "kept_text"],
            )


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document without the passages that an earlier document has.

    Returns (id_col, n_words, n_removed, kept_text). A word goes if it lies in a run of 50
    words that also starts in a document of a smaller id; runs are judged on the texts as they
    come. Kept words are joined by one space. Null texts have no words. Texts of rows that
    share an id are treated alike, each row for itself; rows without an id lose nothing.
    """
    found = repeated_windows(docs, id_col, text_col).withColumn("copied", F.col("places").isNull())
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return (
        source.join(found, "id", "left")
        .select("id", "text", "places", F.coalesce("copied", F.lit(False)).alias("copied"))
        .mapInArrow(_cut, "id long, n_words long, n_removed long, kept_text string")
        .withColumnRenamed("id", id_col)
    )


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated passages cut from their texts; all columns stay.

    Texts that lose nothing stay as they are, line breaks included. Elsewhere kept words are
    joined by one space. Documents of which nothing is left go.
    """
    own_id, places, copied = held_names = unused(docs, "id", "places", "copied")
    found = repeated_windows(docs, id_col, text_col).select("id", "places", F.col("places").isNull()).toDF(*held_names)
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.RecordBatch.from_arrays([batch.column(c) for c in (own_id, text_col, places, copied)], ["id", "text", "places", "copied"])
            texts = pa.concat_arrays([part.column("kept_text") for part in _cut(iter([own]))])
            full = np.flatnonzero(pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            held = [texts if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays(held, names).take(pa.array(full))

    joined = docs.join(found, docs[id_col] == found[own_id], "left")
    changed = joined.filter(F.col(own_id).isNotNull()).mapInArrow(cut, docs.schema)
    return joined.filter(F.col(own_id).isNull()).select(*names).union(changed)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words removed from every document, with a digest of those that stay."""
    cut = without_repeats(spark.read.parquet(f"{tables}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
