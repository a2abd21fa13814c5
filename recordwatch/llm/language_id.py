"""Language of a text by its nearest centroid.

A text is a vector of hashed byte n-grams (two to four bytes), weighted by TF-IDF and normalised.
Each language has several centroids, found by clustering its labelled texts, so that it may have
several kinds of text. The language of the centroid with the greatest cosine wins. A text that is
further from it than almost all labelled texts were is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.words import slices, text_bytes
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

UNKNOWN = "und"
FEATURES = 1 << 12
CENTROIDS = 4
# About this many labelled texts of each language are learned from.
LABELLED_TEXTS = 400
# This share of the labelled texts is nearer to its centroid than the limit of rejection.
ACCEPTED = 0.995

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[:128] = ord(" ")
_FOLD[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
_FOLD[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)


@dataclass
class Model:
    """Centroids (rows) with their languages, the IDF of each feature and the distance limits."""

    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    limits: np.ndarray


def counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed n-gram counts, one row per text."""
    n = len(bounds) - 1
    text = np.repeat(np.arange(n), np.diff(bounds)) * FEATURES
    # Case folding looks at single bytes, so accented capitals keep their own n-grams.
    own = _FOLD[data].astype(np.uint32)
    total = np.zeros(n * FEATURES)
    for size in (2, 3, 4):
        if len(own) < size:
            break
        gram = np.zeros(len(own) - size + 1, np.uint32)
        for i in range(size):
            gram = gram * np.uint32(257) + own[i : i + len(gram)]
        feature = (gram * np.uint32(2654435761) + np.uint32(size)) >> np.uint32(20)
        inside = text[: len(gram)] == text[size - 1 :]
        total += np.bincount((text[: len(gram)] + feature)[inside], minlength=n * FEATURES)
    return total.reshape(n, FEATURES)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _vectors(texts: pa.Array, idf: np.ndarray | None = None) -> Iterator[np.ndarray]:
    data, offsets = text_bytes(texts)
    for at, to in slices(offsets, 1 << 20):
        for low in range(at, to, 1000):
            high = min(to, low + 1000)
            bounds = offsets[low : high + 1] - offsets[low]
            found = np.log1p(counts(data[offsets[low] : offsets[high]], bounds))
            yield found if idf is None else _unit(found * idf)


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means with far-apart starting rows; returns centroids and each row's cluster."""
    centres = [x.mean(axis=0)]
    for _ in range(1, min(k, len(x))):
        centres.append(x[np.argmin(np.max(x @ _unit(np.array(centres)).T, axis=1))])
    centres = _unit(np.array(centres))
    for _ in range(rounds):
        nearest = np.argmax(x @ centres.T, axis=1)
        centres = _unit(np.array([x[nearest == c].mean(axis=0) if (nearest == c).any() else centres[c] for c in range(len(centres))]))
    return centres, np.argmax(x @ centres.T, axis=1)


def learn(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Fit the centroids on a bounded sample of labelled texts: about ``LABELLED_TEXTS`` a language.

    The sample is drawn by a hash of the id. Rows without a label or text teach nothing. Each
    language is fitted in a task of its own, so there may be any number of them; only their
    centroids reach the driver, some 64 KB a language.
    """
    known = labelled.select(
        F.xxhash64(F.col(id_col).cast("string")).alias("draw"),
        F.col(text_col).cast("string").alias("text"),
        F.col(lang_col).cast("string").alias("lang"),
    ).filter("lang is not null and text is not null")
    share = known.groupBy("lang").agg((F.lit(float(LABELLED_TEXTS)) / F.count("*")).alias("share"))
    drawn = known.join(broadcast_if_small(stored(share, "languages")), "lang").filter((F.col("draw").bitwiseAND(0xFFFFFF)) < F.col("share") * (1 << 24))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for found in _vectors(batch.column(1)):
                rows = pa.array([x.astype(np.float16).tobytes() for x in found], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), rows], ["lang", "features"])
                at += len(rows)

    sample = stored(drawn.select("lang", "text").mapInArrow(features, "lang string, features binary"), "features").groupBy("lang")

    def matrix(own: pa.Table) -> np.ndarray:
        rows = sorted(own.column("features").to_pylist())
        return np.array([np.frombuffer(row, np.float16) for row in rows], np.float32)

    def occurrences(own: pa.Table) -> pa.Table:
        return pa.table({"n": [own.num_rows], "texts": [(matrix(own) > 0).sum(axis=0).astype(np.int64).tobytes()]})

    texts, with_feature = 0, np.zeros(FEATURES, np.int64)
    for row in sample.applyInArrow(occurrences, "n long, texts binary").toLocalIterator():
        texts += row.n
        with_feature += np.frombuffer(row.texts, np.int64)
    idf = np.log((1 + texts) / (1 + with_feature)) + 1

    def fit(own: pa.Table) -> pa.Table:
        x = _unit(matrix(own) * idf)
        centres, nearest = _clusters(x, CENTROIDS)
        limit = float(np.quantile(1 - (x * centres[nearest]).sum(axis=1), ACCEPTED))
        return pa.table({"lang": own.column("lang")[:1], "centres": [centres.astype(np.float32).tobytes()], "limit": [limit]})

    fitted = sorted(sample.applyInArrow(fit, "lang string, centres binary, limit double").collect(), key=lambda r: r.lang)
    centroids = [np.frombuffer(r.centres, np.float32).reshape(-1, FEATURES) for r in fitted]
    return Model(
        [r.lang for r, own in zip(fitted, centroids) for _ in own],
        np.concatenate([np.zeros((0, FEATURES), np.float32), *centroids]),
        idf.astype(np.float32),
        np.array([r.limit for r, own in zip(fitted, centroids) for _ in own]),
    )


def identify(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, nearest, score, lang): the nearest language, its cosine, and the accepted language.

    ``lang`` is ``und`` where the text is too far from every centroid. Null texts, texts without
    a letter and an empty model give ``und`` and a score of 0 throughout.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            at = 0
            letters = pc.fill_null(pc.match_substring_regex(batch.column(1), r"\pL"), False).to_numpy(zero_copy_only=False)
            for x in _vectors(batch.column(1), m.idf):
                n = len(x)
                known = letters[at : at + n] & bool(m.languages)
                cosine = x @ m.centroids.T if m.languages else np.zeros((n, 1))
                best = np.argmax(cosine, axis=1)
                score = np.where(known, np.clip(cosine[np.arange(n), best], 0, 1), 0.0)
                nearest = [m.languages[b] if k else UNKNOWN for b, k in zip(best, known)]
                near = [k and 1 - s <= m.limits[b] for b, k, s in zip(best, known, score)]
                accepted = [lang if ok else UNKNOWN for lang, ok in zip(nearest, near)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, n), pa.array(nearest, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.string())],
                    ["id", "nearest", "score", "lang"],
                )
                at += n

    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return source.mapInArrow(run, "id long, nearest string, score double, lang string").withColumnRenamed("id", id_col)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the training."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify(docs, learn(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("nearest").alias("lang_pred"), "score", (F.col("lang") != UNKNOWN).alias("accepted"))
