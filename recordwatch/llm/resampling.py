"""Draw documents so that their words are spread like those of a target set.

Texts become counts of hashed features: runs of one to three words. A feature's gain is the
logarithm of how much more frequent its bucket is in the target than in the corpus; a document's
weight is the sum of its gains. With Gumbel noise on the weights, the highest scores are a draw
without replacement in proportion to them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.crc import BYTES, checksums, moved
from recordwatch.llm.places import numbered
from recordwatch.llm.words import Words, split_words, windows_within
from recordwatch.sources.stages import stored

BUCKETS = 10_000
PERCENT = 5
LEAST_WORDS = 20
SEED = 42
# Thresholds that one count job tries: 15 halve the range four times.
TRIED = 15

# Words are runs of digits, letters and characters outside ASCII, in small letters.
_PLAIN = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def _features(words: Words) -> list[tuple[np.ndarray, np.ndarray]]:
    """(text, bucket) of all runs of one, two and three words."""
    one, length, text = checksums(words.data, words.starts, words.ends), words.ends - words.starts, words.text_of()
    spaced = moved(np.full(len(one), BYTES[32]), length) ^ one
    out, held = [(text, one % BUCKETS)], one
    for size in (2, 3):
        more = len(one) - size + 1
        if more <= 0:
            break
        held = moved(held[:more], length[size - 1 :] + 1) ^ spaced[size - 1 :]
        at = windows_within(words, size)
        out.append((text[at], held[at] % BUCKETS))
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for words in split_words(batch.column(0), plain=_PLAIN):
            for _, bucket in _features(words):
                total += np.bincount(bucket, minlength=BUCKETS)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])


def bucket_counts(docs: DataFrame, text_col: str = "text") -> list[int]:
    """How many features of all texts fall in each bucket; one number per bucket reaches the driver."""
    counts = docs.select(F.col(text_col).cast("string")).mapInArrow(_count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    out = [0] * BUCKETS
    for row in counts.collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: list[int], target: list[int]) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    s_all, t_all = sum(corpus) + BUCKETS, sum(target) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus, target, strict=True)], np.int64)


def weighed(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_features, weight) of every row."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in split_words(batch.column(1), plain=_PLAIN):
                n, weight = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
                for text, bucket in _features(words):
                    n += np.bincount(text, minlength=len(words))
                    # Sums of whole numbers below 2^53 are exact in doubles.
                    weight += np.bincount(text, gains[bucket], len(words)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.at, len(words)), *map(pa.array, (words.counts(), n, weight))], ["id", "n_words", "n_features", "weight"]
                )

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(weigh, "id long, n_words long, n_features long, weight long")


def gumbel_noise(id_col: str, seed: int = SEED) -> Column:
    """Thousandths of a Gumbel draw that the id fixes, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / 4294967296.0)))


def first_rows(rows: DataFrame, k: int, keys: list[str]) -> Column:
    """A condition that holds for exactly the first ``k`` of ``rows`` in ascending order of ``keys``.

    Whole-number keys, never null, unique together. The last value drawn is found key by key, by
    counting rows below ever closer thresholds; no row leaves its task.
    """
    if k <= 0:
        return F.lit(False)
    key, *more = keys
    low, high = rows.agg(F.min(key), F.max(key)).first()
    if low is None:
        return F.lit(False)
    below, total = 0, rows.count()
    if total <= k:
        return F.lit(True)
    # The cut lies in low..high; `below` rows have less than low.
    while low < high:
        cuts = sorted({low + (high - low) * i // (TRIED + 1) for i in range(1, TRIED + 1)})
        counts = rows.filter(F.col(key).between(low, high)).agg(*[F.count_if(F.col(key) <= c) for c in cuts]).first()
        held = [(c, below + n) for c, n in zip(cuts, counts, strict=True)]
        less = [x for x in held if x[1] < k]
        enough = [c for c, n in held if n >= k]
        high = enough[0] if enough else high
        if less:
            low, below = less[-1][0] + 1, less[-1][1]
    ties = first_rows(rows.filter(F.col(key) == low), k - below, more) if more else F.lit(True)
    return (F.col(key) < low) | ((F.col(key) == low) & ties)


def resample(
    docs: DataFrame, target: DataFrame, percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Every row's (id_col, n_features, weight, score, rank); drawn rows have a rank, 1 for the highest score.

    ``percent`` of the documents with at least ``least_words`` words are drawn, ties to the smaller
    id; of equal rows that share an id any may come first. Null, empty and wordless texts have no
    features and weight 0. Rows without an id have no score and are neither counted nor drawn. An
    empty target is as good as one in which all buckets are equally frequent. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs, text_col), bucket_counts(target, text_col))
    scored = weighed(docs, gains, id_col, text_col).withColumn("score", F.col("weight") + gumbel_noise("id", seed))
    scored = stored(scored.withColumn("turn", -F.col("score")).withColumn("row", F.monotonically_increasing_id()), "scored")
    able = F.coalesce((F.col("n_words") >= least_words) & F.col("id").isNotNull(), F.lit(False))
    open_rows = scored.filter(able)
    drawn = able & first_rows(open_rows, percent * open_rows.count() // 100, ["turn", "id", "row"])
    ranked = numbered(scored.filter(drawn), ["turn", "id", "row"]).withColumn("rank", F.col("place") + 1)
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score", "rank"]
    return ranked.select(*columns).union(scored.filter(~drawn).withColumn("rank", F.lit(None).cast("long")).select(*columns))


def benchmark_like_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Draw from the ``documents`` table what reads most like the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
