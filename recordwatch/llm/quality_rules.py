"""Document quality: simple text statistics, and lines that too many documents of a host share.

Lines are normalised (words only, ASCII lower case, digits alike) and hashed. A line that more
documents of one host have than the limit allows is boilerplate: it is removed, and a document
that loses most of its words is rejected. Copies must not outvote each other into rejection,
so documents count once for each fingerprint, which whole copies share, and the document with
the smallest id keeps its lines. The fingerprint is taken from the lines that are not common
themselves, so that different documents around the same boilerplate each count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm.columns import unused
from recordwatch.llm.words import Words, mix, split_words, window_hashes, windows_within, word_hashes
from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

MIN_WORDS = 50
MOST_REPEATED_PERCENT = 50
# A line may be in this many documents of a host, or in this share of them if that is more.
LINE_DOCUMENTS = 20
LINE_SHARE = 0.01
# A document that loses more than this share of its words is rejected.
MOST_REMOVED = 0.7

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A") : ord("Z") + 1] += 32
_PLAIN[ord("0") : ord("9") + 1] = ord("0")
_FACTORS = (0x8CB92BA72F3D8DD7, 0xD6E8FEB86659FD93)


def _sums(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _repeated_words(words: Words, hashes: np.ndarray) -> np.ndarray:
    """Per text, the words that lie in a run of three words found twice or more in the text."""
    at = windows_within(words, 3)
    text, run = words.text_of()[at], window_hashes(hashes, 3, _FACTORS[0])[at]
    order = np.lexsort((run, text))
    same = (run[order][1:] == run[order][:-1]) & (text[order][1:] == text[order][:-1])
    twice = np.zeros(len(at), bool)
    twice[order[1:]] |= same
    twice[order[:-1]] |= same
    covered = np.zeros(len(hashes) + 2, bool)
    for i in range(3):
        covered[at[twice] + i] = True
    return _sums(covered[: len(hashes)], words.first)


def _line_table(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, line number, hash, words, least hash of its five-word runs) of each line that has
    a word. A line of fewer words is one run."""
    breaks = np.concatenate([[0], np.cumsum(words.data == 10)])
    line = breaks[words.starts]
    text = words.text_of()
    plain = word_hashes(Words(words.at, _PLAIN[words.data], words.bounds, words.starts, words.ends, words.first))
    new = np.ones(len(line), bool)
    new[1:] = (line[1:] != line[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    n = np.diff(np.append(first, len(line)))
    place = np.arange(len(line)) - np.repeat(first, n)
    total = np.add.reduceat(mix(plain + mix(place.astype(np.uint64))), first) if len(first) else plain
    whole, least = mix(total), np.full(len(line), np.iinfo(np.uint64).max, np.uint64)
    runs = window_hashes(hashes, 5, _FACTORS[1])
    inside = np.flatnonzero(place[: len(runs)] + 5 <= np.repeat(n, n)[: len(runs)])
    least[inside] = runs[inside]
    least = np.where(n < 5, whole, np.minimum.reduceat(least, first)) if len(first) else whole
    return text[first], line[first] - breaks[words.bounds[:-1]][text[first]], whole, n, least


def _repeated_lines(words: Words, data: bytes) -> list[int]:
    """Per text, the lines with a word that equal an earlier line."""
    out = []
    for t in range(len(words)):
        lines = data[words.bounds[t] : words.bounds[t + 1]].split(b"\n")
        if len(set(lines)) == len(lines):
            out.append(0)
            continue
        held = [x for x in lines if x and not x.isspace()]
        out.append(len(held) - len(set(held)))
    return out


_PROFILE = (
    "id long, host string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " lines array<struct<line:int,hash:long,words:int,least:long>>"
)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column(2)):
            n, hashes = len(words), word_hashes(words)
            inside = np.zeros(len(words.data) + 1, np.int8)
            inside[words.starts] += 1
            np.subtract.at(inside, words.ends, 1)
            characters = np.cumsum(inside[:-1]).astype(bool) & ((words.data & 0xC0) != 0x80)
            counts = words.counts()
            text, line, line_hash, line_words, least = _line_table(words, hashes)
            lines = pa.StructArray.from_arrays(
                [pa.array(line.astype(np.int32)), pa.array(line_hash.view(np.int64)), pa.array(line_words.astype(np.int32)), pa.array(least.view(np.int64))],
                ["line", "hash", "words", "least"],
            )
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(words.at, n),
                    batch.column(1).slice(words.at, n),
                    pa.array(counts, pa.int64()),
                    pa.array(_sums(characters, words.bounds)),
                    pa.array(_sums(_SYMBOLS[words.data], words.bounds)),
                    pa.array(_repeated_lines(words, words.data.tobytes()), pa.int64()),
                    pa.array(_repeated_words(words, hashes)),
                    pa.ListArray.from_arrays(np.searchsorted(text, np.arange(n + 1)).astype(np.int32), lines),
                ],
                ["id", "host", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lines"],
            )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Quality of every document.

    Returns id_col, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    n_removed_words, removed_lines (numbers from 0) and kept. ``base_failed`` marks documents of
    fewer than 50 words, or with over half of their words in repeated three-word runs. A document
    is kept if it does not fail and keeps at least 0.3 of its words when shared lines go.

    Null texts have no words and fail. Documents without a host count as one host. Rows that
    share an id get their lines removed alike. Rows without an id lose no lines.
    """
    source = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.coalesce(F.col(host_col).cast("string"), F.lit("")).alias("host"),
        F.col(text_col).cast("string").alias("text"),
    )
    profiles = stored(source.mapInArrow(_profile, _PROFILE), "profiles")
    lines = profiles.filter("id is not null").select("id", "host", F.explode("lines").alias("l")).select("id", "host", "l.*")
    allowed = profiles.groupBy("host").agg(F.greatest(F.lit(LINE_DOCUMENTS), F.count("*") * LINE_SHARE).alias("allowed"))
    # Few lines occur often at all; only their documents are told apart.
    often = stored(
        lines.groupBy("host", "hash").agg(F.count("*").alias("n"), F.min("id").alias("keeper")).filter(F.col("n") > LINE_DOCUMENTS)
        .join(allowed, "host").filter("n > allowed").select("host", "hash", "keeper", "allowed"),
        "often",
    )
    common = broadcast_if_small(often)
    # The least run outside these lines stands for the document: copies mostly share it.
    fingerprints = (
        lines.join(common, ["host", "hash"], "left")
        .groupBy("id")
        .agg(F.min(F.when(F.col("keeper").isNull(), F.col("least"))).alias("own"), F.min("least").alias("any"), F.count("keeper").alias("n_common"))
        .filter("n_common > 0")
        .select("id", F.coalesce("own", "any").alias("fingerprint"))
    )
    shared = (
        lines.join(common, ["host", "hash"])
        .join(fingerprints, "id")
        .select("host", "hash", "keeper", "allowed", "fingerprint")
        .distinct()
        .groupBy("host", "hash")
        .agg(F.count("*").alias("n"), F.first("allowed").alias("allowed"), F.first("keeper").alias("keeper"))
        .filter("n > allowed")
        .select("host", "hash", "keeper")
    )
    removed = (
        lines.join(broadcast_if_small(stored(shared, "shared")), ["host", "hash"])
        .filter("id <> keeper")
        .groupBy("id")
        .agg(F.sum("words").alias("n_removed_words"), F.collect_set("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    lost = F.coalesce("n_removed_words", F.lit(0)).cast("long")
    return (
        profiles.drop("lines", "host")
        .join(removed, "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            failed.alias("base_failed"),
            lost.alias("n_removed_words"),
            F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
            (~failed & (lost <= MOST_REMOVED * F.col("n_words"))).alias("kept"),
        )
    )


def keep_good(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """The documents that :func:`judge` keeps, without their shared lines. Columns stay as they are.

    Rows that share an id stay if any of them is kept. Rows without an id go.
    """
    verdict = judge(docs, id_col, text_col, host_col)
    own_id, gone = unused(docs, "id", "gone")
    good = verdict.filter("kept").groupBy(F.col(id_col).alias(own_id)).agg(F.first("removed_lines").alias(gone))
    lines = F.split(F.col(text_col), "\n")
    rest = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains(gone, i)), "\n")
    text = F.when(F.size(gone) > 0, rest).otherwise(F.col(text_col))
    return docs.join(good, docs[id_col] == good[own_id]).withColumn(text_col, text).select(*docs.columns)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality statistics and verdict of every document of ``documents``."""
    return judge(spark.read.parquet(f"{tables}/documents.parquet"))
