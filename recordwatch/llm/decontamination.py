"""Benchmark items inside documents, by size-partitioned MinHash containment search.

An item is a set of five-word shingles, and its sketch holds the shingles of least hash. They
are a fair sample of the item, so the share of them that a document contains estimates how much
of the item it contains, however long the document is. Items are partitioned by size: each
partition has its own sketch length and its own number of hits that make a document a
candidate. The number is the largest that still misses a document at the containment limit
less than once in a million times. Candidates are verified on all shingles of the item.

Everything runs as DataFrame functions.
"""

from __future__ import annotations

from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.operators.joins import broadcast_if_small
from recordwatch.sources.stages import stored

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
SKETCH_SHINGLES = 16
MISS_RATE = 1e-6


# White space with the punctuation on both sides of it. It matches at the first mark of a run
# only, so that long runs take no longer than other text.
_BETWEEN = r"(?<![\p{P}\p{S}])[\p{P}\p{S}]*+[ \t-\r][\p{P}\p{S} \t-\r]*+"


def words_of(text: str) -> Column:
    """Words of a text column: what white space separates, in lower case, without the
    punctuation around them."""
    return F.array_remove(F.split(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), _BETWEEN), "")


def _shingles(texts: DataFrame, *keep: str) -> DataFrame:
    """One row for each five words in a row: the columns ``keep`` and the hash ``shingle``."""
    places = F.explode(F.sequence(F.lit(0), F.size("words") - SHINGLE_WORDS)).alias("at")
    run = [F.get("words", F.col("at") + i) for i in range(SHINGLE_WORDS)]
    return (
        texts.select(*keep, words_of("text").alias("words"))
        .filter(F.size("words") >= SHINGLE_WORDS)
        .select(*keep, "words", places)
        .select(*keep, F.xxhash64(*run).alias("shingle"))
    )


def hits_needed(drawn: int) -> int:
    """Hits among ``drawn`` sampled shingles that a document at the limit reaches almost surely."""
    missed = 0.0
    for hits in range(drawn + 1):
        missed += comb(drawn, hits) * CONTAINMENT**hits * (1 - CONTAINMENT) ** (drawn - hits)
        if missed > MISS_RATE:
            return max(1, hits)
    return drawn


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Pairs (id_col, item_col, containment) of documents that hold at least 0.8 of an item's shingles.

    Null texts and texts of fewer than five words hold nothing and are found nowhere. Items and
    documents without an id are left out. Items that share an id count as one item, and so do
    rows of one document.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")).filter("id is not null")
    items = benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).cast("string").alias("text")).filter("item is not null")
    wanted = stored(_shingles(items, "item").distinct(), "items")

    # The partition of an item is the power of two below its number of shingles; small items
    # are sampled whole.
    sizes = wanted.groupBy("item").agg(F.count("*").alias("size"), F.array_sort(F.collect_list("shingle")).alias("all"))
    drawn = F.least(F.lit(SKETCH_SHINGLES), F.pow(F.lit(2), F.floor(F.log2("size"))).cast("int"))
    needed = F.element_at(F.array(*[F.lit(hits_needed(n)) for n in range(1, SKETCH_SHINGLES + 1)]), F.col("drawn"))
    sketches = stored(
        sizes.withColumn("drawn", drawn)
        .select("item", "size", needed.alias("needed"), F.explode(F.slice("all", F.lit(1), F.col("drawn"))).alias("shingle")),
        "item-sketches",
    )

    found = (
        _shingles(texts, "id")
        .join(broadcast_if_small(sketches), "shingle")
        .groupBy("id", "item", "shingle")
        .agg(F.first("needed").alias("needed"))
        .groupBy("id", "item")
        .agg(F.count("*").alias("hits"), F.first("needed").alias("needed"))
        .filter("hits >= needed")
        .select("id", "item")
    )
    candidates = stored(found, "candidates")
    asked = texts.join(broadcast_if_small(candidates.select("id").distinct()), "id", "left_semi")
    held = _shingles(asked, "id").join(broadcast_if_small(wanted), "shingle").select("id", "item", "shingle").distinct()
    return (
        held.groupBy("id", "item")
        .agg(F.count("*").alias("held"))
        .join(candidates, ["id", "item"])
        .join(sizes.select("item", "size"), "item")
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (F.col("held") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= CONTAINMENT)
    )


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that hold no benchmark item; rows without an id stay."""
    hit = contaminated(docs, benchmark, id_col, text_col).select(F.col(id_col).alias("_hit")).distinct()
    return docs.join(hit, docs[id_col] == hit["_hit"], "left_anti")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Documents of ``documents`` that hold items of ``benchmark``."""
    return contaminated(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/benchmark.parquet"))
