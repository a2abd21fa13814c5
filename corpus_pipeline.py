"""The corpus pipeline: from raw documents to token ids, in five stages.

Each stage takes the session, the documents that the stage before it kept, and the folder of
tables. All but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.llm import byte_bpe, decontamination, near_duplicates, quality_rules, repeated_passages
from recordwatch.sources.stages import stored


def _sized(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` as long as the text is now."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules, without lines that too many documents share."""
    return _sized(quality_rules.keep_good(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the passages that earlier ones have; those left empty go."""
    return _sized(repeated_passages.cut_repeats(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of the texts: (doc_id, n_tokens, ids)."""
    return byte_bpe.encode(docs, byte_bpe.ByteBpe(byte_bpe.read_ranks(byte_bpe.default_ranks())))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored before the next begins."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
