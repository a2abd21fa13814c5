"""Load raw results files under the declared schema and quarantine unusable rows.

A row is rejected when a required column is NULL or when its id occurs more than once
(every row carrying a repeated id is rejected, since none of them can be trusted as the
one true result). Accepted rows pass through unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.operators.joins import bounded_broadcast
from recordwatch.sources.sinks import replace_table
from recordwatch.sources.tables import schema_of

REQUIRED = ["id", "competition_id", "event_id", "round_type_id", "person_id", "country_id", "best", "average"]


def read_results_files(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read results files (a file, a folder or a glob) with the declared 18-column schema."""
    reader = spark.read.schema(schema_of("results")).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("mode", "PERMISSIVE")
    return reader.load(path)


def rejection_reason() -> Column:
    """The first required column that is NULL, as 'null_<column>', else NULL."""
    expr = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        expr = F.when(cond, F.lit(f"null_{c}")) if expr is None else expr.when(cond, F.lit(f"null_{c}"))
    return expr


def split_rows(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected-with-reason). Repeated ids are found with one aggregation on id.

    They are found at once and serve both tables. They are few as a rule, so that only ids are
    shuffled and the rows stay where they are read.
    """
    repeated = bounded_broadcast(raw.where(F.col("id").isNotNull()).groupBy("id").agg(F.count("*").alias("_n")).where(
        F.col("_n") > 1
    ).select("id", F.lit(True).alias("_repeated")))
    tagged = raw.join(repeated, "id", "left").withColumn(
        "reason",
        F.coalesce(rejection_reason(), F.when(F.col("_repeated"), F.lit("repeated_id"))),
    )
    cols = raw.columns
    accepted = tagged.where(F.col("reason").isNull()).select(*cols)
    rejected = tagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return accepted, rejected


def ingest_results(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    quarantine: str | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Read results files, store rejected rows with their reason, store and return the accepted rows."""
    accepted, rejected = split_rows(read_results_files(spark, source, fmt))
    if quarantine is not None:
        replace_table(rejected, quarantine)
    if target is not None:
        return replace_table(accepted, target)
    return accepted
