"""Output tables: named stages, replaced tables and new tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.sources.stages import stored


# A large partition is written by up to this many tasks.
FILES_PER_PARTITION = 8


def is_path(target: str) -> bool:
    """A target with a '/' or a URI scheme is a storage path; anything else is a catalog table."""
    return "/" in target or ":" in target


def named_stage(df: DataFrame, name: str) -> DataFrame:
    """Publish an intermediate result as a session view, replacing any previous one."""
    df.createOrReplaceTempView(name)
    return df


def read_target(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Read a table written by :func:`replace_table` (with ``schema``, an empty folder reads as empty)."""
    if not is_path(target):
        return spark.read.table(target)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(target)


def replace_table(
    df: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
    dynamic_partitions: bool = False,
    gathered: bool = False,
) -> DataFrame:
    """Overwrite ``target`` with ``df`` and return the stored table.

    Reruns are safe: the previous content is replaced, never appended to. With
    ``dynamic_partitions`` only the partitions present in ``df`` are replaced. When ``df``
    reads from ``target`` itself, cut its lineage first (see :func:`materialize`). Rows that are
    ``gathered``, as those of a partition already lie in few files, are not shuffled again.
    """
    spark = df.sparkSession
    if partition_by and not gathered:
        # Rows of a partition meet in few tasks, so that each writes few files.
        df = df.repartition(*partition_by, F.pmod(F.xxhash64(*df.columns), F.lit(FILES_PER_PARTITION)))
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if dynamic_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return read_target(spark, target, df.schema).select(*df.columns)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``: write it once below the session's checkpoint folder.

    Needed before overwriting a table that ``df`` is computed from, and it keeps a long
    job restartable after executor loss without recomputing from the sources. The files go
    when the application ends.
    """
    return stored(df)


def shared_stage(df: DataFrame) -> DataFrame:
    """Store a stage that later steps read more than once, so that it is computed once."""
    return stored(df)
