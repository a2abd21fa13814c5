"""Intermediate tables of a job, stored where every executor can reach them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from recordwatch.session import checkpoint_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path below ``spark.checkpoint.dir`` that no other job uses; removed with :func:`forget`
    or when the application ends."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, made by this job, when the application ends."""
    target, files = file_system(spark, path)
    files.deleteOnExit(target)


def forget(spark: SparkSession, path: str) -> None:
    """Remove a folder that :func:`new_folder` named, once nothing reads it any more."""
    target, files = file_system(spark, path)
    files.delete(target, True)


def stored(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet and return the stored table.

    It cuts the lineage like a reliable checkpoint, but later steps read only the columns
    that they need. The files go when the application ends.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def file_system(spark: SparkSession, path: str):
    """``path`` for Hadoop, and the file system that holds it."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
