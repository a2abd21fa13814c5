"""Tables that change while others read them: readers see only what was completely written.

A folder counts once it holds ``_SUCCESS``, which is written last. Nothing complete is ever
changed; newer folders take its place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordwatch.sources.stages import file_system

# After so many batches of changes, the whole table is stored anew.
COMPACT_EVERY = 50


def _names(spark: SparkSession, pattern: str, levels: int = 0) -> list[str]:
    """Names of the folders that match, ``levels`` above the matching path; in order."""
    path, files = file_system(spark, pattern)
    found = []
    for status in files.globStatus(path) or []:
        held = status.getPath()
        for _ in range(levels):
            held = held.getParent()
        found.append(held.getName())
    return sorted(found)


# Releases: several tables that belong together -------------------------------------------------


def new_release(spark: SparkSession, target: str) -> str:
    """A folder for the tables of one run; nobody sees it until :func:`publish`."""
    numbers = [int(name.split("-")[1]) for name in _names(spark, f"{target}/release-*")]
    return f"{target}/release-{max(numbers, default=0) + 1:09d}-{uuid.uuid4().hex[:8]}"


def publish(spark: SparkSession, release: str) -> None:
    """Show all tables of a release at once."""
    path, files = file_system(spark, f"{release}/_SUCCESS")
    files.create(path).close()


def published(spark: SparkSession, target: str) -> str | None:
    """The folder of the newest complete release, or None."""
    names = _names(spark, f"{target}/release-*/_SUCCESS", 1)
    return f"{target}/{names[-1]}" if names else None


# Changes: a keyed table that grows by batches ----------------------------------------------------


def append_changes(changes: DataFrame, target: str, number: int, key: list[str], compact_every: int = COMPACT_EVERY) -> None:
    """Store batch ``number`` of new or changed rows; older batches are left alone.

    Storing a batch again replaces it. Every ``compact_every`` batches the whole table is stored
    too, so that readers need not go further back.
    """
    spark = changes.sparkSession
    changes.withColumn("_batch", F.lit(number).cast("long")).write.mode("overwrite").parquet(f"{target}/changes-{number:012d}")
    if number and number % compact_every == 0:
        _newest(spark, target, key).write.mode("overwrite").parquet(f"{target}/whole-{number:012d}")


def read_changes(spark: SparkSession, target: str, key: list[str]) -> DataFrame:
    """The table that :func:`append_changes` keeps: the newest row of each key (null is a key too)."""
    return _newest(spark, target, key).drop("_batch")


def _newest(spark: SparkSession, target: str, key: list[str]) -> DataFrame:
    wholes = _names(spark, f"{target}/whole-*/_SUCCESS", 1)[-1:]
    after = wholes[0].replace("whole", "changes") if wholes else ""
    changes = [name for name in _names(spark, f"{target}/changes-*/_SUCCESS", 1) if name > after]
    rows = spark.read.parquet(*[f"{target}/{name}" for name in wholes + changes])
    newest = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), "_batch").alias("_row"))
    return newest.select(*key, "_row.*").select(*rows.columns)
