"""Spark session settings that the jobs in this package are designed around."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on. AQE re-plans joins from runtime sizes: a side is
# broadcast only when its measured size is below the broadcast threshold, otherwise a
# sort-merge join runs and skewed partitions are split.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "recordwatch",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a SparkSession with the settings in RECOMMENDED_CONF."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder the session names.

    Jobs that must cut lineage or keep streaming state put their files under this
    folder. It has to be a location every executor can reach, so on a cluster it is never
    chosen here: set ``spark.checkpoint.dir`` (or call ``SparkContext.setCheckpointDir``).
    A local session, whose executor is this process, gets a temporary folder.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if current:
            spark.sparkContext.setCheckpointDir(current)
    if not current and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="recordwatch-"))
        current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    # SparkContext appends a per-application subfolder; its parent is the shared folder.
    return current.rstrip("/")


def sized_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Partition settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with enough partitions that each holds about ``target_partition_bytes``
    (and at least three waves of tasks); adaptive execution then coalesces small ones and
    splits skewed ones. File splits are capped at the same size so scan tasks fit in
    executor memory.
    """
    partitions = max(3 * total_cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
    }
