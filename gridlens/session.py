"""Session construction and the shared work folder.

Jobs that must cut lineage or save an intermediate table write under the
folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
setting has to point at shared storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "gridlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Day and hour boundaries are computed in UTC by the jobs themselves, but a
    UTC session time zone keeps displayed timestamps in the same frame.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and saved intermediate tables.

    Read from ``spark.checkpoint.dir``, or else from the context's checkpoint
    folder.  Without either it fails: a machine-local folder would not be
    visible to the executors of a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at storage shared by all executors")
    return root.rstrip("/")


def fresh_work_path(spark: SparkSession, name: str) -> str:
    """A new, not yet existing path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/gridlens-{name}-{uuid.uuid4().hex}"


def scale_conf(input_bytes: int, partition_bytes: int = 256 * 1024**2, min_partitions: int = 200) -> dict[str, str]:
    """Settings sized for jobs that shuffle about ``input_bytes`` of data.

    Shuffle partitions start at one per ``partition_bytes`` (256 MiB by
    default), so each reduce task fits an executor's memory even before
    adaptive execution; adaptive execution then coalesces small partitions
    towards the same advisory size and splits skewed ones in joins and
    rebalanced writes.  Scans read files in splits of the same size.
    """
    partitions = max(min_partitions, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths``, from the file system's content summary."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return total
