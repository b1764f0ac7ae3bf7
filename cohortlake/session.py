"""Session settings the jobs rely on."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that keep plans stable and skew-tolerant at any scale.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Jobs build large expression trees from Python; recording a Python call site for
    # every function call (an aid for error messages) costs milliseconds per call.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


# Target size of one shuffle partition when sizing for an input volume.
PARTITION_BYTES = 256 * 1024 * 1024


def scale_conf(input_bytes: int, partition_bytes: int = PARTITION_BYTES) -> dict:
    """Settings sized for jobs that read about ``input_bytes``: scan splits of
    ``partition_bytes``, and initial shuffle partitions for a quarter of the
    input at that size - shuffles carry pruned columns and partial aggregates,
    far less than the scans read - which adaptive execution then merges when
    small and splits when skewed."""
    partitions = max(200, -(-input_bytes // (4 * partition_bytes)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
    }


def get_session(master: str | None = None, app_name: str = "cohortlake", conf: dict | None = None,
                input_bytes: int | None = None) -> SparkSession:
    """Return a session with the recommended settings (and the web UI off);
    with ``input_bytes`` the partition settings are sized by :func:`scale_conf`."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    sized = scale_conf(input_bytes) if input_bytes else {}
    for key, value in {**RECOMMENDED_CONF, **sized, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the cluster's shared checkpoint location.

    Jobs that must cut lineage or materialise an intermediate table write it
    here, never to a machine-local temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the configured shared folder."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
