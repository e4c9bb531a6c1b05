"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import hashlib
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings every contest job needs: one UTC timeline, casts that fail instead of
# returning null, and JSON objects whose repeated keys keep the last value.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Runtime re-planning: coalesce small shuffle partitions, split skewed join
# partitions and turn joins into broadcasts only once their real size is known.
ADAPTIVE_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Per-group cuts up to this many rows (such as a top-N per contest day) are
# planned with a partial limit in every task before the shuffle.
WINDOW_GROUP_LIMIT = 10_000


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the contest jobs depend on to a running session."""
    for key, value in {**REQUIRED_CONF, **ADAPTIVE_CONF}.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if int(spark.conf.get(key, "1000")) < WINDOW_GROUP_LIMIT:
        spark.conf.set(key, str(WINDOW_GROUP_LIMIT))
    return spark


def cluster_settings(total_cores: int, partition_bytes: str = "512m") -> dict[str, str]:
    """Suggested settings for a large cluster, to pass to ``SparkSession.builder.config``.

    Input splits of ``partition_bytes`` keep scan tasks few and long enough; the
    shuffle starts with three partitions per core and adaptive execution merges
    them towards the advisory size, so the per-player shuffle after partial
    aggregation neither spills nor runs thousands of near-empty tasks.
    """
    if total_cores < 1:
        raise ValueError("total_cores must be positive")
    return {
        "spark.sql.files.maxPartitionBytes": partition_bytes,
        "spark.sql.shuffle.partitions": str(3 * total_cores),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
        **REQUIRED_CONF,
        **ADAPTIVE_CONF,
    }


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present, since every executor has to reach
    the folder. A local session without it gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    folder = tempfile.mkdtemp(prefix="podium-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The lasting folder of one job over one input folder, under the shared folder.

    Every run of the job over the same input publishes there, so a rerun adds a
    newer version beside the previous one instead of starting somewhere else.
    """
    digest = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/podium/{job}/{digest}"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run has used, under the shared folder."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{shared_dir(spark)}/podium/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
