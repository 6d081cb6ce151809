"""Spark session settings and the shared working folder of a run."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "strata") -> SparkSession:
    """A session with the settings the warehouse jobs assume: UTC, ANSI mode,
    adaptive execution with skew-join splitting, and no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, cores: int, target_partition_bytes: int = 256 * 1024 * 1024) -> dict[str, str]:
    """Settings sized for a run that reads ``input_bytes`` on ``cores`` task
    slots: enough shuffle partitions that each holds about
    ``target_partition_bytes`` (and at least two waves of tasks), adaptive
    execution free to coalesce small partitions and split skewed ones, and
    scan splits of the same target size. For 100 TB on 1,000 executors of 8
    cores this gives 409,600 shuffle partitions of about 256 MB each."""
    partitions = max(2 * cores, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes // 2),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    }


def apply_settings(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply runtime SQL settings to a running session."""
    for key, value in settings.items():
        spark.conf.set(key, value)


# Private working folders of local sessions that name no shared folder, by application id.
_private_dirs: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only a local-mode session without that setting gets a fresh private
    folder of its own; on a cluster the setting must be present, because a
    machine-local folder is invisible to other executors.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running warehouse jobs")
        if context.applicationId not in _private_dirs:
            _private_dirs[context.applicationId] = tempfile.mkdtemp(prefix="strata-")
        root = _private_dirs[context.applicationId]
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, label: str) -> str:
    """The path of a fresh folder under the shared folder for one run of a
    job. Writers create it; the path may lie in any store Spark can reach."""
    return f"{shared_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
