"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job of the library. Partition counts are left to the
# cluster; adaptive execution coalesces small shuffles and splits skewed ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming state (running tables) kept in RocksDB, off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


# Target bytes per task: big enough to keep the task count manageable on very
# large inputs, small enough that a task's rows fit in one executor core's memory.
PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, shuffled_bytes: int | None = None,
                partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Settings sized for an input of `input_bytes` (compressed, as stored).

    Scans split files into `partition_bytes` pieces. Shuffles are sized by what
    a job moves, not by what it reads: most answers shuffle small partial
    aggregates, taken as a hundredth of the input. Give `shuffled_bytes` for
    jobs that move whole rows (dedupe, merges, the latest row per key).
    Adaptive execution coalesces smaller shuffles and splits skewed ones.
    A streaming query keeps a state store per shuffle partition; give streams
    a session of their own, sized by the bytes of a batch.
    """
    moved = input_bytes // 100 if shuffled_bytes is None else shuffled_bytes
    partitions = str(max(200, -(-moved // partition_bytes)))
    size = str(partition_bytes)
    return {
        "spark.sql.files.maxPartitionBytes": size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.shuffle.partitions": partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": partitions,
    }


def build_session(master: str | None = None, app_name: str = "podium",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the library's recommended settings.

    `master` is only set when given, so cluster submissions keep their own.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    Jobs keep their tables and answers below it, so that every executor can
    read them and lost executors do not lose them.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        # One machine runs every task, so its own disk is shared by all of them.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="podium-"))
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point `SparkContext.setCheckpointDir` at `spark.checkpoint.dir` when only the setting is given."""
    folder = shared_dir(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_job_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/podium/{name}-{uuid.uuid4().hex[:12]}"
