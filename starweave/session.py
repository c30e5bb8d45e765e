"""Session settings and the shared working folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

# Settings every job expects: UTC wall clock, adaptive execution with skew
# splitting, and Arrow for steps in Python, in batches bounded by bytes, since
# ten thousand long texts would fill a task.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "starweave",
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL options the jobs need on an existing session."""
    for key in ("spark.sql.session.timeZone", "spark.sql.adaptive.enabled",
                "spark.sql.adaptive.skewJoin.enabled",
                "spark.sql.execution.arrow.pyspark.enabled",
                "spark.sql.execution.arrow.maxBytesPerBatch"):
        spark.conf.set(key, DEFAULT_CONF[key])


# Target size of one task's input split and of one shuffle partition after
# adaptive merging; initial shuffle partitions are sized per this much input.
PARTITION_BYTES = 256 * 1024 * 1024
SHUFFLE_INPUT_BYTES = 1024 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 100_000


def scale_conf(input_bytes: int) -> dict[str, str]:
    """Settings sized for an input of ``input_bytes``.

    Shuffle partitions start at one per GiB of input (at least 200, at most
    100,000; pruned columns and partial aggregation make shuffles smaller
    than the input) and adaptive execution merges small ones up to 256 MiB;
    scans split files into 256 MiB pieces.  For 100 TB this starts from
    100,000 shuffle partitions.
    """
    partitions = min(MAX_SHUFFLE_PARTITIONS, max(200, -(-input_bytes // SHUFFLE_INPUT_BYTES)))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(PARTITION_BYTES),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The folder all executors share, as named by ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and outputs of the registered jobs below it,
    so they survive a lost executor.  The setting is read from the session and
    is never guessed.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input folder (reruns replace it)."""
    tag = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:10]
    return f"{checkpoint_root(spark)}/starweave/{job}/{tag}"
