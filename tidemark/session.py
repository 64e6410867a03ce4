"""Session set-up and the shared working folder.

All time arithmetic in the library assumes the session time zone is UTC, so
``build_session`` pins it. Jobs that write tables put them under the folder
the cluster names in ``spark.checkpoint.dir``; only when that setting is
absent (a laptop or a test) does ``work_dir`` create one of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_DIR_KEY = "tidemark.own.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidemark",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A session configured the way the library expects (UTC, AQE on, UI off)."""
    builder = SparkSession.builder
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = (
        builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_utc(spark)
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session settings the library relies on.

    The time zone must be UTC (every date and hour bucket depends on it), and a JSON object with a repeated
    key keeps its last value, as common JSON parsers do, instead of failing to parse.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false") != "true":
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster, or one made for this session when unset."""
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise ValueError("spark.checkpoint.dir is not set: on a cluster it must name a folder that all machines share")
    own = spark.conf.get(_OWN_DIR_KEY, None)
    if not own:
        own = tempfile.mkdtemp(prefix="tidemark-")
        spark.conf.set(_OWN_DIR_KEY, own)
        spark.sparkContext.setCheckpointDir(own + "/rdd")
    return own


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/tidemark/{name}/{uuid.uuid4().hex}"


# Target bytes per task for scans and shuffles on a cluster.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def input_bytes(spark: SparkSession, *paths: str) -> int:
    """Total size of the files under ``paths`` (any Hadoop-compatible store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(conf)
        if fs.exists(p):
            total += int(fs.getContentSummary(p).getLength())
    return total


def size_partitions(spark: SparkSession, *paths: str, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Size scans and shuffles from the input: about ``target_bytes`` per task, at least one task per core.

    Sets ``spark.sql.files.maxPartitionBytes`` and the adaptive advisory size to the target and
    ``spark.sql.shuffle.partitions`` to input size / target (adaptive execution still merges small
    partitions and splits skewed ones at run time). Returns the shuffle partition count. Call it once per
    session before running jobs over large tables; settings given explicitly to the session win.
    """
    cores = spark.sparkContext.defaultParallelism
    count = max(cores, -(-input_bytes(spark, *paths) // target_bytes))
    explicit = spark.sparkContext.getConf()
    if not explicit.contains("spark.sql.shuffle.partitions"):
        spark.conf.set("spark.sql.shuffle.partitions", str(count))
    if not explicit.contains("spark.sql.files.maxPartitionBytes"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", str(target_bytes))
    if not explicit.contains("spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(target_bytes))
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
