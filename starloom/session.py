"""Session helpers: a local session for tests and benchmarks, and the shared checkpoint folder."""

from __future__ import annotations

import gc
import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "starloom", checkpoint_dir: str | None = None
) -> SparkSession:
    """A local session configured like the cluster jobs expect (UTC, ANSI, AQE, no UI).

    A cluster names its shared checkpoint folder in spark.checkpoint.dir; a local session
    gets a fresh folder of its own unless one is given."""
    if checkpoint_dir is None:
        checkpoint_dir = tempfile.mkdtemp(prefix="starloom-checkpoints-")
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(CHECKPOINT_CONF, checkpoint_dir)
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scale_settings(input_bytes: int, partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a run over about `input_bytes` of line tables.

    Shuffles start with roughly one partition per `partition_bytes` of input (adaptive
    execution then coalesces small ones and splits skewed ones), scans split files at the
    same size, broadcasts stay below a fixed ceiling, and streaming state lives in RocksDB.
    """
    partitions = max(200, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    Jobs cut long lineages by writing there, so a lost executor only loses work since the
    last cut. The setting is read from the session. A local session without one gets a
    fresh local folder; on a cluster that folder would be a different one on every
    machine, so a cluster session without the setting is refused.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starloom-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for one job's intermediate data."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the plan only once
    (an eager checkpoint of an uncached plan runs it twice), and the written table
    survives the loss of any executor."""
    return Scratch(df.sparkSession, name).write(df)


class Scratch:
    """Intermediate tables of one job under the shared checkpoint folder, removable one by one."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name, self.paths = spark, name, []

    def write(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        df.write.parquet(path)
        self.paths.append(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop_all_but(self, keep: int) -> None:
        """Remove the tables written here, except the latest `keep`."""
        while len(self.paths) > keep:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.paths.pop(0))
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def forget_shuffles(spark: SparkSession) -> None:
    """Free the shuffle files of steps whose results are written and whose plans are gone.

    Spark deletes them when the driver's garbage collector finds the plans unused, which on
    an idle driver can be after the job. Asking for it between large steps keeps a job's disk
    use at that of its largest step."""
    gc.collect()
    for _ in range(2):  # plans are found unused one collection after what refers to them
        spark.sparkContext._jvm.System.gc()
        time.sleep(0.5)
