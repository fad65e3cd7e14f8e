"""Session helpers: a configured local session, UTC pinning and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "newsloom", checkpoint_dir: str | None = None
) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC clock, no web UI.

    ``checkpoint_dir`` is used only when the environment names no ``spark.checkpoint.dir`` (tests and
    single-machine runs); a cluster's own setting always wins.
    """
    builder = SparkSession.builder
    if checkpoint_dir and not SparkSession.getActiveSession():
        from pyspark import SparkConf

        if not SparkConf().get("spark.checkpoint.dir", None):
            builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # Message bodies can be tens of kilobytes; smaller Arrow batches bound Python worker memory.
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Archive times are UTC without zone; pin the session clock so timestamps and months read as UTC.

    Parquet timestamps written without a zone are read as plain UTC instants rather than as
    ``TIMESTAMP_NTZ``, so time arithmetic, windows and watermarks work on them and filters on them
    still reach the scan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.parquet.inferTimestampNTZ.enabled", "true") != "false":
        spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "false")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only a local session without the setting gets a
    fresh folder of its own, so tests and single-machine runs work unchanged.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running archive jobs on a cluster")
    folder = tempfile.mkdtemp(prefix="newsloom-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in whatever store it names; a store that can't be read raises its error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path for one run's written tables.

    All those of a Spark application lie in one folder under the checkpoint root, named by the application's
    id, which can be removed once its results have been used.
    """
    return f"{checkpoint_root(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and continue from the written copy.

    Used where a costly frame feeds several outputs or an iteration, so it is computed exactly once
    (an RDD checkpoint of an unpersisted frame would compute it twice) and a lost executor rereads
    the written copy instead of recomputing the whole lineage.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
