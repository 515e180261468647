"""Session settings every job relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

# Count hours are midnight plus whole hours, and calendar parts are read in
# UTC; a session in a zone with clock changes would shift some hours.
SESSION_ZONE = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC. Every entry point calls this first."""
    spark.conf.set("spark.sql.session.timeZone", SESSION_ZONE)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staging.

    Read from ``spark.checkpoint.dir``; jobs that must persist state
    (streaming checkpoints, staged tables, lineage cuts) write beneath it.
    A cluster must name one. A local session without one (a trial run on a
    single machine) gets a fresh local folder, which is then set on the session.
    """
    root = spark.sparkContext.getCheckpointDir() or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: name a folder shared by all executors "
                "(for example an object-store or HDFS path) before running this job"
            )
        root = tempfile.mkdtemp(prefix="roadstar-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex}"


def local_session(app_name: str = "roadstar", cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A single-machine session for trying the jobs out; clusters bring their own."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", SESSION_ZONE)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def measured(df: DataFrame) -> DataFrame:
    """Compute a small frame once and keep it, so that joins are planned by its true size.

    Spark guesses the size of a derived table from what it was derived from: a
    dimension of a few rows would count as large as all rows it was found in, and
    those rows would be shuffled to meet it.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def materialize(df: DataFrame) -> DataFrame:
    """Write a frame to the checkpoint folder and continue from the written copy.

    The frame is persisted first, so the rows are computed once for both the
    eager count and the checkpoint write; the cache is dropped afterwards.
    """
    checkpoint_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    written = cached.checkpoint(eager=True)
    cached.unpersist()
    return written
