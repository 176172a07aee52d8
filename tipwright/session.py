"""Session settings the jobs are tuned for, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming deduplication keeps every delivered message id; RocksDB keeps
    # that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app: str = "tipwright", **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by `spark.checkpoint.dir`.

    When the session names none, one under the warehouse folder is set, so
    that lineage cuts and work tables land on shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        current = warehouse.rstrip("/") + "/_checkpoints"
        sc.setCheckpointDir(current)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return sc.getCheckpointDir() or current


def cut_lineage(df: DataFrame) -> DataFrame:
    """`df` written to the checkpoint folder and read from there.

    The shuffle files behind it are then of no use.  Spark removes them when the
    driver's JVM collects the objects that own them, which can take half an hour, so
    an iterative job would pile them up; asking for a collection frees them now.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    out = df.checkpoint(eager=True)
    spark.sparkContext._jvm.System.gc()
    return out


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/tipwright/{job}/{uuid.uuid4().hex}"
