"""Spark session defaults and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def league_session(
    app: str = "draftlens",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the reports assume.

    Adaptive execution re-plans joins and coalesces partitions at run time,
    skew-join splitting protects the joins on hot keys (the most wanted
    player, the biggest league), and the session time zone is UTC because
    every timestamp in the data is an instant in UTC. Streaming state is
    kept in RocksDB, off the JVM heap: the transaction stream remembers
    every id it has seen, which outgrows executor memory at full scale.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables, archives and streaming checkpoints go below it, so they
    survive the loss of any executor. On a cluster the setting is required:
    the folder must be reachable by every node, which a machine-local
    temporary folder is not. Only in local mode, where driver and executors
    share one machine, is a scratch folder chosen when the setting is unset.
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="draftlens-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/draftlens/{job}/{uuid.uuid4().hex}"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streaming queries started inside keep their state in RocksDB, within a fixed share of memory.

    A query takes these settings when it starts, so the session gets its own back afterwards.
    """
    store = "spark.sql.streaming.stateStore"
    wanted = {
        f"{store}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        f"{store}.rocksdb.boundedMemoryUsage": "true",
        # Counting the keys would look up each one again before it is written.
        f"{store}.rocksdb.trackTotalNumberOfRows": "false",
    }
    before = {key: spark.conf.get(key, None) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
