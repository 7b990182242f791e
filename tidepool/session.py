"""Session settings and the shared working folder.

Jobs that write tables or stream checkpoints put them under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session; a local session without it gets a private folder so that tests and
single-machine runs work.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "tidepool",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are written for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; skew-join splitting handles hot keys in sort-merge joins.  Stream
    state lives in RocksDB (off the JVM heap, with changelog checkpoints), so
    keyed state such as seen-record sets can outgrow executor memory.  Times are
    UTC so that day and hour buckets do not move with the host.
    """
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        b = b.config(k, v)
    return b.getOrCreate()


@contextmanager
def session_setting(spark: SparkSession, name: str, value: int) -> Iterator[None]:
    """Set an SQL setting of the session for the length of a ``with`` block."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for job output, read from ``spark.checkpoint.dir``.

    When the setting is absent and the session is local, a private folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if base:
        return base.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write tables")
    base = tempfile.mkdtemp(prefix="tidepool-")
    sc.setCheckpointDir(base)
    return base


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tidepool/{job}/{uuid.uuid4().hex}"


def arrow_path(path: str) -> str:
    """A path Arrow's file systems can open: local paths for ``file:`` URIs and
    plain paths, the URI itself for other schemes (hdfs://, s3://, ...)."""
    return local_path(path) if path.startswith("file:") or "://" not in path else path


def local_path(path: str) -> str:
    """The local file-system path of a ``file:`` URI, or the path unchanged."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path) if not path.startswith("/") else path
