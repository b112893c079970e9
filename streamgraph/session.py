"""Spark session settings the jobs are written for."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC for record timestamps, adaptive query
#: execution (partition coalescing and skew-join splitting at run time), and
#: the RocksDB state store so keyed stream state can exceed executor memory.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


_made_here: ContextVar[list | None] = ContextVar("made_here", default=None)


def build_session(app_name: str = "streamgraph", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with :data:`RECOMMENDED_CONF` plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``
    (or set on the context), or None when there is none."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # no local context, as with a remote session
        return None


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the shared checkpoint folder and
    return a DataFrame reading it back.

    Used for intermediates that a plan reads several times: later steps read
    the written table instead of re-deriving it from the raw input in every
    branch, and the lineage is cut, so a lost executor costs a re-read, not a
    recomputation. Each call writes a new folder, which goes when the
    application ends. Without ``spark.checkpoint.dir`` it fails: there is no
    other folder that every executor is known to share.
    """
    path = new_folder(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder that does not exist yet, under the shared checkpoint
    folder. What is written there is deleted when the application ends."""
    import uuid

    root = checkpoint_root(spark)
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    path = os.path.join(root, "tables", f"{name}-{uuid.uuid4().hex}")
    try:
        jvm = spark._jvm
    except Exception:  # a remote session has no JVM of its own; its server's owner clears the folder
        return path
    folder = jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    files.deleteOnExit(folder)
    if (made := _made_here.get()) is not None:
        made.append((files, folder))
    return path


@contextmanager
def discard_tables() -> Iterator[None]:
    """Delete the tables that :func:`materialize` writes inside this block at
    its end rather than at the application's. A stream's micro-batches use it,
    as their application may never end."""
    made: list = []
    token = _made_here.set(made)
    try:
        yield
    finally:
        _made_here.reset(token)
        for files, folder in made:
            files.delete(folder, True)
            files.cancelDeleteOnExit(folder)
