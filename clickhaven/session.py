"""Session construction and the shared working folder for checkpoints and tables."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "clickhaven",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job here assumes: UTC, AQE on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, versioned keyed tables and sink folders all live below it, so
    they survive the loss of any executor.  A cluster names this folder; only a local
    session without the setting gets a fresh private folder, which is then recorded in
    the session so every later job of the same session shares it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="clickhaven-")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input: reruns resume instead of repeating.

    The package version is part of the path, so a new release never resumes from a
    checkpoint whose state layout it does not know.
    """
    from clickhaven import __version__
    digest = hashlib.sha1(os.path.abspath(source).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), job, f"v{__version__}", digest)


def materialize(df, path: str | None = None):
    """Write ``df`` once as a Parquet table and continue from the files.

    Every later branch reads the files instead of recomputing the lineage, and a lost
    executor re-reads rather than recomputes.  ``path`` defaults to a fresh folder below
    the shared checkpoint folder.
    """
    if path is None:
        path = os.path.join(checkpoint_root(df.sparkSession), "materialized", uuid.uuid4().hex)
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_shared_file(spark: SparkSession, content: bytes) -> str:
    """Write a new file below the shared checkpoint folder, on whatever file system it lies."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        os.path.join(checkpoint_root(spark), "files", uuid.uuid4().hex))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(bytearray(content))
    finally:
        out.close()
    return path.toString()
