"""The shared folder where jobs keep their outputs and intermediate tables.

On a cluster this is the folder the cluster names in ``spark.checkpoint.dir``
(HDFS, S3, ...), visible to every executor, so written tables survive the loss
of any executor.  The same folder backs ``DataFrame.checkpoint()``, which
MLlib and the multi-round replay use to cut lineage.

Tables are published as immutable versions: each write goes to a new
``v<time>-<id>`` folder, and readers take the newest version that holds a
``_SUCCESS`` marker.  A job stopped half-way leaves an incomplete version that
no reader ever sees, a rerun publishes a fresh one, and no job ever deletes
a folder it did not make in the same run.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
APP_FOLDER = "cartwise"


# Roots made for applications that name no shared folder, by application id.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in this process only (a laptop or a
    unit test), one fresh folder is made under the system temporary folder for the
    whole application and registered as its checkpoint directory.  On a cluster
    executors would not see that folder, so the setting is required there.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder that all executors share")
        app = sc.applicationId
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="cartwise-")
        root = _LOCAL_ROOTS[app]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fingerprint(*parts) -> str:
    """A short stable digest of the given values, used to name derived tables."""
    return hashlib.sha1("|".join(str(p) for p in parts).encode()).hexdigest()[:12]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs(spark, path)
    return fs.exists(p)


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark job finished writing ``path`` (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, os.path.join(path, "_SUCCESS"))


def data_size(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """(bytes, files) under ``path``, or None when it does not exist."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    summary = fs.getContentSummary(p)
    return int(summary.getLength()), int(summary.getFileCount())


def source_fingerprint(spark: SparkSession, base: str, tables: list[str],
                       fmt: str = "parquet") -> str:
    """Digest of the input files (path, size, file count, modification time).

    Derived tables are stored under this digest, so a changed input never
    reuses a stale result.
    """
    parts = [os.path.abspath(base) if "://" not in base else base]
    for t in tables:
        path = os.path.join(base, f"{t}.{fmt}")
        p, fs = _fs(spark, path)
        if not fs.exists(p):
            parts.append(f"{t}:missing")
            continue
        summary = fs.getContentSummary(p)
        status = fs.getFileStatus(p)
        parts.append(f"{t}:{summary.getLength()}:{summary.getFileCount()}:"
                     f"{status.getModificationTime()}")
    return fingerprint(*parts)


def new_version_name() -> str:
    """A folder name that sorts after every earlier version."""
    return f"v{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


def latest_version(spark: SparkSession, folder: str, marker: str = "") -> str | None:
    """The newest complete version under ``folder``, or None.

    A version is complete when ``<version>/<marker>/_SUCCESS`` exists.
    """
    p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return None
    names = sorted((s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()),
                   reverse=True)
    for name in names:
        if name.startswith("v") and is_complete(spark, os.path.join(folder, name, marker)):
            return os.path.join(folder, name)
    return None


def publish(df: DataFrame, folder: str, fmt: str = "parquet",
            partition_by: list[str] | None = None, compression: str | None = None) -> str:
    """Write ``df`` as a new version of the table at ``folder``; return its path.

    The new version replaces earlier ones for every reader once its
    ``_SUCCESS`` marker exists; earlier versions are left in place.
    """
    path = os.path.join(folder, new_version_name())
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if compression:
        writer = writer.option("compression", compression)
    writer.save(path)
    return path


def read_published(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame | None:
    """The newest complete version of the table at ``folder``, or None."""
    path = latest_version(spark, folder)
    return None if path is None else spark.read.format(fmt).load(path)


def materialize(spark: SparkSession, folder: str, build: Callable[[], DataFrame],
                compression: str | None = None) -> DataFrame:
    """Read the table at ``folder``, building and publishing it first if absent.

    Writing a derived table to the shared folder both cuts its lineage (a
    lost executor recomputes nothing before it) and lets later jobs on the
    same inputs reuse it.
    """
    df = read_published(spark, folder)
    if df is None:
        publish(build(), folder, compression=compression)
        df = read_published(spark, folder)
    return df
