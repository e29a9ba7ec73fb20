"""Session helpers: UTC clock, scratch folders under the cluster's checkpoint directory."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def ensure_utc(spark: SparkSession) -> None:
    """Prepare the session for the engine's plans.

    All dates and minute windows are UTC, so the session clock is pinned.
    Constraint inference is switched off: the mapping projects a dozen
    aliased text expressions, and inferring constraints over them costs
    seconds of optimizer time per plan while adding no useful filter.
    Batches sent to Python are limited in bytes, unless the session says
    otherwise: 10,000 long texts at once would fill an executor's memory.
    """
    if spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    if spark.conf.get("spark.sql.constraintPropagation.enabled", "true") != "false":
        spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a setting of the session another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Make a Python package importable by the executors' Python workers (once per context).

    The package folder is zipped into a fresh temporary file and added with
    ``addPyFile``, which copies it to every executor.
    """
    sc = spark.sparkContext
    key = (id(sc), os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    name = os.path.basename(os.path.abspath(package_dir))
    fd, archive = tempfile.mkstemp(prefix=f"{name}-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, dirs, files in os.walk(package_dir):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(folder, f)
                    zf.write(full, os.path.join(name, os.path.relpath(full, package_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(key)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach. Only a
    local-mode session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="snapshot-ledger-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, as Spark's own readers and writers resolve them."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names."""
    fs, at = _hadoop_path(spark, path)
    return fs.exists(at)


def full_path(spark: SparkSession, path: str) -> str:
    """The path with its scheme, so that code outside Spark finds the same storage."""
    fs, at = _hadoop_path(spark, path)
    return fs.makeQualified(at).toString()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    path = root.rstrip("/") + f"/{name}-{uuid.uuid4().hex[:12]}"
    fs, at = _hadoop_path(spark, path)
    fs.mkdirs(at)
    return path


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling code wrote itself in this run."""
    fs, at = _hadoop_path(spark, path)
    fs.delete(at, True)
