"""Spark session settings and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job in this library relies on: adaptive execution for
# runtime re-planning (join strategy, skew splits, partition coalescing), UTC
# session time so dates never shift, and Arrow for the grouped pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "sigmaflow",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: Partitions that a shuffle starts with at least, and the shuffled size up to which small ones are joined.
#: With more than 200, Spark's default limit for that, tasks that write would hold and sort all their rows.
FIRST_PARTITIONS, JOINED_SIZE = 200, "8m"


def split_finely(spark: SparkSession) -> None:
    """Start shuffles with many partitions, which adaptive execution joins up to ``JOINED_SIZE``.

    With few or large partitions each task's share, and the memory to sort it, grow with the table.
    """
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if int(spark.conf.get(setting, None) or spark.conf.get("spark.sql.shuffle.partitions")) < FIRST_PARTITIONS:
        spark.conf.set(setting, str(FIRST_PARTITIONS))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", JOINED_SIZE)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and lineage cuts here, never to a machine-local
    temporary folder. The setting must come from the cluster configuration.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for the cluster")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared root for one run of one job."""
    return f"{shared_root(spark)}/sigmaflow/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers on every executor.

    Grouped pandas UDFs run the fitting kernel in executor-side Python processes,
    which only see files added to the application. The package is zipped once per
    application into the shared folder and added with ``addPyFile``.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    # Written through the cluster's file system: the shared folder need not be a local one.
    archive = f"{shared_root(spark)}/sigmaflow/pyfiles/{app}-{uuid.uuid4().hex[:8]}/sigmaflow.zip"
    path, fs = _fs_path(spark, archive)
    out = fs.create(path)
    try:
        out.write(packed.getvalue())
    finally:
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(app)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster file system."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def new_version(path: str) -> str:
    """A fresh, time-ordered version folder below ``path``.

    Outputs are never overwritten: a new result is written to a new version, and
    readers take the latest committed one.
    """
    import time

    return f"{path.rstrip('/')}/v={int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def committed(spark: SparkSession, path: str, prefix: str) -> list[str]:
    """Child folders of ``path`` whose names start with ``prefix`` and that hold a
    ``_SUCCESS`` marker, in name order."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        child = status.getPath()
        if status.isDirectory() and child.getName().startswith(prefix):
            if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                out.append(child.toString())
    return sorted(out)


def mark_committed(spark: SparkSession, path: str) -> None:
    """Put the ``_SUCCESS`` marker, which ``committed`` looks for, into a finished folder."""
    marker, fs = _fs_path(spark, f"{path}/_SUCCESS")
    fs.create(marker, False).close()


def latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version folder written by ``new_version`` (None if none)."""
    versions = committed(spark, path, "v=")
    return versions[-1] if versions else None
