"""Spark session construction and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime coalescing,
# broadcast conversion after measuring a stage, skew-join splitting), a UTC
# session zone so wall-clock text parses without shifting, and no web UI.
# Coalescing keeps at least one partition per core down to 256 KB per
# partition: the feature and scoring stages are CPU-bound, and the 1 MB
# floor folded a whole small stage into one task.  Large stages still size
# their partitions by the advisory target.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app_name: str = "sessionwatch", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution merges shuffle partitions but doesn't add any, so their
    number is left to the cluster's own setting unless given here.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Folder for tables the jobs write: the cluster's checkpoint folder.

    The session's ``spark.checkpoint.dir`` (a shared file system on a
    cluster) is used when set.  Only when it is unset in a local run, a fresh
    folder is created and registered as the checkpoint dir.  A cluster without
    the setting is an error: its machines don't share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
        if conf_dir:
            sc.setCheckpointDir(conf_dir)
        elif not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        else:
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="sessionwatch-"))
        root = sc.getCheckpointDir()
    return root


def output_path(spark: SparkSession, name: str) -> str:
    """A new location for an output table of this run under the work folder.

    No two runs share one, so a result is never mixed up with that of another
    input, and a DataFrame that a run returned stays readable after the next.
    """
    return os.path.join(work_root(spark), "tables", name, uuid.uuid4().hex)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whatever file system it names (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Jobs that run Python on executors (pandas UDFs, grouped maps, streaming
    state functions) call this first.  The package is zipped in memory once
    per application, written to the shared work folder through the Hadoop
    file system API, and handed to Spark, which distributes it to executors.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import hashlib
    import io
    import zipfile
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in sorted(os.walk(pkg_dir)):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    data = buf.getvalue()
    digest = hashlib.sha1(data).hexdigest()[:12]
    jvm = sc._jvm
    target = jvm.org.apache.hadoop.fs.Path(os.path.join(work_root(spark), "packages", f"sessionwatch-{digest}.zip"))
    fs = target.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(target):
        out = fs.create(target, True)
        out.write(bytearray(data))
        out.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(sc.applicationId)
