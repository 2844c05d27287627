"""Spark session helpers.

Library functions never create a session on their own; jobs receive one.  The
builder here is a convenience for command-line runs and tests.  It keeps the
settings the jobs rely on: a UTC session time zone, adaptive query execution
(runtime broadcast decisions, partition coalescing and skew-join splitting) and
no web UI.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

#: Settings every job expects.  AQE lets Spark pick broadcast joins from measured
#: sizes at runtime, coalesce small shuffle partitions and split skewed join
#: partitions (one ticker can hold a large share of all price rows).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stored pages are tens to hundreds of KB each; small Arrow batches keep
    # the Python side of the HTML extraction within a few hundred MB.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "indexlens",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the index jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder for intermediate tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``, which must be a shared file
    system on a real cluster.  Only in local mode, when the setting is absent,
    a private folder under the system temp directory is chosen and registered
    as the checkpoint directory; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get(
        "spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on a shared file system")
    import tempfile

    local = tempfile.mkdtemp(prefix="indexlens-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def materialize(df):
    """Write ``df`` as a Parquet table in the shared folder and continue from
    the stored copy.

    Used where several branches of a plan read the same expensive input: the
    input is computed once, the branches read the stored copy (its row count
    comes from the file footers), and a lost executor does not send
    recomputation back through the whole lineage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stored")
    df.write.mode("error").parquet(path)
    return spark.read.parquet(path)


#: Work folders of this process, by application.
_WORK_DIRS: dict[str, list[str]] = {}


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique sub-folder of :func:`shared_dir` for one run."""
    path = os.path.join(shared_dir(spark), f"{label}-{uuid.uuid4().hex[:12]}")
    _WORK_DIRS.setdefault(spark.sparkContext.applicationId, []).append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> int:
    """Delete the work folders that this process made in the session's application.

    Call it when the results of the jobs run so far have been written or read:
    jobs return DataFrames that read their tables from these folders.  Folders that
    a caller chose itself are never touched.  Returns how many were removed.
    """
    removed = 0
    for path in _WORK_DIRS.pop(spark.sparkContext.applicationId, []):
        hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        removed += bool(fs.exists(hpath) and fs.delete(hpath, True))
    return removed
