"""Spark session settings and the shared work folder.

Jobs that must leave a table or report behind write it under a run folder
inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``), so
that every executor sees the same files and a lost executor never takes the
only copy with it.  A machine-local scratch folder is used only when the
session runs in local mode and no checkpoint folder was configured.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this library at any size: adaptive execution
# (runtime coalescing, skew-join splitting, broadcast conversion from measured
# sizes), ANSI arithmetic, UTC dates and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(master: str | None = None, app_name: str = "apportion",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for staged tables, reports and stream checkpoints.

    Taken from ``spark.checkpoint.dir``.  When that is unset and the session
    is local (tests, a laptop), a fresh folder under the system temp folder is
    made once per application and also installed as the checkpoint folder.
    On a cluster the setting is required.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id in _LOCAL_WORK_DIRS:
        return _LOCAL_WORK_DIRS[app_id]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a shared folder when running on a cluster")
    path = tempfile.mkdtemp(prefix="apportion-work-")
    spark.sparkContext.setCheckpointDir(os.path.join(path, "checkpoints"))
    _LOCAL_WORK_DIRS[app_id] = path
    return path


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this call, under the work folder.

    Nothing is created here; writers create it, so a job never overwrites
    or removes output of an earlier run.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_dir(spark)}/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
