"""Session settings and the shared work folder.

Jobs that publish tables or cut lineage need a folder every executor can
reach.  The cluster names it in ``spark.checkpoint.dir``; jobs read it from
the session and never fall back to a machine-local folder on their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    # All epoch conversions are zone-free, but string literals and display
    # still follow the session zone: pin it so results never depend on the host.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "kontor", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (HDFS, object store or a shared mount)")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/kontor/{purpose}-{uuid.uuid4().hex[:12]}"
