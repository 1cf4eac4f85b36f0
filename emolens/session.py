"""Session helpers: the settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Session settings every job assumes.  Timestamps are UTC; adaptive execution coalesces
#: small shuffles, splits skewed join partitions and switches joins to broadcast at runtime.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "emolens", extra: dict | None = None) -> SparkSession:
    """Create or get a session with the job settings applied (the UI stays off)."""
    b = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        b = b.master(master)
    for k, v in {**JOB_SETTINGS, **(extra or {})}.items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs rely on to an existing session."""
    for k, v in JOB_SETTINGS.items():
        spark.conf.set(k, v)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints.

    Read from the SparkContext, then from ``spark.checkpoint.dir``.  If neither is set, a session that runs
    on this machine alone gets a folder under the SQL warehouse; on a cluster, executors would not see
    each other's files there, and an error is raised.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        # getCheckpointDir() is the application's own sub-folder; its parent is the setting.
        return d.rsplit("/", 1)[0]
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        checkpoint_root(spark)


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/emolens/{label}-{uuid.uuid4().hex[:12]}"
