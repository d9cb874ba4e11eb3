"""Session helpers: a Spark session with the settings the pipelines assume, and
the shared folder where stateful jobs keep their tables between runs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

#: Settings every pipeline relies on: UTC wall clock (all source times are UTC),
#: ANSI casts (a bad cast fails loudly) and adaptive execution (runtime join
#: strategy, partition coalescing and skew splitting).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "retail_marts", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`SESSION_SETTINGS` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Stored tables and checkpoints of stateful jobs live below it, so that every
    executor (and a restarted job) sees them. The setting is read from the
    session; a session without it cannot run stateful jobs.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: stateful jobs need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one job's stored tables under :func:`shared_root`.

    Without ``run_id`` every call gets a fresh folder, so independent runs never
    see each other's state; pass a fixed ``run_id`` to resume a job.
    """
    return f"{shared_root(spark)}/retail_marts/{job}/{run_id or uuid.uuid4().hex}"
