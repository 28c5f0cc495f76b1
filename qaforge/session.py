"""Session settings and the shared output location of the jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "qaforge.output.dir"


def build_session(master: str = "local[*]", app_name: str = "qaforge",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    conf = spark.conf.get("spark.checkpoint.dir", None)
    return conf or None


def output_root(spark: SparkSession) -> str:
    """Root folder for job outputs.

    ``qaforge.output.dir`` when set, else a folder under the session's
    checkpoint directory. Both must be on storage every executor can reach.
    """
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    ck = checkpoint_dir(spark)
    if not ck:
        raise RuntimeError(
            f"No output location: set {OUTPUT_DIR_CONF} or the checkpoint directory to a shared folder")
    return ck.rstrip("/") + "/qaforge-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never overwrite each other."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
