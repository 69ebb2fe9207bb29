"""Session settings and the shared output folder.

Jobs read time as UTC: stored wall-clock timestamps are UTC and "day" always
means the UTC calendar day, so every job pins the session time zone to UTC.
Outputs and lineage cuts go below ``spark.checkpoint.dir``, the shared folder
the cluster names; a job never writes next to its inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "seatline.output.dir"


def builder(app_name: str = "seatline", master: str | None = None) -> SparkSession.Builder:
    """A builder with the settings these jobs are tuned for.

    Adaptive execution re-plans joins from runtime sizes (a side is broadcast
    only once its measured size is under the threshold, otherwise the join
    stays a sort-merge join), coalesces small shuffle partitions and splits
    skewed ones.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        b = b.master(master)
    return b


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (all day and hour buckets are UTC)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the cluster."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for outputs and checkpoints"
        )
    return d


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables: ``seatline.output.dir`` or the checkpoint folder."""
    d = spark.conf.get(OUTPUT_DIR_CONF, None)
    if d:
        return d.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/seatline-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share or overwrite output."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
