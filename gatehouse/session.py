"""Session helpers: where stored tables live, and a session for command-line use."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from gatehouse import __version__


def work_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset: its warehouse folder then serves.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.conf.get("spark.master", "").startswith("local"):
        folder = spark.conf.get("spark.sql.warehouse.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point reliable checkpoints at the shared work folder if no folder is set yet."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{work_root(spark)}/rdd-checkpoints")


def dataset_root(spark: SparkSession, source_dir: str, scope: str | None = None) -> str:
    """Storage folder for the warehouse built from one folder of source tables.

    The library version is part of the path, so a release that changes the
    stored layout starts from empty state instead of reading an older one.
    ``scope`` gives one job its own sub-folder, so jobs over the same sources
    never replace each other's tables, while repeated runs of one job share
    state (marks, checkpoints, history).
    """
    source_dir = source_dir.rstrip("/")
    digest = hashlib.sha1(source_dir.encode()).hexdigest()[:10]
    root = f"{work_root(spark)}/gatehouse-{__version__}/{os.path.basename(source_dir)}-{digest}"
    return f"{root}/{scope}" if scope else root


def get_session(app_name: str = "gatehouse", master: str | None = None) -> SparkSession:
    """A session with adaptive execution, skew-join splitting and the RocksDB state store on, the UI off."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
