"""Spark session settings and the shared working folder.

Jobs that write files (exports, the store, streaming checkpoints) put their
output under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster; only a local session may fall back
to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "lapak",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with adaptive execution, ANSI arithmetic and UTC."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is missing on a local session a temporary folder is set
    as the checkpoint folder; a cluster session without it is an error, since
    a machine-local folder is not visible to the executors.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="lapak-checkpoints-")
    sc.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "lapak", f"{label}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Write a DataFrame to the shared checkpoint folder and read it back.

    Cuts the lineage, so later steps and retries after a lost executor start
    from the stored rows instead of recomputing the joins behind them.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
