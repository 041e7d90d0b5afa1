"""Session settings and shared work folders.

Jobs that write intermediate results (exports, topic folders, tables,
stream progress) put them under the folder the cluster names in
``spark.checkpoint.dir``. Only when that setting is absent (a local run or
a test) is a fresh local folder created and registered as the checkpoint
folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a local session without the setting gets a new local folder; on a
    cluster the setting must name shared storage.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_CONF} to a folder every executor can reach; "
                "jobs write their exports, tables and stream progress there"
            )
        root = tempfile.mkdtemp(prefix="wxhouse-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = os.path.join(root, "wxhouse", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if "://" not in root or root.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1) if path.startswith("file:") else path, exist_ok=True)
    return path


def builder(app_name: str = "wxhouse", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the jobs rely on.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    runtime sizes; skew-join splitting handles hot locations.
    """
    b = (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if master:
        b = b.master(master)
    return b
