"""Session settings the jobs rely on, and where jobs keep their files.

All time keys are UTC, so every job pins the session time zone to UTC.  Jobs
that write tables, part files or streaming checkpoints put them under the
folder named by ``spark.checkpoint.dir``: on a cluster that is shared storage
every executor can reach, never a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; hour and day keys are UTC keys."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Falls back to the SparkContext's checkpoint folder when one was set with
    ``setCheckpointDir``; on a local master only, to a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            root = current
    if not root and sc.master.startswith("local"):
        import tempfile
        root = tempfile.mkdtemp(prefix="logmill-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder on shared storage")
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/logmill/{job}/{uuid.uuid4().hex}"
