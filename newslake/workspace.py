"""Where jobs keep their tables, checkpoints and staging data.

Streaming checkpoints, staged upserts and cut lineage must live in storage
every executor and a restarted driver can reach, so the root is the shared
folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a fresh folder of its own, recorded as the
context's checkpoint folder so that later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for state: ``spark.checkpoint.dir``, else the
    checkpoint folder already set on the context. Only a local session with
    neither gets a fresh folder of its own, set as its checkpoint folder."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    existing = sc.getCheckpointDir()
    if existing:
        return existing.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR} to a folder shared by the driver and all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="newslake-"))
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared root."""
    root = shared_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job: ``<root>/newslake/<name>-<id>``."""
    return f"{shared_root(spark)}/newslake/{name}-{uuid.uuid4().hex[:12]}"
