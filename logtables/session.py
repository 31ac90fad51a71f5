"""Session settings the jobs rely on, and where jobs keep the tables they write."""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def use_utc(spark: SparkSession) -> None:
    """All log times are UTC; render and truncate them in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job tables.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session without that setting gets a fresh
    folder of its own; a cluster session must name a shared folder.
    """
    context = spark.sparkContext
    configured = context.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = context.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder all executors share")
    folder = tempfile.mkdtemp(prefix="logtables-")
    context.setCheckpointDir(folder)
    log.warning("spark.checkpoint.dir was unset; using %s for this local session", folder)
    return folder


def run_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/logtables/{label}-{uuid.uuid4().hex[:12]}"
