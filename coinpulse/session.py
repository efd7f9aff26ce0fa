"""Session settings the jobs rely on, and where jobs may keep working tables."""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Every timestamp in the feeds is UTC wall-clock time; calendar dates and the
# conversion between zone-less poll times and load instants assume a UTC session.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Pin the settings every job needs (UTC session, ANSI casts)."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that keep working tables or cut lineage put them here, because on a
    cluster this is the one folder every executor and the driver can reach.
    Only a local-mode session without the setting gets a fresh folder of its
    own; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder before running this job"
            )
        root = tempfile.mkdtemp(prefix="coinpulse-checkpoint-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the checkpoint root for one run's working tables."""
    return f"{checkpoint_root(spark)}/{name}-{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def utc_now() -> dt.datetime:
    """The run timestamp: one instant shared by every row a run writes."""
    return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
