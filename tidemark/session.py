"""Session settings and working folders.

Jobs that write (sinks, streams, checkpoints) need a folder every executor
can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``; the library never invents a machine-local one
there. Only a local-mode session without the setting gets a fresh temporary
folder, which is what tests use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the library relies on: UTC for write times and epoch conversions,
# AQE for runtime coalescing and skew-join splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tidemark", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above (plus ``conf``)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> None:
    """Apply the session-level settings that may change at runtime."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). A local-mode session without one gets
    a fresh temporary folder; any other session must name one.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="tidemark-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root for one run."""
    root = work_root(spark)
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
