"""Session helpers: building a session for the command line and finding the
shared folder where jobs keep stored tables and streaming progress."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that every job benefits from.  They override those of spark-submit;
# pass ``conf`` to change them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "lexitally", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the defaults above, adding ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables, streaming checkpoints and lineage cuts all live below it, so
    that any executor can reach them.  A session without the setting is an
    error: a machine-local fallback would break on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that every "
            "executor can reach")
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run of ``job``."""
    return f"{checkpoint_root(spark)}/lexitally/{job}/{uuid.uuid4().hex}"
