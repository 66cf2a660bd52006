"""Session settings the jobs rely on, applied and restored around each job.

A caller may hand in a shared SparkSession, so jobs never change settings
permanently: :func:`session_conf` sets what a job needs and puts the old values
back afterwards.
"""

from __future__ import annotations

from contextlib import contextmanager
from collections.abc import Iterator

from pyspark.sql import SparkSession

# Settings every write job runs under.  Dynamic overwrite is a session setting
# on purpose: a per-write option is ignored by insertInto and wipes the table.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


@contextmanager
def session_conf(spark: SparkSession, conf: dict[str, str] | None = None) -> Iterator[SparkSession]:
    """Apply ``conf`` (default :data:`JOB_CONF`) for the duration of a block."""
    conf = JOB_CONF if conf is None else conf
    previous = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield spark
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there, and stores without an explicit
    location live under it.  It must be set by the deployment (or by a test).
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return folder


def build_session(master: str = "local[*]", app: str = "pitwall", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Build a session for command-line runs and tests (the UI stays off)."""
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
