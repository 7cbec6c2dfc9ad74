"""Spark session defaults and the shared scratch location.

Jobs never pick machine-local folders for intermediate tables: they use the
directory the cluster names in ``spark.checkpoint.dir`` (a shared file system
on a real cluster).  Only when that setting is absent, as in local tests, a
private folder is created and registered.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Session settings every job relies on: UTC wall clock (inputs carry no zone),
# adaptive execution for runtime join selection, skew splitting and partition
# coalescing, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "factorlake",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


#: About how many rows a task sorts or windows within `sized_shuffles`.
ROWS_PER_TASK = 300_000


@contextmanager
def sized_shuffles(spark: SparkSession, rows: int) -> Iterator[None]:
    """Within it, shuffles deal ``rows`` rows out to as many tasks as they need,
    at least the session's number.  With a fixed number, the memory that a task
    sorts in grows with the table.  Adaptive execution joins partitions by their
    compressed size, which says little about that memory: it joins small ones only."""
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint directory, registered on the context.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint directory.
    When neither is set, a private folder is created for a local master
    (single-machine runs and tests); a cluster must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="factorlake-checkpoints-")
    sc.setCheckpointDir(local)
    return local


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared directory (not created)."""
    return f"{shared_dir(spark)}/factorlake/{label}-{uuid.uuid4().hex}"
