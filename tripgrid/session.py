"""Session helpers: a tuned builder and a shared scratch location.

Jobs that must write intermediate tables (snapshots, landing files, stream
checkpoints) place them under the cluster's shared checkpoint folder, read
from ``spark.checkpoint.dir``.  Only when the session has none (a laptop or a
test) does tripgrid create a private folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Tasks that list the folders of a table, or the files of a micro-batch.
LISTING_TASKS = 64


def build_session(master: str | None = None, app_name: str = "tripgrid",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Return a session tuned for tripgrid's plans.

    Adaptive execution is on so Spark coalesces small shuffle partitions,
    splits skewed ones (a single region can hold a large share of all trips)
    and re-plans joins from runtime sizes.  The session time zone is UTC, but
    no job depends on it: trip times are zone-less ``TIMESTAMP_NTZ``.
    ``checkpoint_dir`` is the shared folder for intermediate tables; Spark fixes
    it when the session starts.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Let Spark list files in few tasks inside the block.

    By default each folder gets a task of its own, which takes far longer than the listing.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(LISTING_TASKS))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def file_stream_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` for reading a stream of files, which it lists in few tasks.

    A file source asks the session it was read with at every micro-batch, long after the
    stream has started, so this setting must last.  ``spark`` itself stays as it is.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    own.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(LISTING_TASKS))
    return own


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A session on one machine that has none gets a private folder.  On a cluster the
    executors could not see that, so a missing setting is an error there.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share.")
        root = tempfile.mkdtemp(prefix="tripgrid-checkpoints-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, empty folder under the shared checkpoint folder, in whatever store that is."""
    path = f"{checkpoint_root(spark).rstrip('/')}/tripgrid-{label}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path
