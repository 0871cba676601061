"""Session settings and shared work folders.

Every job pins the session time zone to UTC: window bounds, day boundaries
and the text forms of timestamps are all defined in UTC.
"""

from __future__ import annotations

import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# A folder that is appended to keeps an empty file here for every append.
APPENDS = "_appends"


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs rely on; safe to call repeatedly."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # A name repeated inside one field's value must not cost the whole record.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Folders are listed by one task for each slot; by default each folder gets a task, which costs more than its listing.
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(spark.sparkContext.defaultParallelism))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Uses the SparkContext checkpoint directory or ``spark.checkpoint.dir``.
    When neither is set, a local session gets a fresh folder of its own; on a
    cluster that is an error, because executors don't share the driver's disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tidemark-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def _file_system(spark: SparkSession, path: str):
    """A path and its file system, through the Hadoop API."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists."""
    where, files = _file_system(spark, path)
    return bool(files.exists(where))


def count_paths(spark: SparkSession, pattern: str) -> int:
    """The number of files and folders whose path matches a pattern with wildcards."""
    where, files = _file_system(spark, pattern)
    return len(files.globStatus(where) or ())


def create_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file and the folders it needs; False if it exists already."""
    where, files = _file_system(spark, path)
    return bool(files.createNewFile(where))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Give a file or folder another name in one step."""
    old, files = _file_system(spark, source)
    if not files.rename(old, _file_system(spark, target)[0]):
        raise OSError(f"can't rename {source} to {target}")


def next_number(spark: SparkSession, folder: str) -> int:
    """Take the next free number for an append to a folder, from 0.

    Numbers are taken in turn, so a few looks find it among any number of appends.
    """

    def taken(number: int) -> bool:
        return path_exists(spark, f"{folder.rstrip('/')}/{APPENDS}/{number}")

    low, high = -1, 0
    while taken(high):
        low, high = high, 2 * high + 1
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if taken(middle) else (low, middle)
    while not create_file(spark, f"{folder.rstrip('/')}/{APPENDS}/{high}"):
        high += 1
    return high


@contextlib.contextmanager
def state_partitions(spark: SparkSession, count: int | None = None):
    """Run a block with ``spark.sql.shuffle.partitions`` set for new streaming state.

    A streaming query fixes its number of state partitions at its first
    batch and keeps it for the life of the checkpoint. Jobs that start a new
    checkpoint take ``count`` partitions if it is given, else what the session
    was set to. Only a session that leaves the setting alone gets one for each
    task slot. The previous setting is restored afterwards.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.getAll.get(key)
    spark.conf.set(key, str(count or previous or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)
