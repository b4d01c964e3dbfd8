"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and
# shuffle sizes at runtime, skew-join splitting protects hot keys, UTC keeps
# dates stable, Arrow speeds up the few pandas-backed steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions to the advisory size rather than keeping
    # one per core: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpoint files once the frames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming deduplication keeps every distinct row seen; RocksDB keeps
    # that state on disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "scoutlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs cut lineage and keep streaming progress there. The setting is read
    from the session (``spark.checkpoint.dir``); it must point at storage
    every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage")
        # Single-machine session with no setting: the machine's own
        # storage is the shared storage, so a fresh folder there is used.
        import tempfile
        root = tempfile.mkdtemp(prefix="scoutlake-checkpoints-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the copy.

    Used where a derived table feeds several branches of a plan: the
    branches then read the copy instead of recomputing the lineage, and a
    lost executor does not send recomputation back to the sources.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# Rows up to which a stored lookup table is sent to every task.
LOOKUP_ROWS = 10_000


def lookup_side(df: DataFrame) -> DataFrame:
    """Store a table that rows are looked up in, and have it broadcast if it is
    small, so that the other side isn't shuffled by a key with few values."""
    stored = materialize(df)
    return F.broadcast(stored) if stored.count() <= LOOKUP_ROWS else stored


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def join_path(*parts: str) -> str:
    return os.path.join(*parts) if not parts[0].count("://") else "/".join(
        p.strip("/") if i else p.rstrip("/") for i, p in enumerate(parts))


def ship_package(spark: SparkSession) -> None:
    """Make ``scoutlake`` importable by the Python workers of this context.

    The pandas functions (fuzzy scorer, model solves, omnibus test) are
    pickled by reference, so executors must import the package. An
    installed package is left alone; a source checkout is zipped once and
    added to the context, which is what ``spark-submit --py-files`` does.
    """
    import os
    import shutil
    import tempfile

    import scoutlake
    sc = spark.sparkContext
    if getattr(sc, "_scoutlake_shipped", False):
        return
    package_dir = os.path.dirname(os.path.abspath(scoutlake.__file__))
    if "site-packages" not in package_dir and "dist-packages" not in package_dir:
        staging = tempfile.mkdtemp(prefix="scoutlake-pyfiles-")
        archive = shutil.make_archive(os.path.join(staging, "scoutlake"), "zip",
                                      os.path.dirname(package_dir), "scoutlake")
        sc.addPyFile(archive)
    sc._scoutlake_shipped = True


ROWS_PER_RANGE = 500_000


def range_partitions(df: DataFrame, rows_per_partition: int = ROWS_PER_RANGE) -> int:
    """Number of range partitions for a checkpointed frame: about one per
    ``rows_per_partition`` rows, at most ``spark.sql.shuffle.partitions``.
    Counting a checkpointed frame reads the stored copy only."""
    import math
    cap = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cap, math.ceil(df.count() / rows_per_partition)))


def cpu_partitions(spark: SparkSession) -> int:
    """Partitions for CPU-heavy Python work on few bytes: a few per core,
    at most ``spark.sql.shuffle.partitions``."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(cap, 4 * spark.sparkContext.defaultParallelism))
