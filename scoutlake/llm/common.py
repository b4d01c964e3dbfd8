"""Shared plumbing of the training-data operators."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from scoutlake.session import scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` begins so."""
    while any(c.lower().startswith(name.lower()) for c in df.columns):
        name += "_"
    return name


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and continue
    from the copy: several branches then read it instead of recomputing the
    lineage, and losing an executor costs only the tasks that it ran."""
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Shuffle files go as soon as the query that wrote them ends, and Python workers
# get texts in smaller batches than by default.
FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
          "spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}


@contextmanager
def frugal(spark: SparkSession):
    """Run a job that stores each step with less disk and memory: nothing reads
    the shuffle files of a stored step again, and those of several steps would
    fill the disks."""
    before = {name: spark.conf.get(name, None) for name in FRUGAL}
    for name, value in FRUGAL.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def delete_stored(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job wrote itself and has replaced."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
