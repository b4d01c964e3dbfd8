"""Starting from CSV files: typed tables for every job.

    load_csv_folder(spark, "/data/csv", "/data/tables")

reads ``<table>.csv`` of every source and writes ``<table>.parquet``; the new
folder then serves as the data folder of all jobs.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.operators.quality import table_profiles
from scoutlake.sources.schemas import SOURCE_TABLES, STAT_TABLES, column_names, ddl
from scoutlake.sources.tables import csv_scan, path_exists, read_source, source_path

log = logging.getLogger(__name__)


def load_csv_folder(spark: SparkSession, folder: str, out_dir: str,
                    tables=SOURCE_TABLES) -> tuple[DataFrame, list[str]]:
    """Write one typed table per CSV file (or folder of CSV files).

    Returns the rows and missing cells of every column, and the stat tables
    without a file; any other absent file fails the job. Existing tables in
    ``out_dir`` are never replaced.
    """
    loaded, absent = {}, []
    for name in tables:
        path = f"{folder.rstrip('/')}/{name}.csv"
        if name in STAT_TABLES and not path_exists(spark, path):
            log.warning("no file for %s, skipped", name)
            absent.append(name)
            continue
        rows = csv_scan(spark, path, ddl(name), columns=column_names(name))
        rows.write.parquet(source_path(out_dir, name))
        loaded[name] = read_source(spark, out_dir, name)
    report = table_profiles(loaded).select(
        "table_name", "column_name", F.col("rows").alias("row_count"), "missing")
    return report, absent
