"""Readers and writers for the raw sources and the warehouse tables."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.sources.schemas import STAT_TABLES, schema

LOG = logging.getLogger(__name__)

# Text cells read as missing from CSV, matching the common pandas defaults.
# "NA" is on the list but can be a real code (North America); callers that
# hold such values pass their own list.
DEFAULT_NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw source with its declared schema."""
    return spark.read.schema(schema(name)).parquet(source_path(data_dir, name))


def read_stat_tables(spark: SparkSession, data_dir: str,
                     names: Iterable[str] = STAT_TABLES
                     ) -> tuple[dict[str, DataFrame], list[str]]:
    """Read a family of stat tables; absent ones are skipped, returned and
    named in a warning, since results then rest on part of the family."""
    tables: dict[str, DataFrame] = {}
    absent: list[str] = []
    for name in names:
        if path_exists(spark, source_path(data_dir, name)):
            tables[name] = read_source(spark, data_dir, name)
        else:
            absent.append(name)
    if absent:
        LOG.warning("no such stat tables in %s, going on without them: %s", data_dir, ", ".join(absent))
    return tables, absent


def csv_scan(spark: SparkSession, path: str, ddl: str | None = None,
             na_tokens: Iterable[str] = DEFAULT_NA_TOKENS,
             columns: Iterable[str] | None = None) -> DataFrame:
    """Read a headed CSV, turning every missing-value token into null.

    Spark's own ``nullValue`` takes one token, so cells are read as text,
    nulled against the token list and then cast to the declared types.
    ``columns`` restricts the read to those columns. Only where a quoted cell
    holds a line break, which a first pass looks for, is a file read by one
    task; others are divided among tasks.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    broken = not spark.read.text(path).where(quotes % 2 == 1).isEmpty()
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", broken)
           .option("inferSchema", False).csv(path))
    tokens = list(na_tokens)
    cols = list(columns) if columns is not None else raw.columns
    types = {}
    if ddl:
        types = {f.name: f.dataType for f in schema_from_ddl(ddl).fields}
    out = []
    for c in cols:
        cell = F.when(F.col(c).isin(tokens), F.lit(None)).otherwise(F.col(c))
        if c in types:
            cell = _typed(cell, types[c])
        out.append(cell.alias(c))
    return raw.select(*out)


def _typed(text, dtype):
    """Cast text to the declared type; numbers must look like numbers
    (Spark alone would read ``1d`` as 1.0) and integers are reached
    through double, so ``1995.0`` is 1995 and ``1995.5`` is null."""
    from pyspark.sql.types import DecimalType, FractionalType, IntegralType

    from scoutlake.functions.values import to_number
    if isinstance(dtype, IntegralType):
        num = to_number(text)
        return F.when(num == F.floor(num), num.try_cast(dtype))
    if isinstance(dtype, (FractionalType, DecimalType)):
        return to_number(text).try_cast(dtype)
    return text.try_cast(dtype)


def schema_from_ddl(ddl: str):
    from pyspark.sql.types import StructType
    return StructType.fromDDL(ddl)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a headed CSV without reading its rows."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def csv_sink(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a headed CSV; an empty frame still gets its header. Outer white
    space of text stays, and every cell is quoted, so line breaks do too.
    ``single_file`` sends all rows through one task: for small reports."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def text_sink(df: DataFrame, column: str, path: str) -> None:
    """Write one value per line in code-point order as UTF-8 text.

    For small outputs such as column catalogs: the sorted rows are
    coalesced into one file, which keeps the range order.
    """
    (df.select(F.col(column).cast("string").alias("value"))
       .orderBy("value").coalesce(1)
       .write.mode("overwrite").text(path))


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(mode).parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Replace the table at ``path`` so no reader sees a half-written table.

    The new version is written to a staging folder first; only then is the
    old version moved aside (its new name is returned, kept for the caller)
    and the staging folder renamed into place. A plan that reads ``path``
    itself is therefore safe to write back.
    """
    token = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}._staging_{token}"
    df.write.mode("errorifexists").parquet(staging)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(conf)
    previous = None
    if fs.exists(target):
        previous = f"{path.rstrip('/')}._replaced_{token}"
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(previous)):
            raise OSError(f"could not move {path} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        raise OSError(f"could not move the new version of {path} into place")
    return previous


def scan_family(spark: SparkSession, folder: str, prefix: str = "player_",
                suffix: str = ".parquet") -> dict[str, DataFrame]:
    """Every ``<prefix>*<suffix>`` table in ``folder``, keyed by table name
    and read with its declared schema when one exists (as found otherwise)."""
    from scoutlake.sources.schemas import REGISTER_DDL, STAT_MEASURES
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{prefix}*{suffix}")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(pattern) or []
    names = sorted(st.getPath().getName()[: -len(suffix)] for st in statuses)
    out = {}
    for name in names:
        if name in STAT_MEASURES or name in REGISTER_DDL:
            out[name] = read_source(spark, folder, name)
        else:
            out[name] = spark.read.parquet(source_path(folder, name))
    return out


def _hadoop_path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def published_version(spark: SparkSession, folder: str) -> str | None:
    """Folder of the table set that ``folder`` publishes now, if any."""
    fs, marks = _hadoop_path(spark, f"{folder.rstrip('/')}/published")
    names = [m.getPath().getName() for m in fs.listStatus(marks)] if fs.exists(marks) else []
    return f"{folder.rstrip('/')}/versions/{max(names).split('-')[1]}" if names else None


def new_version(folder: str) -> str:
    """A fresh folder for the next table set; nothing reads it before
    :func:`publish_version`."""
    return f"{folder.rstrip('/')}/versions/{uuid.uuid4().hex}"


def publish_version(spark: SparkSession, folder: str, version: str) -> None:
    """Make ``version`` the table set that readers of ``folder`` get.

    The switch is one empty file with the next number in its name, so readers
    find either all tables of the old set or all of the new one. A job that dies
    before it leaves the old set as it was. Older sets stay for readers that
    began with them, until someone removes them.
    """
    current = published_version(spark, folder)
    fs, marks = _hadoop_path(spark, f"{folder.rstrip('/')}/published")
    number = 1 + max((int(m.getPath().getName().split("-")[0]) for m in fs.listStatus(marks)), default=0) if current else 1
    _, mark = _hadoop_path(spark, f"{folder.rstrip('/')}/published/{number:012d}-{version.rsplit('/', 1)[1]}")
    fs.create(mark, False).close()
