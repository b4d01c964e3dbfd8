"""Data-quality profiles: one aggregate pass per table, then unpivoted rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.functions.values import percent


def column_profile(df: DataFrame, columns: Iterable[str] | None = None,
                   with_example: bool = False) -> DataFrame:
    """Null count per column in one scan.

    Returns ``column_name, position, rows, missing`` (plus ``example_non_null``
    when asked: the largest present value as text, '' if none). ``position``
    is the column's place in the table, for stable ordering.
    """
    cols = list(columns) if columns is not None else df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"__m{i}"))
        if with_example:
            aggs.append(F.max(F.col(c)).cast("string").alias(f"__e{i}"))
    wide = df.agg(*aggs)
    entries = []
    for i, c in enumerate(cols):
        fields = [F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                  F.col(f"__m{i}").alias("missing")]
        if with_example:
            fields.append(F.coalesce(F.col(f"__e{i}"), F.lit("")).alias("example_non_null"))
        entries.append(F.struct(*fields))
    return (wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*entries)).alias("e"))
            .select("e.column_name", "e.position", "rows", "e.missing",
                    *(["e.example_non_null"] if with_example else [])))


def null_profile(df: DataFrame) -> DataFrame:
    """Every column's null count and unrounded null percent, worst first."""
    prof = column_profile(df)
    return (prof.select("column_name", "rows", "missing",
                        percent(F.col("missing"), F.col("rows")).alias("pct_missing"))
            .orderBy(F.col("pct_missing").desc()))


def table_profiles(tables: Mapping[str, DataFrame], with_example: bool = False) -> DataFrame:
    """``column_profile`` of several tables, tagged with ``table_name``."""
    parts = [column_profile(df, with_example=with_example)
             .withColumn("table_name", F.lit(name)) for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def missing_cells(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, cells and null cells of each table."""
    prof = table_profiles(tables)
    return (prof.groupBy("table_name")
            .agg(F.max("rows").alias("rows"),
                 (F.max("rows") * F.count(F.lit(1))).alias("cells"),
                 F.sum("missing").alias("missing_cells")))


def first_present(df: DataFrame, columns: Iterable[str], order_by: str,
                  groups: Iterable[str] = ()) -> DataFrame:
    """First present value of each column in ``order_by`` order (per group
    if given), or '' when a column has none; values as text.

    ``min_by`` over an order that is null for missing cells skips them, and
    being an aggregate it combines map-side.
    """
    groups = list(groups)
    aggs = []
    for c in columns:
        pick = F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_by)))
        aggs.append(F.coalesce(pick.cast("string"), F.lit("")).alias(c))
    return df.groupBy(*groups).agg(*aggs)
