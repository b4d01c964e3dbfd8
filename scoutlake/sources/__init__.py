"""Declared schemas, readers and writers."""

from scoutlake.sources.schemas import (SOURCE_TABLES, STAT_KEYS, STAT_TABLES, ddl,
                                       schema, short_name)
from scoutlake.sources.tables import (csv_header, csv_scan, csv_sink, path_exists,
                                      read_source, read_stat_tables, replace_table,
                                      source_path, text_sink, write_table)

__all__ = [
    "SOURCE_TABLES", "STAT_KEYS", "STAT_TABLES", "ddl", "schema", "short_name",
    "csv_header", "csv_scan", "csv_sink", "path_exists", "read_source",
    "read_stat_tables", "replace_table", "source_path", "text_sink", "write_table",
]
