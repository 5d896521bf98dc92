"""Readers and writers: Parquet, CSV/TSV, raw export lines, JDBC and result tables."""

from haveli.sources.delimited import (
    classify_export_lines,
    parse_listing_lines,
    quarantined_export_lines,
    read_delimited,
)
from haveli.sources.results import (
    JdbcResultStore,
    ParquetResultStore,
    default_store,
    read_result,
    write_result,
)
from haveli.sources.scratch import new_run_dir, shared_dir
from haveli.sources.tables import SourceTables, read_table

__all__ = [
    "JdbcResultStore",
    "ParquetResultStore",
    "SourceTables",
    "classify_export_lines",
    "default_store",
    "new_run_dir",
    "parse_listing_lines",
    "quarantined_export_lines",
    "read_delimited",
    "read_result",
    "read_table",
    "shared_dir",
    "write_result",
]
