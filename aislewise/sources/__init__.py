"""Declared schemas, table readers and sinks."""

from aislewise.sources.schemas import SOURCE_SCHEMAS
from aislewise.sources.tables import SourceTables, read_file, read_table
from aislewise.sources.sinks import (
    copy_table, export_csv, file_manifest, load_table, materialize, quick_view, read_csv_export,
    run_sql, safe_column_names, write_parquet, write_table,
)

__all__ = [
    "SOURCE_SCHEMAS", "SourceTables", "read_file", "read_table", "copy_table", "export_csv",
    "file_manifest", "load_table", "materialize", "quick_view", "read_csv_export", "run_sql",
    "safe_column_names", "write_parquet", "write_table",
]
