"""Readers and writers: Parquet tables by name, CSV exports, model bundles."""
from shelfwise.sources.csv import read_csv_with_header, read_csv_with_schema, write_csv
from shelfwise.sources.tables import SCHEMAS, read_table, table_path

__all__ = [
    "SCHEMAS",
    "read_csv_with_header",
    "read_csv_with_schema",
    "read_table",
    "table_path",
    "write_csv",
]
