"""Schemas, readers and sinks."""

from tessera.sources import schemas
from tessera.sources.readers import load_table, read_csv, read_export, read_json, read_parquet
from tessera.sources.storage import run_path, shared_dir, table_path

__all__ = [
    "load_table",
    "read_csv",
    "read_export",
    "read_json",
    "read_parquet",
    "run_path",
    "schemas",
    "shared_dir",
    "table_path",
]
