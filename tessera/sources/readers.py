"""Readers for the raw exports: CSV with a header, CSV whose cells hold commas
and doubled quotes, newline-delimited JSON, and Parquet. Each takes a declared
schema; inference stays available by passing ``schema=None``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tessera.sources import schemas

_NO_TEXT = "\0null"  # stands for a cell without quotes or text while it is read

def read_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, *, quoted: bool = False
) -> DataFrame:
    """A folder (or file) of CSV with a header row. ``quoted=True`` reads
    cells that contain commas, line breaks and quotes doubled inside quotes; an
    empty cell is then null and ``""`` is empty text. Such a file can't be split,
    so a large export should come as many files."""
    reader = spark.read.option("header", True)
    if quoted:
        reader = reader.option("quote", '"').option("escape", '"').option("multiLine", True)
        reader = reader.option("nullValue", _NO_TEXT).option("emptyValue", "")
    if schema is None:
        reader = reader.option("inferSchema", True)
    else:
        reader = reader.schema(schema).option("enforceSchema", False)
    return reader.csv(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A folder of newline-delimited JSON. Malformed lines become rows of
    nulls rather than failing the read."""
    reader = spark.read.option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_export(
    spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet", *, quoted: bool = False
) -> DataFrame:
    """Read an export in the given format with its declared schema."""
    if fmt == "csv":
        return read_csv(spark, path, schema, quoted=quoted)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "parquet":
        return read_parquet(spark, path, schema)
    raise ValueError(f"unsupported format {fmt!r}")


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table ``<folder>/<name>.parquet``, read with its declared schema."""
    schema = schemas.TABLES.get(name)
    return read_parquet(spark, f"{folder.rstrip('/')}/{name}.parquet", schema)
