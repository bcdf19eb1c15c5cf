"""Helpers of the corpus operators: stored tables and columns made from texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tessera.sources.storage import run_path

ROWS_AT_ONCE = 1_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet in the session's shared folder and read again:
    it survives lost executors, is compressed, and gives up only the columns asked for."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_columns(docs: DataFrame, compute: Callable[[list[bytes | None]], list], columns: str) -> DataFrame:
    """``docs`` with more ``columns`` (a DDL list) that ``compute`` makes from a
    batch of texts as UTF-8 bytes. Columns already named so are replaced."""
    new = StructType.fromDDL(columns)
    taken = {name.lower() for name in new.names}
    texts = docs.withColumn("_utf8", F.col("text").cast("binary"))
    texts = texts.select("_utf8", *(F.col(f"`{name}`") for name in docs.columns if name.lower() not in taken))
    schema = StructType([*texts.schema.fields[1:], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = [pa.array(x, to_arrow_type(f.dataType)) for x, f in zip(compute(part[0].to_pylist()), new)]
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], schema.names)

    return texts.mapInArrow(run, schema)
