"""Triage of assistant requests as they arrive.

Requests stream in; the member file and the gazetteer are static tables.
The triage is a stream-static join plus column expressions, written to a
Parquet file sink whose metadata log commits each micro-batch once, so a
restart neither loses nor repeats a request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.requests import triage_requests
from tessera.sources.schemas import SEARCH_REQUESTS


def request_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of request files (Parquet) as a stream."""
    reader = spark.readStream.schema(SEARCH_REQUESTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def triage_stream(
    requests: DataFrame, patients: DataFrame, places: DataFrame, target: str, checkpoint: str
) -> StreamingQuery:
    """Triage every request present and stop; rerun to take new requests."""
    return (
        triage_requests(requests, patients, places)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
