"""Helpers to run a streaming query over what is available and stop."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickhaven.sources.tables import read_table, table_path

#: Files in a micro-batch unless a job says otherwise, so that a backlog is worked off in steps.
FILES_PER_BATCH = 1000


def glob_for(path: str) -> str:
    """A glob that matches exactly ``path``; file stream sources need a folder or a pattern."""
    return path[:-1] + f"[{path[-1]}]"


def stream_table(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a file or a folder of files) read as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger or FILES_PER_BATCH)
    return reader.parquet(glob_for(path) if path.endswith(".parquet") else path)


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stored table read as a stream."""
    return stream_table(spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema, max_files_per_trigger)


def run_available_now(writer: DataStreamWriter, path: str | None = None) -> StreamingQuery:
    """Process everything available now (in as many micro-batches as needed) and stop."""
    writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    return query


def foreach_batch(stream: DataFrame, each_batch: Callable[[DataFrame, int], None], checkpoint: str,
                  mode: str = "append") -> None:
    """Give every micro-batch of what is available to a function, and stop."""
    run_available_now(stream.writeStream.outputMode(mode).foreachBatch(each_batch).option("checkpointLocation", checkpoint))


def with_event_watermark(df: DataFrame, millis_col: str, delay: str = "0 seconds",
                         name: str = "rt") -> DataFrame:
    """Declares event time from epoch milliseconds with a fixed tolerance for disorder.

    The watermark is the largest event time seen minus ``delay``; it advances between
    micro-batches, and windowed aggregations drop rows older than it.
    """
    from pyspark.sql import functions as F
    return df.withColumn(name, F.timestamp_millis(F.col(millis_col))).withWatermark(name, delay)
