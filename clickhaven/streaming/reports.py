"""Reports kept current on the detail stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clickhaven.operators.traffic import daily_activity, retention_from_activity
from clickhaven.session import job_dir
from clickhaven.sources import sinks
from clickhaven.sources.tables import read_table, table_path
from clickhaven.streaming.runner import run_available_now, stream_table

RETENTION_DDL = ("CALC_DATE STRING, releasechannel STRING, devicetype STRING, " +
                 ", ".join(f"ret_{n}day BIGINT" for n in range(1, 8)))


def retention_report_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                            as_of: str | None = None) -> DataFrame:
    """Retention for ``as_of`` (default: the latest day), updated with every micro-batch of detail events.

    Each batch appends its distinct daily activity to a folder named by the batch id
    (partitioned by day, so a rerun of the batch replaces exactly its own rows) and writes
    the next version of the report, read with partition pruning on the reported day.
    """
    root = job_dir(spark, "retention_stream", data_dir)
    activity_path, report_path = os.path.join(root, "activity"), os.path.join(root, "report")
    detail = stream_table(spark, table_path(data_dir, "detail_log"), read_table(spark, data_dir, "detail_log").schema,
                          max_files_per_trigger)

    def update(batch: DataFrame, batch_id: int) -> None:
        daily_activity(batch).write.mode("overwrite").partitionBy("day").parquet(
            os.path.join(activity_path, f"batch={batch_id:010d}"))
        activity = batch.sparkSession.read.parquet(activity_path).drop("batch")
        sinks.write_version(retention_from_activity(activity, as_of), report_path, batch_id)

    writer = detail.writeStream.foreachBatch(update).option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available_now(writer)
    return sinks.read_latest(spark, report_path, RETENTION_DDL)
