"""Streaming jobs over the landed topics and change logs.

Each job reads its input as a stream, keeps its progress and state in a checkpoint below
the shared checkpoint folder, runs over what is available and stops.  Running it again
resumes from the checkpoint: nothing is lost and nothing is repeated.  Each returns the
table its sink holds afterwards.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.schemas import ORDER_COLUMNS
from clickhaven.session import job_dir
from clickhaven.sources import sinks
from clickhaven.sources.actions import parse_actions
from clickhaven.sources.logs import log_stream_source, parse_log_messages
from clickhaven.sources.tables import read_table, table_path
from clickhaven.streaming.runner import run_available_now, stream_table, with_event_watermark

ORDER_STATE_DDL = ("id BIGINT, seq BIGINT, op STRING, member_id BIGINT, amount DOUBLE, pay_type INT, "
                   "order_source INT, order_status INT, create_time TIMESTAMP_NTZ, update_time TIMESTAMP_NTZ")


def _stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return stream_table(spark, table_path(data_dir, name), read_table(spark, data_dir, name).schema,
                        max_files_per_trigger)


def log_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw JSON messages, typed, landed in an append-only table (exactly once per message)."""
    root = job_dir(spark, "log_stream_ingest", data_dir)
    messages = log_stream_source(spark, table_path(data_dir, "log_lines"), read_table(spark, data_dir, "log_lines").schema)
    events = parse_log_messages(messages)
    writer = events.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available_now(writer, os.path.join(root, "events"))
    return spark.read.parquet(os.path.join(root, "events"))


def action_uv_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct visitors per channel, kept current on the action stream.

    (channel, guid) pairs are de-duplicated in the state store, counts per channel are
    emitted in update mode, and each micro-batch's changed rows are upserted into a
    versioned keyed table named by the batch id, so a retried batch rewrites the same
    version.
    """
    root = job_dir(spark, "action_uv_stream", data_dir)
    table = os.path.join(root, "uv")
    ddl = "channel STRING, uv BIGINT"
    counts = (parse_actions(_stream(spark, data_dir, "action_lines", max_files_per_trigger))
              .select("channel", "guid")
              .dropDuplicates(["channel", "guid"])
              .groupBy("channel").agg(F.count("guid").alias("uv")))

    def merge(batch: DataFrame, batch_id: int) -> None:
        base = sinks.read_latest(batch.sparkSession, table, ddl, before=batch_id)
        sinks.write_version(sinks.keyed_table_upsert(base, batch.select("channel", "uv"), "channel"),
                            table, batch_id)

    writer = (counts.writeStream.outputMode("update").foreachBatch(merge)
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    run_available_now(writer)
    return sinks.read_latest(spark, table, ddl)


def tumble_uv_stream(spark: SparkSession, data_dir: str, size: str = "2 seconds",
                     delay: str = "0 seconds") -> DataFrame:
    """Distinct visitors per channel in tumbling windows, emitted as windows close.

    Event time is the action time with a zero-delay watermark, so actions later than the
    watermark are dropped.  Two chained aggregations in append mode give the exact
    distinct count: (window, channel, guid) first, then (window, channel).
    """
    root = job_dir(spark, "tumble_uv_stream", data_dir)
    actions = with_event_watermark(
        parse_actions(_stream(spark, data_dir, "action_lines")).filter(F.col("action_time").isNotNull()),
        "action_time", delay)
    per_user = actions.groupBy(F.window("rt", size).alias("window"), "channel", "guid").agg(F.count("*").alias("n"))
    uv = (per_user.groupBy("window", "channel").agg(F.count("guid").alias("uv"))
          .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                  "channel", "uv"))
    writer = (uv.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    run_available_now(writer, os.path.join(root, "uv"))
    return spark.read.parquet(os.path.join(root, "uv"))


def hop_orders_stream(spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "10 minutes",
                      delay: str = "10 minutes", by: str | None = None) -> DataFrame:
    """Sliding-window totals of inserted orders on the change stream, emitted as windows close.

    ``by`` names a column of the orders that splits the totals.  The watermark on creation
    time bounds both the de-duplication of redelivered changes and the window state; a
    restart resumes from the checkpoint.
    """
    root = job_dir(spark, f"hop_orders_stream_by_{by}" if by else "hop_orders_stream", data_dir)
    keys = [by] if by else []
    inserted = (_stream(spark, data_dir, "order_changes")
                .filter((F.col("op") == "+I") & F.col("create_time").isNotNull())
                .withColumn("et", F.col("create_time").cast("timestamp"))
                .withWatermark("et", delay)
                .dropDuplicatesWithinWatermark(["seq"]))
    totals = (inserted.groupBy(F.window("et", size, slide).alias("w"), *keys)
              .agg(F.count("*").alias("order_cnt"), F.sum("amount").alias("order_amt"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      *keys, "order_cnt", "order_amt"))
    writer = (totals.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    run_available_now(writer, os.path.join(root, "totals"))
    return spark.read.parquet(os.path.join(root, "totals"))


def hop_orders_by_pay_type_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live sliding-window order totals, one row per window and payment type."""
    return hop_orders_stream(spark, data_dir, by="pay_type")


def order_item_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted orders joined with inserted lines as both streams arrive, each pair once.

    With no time bound the join keeps both sides in its state store (RocksDB on a
    cluster); the checkpoint makes the join resume after a restart without repeats.
    """
    root = job_dir(spark, "order_item_join_stream", data_dir)
    orders = (_stream(spark, data_dir, "order_changes").filter(F.col("op") == "+I").dropDuplicates(["seq"])
              .select("id", "pay_type", "create_time"))
    lines = (_stream(spark, data_dir, "order_item_changes").filter(F.col("op") == "+I").dropDuplicates(["seq"])
             .select("order_id", "product_id", "product_category_id", "quantity", "price"))
    joined = (lines.join(orders, lines.order_id == orders.id, "inner")
              .select("id", "pay_type", "create_time", "product_id", "product_category_id", "quantity", "price"))
    writer = joined.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "_checkpoint"))
    run_available_now(writer, os.path.join(root, "pairs"))
    return spark.read.parquet(os.path.join(root, "pairs"))


def order_item_window_join_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                                  size: str = "5 seconds", delay: str = "30 days") -> DataFrame:
    """Inserted orders and lines that change in the same window, joined as both streams arrive, each pair once.

    A window's rows are forgotten once event time is ``delay`` past its end.  Rows that come later than
    that are lost, so the default is longer than the time that the change logs cover.
    """
    root = job_dir(spark, "order_item_window_join_stream", data_dir)

    def inserted(table: str, window: str, *columns: Column) -> DataFrame:
        rows = _stream(spark, data_dir, table, max_files_per_trigger).where("op = '+I'")
        return rows.withWatermark("change_time", delay).dropDuplicatesWithinWatermark(["seq"]).select(
            F.window("change_time", size).alias(window), *columns)

    orders = inserted("order_changes", "w", F.col("id"), F.col("amount"))
    lines = inserted("order_item_changes", "line_w", F.col("id").alias("item_id"), F.col("order_id"), F.col("product_id"),
                     F.col("quantity"))
    pairs = lines.join(orders, (F.col("order_id") == F.col("id")) & (F.col("line_w") == F.col("w"))).select(
        "id", "amount", "item_id", "product_id", "quantity", F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"))
    run_available_now(pairs.writeStream.format("parquet").option("checkpointLocation", os.path.join(root, "_checkpoint")),
                      os.path.join(root, "pairs"))
    return spark.read.schema(pairs.schema).parquet(os.path.join(root, "pairs"))


def merge_order_changes(base: DataFrame, changes: DataFrame) -> DataFrame:
    """Keyed order state after applying changes: per id the greatest seq wins.

    The state keeps ``seq`` and ``op`` (deletes stay as tombstones), so a change that
    arrives late with a lower seq never overwrites a newer one.
    """
    values = [c for c in ORDER_COLUMNS if c != "id"]
    latest = (changes.filter(F.col("op").isin("+I", "+U", "-D"))
              .select("id", "seq", "op", *values))
    both = base.unionByName(latest)
    return (both.groupBy("id").agg(F.max_by(F.struct("seq", "op", *values), F.col("seq")).alias("s"))
            .select("id", "s.*"))


def _versions_after(spark: SparkSession, path: str, after: int, upto: int) -> list[str]:
    return [sinks.version_path(path, v) for v in sinks.committed_versions(spark, path) if after < v <= upto]


def read_order_state(spark: SparkSession, root: str, upto: int | None = None) -> DataFrame:
    """Keyed order state: the newest compacted snapshot merged with the later deltas."""
    snapshots, deltas = os.path.join(root, "snapshots"), os.path.join(root, "deltas")
    limit = upto if upto is not None else 2 ** 62
    snap_versions = [v for v in sinks.committed_versions(spark, snapshots) if v <= limit]
    snap_version = snap_versions[-1] if snap_versions else -1
    base = (spark.read.schema(ORDER_STATE_DDL).parquet(sinks.version_path(snapshots, snap_version))
            if snap_versions else spark.createDataFrame([], ORDER_STATE_DDL))
    later = _versions_after(spark, deltas, snap_version, limit)
    if not later:
        return base
    return merge_order_changes(base, spark.read.schema(ORDER_STATE_DDL).parquet(*later))


def order_snapshot_upsert(spark: SparkSession, data_dir: str,
                          max_files_per_trigger: int | None = None, compact_every: int = 8) -> DataFrame:
    """Keeps the primary-keyed order table current from the change stream.

    Every micro-batch writes only its own changes, reduced to the newest per order, as
    the delta named by its batch id; every ``compact_every`` batches the newest snapshot
    and the deltas since are merged into a new snapshot.  A retried batch rewrites the
    same delta (and snapshot) from the same inputs, and reading merges the newest snapshot
    with the later deltas by greatest seq, so a late change never overwrites a newer one.
    The order table is that state without deleted orders.
    """
    root = os.path.join(job_dir(spark, "order_snapshot_upsert", data_dir), "orders")
    snapshots, deltas = os.path.join(root, "snapshots"), os.path.join(root, "deltas")
    empty = spark.createDataFrame([], ORDER_STATE_DDL)

    def merge(batch: DataFrame, batch_id: int) -> None:
        sinks.write_version(merge_order_changes(empty, batch), deltas, batch_id)
        if batch_id % compact_every == compact_every - 1:
            sinks.write_version(read_order_state(batch.sparkSession, root, upto=batch_id), snapshots, batch_id)

    writer = (_stream(spark, data_dir, "order_changes", max_files_per_trigger).writeStream.foreachBatch(merge)
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    run_available_now(writer)
    state = read_order_state(spark, root)
    return state.filter(F.col("op") != "-D").select(*ORDER_COLUMNS)
