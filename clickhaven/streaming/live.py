"""Live reports and detail rows whose results depend on neither batches, lateness nor restarts.

Every micro-batch lands its own rows under its batch number and rebuilds what they touch from
the landed rows.  A repeated batch replaces the same files, so nothing counts twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickhaven.functions.text import sorted_map_json
from clickhaven.operators import cleaning, geo, orders, sessions, traffic
from clickhaven.operators.identity import ACCOUNT_STATE_DDL, DEVICE_STATE_DDL, resolve_with_state
from clickhaven.operators.lookup import product_lookup_join
from clickhaven.plans.orders import HOP_ORDERS_BY_CATEGORY_SQL, HOP_ORDERS_BY_PAY_TYPE_SQL, HOP_ORDERS_SQL
from clickhaven.plans.traffic import PAGE_STATS_SQL, TRAFFIC_MULTIDIM_SQL
from clickhaven.schemas import APP_LOG_COLUMNS
from clickhaven.session import job_dir, materialize
from clickhaven.sources import sinks
from clickhaven.sources.logs import parse_log_messages
from clickhaven.sources.tables import read_table
from clickhaven.streaming.runner import foreach_batch, table_stream

ORDER_REPORT_DDL = ("grouping STRING, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, pay_type INT, "
                    "product_category_id INT, order_cnt BIGINT, order_amt DOUBLE")
TRAFFIC_REPORT_DDL = ("grouping STRING, releaseChannel STRING, isNew INT, deviceType STRING, province STRING, city STRING, "
                      "region STRING, pageId STRING, uv BIGINT, pv BIGINT, timeLong BIGINT, sessionCnt BIGINT")
SESSION_DDL = ("guid BIGINT, splitSessionId STRING, province STRING, city STRING, region STRING, deviceType STRING, "
               "isNew INT, releaseChannel STRING, sessionTimeLong BIGINT, sessionPv BIGINT, start BIGINT")
VISIT_DDL = "guid BIGINT, splitSessionId STRING, pageId STRING, pageLoadTime BIGINT, pageTimeLong BIGINT, start BIGINT"
BORDER_DDL = "guid BIGINT, start BIGINT, b_seq BIGINT, relaunch BOOLEAN, page STRING, last_ts BIGINT"
DAY_MS = 86_400_000
VIEW_DDL = "uid BIGINT, actTime BIGINT, pid STRING, name STRING, description STRING"
FIRST_SEEN_DDL = "msg_id BIGINT, timestamp BIGINT"
LIVE_DETAIL_COLUMNS = [
    "msg_id", *[c for c in APP_LOG_COLUMNS if c != "properties"], "guid", "registerTime", "firstAccessTime", "isNew",
    "geoHashCode", "province", "city", "region", "propsJson", "dw_date"]


# ---- orders ------------------------------------------------------------------------------

def _rebuild_windows(rows: DataFrame, batch_id: int, root: str, report: Callable[[DataFrame], DataFrame]) -> None:
    """Land a batch's rows by the day of ``create_time`` and rebuild the windows of the days they fall in.

    ``report`` makes hour-long windows of landed rows.  A day's rows also lie in windows that
    start late on the day before, so two days of windows are built from three days of rows.
    """
    spark = rows.sparkSession
    landed = rows.select("*", F.to_date("create_time").alias("day"), F.lit(batch_id).cast("bigint").alias("batch"))
    facts = os.path.join(root, "facts")
    sinks.replace_days(landed, facts, ("day", "batch"))
    stored = spark.read.schema(landed.schema).parquet(facts)
    touched = [r.day for r in stored.where(F.col("batch") == batch_id).select("day").distinct().collect()]
    if not touched:
        return
    starts = {day - timedelta(n) for day in touched for n in (0, 1)}
    needed = starts | {day + timedelta(1) for day in starts}
    windows = report(stored.where(F.col("day").isin(*needed))).withColumn("day", F.to_date("window_start"))
    sinks.replace_days(windows.where(F.col("day").isin(*starts)), os.path.join(root, "report"), ("day",))


def _order_windows(inserted: DataFrame) -> DataFrame:
    nothing = F.lit(None).cast("int")
    total = orders.hop_orders(inserted).select(F.lit("total").alias("grouping"), "*", nothing.alias("pay_type"))
    by_pay_type = orders.hop_orders_by_pay_type(inserted).select(F.lit("pay_type").alias("grouping"), "*")
    return total.unionByName(by_pay_type).withColumn("product_category_id", nothing)


def _category_windows(pairs: DataFrame) -> DataFrame:
    # Copies of a pair lie side by side where orders are counted, so dropping them needs no shuffle of its own.
    beside = Window.partitionBy("pay_type", "product_category_id", "id").orderBy("create_time", "order_seq", "line_seq")
    copy = F.lag("order_seq").over(beside).eqNullSafe(F.col("order_seq")) & F.lag("line_seq").over(beside).eqNullSafe(F.col("line_seq"))
    once = pairs.withColumn("_copy", copy).where("not _copy")
    return orders.category_windows(once).select(F.lit("category").alias("grouping"), "*")


def live_order_reports(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New orders over the last hour, every ten minutes: in total, per payment type and per category.

    Both change logs are streams.  Orders and their lines meet in a stream join that waits for
    whichever comes later, however long it takes, so its state grows with the orders.  A batch
    rebuilds only the days that its orders were created on.
    """
    root = job_dir(spark, "live_order_reports", data_dir)
    new_orders = table_stream(spark, data_dir, "order_changes", max_files_per_trigger).where(
        "op = '+I' and create_time is not null").select("seq", "op", "id", "pay_type", "amount", "create_time")
    new_lines = table_stream(spark, data_dir, "order_item_changes", max_files_per_trigger).where("op = '+I'").select(
        F.col("seq").alias("line_seq"), "order_id", "product_category_id", "quantity", "price")
    pairs = new_lines.join(new_orders.withColumnRenamed("seq", "order_seq"), F.col("order_id") == F.col("id")).select(
        "order_seq", "line_seq", "id", "pay_type", "create_time", "product_category_id", "quantity", "price")

    folders = []
    for name, stream, report in (("orders", new_orders, _order_windows), ("categories", pairs, _category_windows)):
        own = os.path.join(root, name)
        foreach_batch(stream, lambda batch, n, own=own, report=report: _rebuild_windows(batch, n, own, report),
             os.path.join(own, "_checkpoint"))
        folders.append(os.path.join(own, "report"))
    found = [sinks.read_stored(spark, folder, ORDER_REPORT_DDL) for folder in folders]
    return found[0].unionByName(found[1])


# ---- traffic -----------------------------------------------------------------------------

def live_traffic_reports(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                         compact_every: int = 8) -> DataFrame:
    """The session report and the page report, kept current while detail events arrive.

    An event changes only its user's sessions since the last launch before it, however late it
    comes.  So a batch reads its users' landed events from there on, and only the days that those
    sessions lie in; all earlier sessions and page visits stay.  The reports and the three lists
    of top pages are written after every batch.
    """
    root = job_dir(spark, "live_traffic_reports", data_dir)
    landed, session_table, visit_table, border_table, restart_table, report_table = (
        os.path.join(root, name) for name in ("events", "sessions", "visits", "borders", "restarts", "report"))
    tables = {session_table: SESSION_DDL, visit_table: VISIT_DDL, border_table: BORDER_DDL}
    columns = ["seq", "guid", "sessionid", "eventid", "timestamp", "properties", "province", "city", "region", "devicetype",
               "isNew", "releasechannel"]
    page_only = F.when(F.col("properties")["pageId"].isNotNull(), F.create_map(F.lit("pageId"), F.col("properties")["pageId"]))
    day_of = lambda millis: F.floor(F.col(millis) / DAY_MS)
    detail = table_stream(spark, data_dir, "detail_log", max_files_per_trigger).where(
        "guid is not null and timestamp is not null").select(*columns).withColumn("properties", page_only)

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        read = lambda table, upto: sinks.read_restarted(session, table, restart_table, "guid", tables[table], upto)
        rows = batch.withColumn("day", day_of("timestamp")).withColumn("batch", F.lit(batch_id).cast("bigint"))
        sinks.replace_days(rows, landed, ("day", "batch"))
        events = session.read.schema(rows.schema).parquet(landed).where(F.col("batch") <= batch_id)
        new = events.where(F.col("batch") == batch_id)

        borders = read(border_table, batch_id - 1)
        restarts = materialize(sessions.restart_points(new, borders))
        reopened = borders.join(restarts.select("guid", "since"), "guid").where("start >= since").select(
            F.explode(F.sequence(day_of("start"), day_of("last_ts"))).alias("day"))
        days = [r.day for r in new.select("day").union(reopened).distinct().collect()]
        context = materialize(sessions.context_since(events.where(F.col("day").isin(days)).select(*columns), restarts))

        start = F.substring_index("splitSessionId", ":", -1).cast("bigint").alias("start")
        for table, changed in ((session_table, traffic.session_summary(context).select("*", start)),
                               (visit_table, traffic.page_visits(context).select("*", start)),
                               (border_table, sessions.session_borders(context)),
                               (restart_table, restarts.select("guid", "since"))):
            sinks.write_keyed_delta(changed, table, batch_id)
        if batch_id % compact_every == compact_every - 1:
            sinks.compact_restarted(session, tables, restart_table, "guid", batch_id)

        by_session = traffic.traffic_multidim(read(session_table, batch_id))
        pages = materialize(traffic.page_stats(read(visit_table, batch_id)))
        by_page = pages.select(F.lit("page").alias("grouping"), "pageId", F.col("pageUv").alias("uv"),
                               F.col("pagePv").alias("pv"), F.col("pageTimeLong").alias("timeLong"), "sessionCnt")
        sinks.write_version(by_session.unionByName(by_page, allowMissingColumns=True), report_table, batch_id)
        for measure in ("pagePv", "pageUv", "pageTimeLong"):
            sinks.write_version(traffic.top_pages(pages, measure), os.path.join(root, "top_pages", measure), batch_id)

    foreach_batch(detail, update, os.path.join(root, "_checkpoint"))
    columns = [c.split()[0] for c in TRAFFIC_REPORT_DDL.split(", ")]
    return sinks.read_latest(spark, report_table, TRAFFIC_REPORT_DDL).select(*columns)


# ---- product views -----------------------------------------------------------------------

def live_product_views(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Product views with their category's name and description as they are when a view is processed.

    Each batch reads the category table again; rows already written stay as they are.
    """
    root = job_dir(spark, "live_product_views", data_dir)
    out = os.path.join(root, "views")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        rows = product_lookup_join(batch, read_table(batch.sparkSession, data_dir, "product_category"))
        rows.write.mode("overwrite").parquet(os.path.join(out, f"batch={batch_id}"))

    foreach_batch(table_stream(spark, data_dir, "product_views", max_files_per_trigger), enrich, os.path.join(root, "_checkpoint"))
    return sinks.read_stored(spark, out, VIEW_DDL)


# ---- raw log messages --------------------------------------------------------------------

def live_log_etl(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                 compact_every: int = 8) -> DataFrame:
    """Raw JSON messages to stored and published detail rows, with identity and geography.

    Devices and accounts are bound in the order of ``msg_id``, the order of the topic, so the
    result doesn't depend on where batches end.  Each batch writes its detail rows by day, the
    same rows as JSON messages, and the coordinates of unknown cells, longitude first.
    """
    root = job_dir(spark, "live_log_etl", data_dir)
    devices_path, accounts_path, first_seen_path, detail_path, messages_path, unknown_path = (
        os.path.join(root, name) for name in ("devices", "accounts", "first_seen", "detail", "messages", "unknown_gps"))
    members = read_table(spark, data_dir, "members")
    cells = materialize(geo.geo_dict_build(read_table(spark, data_dir, "areas")))
    clean = cleaning.clean_events(parse_log_messages(table_stream(spark, data_dir, "log_lines", max_files_per_trigger)))
    tables = [(devices_path, ["deviceid"], DEVICE_STATE_DDL), (accounts_path, ["deviceid", "account"], ACCOUNT_STATE_DDL),
              (first_seen_path, ["msg_id"], FIRST_SEEN_DDL)]

    def resolve(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        events = materialize(batch)
        devices, accounts, first_seen = (
            sinks.read_keyed_state(session, path, keys, ddl, upto=batch_id - 1) for path, keys, ddl in tables)
        # The place in the topic stands for the time, and firstAccessTime names a device's first message.  Places
        # start at 1, since 0 says that a user has no first access.
        place = F.col("msg_id") + 1
        ordered = events.select(F.col("msg_id").alias("seq"), "deviceid", "account", place.alias("timestamp"))
        resolved, changed_devices, changed_accounts = resolve_with_state(ordered, members, devices, accounts)
        resolved, changed_devices = materialize(resolved), materialize(changed_devices)
        new_first = events.join(changed_devices.select((F.col("temp_fat") - 1).alias("msg_id")), "msg_id", "left_semi").select(
            "msg_id", "timestamp")
        times = first_seen.unionByName(new_first).select(
            place.alias("first_message"), F.col("timestamp").alias("first_time"))
        identity = resolved.select(F.col("seq").alias("msg_id"), "account", "guid", "registerTime",
                                   F.col("firstAccessTime").alias("first_message")).join(times, "first_message", "left").select(
            "msg_id", "account", "guid", "registerTime", F.coalesce("first_time", F.lit(0)).alias("firstAccessTime"))
        flagged = cleaning.flag_new_visitor(events.drop("account").join(identity, "msg_id"))
        placed = materialize(geo.geo_enrich(cleaning.derive_dw_date(flagged), cells).withColumn(
            "propsJson", sorted_map_json(F.col("properties"))))

        number = F.lit(batch_id).cast("bigint").alias("batch")
        detail = placed.select(*LIVE_DETAIL_COLUMNS)
        sinks.replace_days(detail.select("*", number), detail_path, ("dw_date", "batch"))
        sinks.replace_days(sinks.json_messages(detail).select("value", number), messages_path, ("batch",))
        unknown = geo.unknown_gps_split(placed.withColumnRenamed("msg_id", "seq"))
        sinks.replace_days(unknown.select("*", number), unknown_path, ("batch",))
        for (path, keys, ddl), changed in zip(tables, (changed_devices, changed_accounts, new_first)):
            sinks.write_keyed_delta(changed, path, batch_id)
            if batch_id % compact_every == compact_every - 1:
                sinks.compact_keyed_state(session, path, keys, ddl, batch_id)

    foreach_batch(clean, resolve, os.path.join(root, "_checkpoint"))
    texts = {"msg_id": "BIGINT", "latitude": "DOUBLE", "longitude": "DOUBLE", "timestamp": "BIGINT", "guid": "BIGINT",
             "registerTime": "BIGINT", "firstAccessTime": "BIGINT", "isNew": "INT"}
    ddl = ", ".join(f"{c} {texts.get(c, 'STRING')}" for c in LIVE_DETAIL_COLUMNS)
    return sinks.read_stored(spark, detail_path, ddl)


# ---- DuckDB reference SQL ---------------------------------------------------------------

LIVE_ORDER_REPORTS_SQL = f"""
SELECT 'total' AS grouping, window_start, window_end, NULL::INT AS pay_type, NULL::INT AS product_category_id,
       order_cnt, order_amt
FROM ({HOP_ORDERS_SQL}) t
UNION ALL SELECT 'pay_type', window_start, window_end, pay_type, NULL, order_cnt, order_amt
FROM ({HOP_ORDERS_BY_PAY_TYPE_SQL}) p
UNION ALL SELECT 'category', window_start, window_end, pay_type, product_category_id, order_cnt, order_amt
FROM ({HOP_ORDERS_BY_CATEGORY_SQL}) c"""

LIVE_TRAFFIC_REPORTS_SQL = f"""
SELECT grouping, releaseChannel, isNew, deviceType, province, city, region, NULL AS pageId, uv, pv, timeLong, sessionCnt
FROM ({TRAFFIC_MULTIDIM_SQL}) m
UNION ALL SELECT 'page', NULL, NULL, NULL, NULL, NULL, NULL, pageId, pageUv, pagePv, pageTimeLong, sessionCnt
FROM ({PAGE_STATS_SQL}) p"""
