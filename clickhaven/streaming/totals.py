"""Live totals that late, repeated and updated rows correct instead of distorting."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.operators import actions
from clickhaven.plans.actions import CUMULATE_UV_SQL, TOP_USERS_PER_CHANNEL_SQL
from clickhaven.plans.orders import ORDER_CURRENT_STATE_SQL, ORDERS_BY_CATEGORY_SQL
from clickhaven.session import job_dir, materialize
from clickhaven.sources import sinks
from clickhaven.sources.actions import parse_actions
from clickhaven.sources.changelog import STATE_OPS
from clickhaven.streaming.replaced import beside_stored, replaced_rows, store
from clickhaven.streaming.runner import foreach_batch, table_stream

GROUPS = ["grouping", "order_date", "pay_type", "product_category_id"]
ORDER_TOTALS_DDL = ("grouping STRING, order_date DATE, pay_type INT, product_category_id INT, n_rows BIGINT, order_cnt BIGINT, "
                    "n_amounts BIGINT, amount BIGINT")
LINES_DDL = "product_category_id INT, order_id BIGINT, lines BIGINT"
TOP_USERS_DDL = "channel STRING, guid BIGINT, sum_actiontime BIGINT, rn INT"
LIST_CHANGES_DDL = "change STRING, channel STRING, guid BIGINT, sum_actiontime BIGINT, rn INT, batch BIGINT"


# ---- orders ------------------------------------------------------------------------------

def millionths(amount: Column) -> Column:
    """Money as a whole number: sums of these lose nothing when a part is taken back."""
    return F.round(amount * 1_000_000).cast("long")


def live_order_totals(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Count and value of current orders per day, payment type and category, while orders change.

    An update takes the order's old values out of the totals and adds the new ones; a delete only
    takes out.  Old values come from a stored table of current orders and lines, which each batch
    joins with its own changes.  A category counts orders, not lines: a second table holds the number
    of lines that each order has in it.  The totals are written after every batch with changes.
    """
    root = job_dir(spark, "live_order_totals", data_dir)
    by_order, by_category, orders_path, lines_path, counts_path = (
        os.path.join(root, x) for x in ("orders", "categories", "current_orders", "current_lines", "lines_of_orders"))

    def current(table: str, *values: Column) -> DataFrame:
        changes = table_stream(spark, data_dir, table, max_files_per_trigger).where(F.col("op").isin(*STATE_OPS))
        return changes.select("id", F.col("seq").alias("rank"), F.when(F.col("op") != "-D", F.struct(*values)).alias("value"))

    def add_orders(batch: DataFrame, batch_id: int) -> None:
        rows = replaced_rows(batch, ["id"], orders_path, batch_id).select("sign", "value.*")
        signed = rows.select(
            "order_date", "pay_type", F.col("sign").alias("n_rows"), F.col("sign").alias("order_cnt"),
            F.when(F.col("amount").isNotNull(), F.col("sign")).alias("n_amounts"), (F.col("sign") * F.col("amount")).alias("amount"))
        _add(signed.drop("pay_type").withColumn("grouping", F.lit("day")).unionByName(
            signed.drop("order_date").withColumn("grouping", F.lit("pay_type")), allowMissingColumns=True), by_order, batch_id)

    def add_lines(batch: DataFrame, batch_id: int) -> None:
        rows = replaced_rows(batch, ["id"], lines_path, batch_id).select("sign", "value.*")
        keys = ["product_category_id", "order_id"]
        moved = rows.groupBy(*keys).agg(
            F.sum("sign").alias("n_rows"), F.sum(F.when(F.col("amount").isNotNull(), F.col("sign"))).alias("n_amounts"),
            F.sum(F.col("sign") * F.col("amount")).alias("amount"))
        before = F.coalesce("old.lines", F.lit(0))
        counted = store(beside_stored(moved, counts_path, keys, LINES_DDL, batch_id).select(
            *keys, (before + F.col("n_rows")).alias("lines"), before.alias("before"), "n_rows", "n_amounts", "amount"),
            counts_path, keys, LINES_DDL, batch_id)
        orders = F.when(F.col("order_id").isNotNull(), (F.col("lines") > 0).cast("int") - (F.col("before") > 0).cast("int"))
        _add(counted.select(F.lit("category").alias("grouping"), "product_category_id", "n_rows", orders.alias("order_cnt"),
                            "n_amounts", "amount"), by_category, batch_id)

    foreach_batch(current("order_changes", F.to_date("create_time").alias("order_date"), "pay_type",
                          millionths(F.col("amount")).alias("amount")), add_orders, os.path.join(by_order, "_checkpoint"))
    foreach_batch(current("order_item_changes", F.col("order_id"), F.col("product_category_id"),
                          millionths(F.col("quantity") * F.col("price")).alias("amount")),
                  add_lines, os.path.join(by_category, "_checkpoint"))

    found = sinks.read_latest(spark, by_order, ORDER_TOTALS_DDL).unionByName(
        sinks.read_latest(spark, by_category, ORDER_TOTALS_DDL))
    return found.select(*GROUPS, "order_cnt", F.when(F.col("n_amounts") > 0, F.col("amount") / 1_000_000).alias("order_amt"))


def _add(signed: DataFrame, path: str, batch_id: int) -> None:
    """The next version of the totals; a group whose last row has gone is left out."""
    before = sinks.read_latest(signed.sparkSession, path, ORDER_TOTALS_DDL, before=batch_id)
    measures = [c for c in before.columns if c not in GROUPS]
    both = before.unionByName(signed, allowMissingColumns=True)
    sums = both.groupBy(*GROUPS).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures))
    sinks.write_version(sums.where("n_rows > 0"), path, batch_id)


# ---- users with the largest durations ----------------------------------------------------

def live_top_users(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None, n: int = 5,
                   compact_every: int = 8) -> DataFrame:
    """The ``n`` users with the largest total duration per channel, and every change of that list.

    A batch brings the new totals of its own users.  These and the users listed so far decide the new
    list, unless a listed total has fallen: then all stored totals of that channel do.  Changes are
    published below ``changes``, with ``entered``, ``moved``, ``total`` (a new total in the same place)
    or ``left`` (without a rank); ``replay_list`` makes the list from them.
    """
    root = job_dir(spark, "live_top_users", data_dir)
    totals_path, list_path, changes_path = (os.path.join(root, x) for x in ("totals", "list", "changes"))
    keys, totals_ddl = ["channel", "guid"], "channel STRING, guid BIGINT, sum_actiontime BIGINT"
    totals = actions.user_durations(parse_actions(table_stream(spark, data_dir, "action_lines", max_files_per_trigger)))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        sinks.write_keyed_delta(batch, totals_path, batch_id)
        if batch_id % compact_every == compact_every - 1:
            sinks.compact_keyed_state(session, totals_path, keys, totals_ddl, batch_id)
        changed = session.read.schema(totals_ddl).parquet(sinks.version_path(os.path.join(totals_path, "deltas"), batch_id))
        before = sinks.read_latest(session, list_path, TOP_USERS_DDL, before=batch_id)
        candidates = sinks.keyed_table_upsert(before.drop("rn"), changed, keys)
        old, new = before.alias("old"), changed.alias("new")
        same_user = F.expr("old.channel <=> new.channel and old.guid = new.guid")
        fallen = materialize(old.join(new, same_user).where("new.sum_actiontime < old.sum_actiontime").select(
            F.col("old.channel").alias("fallen")).distinct())
        if not fallen.isEmpty():
            stored = sinks.read_keyed_state(session, totals_path, keys, totals_ddl, upto=batch_id)
            candidates = candidates.unionByName(
                stored.join(fallen, F.col("channel").eqNullSafe(F.col("fallen")), "left_semi")).distinct()
        listed = materialize(actions.top_users(candidates, n))
        changes = materialize(_list_changes(before, listed))
        if not changes.isEmpty():
            sinks.write_version(listed, list_path, batch_id)
            sinks.replace_days(changes.withColumn("batch", F.lit(batch_id).cast("long")), changes_path, ("batch",))

    foreach_batch(totals, update, os.path.join(root, "_checkpoint"), "update")
    return sinks.read_latest(spark, list_path, TOP_USERS_DDL).select("channel", "rn", "guid", "sum_actiontime")


def _list_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    old, new = before.alias("old"), after.alias("new")
    both = old.join(new, F.expr("old.channel <=> new.channel and old.guid = new.guid"), "full")
    change = (F.when(F.col("old.rn").isNull(), "entered").when(F.col("new.rn").isNull(), "left")
              .when(F.col("old.rn") != F.col("new.rn"), "moved")
              .when(~F.col("old.sum_actiontime").eqNullSafe(F.col("new.sum_actiontime")), "total"))
    key = lambda c: F.when(F.col("new.rn").isNull(), F.col(f"old.{c}")).otherwise(F.col(f"new.{c}")).alias(c)
    return both.select(change.alias("change"), key("channel"), key("guid"), "new.sum_actiontime", "new.rn").where(
        "change is not null")


def list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All changes of the list that ``live_top_users`` has published."""
    return sinks.read_stored(spark, os.path.join(job_dir(spark, "live_top_users", data_dir), "changes"), LIST_CHANGES_DDL)


def replay_list(changes: DataFrame) -> DataFrame:
    """The list that published changes lead to: each user's latest change, without those who left."""
    latest = changes.groupBy("channel", "guid").agg(F.max_by(F.struct("rn", "sum_actiontime"), "batch").alias("last"))
    return latest.where("last.rn is not null").select("channel", "last.rn", "guid", "last.sum_actiontime")


# ---- visitors since midnight -------------------------------------------------------------

def live_daily_visitors(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                        step_ms: int = 2_000, size_ms: int = 86_400_000) -> DataFrame:
    """Distinct visitors per channel since the start of each period, in steps, corrected by late actions.

    A stored table holds the first step of each user in each period and channel.  An earlier action
    moves that user's step, which changes all counts from there to the old step.  Each batch stores
    its changes of steps by period and rebuilds the report of the periods that it touches from them;
    the report holds a row for each stretch of steps with the same count.
    """
    root = job_dir(spark, "live_daily_visitors", data_dir)
    steps_path, moves_path, report_path = (os.path.join(root, x) for x in ("steps", "moves", "report"))
    moves_ddl = "period BIGINT, channel STRING, k BIGINT, new_uv BIGINT, users BIGINT, batch BIGINT"
    report_ddl = "period BIGINT, channel STRING, k BIGINT, k_last BIGINT, uv BIGINT"
    steps = actions.action_steps(
        parse_actions(table_stream(spark, data_dir, "action_lines", max_files_per_trigger)), step_ms, size_ms)
    # The first step is the one of greatest rank when ranks fall with time.
    keys = ["period", "channel", "guid"]
    ranked = steps.select(*keys, (-F.col("k")).cast("long").alias("rank"), F.struct(
        "period", "channel", "k", F.col("guid").isNotNull().cast("int").alias("counts")).alias("value"))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        rows = replaced_rows(batch, keys, steps_path, batch_id).select("sign", "value.*")
        moved = rows.groupBy("period", "channel", "k").agg(
            F.sum(F.col("sign") * F.col("counts")).alias("new_uv"), F.sum("sign").alias("users"))
        sinks.replace_days(moved.withColumn("batch", F.lit(batch_id).cast("long")), moves_path, ("period", "batch"))
        stored = sinks.read_stored(session, moves_path, moves_ddl).where(F.col("batch") <= batch_id)
        touched = [r.period for r in stored.where(F.col("batch") == batch_id).select("period").distinct().collect()]
        if touched:
            present = stored.where(F.col("period").isin(touched)).groupBy("period", "channel", "k").agg(
                F.sum("new_uv").alias("new_uv"), F.sum("users").alias("users")).where("users > 0").drop("users")
            sinks.replace_days(actions.uv_stretches(present, size_ms // step_ms), report_path, ("period",))

    foreach_batch(ranked, update, os.path.join(root, "_checkpoint"))
    return actions.uv_by_step(sinks.read_stored(spark, report_path, report_ddl), step_ms, size_ms)


# ---- DuckDB reference SQL ---------------------------------------------------------------

LIVE_ORDER_TOTALS_SQL = f"""
WITH cur AS ({ORDER_CURRENT_STATE_SQL})
SELECT 'day' AS grouping, CAST(create_time AS DATE) AS order_date, NULL::INT AS pay_type, NULL::INT AS product_category_id,
       count(*) AS order_cnt, sum(amount) AS order_amt
FROM cur GROUP BY CAST(create_time AS DATE)
UNION ALL SELECT 'pay_type', NULL, pay_type, NULL, count(*), sum(amount) FROM cur GROUP BY pay_type
UNION ALL SELECT 'category', NULL, NULL, product_category_id, order_cnt, order_amt FROM ({ORDERS_BY_CATEGORY_SQL}) c"""

LIVE_TOP_USERS_SQL = f"SELECT channel, rn, guid, sum_actiontime FROM ({TOP_USERS_PER_CHANNEL_SQL}) t"
LIVE_DAILY_VISITORS_SQL = CUMULATE_UV_SQL
