"""Visits and orders seen together: sales per channel and profiles of members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions.time import millis_to_date
from clickhaven.operators.scans import Running, chunked_running
from clickhaven.session import materialize


def last_visit_before_order(visits: DataFrame, orders: DataFrame) -> DataFrame:
    """Every order with the channel of its member's latest visit at or before its creation.

    Visits and orders share one ordered scan per member, in which each order looks back to the
    visit before it, so a member with a large share of all visits is spread over many tasks.
    ``visit`` is a struct that holds the channel, or null if there was no visit.
    """
    visit = visits.select(F.col("guid").alias("member_id"), F.col("timestamp").alias("ts"), F.lit(False).alias("is_order"),
                          "seq", F.struct("releasechannel").alias("seen"), F.lit(None).cast("double").alias("amount"))
    order = orders.select("member_id", F.unix_millis(F.col("create_time").cast("timestamp")).alias("ts"),
                          F.lit(True).alias("is_order"), F.col("id").alias("seq"),
                          F.lit(None).cast(visit.schema["seen"].dataType).alias("seen"), "amount")
    # At one time visits come before orders, so that an order finds the greatest seq among them.
    placed = chunked_running(visit.unionByName(order), ["member_id"], ["ts", "is_order", "seq"], "ts",
                             [Running("visit", "last", F.col("seen"))]).where("is_order")
    # The scan leaves out orders without a member or a time; no visit can precede them.
    unplaced = order.where("member_id is null or ts is null").withColumn("visit", F.col("seen"))
    return placed.unionByName(unplaced).select("member_id", "amount", "visit")


def channel_sales(detail: DataFrame, orders: DataFrame) -> DataFrame:
    """Visitors, buyers, orders and sales per release channel.

    An order counts for the channel that its member used last before it.  Orders without such
    a visit share one row with ``credited`` false.
    """
    visits = detail.where("guid is not null").select("seq", "guid", "timestamp", "releasechannel")
    nothing = F.lit(None)
    visitors = visits.select(F.lit(True).alias("credited"), "releasechannel", "guid").distinct().select(
        "*", nothing.cast("bigint").alias("member_id"), F.lit(0).alias("is_order"), nothing.cast("double").alias("amount"))
    sales = last_visit_before_order(visits, orders).select(
        F.col("visit").isNotNull().alias("credited"), F.col("visit.releasechannel").alias("releasechannel"),
        nothing.cast("bigint").alias("guid"), "member_id", F.lit(1).alias("is_order"), "amount")
    return visitors.unionByName(sales).groupBy("credited", "releasechannel").agg(
        F.countDistinct("guid").alias("uv"), F.countDistinct("member_id").alias("buyerCnt"),
        F.sum("is_order").cast("bigint").alias("order_cnt"), F.sum("amount").alias("order_amt"))


def member_profile(members: DataFrame, detail: DataFrame, sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per member with activity, sessions and orders; all are summed up before they meet.

    ``sessions`` are those of :func:`clickhaven.operators.traffic.session_summary`.
    """
    day = millis_to_date(F.col("timestamp"))
    activity = detail.where("guid is not null").groupBy("guid").agg(
        F.countDistinct(day).alias("activeDays"), F.max("timestamp").alias("lastActiveTime"))
    visited = sessions.groupBy("guid").agg(
        F.count("*").alias("sessionCnt"), F.sum("sessionTimeLong").alias("timeLong"))
    bought = orders.where("member_id is not null").groupBy(F.col("member_id").alias("guid")).agg(
        F.count("*").alias("order_cnt"), F.sum("amount").alias("order_amt"), F.max("create_time").alias("lastOrderTime"))
    known = members.select(F.col("id").alias("guid"), "account", F.col("create_time").alias("registerTime"))
    joined = known.join(activity, "guid", "left").join(visited, "guid", "left").join(bought, "guid", "left")
    counted = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return joined.select("guid", "account", "registerTime", counted("activeDays"), "lastActiveTime", counted("sessionCnt"),
                         counted("timeLong"), counted("order_cnt"), "order_amt", "lastOrderTime")


def conversion_funnel(context: DataFrame) -> DataFrame:
    """Sessions per channel that view a page, then fill the cart, then submit an order.

    ``context`` is that of :func:`clickhaven.operators.sessions.session_context`.  A cart counts after
    the session's first page, and leads to an order if it comes before the session's last one, so
    only cart events meet their session again, in one join.
    """
    session, at = ["guid", "splitSessionId"], F.struct("ts", "seq")
    events = materialize(context.select(*session, "ts", "seq", "eventid", "releaseChannel", "b_ts", "b_seq"))
    summary = events.groupBy(*session).agg(
        F.min_by("releaseChannel", F.struct("b_ts", "b_seq")).alias("releaseChannel"),
        F.min(F.when(F.col("eventid") == "pageload", at)).alias("first_page"),
        F.max(F.when(F.col("eventid") == "submit_order", at)).alias("last_order"))
    carts = events.where("eventid = 'addcart'").select(*session, at.alias("cart"))
    ordered = F.when(F.col("cart") > F.col("first_page"), F.coalesce(F.col("cart") < F.col("last_order"), F.lit(False)))
    sessions = summary.join(carts, session, "left").groupBy(*session, "releaseChannel", "first_page").agg(
        F.max(ordered).alias("ordered"))
    return sessions.groupBy("releaseChannel").agg(
        F.count("*").alias("sessionCnt"), F.count("first_page").alias("viewCnt"), F.count("ordered").alias("cartCnt"),
        F.count_if("ordered").alias("submitCnt"))
