"""Order analytics over change logs: joins, sliding-window totals, running totals, top-n."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.operators.windows import sliced_hop
from clickhaven.schemas import ORDER_COLUMNS, ORDER_ITEM_COLUMNS
from clickhaven.session import materialize
from clickhaven.sources.changelog import current_state, inserts_only


def current_orders(order_changes: DataFrame) -> DataFrame:
    return current_state(order_changes, "id", ORDER_COLUMNS)


def current_order_items(item_changes: DataFrame) -> DataFrame:
    return current_state(item_changes, "id", ORDER_ITEM_COLUMNS)


def inserted_lines_with_orders(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
    """Inserted lines joined to inserted orders on ``order_id = id`` (no time bound).

    Both sides grow with the data, so this is a shuffle join on the order id; adaptive
    execution turns it into a broadcast only when a side is measured small.
    """
    orders = inserts_only(order_changes).select(
        "id", "pay_type", "create_time", F.col("amount").alias("order_amount"))
    lines = inserts_only(item_changes).select(
        F.col("id").alias("item_id"), "order_id", "product_id", "product_category_id",
        "quantity", "price", "coupon_amount")
    return lines.join(orders, lines.order_id == orders.id, "inner").drop("order_id")


def order_item_join(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
    return inserted_lines_with_orders(order_changes, item_changes).select(
        "id", "pay_type", "product_id", "product_category_id", "quantity", "price")


def order_item_window_join(order_changes: DataFrame, item_changes: DataFrame,
                           size: str = "5 seconds") -> DataFrame:
    """Inserted orders and lines whose changes fall in the same tumbling window."""
    orders = (inserts_only(order_changes)
              .select("id", "amount", F.window("change_time", size).alias("w")))
    lines = (inserts_only(item_changes)
             .select(F.col("id").alias("item_id"), "order_id", "product_id", "quantity",
                     F.window("change_time", size).alias("w2")))
    joined = lines.join(orders, (lines.order_id == orders.id) & (lines.w2 == orders.w), "inner")
    return joined.select("id", "amount", "item_id", "product_id", "quantity",
                         F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"))


def _window_cols() -> list[Column]:
    return [F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end")]


def hop_orders(order_changes: DataFrame, size: str = "1 hour", slide: str = "10 minutes",
               time_col: str = "create_time") -> DataFrame:
    """Count and value of inserted orders per sliding window; later changes never count."""
    orders = inserts_only(order_changes)
    return (sliced_hop(orders, time_col, size, slide, [],
                       [F.count("*").alias("_n"), F.sum("amount").alias("_amt")],
                       [F.sum("_n").alias("order_cnt"), F.sum("_amt").alias("order_amt")])
            .select(*_window_cols(), "order_cnt", "order_amt"))


def hop_orders_by_pay_type(order_changes: DataFrame, size: str = "1 hour", slide: str = "10 minutes",
                           time_col: str = "create_time") -> DataFrame:
    orders = inserts_only(order_changes)
    return (sliced_hop(orders, time_col, size, slide, ["pay_type"],
                       [F.count("*").alias("_n"), F.sum("amount").alias("_amt")],
                       [F.sum("_n").alias("order_cnt"), F.sum("_amt").alias("order_amt")])
            .select(*_window_cols(), "pay_type", "order_cnt", "order_amt"))


def hop_orders_by_category(order_changes: DataFrame, item_changes: DataFrame,
                           size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    return category_windows(inserted_lines_with_orders(order_changes, item_changes), size, slide)


def category_windows(lines: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Per payment type and category: distinct orders and ``sum(quantity * price)`` of joined lines.

    An order counts once in a window, at its first line there: where its line before lies in an
    earlier slice than the window's first.  So slices hold numbers of orders, and no order ids
    are credited to windows.
    """
    keys = ["pay_type", "product_category_id"]
    timed = lines.filter(F.col("create_time").isNotNull()).withColumn("_at", F.window("create_time", slide).start)
    before = F.lag("_at").over(Window.partitionBy(*keys, "id").orderBy("create_time"))
    first_there = F.col("_before").isNull() | (F.col("_before") < F.col("_ws"))
    return (sliced_hop(timed.withColumn("_before", before), "create_time", size, slide, keys,
                       [F.sum(F.col("quantity") * F.col("price")).alias("_amt"), F.count("id").alias("_n")],
                       [F.sum(F.when(first_there, F.col("_n")).otherwise(0)).alias("order_cnt"),
                        F.sum("_amt").alias("order_amt")],
                       slice_keys=["_before"])
            .select(*_window_cols(), *keys, "order_cnt", "order_amt"))


def _hop_top(lines: DataFrame, by: str, measure: Column, name: str, n: int,
             size: str, slide: str) -> DataFrame:
    """Top ``n`` values of ``by`` per sliding window by a summed ``measure``."""
    totals = sliced_hop(lines, "create_time", size, slide, [by], [measure.alias("_part")],
                        [F.sum("_part").alias(name)])
    w = Window.partitionBy("w").orderBy(F.col(name).desc_nulls_last(), F.col(by).asc_nulls_first())
    return (totals.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
            .select(*_window_cols(), by, name, F.col("rn").cast("int").alias("rn")))


def hop_top_by_quantity(order_changes: DataFrame, item_changes: DataFrame, by: str = "product_category_id",
                        n: int = 5, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    lines = inserted_lines_with_orders(order_changes, item_changes)
    return _hop_top(lines, by, F.sum("quantity").cast("bigint"), "quantity", n, size, slide)


def hop_top_by_amount(order_changes: DataFrame, item_changes: DataFrame, by: str = "product_category_id",
                      n: int = 5, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    lines = inserted_lines_with_orders(order_changes, item_changes)
    return _hop_top(lines, by, F.sum(F.col("quantity") * F.col("price")), "amount", n, size, slide)


def hop_top_by_coupon(order_changes: DataFrame, item_changes: DataFrame, by: str = "product_id",
                      n: int = 10, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    lines = inserted_lines_with_orders(order_changes, item_changes)
    return _hop_top(lines, by, F.sum("coupon_amount"), "coupon", n, size, slide)


def orders_today(order_changes: DataFrame, as_of=None) -> DataFrame:
    """Count and value of current orders created on ``as_of`` (default: latest creation day).

    Reads the current state, so updates and deletes do count here.
    """
    current = current_orders(order_changes)
    day = F.to_date(F.col("create_time"))
    if as_of is None:
        # One pass: totals per creation day (a small table), then the latest day's row.
        per_day = current.groupBy(day.alias("_day")).agg(
            F.count("*").alias("order_cnt"), F.sum("amount").alias("order_amt"))
        latest = per_day.orderBy(F.col("_day").desc()).limit(1)
        # A global aggregate over that (at most one) row keeps the report at one row even
        # when there are no current orders.
        return latest.agg(F.coalesce(F.sum("order_cnt"), F.lit(0)).cast("bigint").alias("order_cnt"),
                          F.sum("order_amt").alias("order_amt"))
    return current.filter(day == F.lit(as_of).cast("date")).agg(
        F.count("*").alias("order_cnt"), F.sum("amount").alias("order_amt"))


def orders_by_pay_type(order_changes: DataFrame) -> DataFrame:
    return (current_orders(order_changes).groupBy("pay_type")
            .agg(F.count("*").alias("order_cnt"), F.sum("amount").alias("order_amt")))


def orders_by_category(item_changes: DataFrame) -> DataFrame:
    return (current_order_items(item_changes).groupBy("product_category_id")
            .agg(F.countDistinct("order_id").alias("order_cnt"),
                 F.sum(F.col("quantity") * F.col("price")).alias("order_amt")))


def bought_together(order_changes: DataFrame, item_changes: DataFrame) -> DataFrame:
    """Pairs of products in the same current order: how many orders hold both, and how many each.

    Lines are reduced to distinct products per order before they meet, and pairs form within
    an order only.
    """
    orders = current_orders(order_changes).select(F.col("id").alias("order_id"))
    held = materialize(current_order_items(item_changes).where("product_id is not null").select(
        "order_id", "product_id").distinct().join(orders, "order_id", "left_semi"))
    a, b = (held.select("order_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(
        F.count("*").alias("order_cnt"))
    for x in "ab":
        pairs = pairs.join(held.groupBy(F.col("product_id").alias(f"product_{x}")).agg(
            F.count("*").alias(f"order_cnt_{x}")), f"product_{x}")
    return pairs.select("product_a", "product_b", "order_cnt", "order_cnt_a", "order_cnt_b")
