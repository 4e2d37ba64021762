"""Order jobs over the order and order-line change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.operators import orders
from clickhaven.sources.changelog import inserts_only
from clickhaven.sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_changes")


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_item_changes")


def cdc_inserts_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted orders only, each change once."""
    return inserts_only(_orders(spark, data_dir)).drop("op")


def order_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order table described by the order change log."""
    return orders.current_orders(_orders(spark, data_dir))


def order_item_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current order-line table described by the line change log."""
    return orders.current_order_items(_items(spark, data_dir))


def order_item_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted orders joined with their inserted lines (no time bound)."""
    return orders.order_item_join(_orders(spark, data_dir), _items(spark, data_dir))


def order_item_window_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inserted orders and lines whose changes fall in the same tumbling window."""
    return orders.order_item_window_join(_orders(spark, data_dir), _items(spark, data_dir))


def hop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value of inserted orders per sliding window; later changes never count."""
    return orders.hop_orders(_orders(spark, data_dir))


def hop_orders_by_pay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and value of inserted orders per payment type and sliding window."""
    return orders.hop_orders_by_pay_type(_orders(spark, data_dir))


def hop_orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders and purchase amount per payment type, category and sliding window."""
    return orders.hop_orders_by_category(_orders(spark, data_dir), _items(spark, data_dir))


def hop_top_by_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five categories by units sold per sliding hour, every ten minutes."""
    return orders.hop_top_by_quantity(_orders(spark, data_dir), _items(spark, data_dir))


def hop_top_by_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five categories by purchase amount per sliding hour, every ten minutes."""
    return orders.hop_top_by_amount(_orders(spark, data_dir), _items(spark, data_dir))


def hop_top_by_coupon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten products by coupon discount per sliding hour, every ten minutes."""
    return orders.hop_top_by_coupon(_orders(spark, data_dir), _items(spark, data_dir))


def orders_today(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Count and value of current orders created on ``as_of`` (default: latest creation day)."""
    return orders.orders_today(_orders(spark, data_dir), as_of)


def orders_by_pay_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and value of current orders per payment type."""
    return orders.orders_by_pay_type(_orders(spark, data_dir))


def orders_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running distinct orders and purchase amount per category over current lines."""
    return orders.orders_by_category(_items(spark, data_dir))


def order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three sliding-window reports in one long table; ``report`` names each one."""
    o, i = _orders(spark, data_dir), _items(spark, data_dir)
    total = orders.hop_orders(o).select(
        F.lit("hop_orders").alias("report"), "window_start", "window_end",
        F.lit(None).cast("int").alias("pay_type"), F.lit(None).cast("int").alias("product_category_id"),
        "order_cnt", "order_amt")
    by_pay = orders.hop_orders_by_pay_type(o).select(
        F.lit("hop_orders_by_pay_type").alias("report"), "window_start", "window_end", "pay_type",
        F.lit(None).cast("int").alias("product_category_id"), "order_cnt", "order_amt")
    by_cat = orders.hop_orders_by_category(o, i).select(
        F.lit("hop_orders_by_category").alias("report"), "window_start", "window_end", "pay_type",
        "product_category_id", "order_cnt", "order_amt")
    return total.unionByName(by_pay).unionByName(by_cat)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that current orders hold together, and in how many orders."""
    return orders.bought_together(read_table(spark, data_dir, "order_changes"), read_table(spark, data_dir, "order_item_changes"))


# ---- DuckDB reference SQL ---------------------------------------------------------------

INSERTED_CTE = """
WITH ins AS (SELECT DISTINCT ON (seq) * FROM order_changes WHERE op = '+I' ORDER BY seq),
items AS (SELECT DISTINCT ON (seq) * FROM order_item_changes WHERE op = '+I' ORDER BY seq)
"""

CDC_INSERTS_ONLY_SQL = INSERTED_CTE + """
SELECT seq, change_time, id, member_id, amount, pay_type, order_source, order_status, create_time, update_time
FROM ins"""

ORDER_CURRENT_STATE_SQL = """
SELECT id, s.member_id, s.amount, s.pay_type, s.order_source, s.order_status, s.create_time, s.update_time
FROM (SELECT id, arg_max({'op': op, 'member_id': member_id, 'amount': amount, 'pay_type': pay_type,
                          'order_source': order_source, 'order_status': order_status,
                          'create_time': create_time, 'update_time': update_time}, seq) AS s
      FROM order_changes WHERE op IN ('+I', '+U', '-D') GROUP BY id) t
WHERE s.op <> '-D'"""

ORDER_ITEM_CURRENT_STATE_SQL = """
SELECT id, s.order_id, s.product_id, s.price, s.quantity, s.coupon_amount, s.product_category_id
FROM (SELECT id, arg_max({'op': op, 'order_id': order_id, 'product_id': product_id, 'price': price,
                          'quantity': quantity, 'coupon_amount': coupon_amount,
                          'product_category_id': product_category_id}, seq) AS s
      FROM order_item_changes WHERE op IN ('+I', '+U', '-D') GROUP BY id) t
WHERE s.op <> '-D'"""

ORDER_ITEM_JOIN_SQL = INSERTED_CTE + """
SELECT o.id, o.pay_type, i.product_id, i.product_category_id, i.quantity, i.price
FROM items i JOIN ins o ON i.order_id = o.id"""

ORDER_ITEM_JOIN_STREAM_SQL = INSERTED_CTE + """
SELECT o.id, o.pay_type, o.create_time, i.product_id, i.product_category_id, i.quantity, i.price
FROM items i JOIN ins o ON i.order_id = o.id"""

ORDER_ITEM_WINDOW_JOIN_SQL = INSERTED_CTE + """
, o AS (SELECT *, epoch_ms(change_time) // 5000 AS w FROM ins),
  l AS (SELECT *, epoch_ms(change_time) // 5000 AS w FROM items)
SELECT o.id, o.amount, l.id AS item_id, l.product_id, l.quantity,
       make_timestamp(o.w * 5000 * 1000) AS window_start, make_timestamp((o.w + 1) * 5000 * 1000) AS window_end
FROM l JOIN o ON l.order_id = o.id AND l.w = o.w"""

_HOP = """
, hop AS (
    SELECT x.*, (epoch_ms(x.create_time) // 600000 - k) * 600000 AS ws
    FROM {src} x, range(0, 6) r(k) WHERE x.create_time IS NOT NULL
)"""

HOP_ORDERS_SQL = INSERTED_CTE + _HOP.format(src="ins") + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS order_cnt, sum(amount) AS order_amt
FROM hop GROUP BY ws"""

HOP_ORDERS_BY_PAY_TYPE_SQL = INSERTED_CTE + _HOP.format(src="ins") + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       pay_type, count(*) AS order_cnt, sum(amount) AS order_amt
FROM hop GROUP BY ws, pay_type"""

LINES_CTE = INSERTED_CTE + """
, lines AS (
    SELECT o.id, o.pay_type, o.create_time, i.product_id, i.product_category_id, i.quantity, i.price,
           i.coupon_amount
    FROM items i JOIN ins o ON i.order_id = o.id
)"""

HOP_ORDERS_BY_CATEGORY_SQL = LINES_CTE + _HOP.format(src="lines") + """
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       pay_type, product_category_id, count(DISTINCT id) AS order_cnt, sum(quantity * price) AS order_amt
FROM hop GROUP BY ws, pay_type, product_category_id"""


def _hop_top_sql(by: str, measure: str, name: str, n: int) -> str:
    return LINES_CTE + _HOP.format(src="lines") + f"""
, totals AS (SELECT ws, {by}, {measure} AS {name} FROM hop GROUP BY ws, {by}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY {name} DESC NULLS LAST,
                                        {by} ASC NULLS FIRST)::INT AS rn FROM totals)
SELECT make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       {by}, {name}, rn FROM ranked WHERE rn <= {n}"""


HOP_TOP_BY_QUANTITY_SQL = _hop_top_sql("product_category_id", "sum(quantity)::BIGINT", "quantity", 5)
HOP_TOP_BY_AMOUNT_SQL = _hop_top_sql("product_category_id", "sum(quantity * price)", "amount", 5)
HOP_TOP_BY_COUPON_SQL = _hop_top_sql("product_id", "sum(coupon_amount)", "coupon", 10)

CURRENT_ORDERS_CTE = "WITH cur AS (" + ORDER_CURRENT_STATE_SQL + ")\n"

ORDERS_TODAY_SQL = CURRENT_ORDERS_CTE + """
SELECT count(*) AS order_cnt, sum(amount) AS order_amt FROM cur
WHERE CAST(create_time AS DATE) = (SELECT max(CAST(create_time AS DATE)) FROM cur)"""

ORDERS_BY_PAY_TYPE_SQL = CURRENT_ORDERS_CTE + """
SELECT pay_type, count(*) AS order_cnt, sum(amount) AS order_amt FROM cur GROUP BY pay_type"""

ORDERS_BY_CATEGORY_SQL = "WITH cur AS (" + ORDER_ITEM_CURRENT_STATE_SQL + """)
SELECT product_category_id, count(DISTINCT order_id) AS order_cnt, sum(quantity * price) AS order_amt
FROM cur GROUP BY product_category_id"""


BOUGHT_TOGETHER_SQL = "WITH cur AS (" + ORDER_CURRENT_STATE_SQL + "), lines AS (" + ORDER_ITEM_CURRENT_STATE_SQL + """),
held AS (SELECT DISTINCT order_id, product_id FROM lines WHERE product_id IS NOT NULL AND order_id IN (SELECT id FROM cur)),
single AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_cnt,
       any_value(x.n) AS order_cnt_a, any_value(y.n) AS order_cnt_b
FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN single x ON x.product_id = a.product_id JOIN single y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""
