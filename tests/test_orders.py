"""Order reports over change logs: the worked example, updates and deletes."""

import datetime as dt
import re

from clickhaven.operators import orders

ORDER_DDL = ("seq BIGINT, op STRING, change_time TIMESTAMP, id BIGINT, member_id BIGINT, amount DOUBLE, "
             "pay_type INT, order_source INT, order_status INT, create_time TIMESTAMP_NTZ, update_time TIMESTAMP_NTZ")
ITEM_DDL = ("seq BIGINT, op STRING, change_time TIMESTAMP, id BIGINT, order_id BIGINT, product_id BIGINT, "
            "price DOUBLE, quantity INT, coupon_amount DOUBLE, product_category_id INT")
T = dt.datetime(2026, 3, 2, 10, 5)


def frames(spark):
    o = [(1, "+I", T, 1, 9, 100.0, 1, 0, 0, T, T), (2, "+I", T, 2, 9, 200.0, 2, 0, 0, T, T),
         (2, "+I", T, 2, 9, 200.0, 2, 0, 0, T, T),                       # repeated delivery
         (3, "-U", T, 1, 9, 100.0, 1, 0, 0, T, T), (4, "+U", T, 1, 9, 120.0, 1, 0, 1, T, T),
         (5, "-D", T, 2, 9, 200.0, 2, 0, 0, T, T), (6, "-D", T, 77, 9, 1.0, 1, 0, 0, T, T)]
    lines = [(1, 1, 1, 1, 50.0), (1, 2, 2, 2, 20.0), (1, 3, 1, 3, 30.0),
             (2, 4, 2, 1, 50.0), (2, 2, 1, 3, 30.0), (2, 3, 1, 2, 20.0), (99, 5, 1, 1, 1.0)]
    items = [(10 + i, "+I", T, 100 + i, oid, pid, price, qty, None, cat)
             for i, (oid, pid, cat, qty, price) in enumerate(lines)]
    return spark.createDataFrame(o, ORDER_DDL), spark.createDataFrame(items, ITEM_DDL)


def test_worked_example(spark):
    o, i = frames(spark)
    by_cat = {(r.pay_type, r.product_category_id): (r.order_cnt, r.order_amt)
              for r in orders.hop_orders_by_category(o, i).collect() if r.window_start == dt.datetime(2026, 3, 2, 10, 0)}
    assert by_cat == {(1, 1): (1, 140.0), (1, 2): (1, 40.0), (2, 1): (1, 130.0), (2, 2): (1, 50.0)}
    hop = orders.hop_orders(o).collect()
    assert len(hop) == 6 and all((r.order_cnt, r.order_amt) == (2, 300.0) for r in hop)
    today = orders.orders_today(o, "2026-03-02").collect()[0]
    assert (today.order_cnt, today.order_amt) == (1, 120.0)


def test_current_state_and_join(spark):
    o, i = frames(spark)
    cur = {r.id: (r.amount, r.order_status) for r in orders.current_orders(o).collect()}
    assert cur == {1: (120.0, 1)}
    assert orders.order_item_join(o, i).count() == 6   # the line of order 99 finds no order
    top = orders.hop_top_by_quantity(o, i).filter("window_start = '2026-03-02 10:00:00'").orderBy("rn").collect()
    assert [(r.product_category_id, r.quantity, r.rn) for r in top] == [(1, 9, 1), (2, 3, 2)]


def test_orders_today_without_orders(spark):
    o, _ = frames(spark)
    only_deleted = o.filter("id = 77")
    row = orders.orders_today(only_deleted).collect()
    assert [(r.order_cnt, r.order_amt) for r in row] == [(0, None)]
    latest = orders.orders_today(o).collect()
    assert [(r.order_cnt, r.order_amt) for r in latest] == [(1, 120.0)]


LINES = "id long, create_time timestamp_ntz, pay_type int, product_category_id int, quantity int, price double"
# Made-up lines: order 1 has two lines at once, comes again half an hour later and once more the next day.
LINES_SEEN = [(1, "01 10:05", 1, 7, 1, 2.0), (1, "01 10:05", 1, 7, 2, 1.0), (1, "01 10:35", 1, 7, 1, 4.0), (1, "02 10:05", 1, 7, 1, 8.0),
              (2, "01 10:31", 1, 7, None, 1.0), (2, "01 10:31", 1, None, 1, 1.0), (3, "01 11:00", None, None, 3, None),
              (None, "01 10:05", 1, 7, 1, 16.0), (4, None, 1, 7, 1, 1.0)]


def seen_lines():
    return [(k, at and dt.datetime.strptime(f"2026-03-{at}", "%Y-%m-%d %H:%M"), *rest) for k, at, *rest in LINES_SEEN]


def test_orders_count_once_in_a_window(spark):
    """Also where an order has several lines or comes again, and orders without an id add only their amount."""
    rows = seen_lines()
    expected = {}
    for k, at, pay_type, category, quantity, price in (r for r in rows if r[1]):
        for back in range(6):
            start = at.replace(minute=at.minute // 10 * 10) - dt.timedelta(minutes=10 * back)
            ids, amounts = expected.setdefault((start, start + dt.timedelta(hours=1), pay_type, category), (set(), []))
            ids.update({k} - {None})
            amounts.extend([quantity * price] if quantity and price else [])
    found = orders.category_windows(spark.createDataFrame(rows, LINES))
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found.collect()} == {
        key: (len(ids), sum(amounts) if amounts else None) for key, (ids, amounts) in expected.items()}


def test_order_ids_are_not_credited_to_windows(spark):
    """Lines are dealt out by order once; from then on only numbers of orders are."""
    found = orders.category_windows(spark.createDataFrame(seen_lines(), LINES))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"hashpartitioning\([^\n]*\bid#", plan)) == 1
