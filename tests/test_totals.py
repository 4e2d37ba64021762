"""Live totals over shuffled, repeated and late rows, with a restart, against batch definitions."""

import os
import random
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from clickhaven.streaming import totals
from tests.compare import assert_same, assert_same_large
from tests.test_live import FILES, land


def shuffled(source, table, seed=3):
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    order = list(range(rows.num_rows))
    random.Random(seed).shuffle(order)
    return rows.take(order)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_order_totals(spark, data_root, tmp_path, scale):
    source = os.path.join(data_root, scale)
    tables = {t: shuffled(source, t) for t in ("order_changes", "order_item_changes")}
    for numbers in (range(2), range(2, FILES)):
        for table, rows in tables.items():
            land(rows, str(tmp_path / f"{table}.parquet"), numbers, repeated=True)
        found = totals.live_order_totals(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same(found, source, totals.LIVE_ORDER_TOTALS_SQL)


def test_order_totals_follow_each_change(spark, tmp_path):
    """A deleted order leaves no group behind, and a line that moves takes its order along."""
    def write(table, number, rows, ddl):
        frame = spark.createDataFrame(rows, ddl).coalesce(1)
        frame.write.mode("append").parquet(str(tmp_path / f"{table}.parquet"))

    def totals_now():
        return {tuple(str(r[c]) for c in totals.GROUPS if r[c] is not None): (r.order_cnt, r.order_amt)
                for r in totals.live_order_totals(spark, str(tmp_path), max_files_per_trigger=1).collect()}
    orders = "seq LONG, op STRING, id LONG, amount DOUBLE, pay_type INT, create_time TIMESTAMP_NTZ"
    lines = "seq LONG, op STRING, id LONG, order_id LONG, product_category_id INT, quantity INT, price DOUBLE"
    from datetime import datetime
    day = datetime(2026, 3, 2, 10)
    write("order_changes", 0, [(1, "+I", 1, 0.1, 1, day), (2, "+I", 2, 0.2, 1, day), (3, "+I", 3, None, 2, None)], orders)
    write("order_item_changes", 0, [(1, "+I", 1, 1, 7, 2, 0.1), (2, "+I", 2, 1, 7, 1, 0.7), (3, "+I", 3, None, 8, 1, None)], lines)
    assert totals_now() == {("day", "2026-03-02"): (2, 0.3), ("day",): (1, None), ("pay_type", "1"): (2, 0.3),
                            ("pay_type", "2"): (1, None), ("category", "7"): (1, 0.9), ("category", "8"): (0, None)}
    write("order_changes", 1, [(9, "-D", 3, None, 2, None), (7, "+U", 3, 5.0, 2, day), (8, "+U", 2, 0.3, None, day)], orders)
    write("order_item_changes", 1, [(4, "+U", 2, 2, 9, 1, 0.7), (5, "-D", 3, None, 8, 1, None)], lines)
    assert totals_now() == {("day", "2026-03-02"): (2, 0.4), ("pay_type", "1"): (1, 0.1), ("pay_type",): (1, 0.3),
                            ("category", "7"): (1, 0.2), ("category", "9"): (1, 0.7)}


def test_top_users_when_totals_fall(spark, tmp_path):
    """Durations below zero are made up; they push a listed user below one that no batch brings again."""
    def lines(number, values):
        frame = spark.createDataFrame([(f"{guid},1772409882744,pay,{length},{channel}",) for guid, length, channel in values],
                                      "line STRING").withColumn("msg_id", F.monotonically_increasing_id()).coalesce(1)
        frame.write.mode("append").parquet(str(tmp_path / "action_lines.parquet"))

    def listed():
        found = totals.live_top_users(spark, str(tmp_path), n=2).collect()
        replayed = totals.replay_list(totals.list_changes(spark, str(tmp_path))).collect()
        assert sorted(map(tuple, found)) == sorted(map(tuple, replayed))
        return sorted(map(tuple, found))
    lines(0, [(1, 10, "a"), (2, 9, "a"), (3, 8, "a")])
    assert listed() == [("a", 1, 1, 10), ("a", 2, 2, 9)]
    lines(1, [(1, -5, "a")])
    assert listed() == [("a", 1, 2, 9), ("a", 2, 3, 8)]
    published = totals.list_changes(spark, str(tmp_path)).count()
    lines(2, [(1, 1, "a"), (4, 1, "a")])
    assert listed() == [("a", 1, 2, 9), ("a", 2, 3, 8)]
    assert totals.list_changes(spark, str(tmp_path)).count() == published  # nothing moved, nothing published
    lines(3, [(1, 4, "a")])
    assert listed() == [("a", 1, 1, 10), ("a", 2, 2, 9)]


def test_daily_visitors(spark, data_root, tmp_path):
    source = os.path.join(data_root, "odd")
    rows = shuffled(source, "action_lines")
    for numbers in (range(2), range(2, FILES)):
        land(rows, str(tmp_path / "action_lines.parquet"), numbers, repeated=True)
        found = totals.live_daily_visitors(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same_large(found, source, totals.LIVE_DAILY_VISITORS_SQL)


def test_totals_keep_pace_with_many_orders(spark, tmp_path):
    """Hundreds of thousands of orders, half of them updated later, take seconds, not minutes."""
    n = 200_000
    orders = spark.range(n).selectExpr("id AS seq", "'+I' AS op", "id", "1.5D AS amount", "1 AS pay_type",
                                       "TIMESTAMP_NTZ'2026-03-02 10:00:00' AS create_time")
    updates = orders.where("id % 2 = 0").selectExpr(f"seq + {n} AS seq", "'+U' AS op", "id", "2.5D AS amount", "2 AS pay_type", "create_time")
    lines = spark.range(n).selectExpr("id AS seq", "'+I' AS op", "id", "id AS order_id", "7 AS product_category_id",
                                      "2 AS quantity", "0.5D AS price")
    orders.union(updates).write.parquet(str(tmp_path / "order_changes.parquet"))
    lines.write.parquet(str(tmp_path / "order_item_changes.parquet"))
    start = time.monotonic()
    found = {(r.grouping, r.pay_type): (r.order_cnt, r.order_amt) for r in totals.live_order_totals(spark, str(tmp_path)).collect()}
    assert time.monotonic() - start < 60
    assert found == {("day", None): (n, 2.0 * n), ("pay_type", 1): (n // 2, 0.75 * n), ("pay_type", 2): (n // 2, 1.25 * n),
                     ("category", None): (n, 1.0 * n)}
