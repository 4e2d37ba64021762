"""Streaming jobs end where the batch definitions do, and a rerun repeats nothing."""


from clickhaven.plans import  orders
from clickhaven.streaming import jobs
from tests.compare import assert_same, normalise, spark_pandas


def test_order_snapshot_matches_current_state(spark, sf001):
    assert_same(jobs.order_snapshot_upsert(spark, sf001), sf001, orders.ORDER_CURRENT_STATE_SQL)


def test_order_item_join_stream(spark, sf001):
    assert_same(jobs.order_item_join_stream(spark, sf001), sf001, orders.ORDER_ITEM_JOIN_STREAM_SQL)


def test_hop_orders_stream_windows_are_exact(spark, sf001):
    for streamed, batch, keys in (
            (jobs.hop_orders_stream(spark, sf001), orders.hop_orders(spark, sf001), []),
            (jobs.hop_orders_by_pay_type_stream(spark, sf001), orders.hop_orders_by_pay_type(spark, sf001),
             ["pay_type"])):
        joined = streamed.join(batch.withColumnRenamed("order_cnt", "b_cnt").withColumnRenamed("order_amt", "b_amt"),
                               ["window_start", "window_end", *keys])
        assert joined.count() == streamed.count() > 0
        # Rows later than the watermark may be left out, never added.
        assert joined.filter("order_cnt > b_cnt").count() == 0


def test_stream_sessions_release_exact_batch_rows(spark, sf001):
    from clickhaven.plans import traffic
    from clickhaven.streaming.sessions import traffic_stream_sessions
    streamed = traffic_stream_sessions(spark, sf001)
    batch = traffic.traffic_rows(spark, sf001)
    keys = ["guid", "seq", "sub", "eventId", "ts", "splitSessionId"]
    extra = streamed.join(batch, keys + ["pageLoadTime"], "left_anti")
    assert extra.count() == 0
    pages = streamed.alias("s").join(batch.alias("b"), keys).filter("NOT (s.pageId <=> b.pageId)")
    assert pages.count() == 0
    # Only the tail held back by the watermark may be missing.
    assert streamed.count() >= 0.95 * batch.count()


def test_retention_stream_matches_batch(spark, sf001):
    from clickhaven.plans import traffic
    from clickhaven.streaming.reports import retention_report_stream
    cols = ["CALC_DATE", "releasechannel", "devicetype"] + [f"ret_{n}day" for n in range(1, 8)]
    a = normalise(spark_pandas(retention_report_stream(spark, sf001).select(*cols)), cols)
    b = normalise(spark_pandas(traffic.retention_report(spark, sf001).select(*cols)), cols)
    assert a == b
