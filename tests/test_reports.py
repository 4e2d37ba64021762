"""The joint reports hold exactly the rows of their parts."""

import pytest

from clickhaven.plans import orders, traffic
from tests.compare import normalise, spark_pandas

PAGE_NAMES = {"pageUv": "uv", "pagePv": "pv", "pageTimeLong": "timeLong"}


def same_part(report, name, part):
    rows = report.filter(report.report == name).select(*part.columns)
    got, expected = (normalise(spark_pandas(df), part.columns) for df in (rows, part))
    assert len(expected) > 0 and got == expected, name


@pytest.mark.parametrize("as_of,days", [("2026-03-02", 1), ("1999-01-01", 0)])
def test_reports_of_a_chosen_day(spark, sf001, as_of, days):
    found = traffic.retention_report(spark, sf001, as_of=as_of).select("CALC_DATE").distinct().collect()
    assert [r.CALC_DATE for r in found] == [as_of] * days
    assert (orders.orders_today(spark, sf001, as_of=as_of).first().order_cnt > 0) == bool(days)


def test_traffic_reports(spark, sf001):
    report = traffic.traffic_reports(spark, sf001).cache()
    same_part(report, "traffic_multidim", traffic.traffic_multidim(spark, sf001))
    same_part(report, "cumulate_traffic", traffic.cumulate_traffic(spark, sf001))
    same_part(report, "page_stats", traffic.page_stats(spark, sf001).withColumnsRenamed(PAGE_NAMES))


def test_order_reports(spark, sf001):
    report = orders.order_reports(spark, sf001).cache()
    for part in (orders.hop_orders, orders.hop_orders_by_pay_type, orders.hop_orders_by_category):
        same_part(report, part.__name__, part(spark, sf001))
