"""Jobs that bring visits and orders together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickhaven.operators import customers, sessions, traffic
from clickhaven.operators.orders import current_orders
from clickhaven.plans.common import detail
from clickhaven.plans.orders import ORDER_CURRENT_STATE_SQL
from clickhaven.plans.traffic import SESSION_SUMMARY_SQL, SPLIT_SESSIONS_SQL
from clickhaven.sources.tables import read_table


def channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors, buyers, orders and sales per channel; an order counts for the channel its member used last."""
    return customers.channel_sales(detail(spark, data_dir), current_orders(read_table(spark, data_dir, "order_changes")))


def member_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per member: registration, active days, sessions, time spent and orders."""
    rows = detail(spark, data_dir)
    return customers.member_profile(
        read_table(spark, data_dir, "members"), rows, traffic.session_summary(sessions.session_context(rows)),
        current_orders(read_table(spark, data_dir, "order_changes")))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many sessions go from viewing a page to filling the cart to submitting an order."""
    return customers.conversion_funnel(sessions.session_context(detail(spark, data_dir)))


# ---- DuckDB reference SQL ---------------------------------------------------------------

CHANNEL_SALES_SQL = "WITH cur AS (" + ORDER_CURRENT_STATE_SQL + """),
v AS (SELECT DISTINCT ON (seq) seq, guid, "timestamp" AS ts, releasechannel
      FROM detail_log WHERE guid IS NOT NULL ORDER BY seq),
sales AS (
    SELECT cur.id, any_value(cur.member_id) AS member_id, any_value(cur.amount) AS amount, count(v.seq) > 0 AS credited,
           arg_max({'c': v.releasechannel}, {'ts': v.ts, 'seq': v.seq}) FILTER (WHERE v.seq IS NOT NULL) AS seen
    FROM cur LEFT JOIN v ON v.guid = cur.member_id AND make_timestamp(v.ts * 1000) <= cur.create_time
    GROUP BY cur.id),
whole AS (
    SELECT true AS credited, releasechannel, guid, NULL AS member_id, 0 AS n, NULL AS amount FROM v
    UNION ALL SELECT credited, seen.c, NULL, member_id, 1, amount FROM sales)
SELECT credited, releasechannel, count(DISTINCT guid) AS uv, count(DISTINCT member_id) AS buyerCnt,
       sum(n)::BIGINT AS order_cnt, sum(amount)::DOUBLE AS order_amt
FROM whole GROUP BY credited, releasechannel"""

MEMBER_PROFILE_SQL = "WITH cur AS (" + ORDER_CURRENT_STATE_SQL + "), s AS (" + SESSION_SUMMARY_SQL + """),
a AS (SELECT guid, count(DISTINCT "timestamp" // 86400000) AS days, max("timestamp") AS latest FROM detail_log GROUP BY guid),
v AS (SELECT guid, count(*) AS n, sum(sessionTimeLong) AS t FROM s GROUP BY guid),
o AS (SELECT member_id, count(*) AS n, sum(amount) AS amt, max(create_time) AS latest FROM cur GROUP BY member_id)
SELECT m.id AS guid, m.account, m.create_time AS registerTime, coalesce(a.days, 0) AS activeDays,
       a.latest AS lastActiveTime, coalesce(v.n, 0) AS sessionCnt, coalesce(v.t, 0)::BIGINT AS timeLong,
       coalesce(o.n, 0) AS order_cnt, o.amt AS order_amt, o.latest AS lastOrderTime
FROM members m LEFT JOIN a ON a.guid = m.id LEFT JOIN v ON v.guid = m.id LEFT JOIN o ON o.member_id = m.id"""


CONVERSION_FUNNEL_SQL = "WITH e AS (" + SPLIT_SESSIONS_SQL + """),
pages AS (SELECT guid, splitSessionId, arg_min({'c': releaseChannel}, {'ts': ts, 'seq': seq}).c AS releaseChannel,
                 min({'ts': ts, 'seq': seq}) FILTER (eventId = 'pageload') AS page FROM e GROUP BY ALL),
carts AS (SELECT e.guid, e.splitSessionId, min({'ts': ts, 'seq': seq}) AS cart
          FROM e JOIN pages p ON p.guid = e.guid AND p.splitSessionId = e.splitSessionId
          WHERE eventId = 'addcart' AND {'ts': ts, 'seq': seq} > p.page GROUP BY ALL),
submits AS (SELECT DISTINCT e.guid, e.splitSessionId
            FROM e JOIN carts c ON c.guid = e.guid AND c.splitSessionId = e.splitSessionId
            WHERE eventId = 'submit_order' AND {'ts': ts, 'seq': seq} > c.cart)
SELECT releaseChannel, count(*) AS sessionCnt, count(page) AS viewCnt, count(c.guid) AS cartCnt, count(s.guid) AS submitCnt
FROM pages p LEFT JOIN carts c ON p.guid = c.guid AND p.splitSessionId = c.splitSessionId
LEFT JOIN submits s ON p.guid = s.guid AND p.splitSessionId = s.splitSessionId
GROUP BY releaseChannel"""
