"""Traffic jobs over detail events: sessions, page context, synthetic rows and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.operators import sessions, traffic
from clickhaven.plans.common import detail
from clickhaven.session import materialize
from clickhaven.sources.tables import read_table


def _ctx(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_context(detail(spark, data_dir))


def split_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail event with its session id and the session's frozen dimensions."""
    return sessions.split_sessions(_ctx(spark, data_dir))


def carry_page_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every detail event with the current page and when it was loaded."""
    return sessions.carry_page_context(_ctx(spark, data_dir))


def page_close_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The page-close marker emitted before each non-boundary page load."""
    return sessions.page_close_markers(_ctx(spark, data_dir))


def idle_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The idle heartbeat emitted after each event followed by more than five idle seconds."""
    return sessions.idle_heartbeats(_ctx(spark, data_dir))


def traffic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The traffic table: every detail event with session and page context, plus flags and heartbeats."""
    return sessions.traffic_rows(_ctx(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (guid, splitSessionId): frozen dimensions, duration with heartbeats, page loads."""
    return traffic.session_summary(_ctx(spark, data_dir))


def traffic_multidim(spark: SparkSession, data_dir: str) -> DataFrame:
    """UV, PV, time and sessions overall, by channel, channel and new flag, device, place."""
    return traffic.traffic_multidim(traffic.session_summary(_ctx(spark, data_dir)))


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dwell time of every page visit, including its close marker and idle heartbeats."""
    return traffic.page_visits(_ctx(spark, data_dir))


def page_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page: total dwell time, distinct sessions, visits and distinct visitors."""
    return traffic.page_stats(traffic.page_visits(_ctx(spark, data_dir)))


def top_pages_by_pv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pages with the most visits."""
    return traffic.top_pages(page_stats(spark, data_dir), "pagePv")


def top_pages_by_uv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pages with the most distinct visitors."""
    return traffic.top_pages(page_stats(spark, data_dir), "pageUv")


def top_pages_by_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty pages with the most dwell time."""
    return traffic.top_pages(page_stats(spark, data_dir), "pageTimeLong")


def cumulate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic measures since the start of each ``size`` period, refreshed every ``step``."""
    return traffic.cumulate_traffic(sessions.traffic_rows(_ctx(spark, data_dir)))


def retention_report(spark: SparkSession, data_dir: str, as_of: str | None = None) -> DataFrame:
    """Users active on ``as_of`` (default: the latest day) per channel and device type, by days since first seen."""
    return traffic.retention_report(detail(spark, data_dir), as_of)


def promoted_product_traffic(spark: SparkSession, data_dir: str, promoted: DataFrame | None = None) -> DataFrame:
    """Views, visitors, sessions and dwell time of every page that shows promoted products.

    ``promoted`` lists pageId and product_id; by default it is the stored table.
    """
    promoted = read_table(spark, data_dir, "promoted_products") if promoted is None else promoted
    return traffic.promoted_product_traffic(traffic.page_visits(_ctx(spark, data_dir)), promoted)


def traffic_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session, page and cumulative reports from one sessionisation, as one long table.

    ``report`` names the report; a column that a report doesn't have is null in its rows, so
    a dashboard can read every report from one result.
    """
    # Sessionise once; the three reports read the stored context.
    ctx = materialize(_ctx(spark, data_dir))
    multidim = traffic.traffic_multidim(traffic.session_summary(ctx))
    cumulative = traffic.cumulate_traffic(sessions.traffic_rows(ctx))
    stats = traffic.page_stats(traffic.page_visits(ctx)).select(
        "pageId", F.col("pageUv").alias("uv"), F.col("pagePv").alias("pv"),
        F.col("pageTimeLong").alias("timeLong"), "sessionCnt")
    named = [df.withColumn("report", F.lit(name)) for name, df in (
        ("cumulate_traffic", cumulative), ("traffic_multidim", multidim), ("page_stats", stats))]
    whole = named[0].unionByName(named[1], True).unionByName(named[2], True)
    return whole.select("report", *[c for c in whole.columns if c != "report"])


# ---- DuckDB reference SQL ---------------------------------------------------------------

# Known users' detail rows, each seq once, numbered per user in (timestamp, seq) order.
_ORDERED_DETAIL_CTE = """
WITH d AS (SELECT DISTINCT ON (seq) * FROM detail_log WHERE guid IS NOT NULL ORDER BY seq),
b AS (SELECT *, row_number() OVER (PARTITION BY guid ORDER BY "timestamp", seq) AS rn FROM d),
p AS (SELECT *, (eventid IN ('applaunch', 'wakeup') OR rn = 1) AS bd,
             (eventid = 'pageload' AND NOT (eventid IN ('applaunch', 'wakeup') OR rn = 1)) AS pl
      FROM b)
"""

SPLIT_SESSIONS_SQL = _ORDERED_DETAIL_CTE + """
, s AS (SELECT *, last_value(CASE WHEN bd THEN seq END IGNORE NULLS) OVER (
            PARTITION BY guid ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bseq
        FROM p)
SELECT s.seq, s.guid, s."timestamp" AS ts, s.eventid AS eventId,
       coalesce(x.sessionid, 'null') || ':' || CAST(x."timestamp" AS VARCHAR) AS splitSessionId,
       x.sessionid AS sessionId, x.province, x.city, x.region, x.devicetype AS deviceType, x.isNew,
       x.releasechannel AS releaseChannel
FROM s JOIN d x ON x.seq = s.bseq"""

CARRY_PAGE_CONTEXT_SQL = _ORDERED_DETAIL_CTE + """
, q AS (SELECT *,
               last_value(CASE WHEN pl THEN seq END IGNORE NULLS) OVER w AS pseq,
               last_value(CASE WHEN bd OR pl THEN "timestamp" END IGNORE NULLS) OVER w AS plt
        FROM p
        WINDOW w AS (PARTITION BY guid ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT q.seq, q.guid, x.properties['pageId'] AS pageId, q.plt AS pageLoadTime
FROM q LEFT JOIN d x ON x.seq = q.pseq"""

IDLE_HEARTBEATS_SQL = _ORDERED_DETAIL_CTE + """
, n AS (SELECT *, lead("timestamp") OVER (PARTITION BY guid ORDER BY "timestamp", seq) AS nxt FROM p)
SELECT guid, 'x001' AS eventId, "timestamp" + 5000 AS ts, seq AS after_seq FROM n
WHERE eventid NOT IN ('putback', 'appclose') AND (nxt IS NULL OR nxt > "timestamp" + 5000)"""

RETENTION_REPORT_SQL = """
WITH r AS (SELECT * FROM detail_log WHERE guid IS NOT NULL),
day AS (SELECT max("timestamp" // 86400000) AS d FROM r),
active AS (SELECT DISTINCT ON (seq) r.* FROM r WHERE "timestamp" // 86400000 = (SELECT d FROM day) ORDER BY seq),
aged AS (
    SELECT DISTINCT releasechannel, devicetype, guid,
           CASE WHEN age BETWEEN 1 AND 7 THEN age END AS age
    FROM (SELECT *, (SELECT d FROM day)
                    - (CASE WHEN registerTime <> 0 THEN registerTime ELSE firstAccessTime END) // 86400000 AS age
          FROM active) a
)
SELECT CAST(DATE '1970-01-01' + CAST((SELECT d FROM day) AS INTEGER) AS VARCHAR) AS CALC_DATE,
       releasechannel, devicetype,
       count(*) FILTER (WHERE age = 1) AS ret_1day, count(*) FILTER (WHERE age = 2) AS ret_2day,
       count(*) FILTER (WHERE age = 3) AS ret_3day, count(*) FILTER (WHERE age = 4) AS ret_4day,
       count(*) FILTER (WHERE age = 5) AS ret_5day, count(*) FILTER (WHERE age = 6) AS ret_6day,
       count(*) FILTER (WHERE age = 7) AS ret_7day
FROM aged GROUP BY releasechannel, devicetype"""

# Per row: session boundary seq, page-load seq, page load time, next row's time and name.
_CONTEXT_CTE = _ORDERED_DETAIL_CTE + """
, q AS (SELECT *,
               last_value(CASE WHEN bd THEN seq END IGNORE NULLS) OVER w AS bseq,
               last_value(CASE WHEN pl THEN seq END IGNORE NULLS) OVER w AS pseq,
               last_value(CASE WHEN bd OR pl THEN "timestamp" END IGNORE NULLS) OVER w AS plt,
               lead("timestamp") OVER o AS nxt_ts, lead(eventid) OVER o AS nxt_ev
        FROM p
        WINDOW w AS (PARTITION BY guid ORDER BY "timestamp", seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
               o AS (PARTITION BY guid ORDER BY "timestamp", seq)),
c AS (SELECT q.*, x.properties['pageId'] AS page,
             coalesce(b.sessionid, 'null') || ':' || CAST(b."timestamp" AS VARCHAR) AS split,
             b."timestamp" AS b_ts, b.province AS b_province, b.city AS b_city, b.region AS b_region,
             b.devicetype AS b_devicetype, b.isNew AS b_isnew, b.releasechannel AS b_channel
      FROM q LEFT JOIN d x ON x.seq = q.pseq JOIN d b ON b.seq = q.bseq)
"""

PAGE_CLOSE_MARKERS_SQL = _CONTEXT_CTE + """
, l AS (SELECT *, lag(page) OVER o AS prev_page, lag(plt) OVER o AS prev_plt
        FROM c WINDOW o AS (PARTITION BY guid ORDER BY "timestamp", seq))
SELECT guid, "timestamp" AS ts, 'flag' AS eventId, seq AS before_seq, prev_page AS pageId, prev_plt AS pageLoadTime
FROM l WHERE pl"""

PAGE_VISITS_SQL = _CONTEXT_CTE + """
, t AS (SELECT guid, split, page, plt, "timestamp" AS t0,
               greatest("timestamp",
                        CASE WHEN eventid NOT IN ('putback', 'appclose')
                                  AND (nxt_ts IS NULL OR nxt_ts > "timestamp" + 5000) THEN "timestamp" + 5000 END,
                        CASE WHEN nxt_ev = 'pageload' THEN nxt_ts END) AS t1
        FROM c WHERE page IS NOT NULL)
SELECT guid, split AS splitSessionId, page AS pageId, plt AS pageLoadTime, max(t1) - min(t0) AS pageTimeLong
FROM t GROUP BY guid, split, page, plt"""

PAGE_STATS_SQL = "WITH v AS (" + PAGE_VISITS_SQL + """)
SELECT pageId, sum(pageTimeLong)::BIGINT AS pageTimeLong, count(DISTINCT splitSessionId) AS sessionCnt,
       count(*) AS pagePv, count(DISTINCT guid) AS pageUv
FROM v GROUP BY pageId"""


def _top_pages_sql(measure: str) -> str:
    return "WITH s AS (" + PAGE_STATS_SQL + f""")
SELECT rank, pageId, {measure} FROM (
    SELECT row_number() OVER (ORDER BY {measure} DESC NULLS LAST, pageId ASC)::INT AS rank, pageId, {measure} FROM s
) r WHERE rank <= 20"""


TOP_PAGES_BY_PV_SQL = _top_pages_sql("pagePv")
TOP_PAGES_BY_UV_SQL = _top_pages_sql("pageUv")
TOP_PAGES_BY_DWELL_SQL = _top_pages_sql("pageTimeLong")

SESSION_SUMMARY_SQL = _CONTEXT_CTE + """
SELECT guid, split AS splitSessionId,
       first(b_province ORDER BY b_ts, bseq) AS province, first(b_city ORDER BY b_ts, bseq) AS city,
       first(b_region ORDER BY b_ts, bseq) AS region, first(b_devicetype ORDER BY b_ts, bseq) AS deviceType,
       first(b_isnew ORDER BY b_ts, bseq) AS isNew, first(b_channel ORDER BY b_ts, bseq) AS releaseChannel,
       max(greatest("timestamp", CASE WHEN eventid NOT IN ('putback', 'appclose')
                                           AND (nxt_ts IS NULL OR nxt_ts > "timestamp" + 5000)
                                      THEN "timestamp" + 5000 END)) - min("timestamp") AS sessionTimeLong,
       count(*) FILTER (WHERE eventid = 'pageload') AS sessionPv
FROM c GROUP BY guid, split"""

TRAFFIC_MULTIDIM_SQL = "WITH s AS (" + SESSION_SUMMARY_SQL + """)
SELECT CASE grouping(releaseChannel, isNew, deviceType, province, city, region)
           WHEN 63 THEN 'all' WHEN 31 THEN 'channel' WHEN 15 THEN 'channel_new'
           WHEN 55 THEN 'device' WHEN 56 THEN 'place' END AS grouping,
       releaseChannel, isNew, deviceType, province, city, region,
       count(DISTINCT guid) AS uv, sum(sessionPv)::BIGINT AS pv, sum(sessionTimeLong)::BIGINT AS timeLong,
       count(*) AS sessionCnt
FROM s
GROUP BY GROUPING SETS ((), (releaseChannel), (releaseChannel, isNew), (deviceType), (province, city, region))"""
