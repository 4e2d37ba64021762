"""Traffic reports over sessionised events: sessions, page visits, ranks, cumulative windows
and retention.  All of them pre-aggregate (per session or per visit) before reporting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.functions.time import millis_to_date
from clickhaven.operators.sessions import DEFAULT_MARKERS, DIMENSIONS, Markers


def session_summary(ctx: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Per (guid, splitSessionId): frozen dimensions, duration with heartbeats, page loads.

    Rows are first hash-aggregated per boundary (the dimensions are frozen there, so they
    are part of the key); the rare case of two boundaries sharing one splitSessionId is
    merged afterwards over that small per-boundary table, keeping the first boundary's
    dimensions.
    """
    per_boundary = (ctx.groupBy("guid", "splitSessionId", "b_ts", "b_seq", *DIMENSIONS)
                    .agg(F.max(F.greatest("ts", "hb_ts")).alias("_end"), F.min("ts").alias("_start"),
                         F.count_if(F.col("eventid") == markers.pageload).alias("_pv")))
    return (per_boundary.groupBy("guid", "splitSessionId")
            .agg(F.min(F.struct("b_ts", "b_seq", *DIMENSIONS)).alias("b"),
                 (F.max("_end") - F.min("_start")).alias("sessionTimeLong"),
                 F.sum("_pv").alias("sessionPv"))
            .select("guid", "splitSessionId", *[F.col(f"b.{d}").alias(d) for d in DIMENSIONS],
                    "sessionTimeLong", "sessionPv"))


TRAFFIC_GROUPINGS = {
    "all": [],
    "channel": ["releaseChannel"],
    "channel_new": ["releaseChannel", "isNew"],
    "device": ["deviceType"],
    "place": ["province", "city", "region"],
}


def _measures():
    return [F.countDistinct("guid").alias("uv"), F.sum("sessionPv").alias("pv"),
            F.sum("sessionTimeLong").alias("timeLong"), F.count("*").alias("sessionCnt")]


def traffic_multidim(sessions: DataFrame) -> DataFrame:
    """UV, PV, time and sessions overall, by channel, channel and new flag, device, place.

    One grouping-sets aggregation; ``grouping`` names the set so a rolled-up null is never
    mistaken for a null value.
    """
    cols = ["releaseChannel", "isNew", "deviceType", "province", "city", "region"]
    sets = [[F.col(c) for c in g] for g in TRAFFIC_GROUPINGS.values()]
    gid_names = {}
    for name, g in TRAFFIC_GROUPINGS.items():
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in g)
        gid_names[gid] = name
    gid_to_name = F.create_map(*[x for k, v in sorted(gid_names.items()) for x in (F.lit(k), F.lit(v))])
    out = sessions.groupingSets(sets, *cols).agg(F.grouping_id(*cols).alias("_gid"), *_measures())
    return out.select(gid_to_name[F.col("_gid")].alias("grouping"), *cols, "uv", "pv", "timeLong", "sessionCnt")


def page_visits(ctx: DataFrame) -> DataFrame:
    """Dwell time of every page visit: from its first row to its last row, the flag that
    closes it or its last heartbeat, whichever is latest."""
    end = F.greatest("ts", "hb_ts", F.when(F.col("next_opens_page"), F.col("next_ts")))
    return (ctx.filter(F.col("pageId").isNotNull())
            .groupBy("guid", "splitSessionId", "pageId", "pageLoadTime")
            .agg((F.max(end) - F.min("ts")).alias("pageTimeLong")))


def page_stats(visits: DataFrame) -> DataFrame:
    return (visits.groupBy("pageId")
            .agg(F.sum("pageTimeLong").alias("pageTimeLong"),
                 F.countDistinct("splitSessionId").alias("sessionCnt"),
                 F.count("*").alias("pagePv"),
                 F.countDistinct("guid").alias("pageUv")))


def top_pages(stats: DataFrame, measure: str, n: int = 20) -> DataFrame:
    """The ``n`` pages with the highest ``measure``, ties by pageId, ranked from 1.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n merged on one task, so only
    n rows per partition leave their task; the rank is numbered over those n rows.
    """
    ordering = [F.col(measure).desc_nulls_last(), F.col("pageId").asc()]
    top = stats.select("pageId", measure).orderBy(*ordering).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*ordering)))
            .select(F.col("rank").cast("int").alias("rank"), "pageId", measure))


def cumulate_traffic(traffic: DataFrame, step_ms: int = 600_000, size_ms: int = 3_600_000,
                     markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Traffic measures since the start of each ``size`` period, refreshed every ``step``.

    Traffic rows (with flags and heartbeats) are windowed first: a row belongs to every
    window end after it up to the period's end, at most ``size / step`` windows.  Sessions
    are summarised per window, then reported for the channel, channel and new flag,
    device and place groupings.
    """
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    steps = size_ms // step_ms
    start = F.floor(F.col("ts") / size_ms) * size_ms
    first_k = (F.floor((F.col("ts") - start) / step_ms) + 1).cast("int")
    # Each session is summarised per step-wide slice first (its dimensions are frozen at
    # its boundary, so they are part of the key); only these slice summaries are credited
    # to the windows that contain them, never the traffic rows themselves.
    slices = (traffic.groupBy(start.alias("ws"), first_k.alias("k0"), "guid", "splitSessionId", *DIMENSIONS)
              .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"),
                   F.count_if(F.col("eventId") == markers.pageload).alias("_pv")))
    windowed = slices.select("*", F.explode(F.sequence(F.col("k0"), F.lit(steps))).alias("k"))
    sessions = (windowed.groupBy("ws", "k", "guid", "splitSessionId", *DIMENSIONS)
                .agg((F.max("_last") - F.min("_first")).alias("sessionTimeLong"),
                     F.sum("_pv").alias("sessionPv")))
    cols = ["releaseChannel", "isNew", "deviceType", "province", "city", "region"]
    groupings = {k: v for k, v in TRAFFIC_GROUPINGS.items() if v}
    sets = [[F.col("ws"), F.col("k"), *[F.col(c) for c in g]] for g in groupings.values()]
    gid_names = {}
    for name, g in groupings.items():
        gid_names[sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in g)] = name
    gid_to_name = F.create_map(*[x for k, v in sorted(gid_names.items()) for x in (F.lit(k), F.lit(v))])
    # ws and k are in every set, so their (high) grouping bits are always 0.
    out = sessions.groupingSets(sets, "ws", "k", *cols).agg(F.grouping_id().alias("_gid"), *_measures())
    return out.select(
        F.timestamp_millis(F.col("ws")).alias("window_start"),
        F.timestamp_millis(F.col("ws") + F.col("k") * step_ms).alias("window_end"),
        gid_to_name[F.col("_gid")].alias("grouping"), *cols, "uv", "pv", "timeLong", "sessionCnt")


def retention_report(detail: DataFrame, as_of=None, days: int = 7, count: str = "users") -> DataFrame:
    """Users active on ``as_of`` per channel and device type, by how many days earlier they
    first appeared (registration, else first anonymous access).

    ``as_of`` defaults to the latest activity day of the input.  Rows are reduced to
    distinct (group, guid, age) before counting, so each column is an exact distinct count
    without a separate distinct aggregation per column.  ``count="events"`` counts active
    rows instead of users.
    """
    if count not in ("users", "events"):
        raise ValueError("count must be 'users' or 'events'")
    rows = detail.filter(F.col("guid").isNotNull()).select(
        "seq", "guid", "releasechannel", "devicetype", "timestamp", "registerTime", "firstAccessTime")
    day = millis_to_date(F.col("timestamp"))
    if as_of is None:
        # One scalar, computed once, rather than a subquery repeated in every expression.
        as_of = rows.select(F.max(day)).first()[0]
    target = F.lit(as_of).cast("date")
    active = rows.filter(day == target).dropDuplicates(["seq"])
    base = F.when(F.col("registerTime") != 0, F.col("registerTime")).otherwise(F.col("firstAccessTime"))
    age = F.datediff(target, millis_to_date(base))
    aged = active.select("releasechannel", "devicetype", "guid", "seq",
                         F.when(age.between(1, days), age).alias("age"))
    aged = aged.drop("seq").distinct() if count == "users" else aged
    return (aged.groupBy("releasechannel", "devicetype")
            .agg(*[F.count(F.when(F.col("age") == n, 1)).alias(f"ret_{n}day") for n in range(1, days + 1)])
            .select(F.date_format(target, "yyyy-MM-dd").alias("CALC_DATE"), "releasechannel", "devicetype",
                    *[f"ret_{n}day" for n in range(1, days + 1)]))


def promoted_product_traffic(visits: DataFrame, promoted: DataFrame) -> DataFrame:
    """Views, visitors, sessions and dwell time of the pages that show promoted products.

    ``promoted`` maps ``pageId`` to ``product_id``; the page measures are those of
    :func:`page_stats`, reported per promoted product.
    """
    joined = visits.join(promoted.select("pageId", "product_id").distinct(), "pageId")
    return (joined.groupBy("product_id")
            .agg(F.count("*").alias("pagePv"), F.countDistinct("guid").alias("pageUv"),
                 F.countDistinct("splitSessionId").alias("sessionCnt"),
                 F.sum("pageTimeLong").alias("pageTimeLong")))


def daily_activity(detail: DataFrame) -> DataFrame:
    """Distinct (day, releasechannel, devicetype, guid, cohort_day) of resolved users: the
    only facts retention needs, small enough to keep for every day seen."""
    base = F.when(F.col("registerTime") != 0, F.col("registerTime")).otherwise(F.col("firstAccessTime"))
    return (detail.filter(F.col("guid").isNotNull())
            .select(millis_to_date(F.col("timestamp")).alias("day"), "releasechannel", "devicetype", "guid",
                    millis_to_date(base).alias("cohort_day"))
            .distinct())


def retention_from_activity(activity: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """The retention report from :func:`daily_activity` rows (default day: the latest)."""
    if as_of is None:
        as_of = activity.select(F.max("day")).first()[0]
    target = F.lit(as_of).cast("date")
    age = F.datediff(target, F.col("cohort_day"))
    aged = (activity.filter(F.col("day") == target)
            .select("releasechannel", "devicetype", "guid", F.when(age.between(1, days), age).alias("age"))
            .distinct())
    return (aged.groupBy("releasechannel", "devicetype")
            .agg(*[F.count(F.when(F.col("age") == n, 1)).alias(f"ret_{n}day") for n in range(1, days + 1)])
            .select(F.date_format(target, "yyyy-MM-dd").alias("CALC_DATE"), "releasechannel", "devicetype",
                    *[f"ret_{n}day" for n in range(1, days + 1)]))
