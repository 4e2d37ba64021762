"""Sessions, page context, page-close markers and idle heartbeats per user.

Each user's detail events are ordered by (timestamp, seq).  A *boundary* is a launch or
wake-up event, or the user's first event; it starts a session (``splitSessionId`` =
``sessionid:timestamp``) and freezes six dimensions until the next boundary.  A page load
that is not a boundary switches the page and is preceded by a synthetic ``flag`` row that
closes the previous page; an event followed by more than ``idle_ms`` of silence gets a
synthetic ``x001`` heartbeat ``idle_ms`` later.

Everything is expressed with running aggregates in (timestamp, seq) order per user, so
no row-by-row state machine is needed: the frozen dimensions are the last non-null boundary
struct, the page is the last non-boundary page load wrapped in a struct (so a page load
without ``pageId`` still resets the page to null), and flags and heartbeats are emitted
by one ``inline`` generator.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.operators.scans import DEFAULT_CHUNK_MS, SMALL_KEY_ROWS, Running, chunked_running
from clickhaven.schemas import TRAFFIC_COLUMNS

DIMENSIONS = ["province", "city", "region", "deviceType", "isNew", "releaseChannel"]


@dataclass(frozen=True)
class Markers:
    """Event names the sessioniser recognises; names compare case-sensitively."""

    boundaries: tuple[str, ...] = ("applaunch", "wakeup")
    pageload: str = "pageload"
    quiet: tuple[str, ...] = ("putback", "appclose")  # events after which no heartbeat is set
    flag: str = "flag"
    heartbeat: str = "x001"


DEFAULT_MARKERS = Markers()


def session_input(detail: DataFrame) -> DataFrame:
    """Detail rows of known users with traffic column names.

    Repeated deliveries (identical rows sharing a seq) are still present; the ordered scan
    drops them inside its own partitions, so they cost no separate shuffle.
    """
    return (detail.filter(F.col("guid").isNotNull())
            .select("seq", "guid", "sessionid", "eventid", "timestamp",
                    F.col("properties")["pageId"].alias("pageId"),
                    "province", "city", "region",
                    F.col("devicetype").alias("deviceType"), "isNew",
                    F.col("releasechannel").alias("releaseChannel")))


def session_context(detail: DataFrame, idle_ms: int = 5000,
                    markers: Markers = DEFAULT_MARKERS, chunk_ms: int = DEFAULT_CHUNK_MS,
                    whole_rows: int = SMALL_KEY_ROWS) -> DataFrame:
    """Per event: its session, frozen dimensions, page context, flag and heartbeat facts.

    Output columns: ``seq, guid, eventid, ts, sessionId, splitSessionId``, the six
    dimensions, ``b_ts, b_seq`` (the session's boundary), ``pageId, pageLoadTime``,
    ``is_boundary, opens_page`` (a non-boundary page load, which emits a flag),
    ``prev_pageId, prev_pageLoadTime`` (the context the flag closes), ``next_ts``,
    ``next_opens_page`` and ``hb_ts`` (heartbeat time or null).

    The running values come from :func:`chunked_running`, so a user with a large share of
    all events is spread over many tasks.  The user's first row is a boundary; it is
    handled through the key's first row: the session is the last launch or wake-up so far,
    else the first row's; a page load that is the first row never sets the page.
    """
    rows = session_input(detail)
    ev = F.col("eventid")
    session = F.struct(
        F.concat(F.coalesce(F.col("sessionid"), F.lit("null")), F.lit(":"),
                 F.col("timestamp").cast("string")).alias("splitSessionId"),
        F.col("sessionid").alias("sessionId"),
        F.col("timestamp").alias("b_ts"), F.col("seq").alias("b_seq"),
        *[F.col(d) for d in DIMENSIONS])
    relaunch = ev.isin(*markers.boundaries)
    # Only launches bring a session text and dimensions along; all other events are dealt out without them.
    prepared = rows.withColumn("_session", session).withColumn("_launched", F.when(relaunch, F.col("_session")))
    page = F.when(ev == markers.pageload,
                  F.struct(F.col("pageId").alias("pageId"), F.col("seq").alias("p_seq")))
    load_time = F.when(relaunch | (ev == markers.pageload), F.col("timestamp"))
    scanned = chunked_running(
        prepared, ["guid"], ["timestamp", "seq"], "timestamp",
        [Running("_s", "last", F.col("_launched")),
         Running("_page", "last", page),
         Running("_load", "last", load_time),
         Running("_prev_page", "last", page, before=True),
         Running("_prev_load", "last", load_time, before=True)],
        next_cols=("timestamp", "eventid"), first_cols=("seq", "timestamp", "_session"),
        chunk_ms=chunk_ms, dedup_col="seq", whole_rows=whole_rows)

    first_seq = F.col("first_seq")
    is_first = F.col("seq") == first_seq

    def page_id(struct_col: str) -> Column:
        return F.when(F.col(struct_col)["p_seq"] != first_seq, F.col(struct_col)["pageId"])

    next_ts = F.col("next_timestamp")
    hb = F.when(~ev.isin(*markers.quiet) & (next_ts.isNull() | (next_ts > F.col("timestamp") + idle_ms)),
                F.col("timestamp") + idle_ms)
    ctx = scanned.select(
        "seq", "guid", "eventid", F.col("timestamp").alias("ts"),
        (relaunch | is_first).alias("is_boundary"),
        ((ev == markers.pageload) & ~is_first).alias("opens_page"),
        F.coalesce(F.col("_s"), F.col("first__session")).alias("s"),
        page_id("_page").alias("pageId"),
        F.coalesce(F.col("_load"), F.col("first_timestamp")).alias("pageLoadTime"),
        page_id("_prev_page").alias("prev_pageId"),
        F.coalesce(F.col("_prev_load"), F.col("first_timestamp")).alias("prev_pageLoadTime"),
        next_ts.alias("next_ts"),
        F.coalesce(F.col("next_eventid") == markers.pageload, F.lit(False)).alias("next_opens_page"),
        hb.alias("hb_ts"),
    )
    return ctx.select(
        "seq", "guid", "eventid", "ts", "s.sessionId", "s.splitSessionId",
        *[F.col(f"s.{d}").alias(d) for d in DIMENSIONS], "s.b_ts", "s.b_seq",
        "pageId", "pageLoadTime", "is_boundary", "opens_page", "prev_pageId",
        "prev_pageLoadTime", "next_ts", "next_opens_page", "hb_ts")


# ---- sessions rebuilt from a border on ---------------------------------------------------

#: Order the two rows that carry a page over a border before every event of the same millisecond.
_OPENING = (-2**63, -2**63 + 1)


def session_borders(ctx: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Where each user's sessions begin, and what must be known to begin there again.

    ``start`` is the time of the first event, ``b_seq`` its seq, ``relaunch`` false for a user's
    first event that is no launch, ``page`` the page that the user was still on, and ``last_ts``
    the time of the last event.  Sessions that begin in the same millisecond are one row.
    """
    opening = F.struct(F.col("seq").alias("b_seq"), F.col("eventid").isin(*markers.boundaries).alias("relaunch"),
                       F.col("pageId").alias("page"))
    return (ctx.groupBy("guid", F.col("b_ts").alias("start"))
            .agg(F.min(F.when(F.col("is_boundary"), opening)).alias("b"), F.max("ts").alias("last_ts"))
            .select("guid", "start", "b.b_seq", "b.relaunch", "b.page", "last_ts"))


def restart_points(changed: DataFrame, borders: DataFrame) -> DataFrame:
    """Per user of ``changed`` the last launch before its first event; sessions before it stay as they are.

    Returns ``guid, since, b_seq, page``.  A user without such a launch starts from nothing:
    ``since`` is then the lowest number there is, and ``b_seq`` null.
    """
    first = changed.groupBy("guid").agg(F.min("timestamp").alias("first_ts"))
    earlier = F.when(F.col("relaunch") & (F.col("start") < F.col("first_ts")), F.struct("start", "b_seq", "page"))
    return (first.join(borders, "guid", "left").groupBy("guid").agg(F.max(earlier).alias("b"))
            .select("guid", F.coalesce("b.start", F.lit(_OPENING[0])).alias("since"), "b.b_seq", "b.page"))


def context_since(detail: DataFrame, restarts: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """:func:`session_context` of each user's events from its restart point on.

    ``detail`` holds at least those events.  The page that a user was on at that point is carried
    in by two rows put before it, a quiet event and a page load, which are taken out again.
    """
    kept = detail.join(restarts.select("guid", "since", "b_seq"), "guid").where(
        "timestamp > since or (timestamp = since and seq >= b_seq)").select(*detail.columns)
    rows = [F.struct(F.lit(seq).alias("seq"), F.lit(event).alias("eventid"))
            for seq, event in zip(_OPENING, (markers.quiet[0], markers.pageload))]
    opening = restarts.where("b_seq is not null").select(
        "guid", F.col("since").alias("timestamp"), F.create_map(F.lit("pageId"), F.col("page")).alias("properties"),
        F.inline(F.array(*rows)))
    ctx = session_context(kept.unionByName(opening, allowMissingColumns=True), markers=markers)
    return ctx.where(F.col("seq") > _OPENING[1])


def split_sessions(ctx: DataFrame) -> DataFrame:
    return ctx.select("seq", "guid", "ts", F.col("eventid").alias("eventId"), "splitSessionId",
                      "sessionId", *DIMENSIONS)


def carry_page_context(ctx: DataFrame) -> DataFrame:
    return ctx.select("seq", "guid", "pageId", "pageLoadTime")


def page_close_markers(ctx: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    return (ctx.filter(F.col("opens_page"))
            .select("guid", "ts", F.lit(markers.flag).alias("eventId"), F.col("seq").alias("before_seq"),
                    F.col("prev_pageId").alias("pageId"), F.col("prev_pageLoadTime").alias("pageLoadTime")))


def idle_heartbeats(ctx: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    return (ctx.filter(F.col("hb_ts").isNotNull())
            .select("guid", F.lit(markers.heartbeat).alias("eventId"), F.col("hb_ts").alias("ts"),
                    F.col("seq").alias("after_seq")))


def traffic_rows(ctx: DataFrame, markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """The traffic table: every event plus its flag and heartbeat rows, in one pass.

    ``seq`` is the source event's seq and ``sub`` orders the rows it produced (0 flag,
    1 the event, 2 heartbeat), so (guid, ts, seq, sub) gives the emission order.
    """
    def row(event: Column, ts: Column, page: Column, load: Column, sub: int) -> Column:
        return F.struct(
            F.col("guid").alias("guid"), F.col("sessionId").alias("sessionId"),
            F.col("splitSessionId").alias("splitSessionId"), event.alias("eventId"), ts.alias("ts"),
            page.alias("pageId"), load.alias("pageLoadTime"),
            *[F.col(d).alias(d) for d in DIMENSIONS],
            F.col("seq").alias("seq"), F.lit(sub).alias("sub"))

    flag = F.when(F.col("opens_page"), row(F.lit(markers.flag), F.col("ts"), F.col("prev_pageId"),
                                           F.col("prev_pageLoadTime"), 0))
    event = row(F.col("eventid"), F.col("ts"), F.col("pageId"), F.col("pageLoadTime"), 1)
    beat = F.when(F.col("hb_ts").isNotNull(), row(F.lit(markers.heartbeat), F.col("hb_ts"), F.col("pageId"),
                                                  F.col("pageLoadTime"), 2))
    return ctx.select(F.inline(F.array_compact(F.array(flag, event, beat)))).select(*TRAFFIC_COLUMNS, "seq", "sub")
