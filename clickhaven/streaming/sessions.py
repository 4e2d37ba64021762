"""Sessions, page context, flags and heartbeats on the live detail stream.

Rows of one user arrive out of order and in chunks, so the stateful step buffers them and
releases them in (timestamp, seq) order once the watermark has passed them; released rows
go through the same rules as the batch form (:mod:`clickhaven.operators.sessions`).  An
event-time timer fires a pending heartbeat when the watermark passes ``ts + idle_ms``
with no later event, and releases buffered rows when no new rows come for the user.
State is one JSON document per user in the state store (RocksDB on a cluster).
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickhaven.operators.sessions import DEFAULT_MARKERS, DIMENSIONS, Markers
from clickhaven.session import job_dir
from clickhaven.sources.tables import read_table, table_path
from clickhaven.streaming.runner import run_available_now, stream_table

TRAFFIC_ROW_DDL = ("guid BIGINT, sessionId STRING, splitSessionId STRING, eventId STRING, ts BIGINT, "
                   "pageId STRING, pageLoadTime BIGINT, province STRING, city STRING, region STRING, "
                   "deviceType STRING, isNew INT, releaseChannel STRING, seq BIGINT, sub INT")
_INPUT = ["seq", "guid", "sessionid", "eventid", "timestamp", "pageId", *DIMENSIONS]


def _sessionise(idle_ms: int, markers: Markers):
    # Plain values only, so the function runs in Python workers that do not import this
    # package.
    boundaries, pageload, quiet = tuple(markers.boundaries), markers.pageload, tuple(markers.quiet)
    flag, heartbeat = markers.flag, markers.heartbeat
    dimensions = list(DIMENSIONS)

    def step(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        doc = json.loads(state.get[0]) if state.exists else {"buf": [], "ctx": None}
        for pdf in batches:
            doc["buf"].extend(map(json.loads, pdf["event"]))
        watermark = state.getCurrentWatermarkMs()
        doc["buf"].sort(key=lambda r: (r["timestamp"], r["seq"]))
        out, ctx = [], doc["ctx"]

        def emit(event, ts, page, load, seq, sub):
            out.append({"guid": int(key[0]), "sessionId": ctx["sid"], "splitSessionId": ctx["split"],
                        "eventId": event, "ts": ts, "pageId": page, "pageLoadTime": load,
                        **{d: ctx[d] for d in dimensions}, "seq": seq, "sub": sub})

        due = sum(r["timestamp"] < watermark for r in doc["buf"])
        for r in doc["buf"][:due]:
            ts = int(r["timestamp"])
            if ctx is not None and ctx["pending"] and ts > ctx["last_ts"] + idle_ms:
                emit(heartbeat, ctx["last_ts"] + idle_ms, ctx["page"], ctx["load"], ctx["last_seq"], 2)
            if ctx is None or r["eventid"] in boundaries:
                page = None if ctx is None else ctx["page"]
                ctx = {"sid": r["sessionid"], "page": page, "load": ts,
                       "split": f"{r['sessionid'] if r['sessionid'] is not None else 'null'}:{ts}",
                       **{d: r[d] for d in dimensions}}
            elif r["eventid"] == pageload:
                emit(flag, ts, ctx["page"], ctx["load"], int(r["seq"]), 0)
                ctx["page"], ctx["load"] = r["pageId"], ts
            emit(r["eventid"], ts, ctx["page"], ctx["load"], int(r["seq"]), 1)
            ctx.update(pending=r["eventid"] not in quiet, last_ts=ts, last_seq=int(r["seq"]))
        if ctx is not None and ctx["pending"] and watermark > ctx["last_ts"] + idle_ms:
            emit(heartbeat, ctx["last_ts"] + idle_ms, ctx["page"], ctx["load"], ctx["last_seq"], 2)
            ctx["pending"] = False
        doc["buf"], doc["ctx"] = doc["buf"][due:], ctx
        state.update((json.dumps(doc),))
        wake = [r["timestamp"] + 1 for r in doc["buf"][:1]]
        if ctx is not None and ctx["pending"]:
            wake.append(ctx["last_ts"] + idle_ms + 1)
        if wake:
            state.setTimeoutTimestamp(max(min(wake), watermark + 1))
        if out:
            yield pd.DataFrame({"rows": [json.dumps(out)]})

    return step


def sessionise_stream(detail: DataFrame, delay: str = "10 minutes", idle_ms: int = 5000,
                      markers: Markers = DEFAULT_MARKERS) -> DataFrame:
    """Traffic rows (events, flags, heartbeats) from a detail stream, released in order."""
    rows = (detail.filter(F.col("guid").isNotNull())
            .select("seq", "guid", "sessionid", "eventid", "timestamp",
                    F.col("properties")["pageId"].alias("pageId"), "province", "city", "region",
                    F.col("devicetype").alias("deviceType"), "isNew",
                    F.col("releasechannel").alias("releaseChannel"),
                    F.timestamp_millis("timestamp").alias("rt"))
            .withWatermark("rt", delay)
            .dropDuplicatesWithinWatermark(["seq"]))
    # One text for each event and one for all rows of a user: data frames of many columns cost far more per user.
    packed = rows.select("guid", "rt", F.to_json(F.struct(*_INPUT), {"ignoreNullFields": "false"}).alias("event"))
    released = packed.groupBy("guid").applyInPandasWithState(
        _sessionise(idle_ms, markers), "rows STRING", "doc STRING", "append", GroupStateTimeout.EventTimeTimeout)
    return released.select(F.inline(F.from_json("rows", f"array<struct<{TRAFFIC_ROW_DDL.replace(' ', ':').replace(',:', ',')}>>")))


def traffic_stream_sessions(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streams detail events through the stateful sessioniser into a traffic table."""
    root = job_dir(spark, "traffic_stream_sessions", data_dir)
    detail = stream_table(spark, table_path(data_dir, "detail_log"), read_table(spark, data_dir, "detail_log").schema,
                          max_files_per_trigger)
    writer = (sessionise_stream(detail).writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", os.path.join(root, "_checkpoint")))
    run_available_now(writer, os.path.join(root, "traffic"))
    return spark.read.parquet(os.path.join(root, "traffic"))
