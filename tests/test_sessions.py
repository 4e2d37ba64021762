"""Sessions, page context, flags and heartbeats: the worked trace and a sequential model."""

import random
import re

import pytest


from clickhaven.operators import scans, sessions, traffic

T0 = 1_700_000_000_000
DETAIL_DDL = ("seq BIGINT, guid BIGINT, sessionid STRING, eventid STRING, timestamp BIGINT, "
              "properties MAP<STRING,STRING>, province STRING, city STRING, region STRING, "
              "devicetype STRING, isNew INT, releasechannel STRING")


def t(n):
    return T0 + 1000 * n


def detail_rows(spark, rows):
    full = [(seq, guid, sid, ev, ts, props, "p", "c", "r", "dt", 0, "ch") for seq, guid, sid, ev, ts, props in rows]
    return spark.createDataFrame(full, DETAIL_DDL)


def trace(spark):
    rows = [
        (1, 7, "s1", "applaunch", t(1), {}),
        (2, 7, "s1", "pageload", t(2), {"pageId": "pg001"}),
        (3, 7, "s1", "e1", t(3), {"pageId": "ignored"}),
        (4, 7, "s1", "putback", t(4), {}),
        (5, 7, "s1", "wakeup", t(5), {}),
        (6, 7, "s1", "pageload", t(6), {"pageId": "pg003"}),
        (7, 7, "s1", "e1", t(7), {}),
        (8, 7, "s1", "e1", t(8), {}),
        (9, 7, "s1", "pageload", t(9), {"pageId": "pg006"}),
        (10, 7, "s1", "appclose", t(10), {}),
        (10, 7, "s1", "appclose", t(10), {}),  # a repeated delivery
        (11, None, "s9", "applaunch", t(1), {}),  # unresolved user, left out
    ]
    return sessions.session_context(detail_rows(spark, rows))


def test_trace_traffic_rows(spark):
    rows = sessions.traffic_rows(trace(spark)).orderBy("ts", "seq", "sub").collect()
    got = [(r.ts, r.eventId, r.splitSessionId, r.pageId, r.pageLoadTime) for r in rows]
    s1, s5 = f"s1:{t(1)}", f"s1:{t(5)}"
    assert got == [
        (t(1), "applaunch", s1, None, t(1)),
        (t(2), "flag", s1, None, t(1)),  # closes the (empty) page the launch stood on
        (t(2), "pageload", s1, "pg001", t(2)),
        (t(3), "e1", s1, "pg001", t(2)),
        (t(4), "putback", s1, "pg001", t(2)),
        (t(5), "wakeup", s5, "pg001", t(5)),
        (t(6), "flag", s5, "pg001", t(5)),
        (t(6), "pageload", s5, "pg003", t(6)),
        (t(7), "e1", s5, "pg003", t(6)),
        (t(8), "e1", s5, "pg003", t(6)),
        (t(9), "flag", s5, "pg003", t(6)),
        (t(9), "pageload", s5, "pg006", t(9)),
        (t(10), "appclose", s5, "pg006", t(9)),
    ]


def test_trace_reports(spark):
    ctx = trace(spark)
    summary = {r.splitSessionId: (r.sessionTimeLong, r.sessionPv) for r in traffic.session_summary(ctx).collect()}
    assert summary == {f"s1:{t(1)}": (3000, 1), f"s1:{t(5)}": (5000, 2)}
    total = [r for r in traffic.traffic_multidim(traffic.session_summary(ctx)).collect() if r.grouping == "all"][0]
    assert (total.uv, total.pv, total.timeLong, total.sessionCnt) == (1, 3, 8000, 2)
    stats = {r.pageId: (r.pageTimeLong, r.sessionCnt, r.pagePv, r.pageUv)
             for r in traffic.page_stats(traffic.page_visits(ctx)).collect()}
    assert stats == {"pg001": (3000, 2, 2, 1), "pg003": (3000, 1, 1, 1), "pg006": (1000, 1, 1, 1)}


def test_heartbeat_edges(spark):
    rows = [
        (1, 1, "a", "e1", T0, {}), (2, 1, "a", "e1", T0 + 5000, {}),           # exactly 5000: none
        (3, 2, "a", "e1", T0, {}), (4, 2, "a", "e1", T0 + 5001, {}),           # 5001: one
        (5, 3, "a", "e1", T0, {}),                                             # silence: one
        (6, 4, "a", "putback", T0, {}), (7, 5, "a", "appclose", T0, {}),      # quiet events: none
        (8, 6, "a", "e1", T0, {}), (9, 6, "a", "e1", T0 + 60000, {}),          # long gap: one
    ]
    beats = sessions.idle_heartbeats(sessions.session_context(detail_rows(spark, rows)))
    got = sorted((r.after_seq, r.ts) for r in beats.collect())
    assert got == [(2, T0 + 10000), (3, T0 + 5000), (4, T0 + 5001 + 5000), (5, T0 + 5000),
                   (8, T0 + 5000), (9, T0 + 65000)]


def test_first_pageload_and_frozen_dimensions(spark):
    rows = [
        (1, 1, "s1", "pageload", T0, {"pageId": "lost"}),   # the first event is a boundary
        (2, 1, None, "e1", T0 + 10, {}),                    # session id change is no boundary
        (3, 1, None, "applaunch", T0 + 20, {}),             # new session, page carried over
    ]
    ctx = sessions.session_context(detail_rows(spark, rows))
    got = {r.seq: (r.splitSessionId, r.pageId) for r in ctx.collect()}
    assert got == {1: (f"s1:{T0}", None), 2: (f"s1:{T0}", None), 3: (f"null:{T0 + 20}", None)}
    assert [r.sessionPv for r in traffic.session_summary(ctx).orderBy("splitSessionId").collect()] == [0, 1]


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    names = ["applaunch", "wakeup", "pageload", "pageload", "e1", "e2", "putback", "appclose", "pageLoad"]
    rows, seq = [], 0
    for guid in range(1, 9):
        ts = T0
        for _ in range(n // 8):
            seq += 1
            ts += rnd.choice([0, 1, 500, 4999, 5000, 5001, 20000])
            ev = rnd.choice(names)
            props = {"pageId": f"pg{rnd.randint(1, 5)}"} if rnd.random() < 0.8 else {}
            rows.append((seq, guid, rnd.choice(["s1", "s2", None]), ev, ts, props))
    rnd.shuffle(rows)
    return rows


@pytest.mark.parametrize("chunk_ms, whole_rows", [(1, 0), (1000, 0), (60_000, 0), (10 ** 13, 0), (1000, 30)])
def test_matches_sequential_model(spark, chunk_ms, whole_rows):
    from tests.models import sessionise
    for seed in range(3):
        rows = _random_rows(seed)
        if whole_rows:  # half of the users have fewer events and stay whole
            rows = [r for r in rows if r[1] <= 4 or r[0] % 2]
        ctx = sessions.session_context(detail_rows(spark, rows), chunk_ms=chunk_ms, whole_rows=whole_rows)
        model_ctx, model_flags, model_beats = sessionise(
            [dict(seq=s, guid=g, sessionid=sid, eventid=e, timestamp=ts, pageId=p.get("pageId"))
             for s, g, sid, e, ts, p in rows])
        got = {r.seq: (r.splitSessionId, r.pageId, r.pageLoadTime) for r in ctx.collect()}
        assert got == model_ctx
        flags = sorted((r.guid, r.ts, r.before_seq, r.pageId, r.pageLoadTime)
                       for r in sessions.page_close_markers(ctx).collect())
        assert flags == sorted(model_flags)
        beats = sorted((r.guid, r.ts, r.after_seq) for r in sessions.idle_heartbeats(ctx).collect())
        assert beats == sorted(model_beats)


def test_only_the_largest_keys_are_cut(spark, monkeypatch):
    keys = spark.createDataFrame([(k,) for k in [1] * 3 + [2] * 5 + [3] * 4 + [4] * 4 + [None] * 2], "guid BIGINT")
    assert {r.guid for r in scans._large_keys(keys, ["guid"], 3).collect()} == {2, 3, 4}
    monkeypatch.setattr(scans, "MOST_CUT_KEYS", 2)
    assert {r.guid for r in scans._large_keys(keys, ["guid"], 3).collect()} == {2, 3}


def test_events_are_dealt_out_without_their_dimensions(spark):
    """The shuffle of events holds session and dimensions once, for launches, and not for every event."""
    plan = trace(spark)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    dealt = [columns for columns in re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(guid", plan)
             if "eventid#" in columns]
    assert dealt and not any(re.search(r"_session#|province#", columns) for columns in dealt)
