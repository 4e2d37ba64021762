"""Queries without reference SQL against plain-Python versions over the stored tables."""

import json
import os

import pandas as pd
import pytest

from clickhaven.plans import geo, traffic
from clickhaven.schemas import APP_LOG_COLUMNS, CAMEL_CASE_KEYS

SCALES = ["sf0.01", "odd"]


def _py_parse(value):
    try:
        obj = json.loads(value)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    for name in APP_LOG_COLUMNS:
        v = obj.get(name)
        if v is None and name in CAMEL_CASE_KEYS:
            v = obj.get(CAMEL_CASE_KEYS[name])
        if name in ("latitude", "longitude"):
            v = float(v) if v is not None else 0.0
        elif name == "timestamp":
            v = int(v) if v is not None else 0
        elif name == "properties":
            v = None if v is None else {k: (x if isinstance(x, str) else json.dumps(x)) for k, x in v.items()}
        elif v is not None and not isinstance(v, str):
            v = json.dumps(v)
        out[name] = v
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_unknown_coordinates_read_back(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    split = geo.unknown_gps_split(spark, data_dir).toPandas()
    pairs = set(zip(geo.unknown_gps_dedup(spark, data_dir).toPandas().longitude,
                    geo.unknown_gps_dedup(spark, data_dir).toPandas().latitude))
    for coord in split.coord:
        lng, lat = (float(x) for x in coord.split(","))
        assert (lng, lat) in pairs


@pytest.mark.parametrize("scale", SCALES)
def test_sessions_on_stored_detail_match_model(spark, data_root, scale):
    from tests.models import sessionise
    data_dir = os.path.join(data_root, scale)
    detail = pd.read_parquet(os.path.join(data_dir, "detail_log.parquet"))
    detail = detail[detail.guid.notna()].drop_duplicates("seq")
    rows = [dict(seq=int(r.seq), guid=int(r.guid), sessionid=r.sessionid, eventid=r.eventid,
                 timestamp=int(r.timestamp), pageId=dict(r.properties).get("pageId"))
            for r in detail.itertuples()]
    model_ctx, model_flags, model_beats = sessionise(rows)
    got = {r.seq: (r.splitSessionId, r.pageId, r.pageLoadTime)
           for r in traffic.carry_page_context(spark, data_dir).join(
               traffic.split_sessions(spark, data_dir).select("seq", "splitSessionId"), "seq").collect()}
    assert got == model_ctx
    flags = sorted((r.guid, r.ts, r.before_seq, r.pageId, r.pageLoadTime)
                   for r in traffic.page_close_markers(spark, data_dir).collect())
    assert flags == sorted(model_flags)
    beats = sorted((r.guid, r.ts, r.after_seq) for r in traffic.idle_heartbeats(spark, data_dir).collect())
    assert beats == sorted(model_beats)


@pytest.mark.parametrize("scale", SCALES)
def test_page_visits_match_model(spark, data_root, scale):
    from tests.models import page_visits
    data_dir = os.path.join(data_root, scale)
    detail = pd.read_parquet(os.path.join(data_dir, "detail_log.parquet"))
    detail = detail[detail.guid.notna()].drop_duplicates("seq")
    rows = [dict(seq=int(r.seq), guid=int(r.guid), sessionid=r.sessionid, eventid=r.eventid,
                 timestamp=int(r.timestamp), pageId=dict(r.properties).get("pageId"))
            for r in detail.itertuples()]
    want = page_visits(rows)
    got = {(r.guid, r.splitSessionId, r.pageId, r.pageLoadTime): r.pageTimeLong
           for r in traffic.page_visits(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_cumulate_traffic_matches_row_windows(spark, data_root, scale):
    """Every traffic row credited directly to each window that contains it."""
    from collections import defaultdict
    from clickhaven.operators import sessions as sess
    from clickhaven.operators.traffic import TRAFFIC_GROUPINGS
    data_dir = os.path.join(data_root, scale)
    rows = sess.traffic_rows(sess.session_context(spark.read.parquet(os.path.join(data_dir, "detail_log.parquet"))))
    per_session = defaultdict(lambda: [None, None, 0])
    for r in rows.collect():
        ws = r.ts // 3_600_000 * 3_600_000
        dims = (r.province, r.city, r.region, r.deviceType, r.isNew, r.releaseChannel)
        for k in range((r.ts - ws) // 600_000 + 1, 7):
            acc = per_session[(ws, k, r.guid, r.splitSessionId, dims)]
            acc[0] = r.ts if acc[0] is None else min(acc[0], r.ts)
            acc[1] = r.ts if acc[1] is None else max(acc[1], r.ts)
            acc[2] += r.eventId == "pageload"
    names = ["province", "city", "region", "deviceType", "isNew", "releaseChannel"]
    want = defaultdict(lambda: [set(), 0, 0, 0])
    for (ws, k, guid, split, dims), (first, last, pv) in per_session.items():
        d = dict(zip(names, dims))
        for grouping, cols in TRAFFIC_GROUPINGS.items():
            if not cols:
                continue
            key = (ws + k * 600_000, grouping, tuple(d[c] for c in cols))
            acc = want[key]
            acc[0].add(guid)
            acc[1] += pv
            acc[2] += last - first
            acc[3] += 1
    got = {}
    for r in traffic.cumulate_traffic(spark, data_dir).collect():
        cols = TRAFFIC_GROUPINGS[r.grouping]
        end_ms = int(r.window_end.timestamp() * 1000)
        got[(end_ms, r.grouping, tuple(getattr(r, c) for c in cols))] = (r.uv, r.pv, r.timeLong, r.sessionCnt)
    assert got == {k: (len(v[0]), v[1], v[2], v[3]) for k, v in want.items()}


@pytest.mark.parametrize("scale", SCALES)
def test_session_summary_matches_model(spark, data_root, scale):
    from collections import defaultdict
    from tests.models import sessionise
    data_dir = os.path.join(data_root, scale)
    detail = pd.read_parquet(os.path.join(data_dir, "detail_log.parquet"))
    detail = detail[detail.guid.notna()].drop_duplicates("seq")
    rows = [dict(seq=int(r.seq), guid=int(r.guid), sessionid=r.sessionid, eventid=r.eventid,
                 timestamp=int(r.timestamp), pageId=dict(r.properties).get("pageId"))
            for r in detail.itertuples()]
    ctx, _, beats = sessionise(rows)
    times, pv = defaultdict(list), defaultdict(int)
    for r in rows:
        key = (r["guid"], ctx[r["seq"]][0])
        times[key].append(r["timestamp"])
        pv[key] += r["eventid"] == "pageload"
    for guid, ts, after_seq in beats:
        times[(guid, ctx[after_seq][0])].append(ts)
    want = {k: (max(v) - min(v), pv[k]) for k, v in times.items()}
    got = {(r.guid, r.splitSessionId): (r.sessionTimeLong, r.sessionPv)
           for r in traffic.session_summary(spark, data_dir).collect()}
    assert got == want
