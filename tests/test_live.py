"""Live jobs fed file by file, in any order and across a restart, end where one batch does."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clickhaven.operators import sessions
from clickhaven.operators.cleaning import clean_events
from clickhaven.sources import sinks
from clickhaven.streaming import live
from tests.compare import assert_same

FILES = 4


def land(table, folder, numbers, repeated=False):
    """Some of FILES equal parts of a table, as files that a stream finds in that order."""
    os.makedirs(folder, exist_ok=True)
    size = -(-table.num_rows // FILES)
    for k in numbers:
        part = table.slice(k * size, size)
        if repeated:  # the head of the table is delivered again with every part
            part = pa.concat_tables([part, table.slice(0, 50)])
        pq.write_table(part, os.path.join(folder, f"part-{k}.parquet"))


def test_traffic_reports_in_order(spark, data_root, tmp_path):
    """Events that come in time reopen only their users' last sessions; tables are compacted on the way."""
    source = os.path.join(data_root, "sf0.01")
    detail = pq.read_table(os.path.join(source, "detail_log.parquet")).sort_by([("timestamp", "ascending"), ("seq", "ascending")])
    for numbers in (range(2), range(2, FILES)):
        land(detail, str(tmp_path / "detail_log.parquet"), numbers)
        found = live.live_traffic_reports(spark, str(tmp_path), max_files_per_trigger=1, compact_every=2)
    assert_same(found, source, live.LIVE_TRAFFIC_REPORTS_SQL)


# Made-up events, the same for each user: seq, time, event, page.
EVENTS = [(1, 1000, "pageload", "a"), (2, 2000, "pageload", "b"), (3, 9000, "applaunch", None), (4, 9000, "wakeup", None),
          (5, 9500, "click", None), (6, 20000, "pageload", None), (7, 21000, "wakeup", None), (8, 30000, "click", None)]
LATE = [500, 1500, 9000, 9400, 20500, 25000]


def test_context_from_a_border_on(spark):
    """A late event leaves all before the last launch as it is, and the rest comes out as if all were read."""
    ddl = ("seq long, timestamp long, eventid string, properties map<string,string>, guid long, sessionid string, "
           "province string, city string, region string, devicetype string, isNew int, releasechannel string")
    rows = lambda events: spark.createDataFrame(
        [(s, t, e, p and {"pageId": p}, user, "s", "p", "c", "r", "d", 0, f"ch{s}") for user, s, t, e, p in events], ddl)
    old = [(user, *event) for user in LATE for event in EVENTS]
    new = [(late, 9, late, "click", None) for late in LATE]  # the time of the late event names its user
    before, after = (sessions.session_context(rows(x)) for x in (old, old + new))
    restarts = sessions.restart_points(rows(new), sessions.session_borders(before))
    since = {r.guid: r.since for r in restarts.collect()}
    assert since == {late: max([t for t in (9000, 21000) if t < late], default=-2**63) for late in LATE}

    def facts(context, keep=lambda row: True):
        # What came before an event counts only where it opens a page.
        return [tuple(None if c.startswith("prev_") and not r.opens_page else r[c] for c in after.columns)
                for r in context.orderBy("guid", "seq").collect() if keep(r)]

    found = facts(sessions.context_since(rows(old + new), restarts))
    kept = facts(before, lambda r: r.b_ts < since[r.guid])
    by_event = lambda row: (row[after.columns.index("guid")], row[0])
    assert sorted(kept + found, key=by_event) == facts(after)


def test_compaction_can_be_repeated(spark, tmp_path):
    """A batch that stopped after its compaction runs again and ends with the same rows."""
    table, restarts, ddl = str(tmp_path / "table"), str(tmp_path / "restarts"), "guid BIGINT, start BIGINT, v INT"
    for version, rows, since in ((0, [(1, 10, 0), (1, 20, 0), (2, 5, 0)], [(1, 0), (2, 0)]),
                                 (1, [(1, 20, 1), (1, 30, 1)], [(1, 20)]), (2, [(2, 4, 2)], [(2, -9)])):
        for _ in range(2):
            sinks.write_keyed_delta(spark.createDataFrame(rows, ddl), table, version)
            sinks.write_keyed_delta(spark.createDataFrame(since, "guid BIGINT, since BIGINT"), restarts, version)
            if version == 1:
                sinks.compact_restarted(spark, {table: ddl}, restarts, "guid", version)
    read = lambda upto: sorted(map(tuple, sinks.read_restarted(spark, table, restarts, "guid", ddl, upto).collect()))
    assert read(1) == [(1, 10, 0), (1, 20, 1), (1, 30, 1), (2, 5, 0)]
    assert read(None) == [(1, 10, 0), (1, 20, 1), (1, 30, 1), (2, 4, 2)]

    state = str(tmp_path / "state")
    for _ in range(2):
        sinks.write_keyed_delta(spark.createDataFrame([(1, 0, 3)], ddl), state, 0)
        sinks.compact_keyed_state(spark, state, ["guid"], ddl, 0)
    assert sinks.read_keyed_state(spark, state, ["guid"], ddl).collect() == [(1, 0, 3)]
