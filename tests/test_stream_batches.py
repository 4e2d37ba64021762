"""Streams over many micro-batches, stopped and restarted half-way, end where batch does."""

import json
import os
import shutil
import tempfile
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from clickhaven.plans import traffic
from clickhaven.streaming import sessions
from clickhaven.streaming.reports import retention_report_stream
from clickhaven.streaming.sessions import traffic_stream_sessions
from tests.compare import normalise, spark_pandas

PARTS = 6


def split_copy(src_dir, names, order_by):
    """A copy of the tables where each is a folder of PARTS files in ``order_by`` order;
    only the first half of the files is present at first."""
    root = tempfile.mkdtemp(prefix="stream-batches-")
    later = []
    for name in names:
        table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
        if order_by.get(name):
            table = table.sort_by([(c, "ascending") for c in order_by[name]])
        folder = os.path.join(root, f"{name}.parquet")
        os.makedirs(folder)
        size = -(-table.num_rows // PARTS)
        for i in range(PARTS):
            part = table.slice(i * size, size)
            path = os.path.join(folder, f"part-{i:03d}.parquet")
            if i < PARTS // 2:
                pq.write_table(part, path)
            else:
                later.append((part, path))
    return root, later


def add_rest(later):
    staging = tempfile.mkdtemp(prefix="stream-staging-")
    for part, path in later:
        tmp = os.path.join(staging, os.path.basename(path))
        pq.write_table(part, tmp)
        shutil.move(tmp, path)  # appear whole, as a landed file would


def same(a, b):
    cols = a.columns
    return normalise(spark_pandas(a.select(*cols)), cols) == normalise(spark_pandas(b.select(*cols)), cols)


def run_twice(job, spark, root, later, **kwargs):
    job(spark, root, max_files_per_trigger=1, **kwargs)
    add_rest(later)
    return job(spark, root, max_files_per_trigger=1, **kwargs)


@pytest.mark.parametrize("job", ["sessions", "retention"])
def test_detail_streams_over_batches(spark, sf001, job):
    root, later = split_copy(sf001, ["detail_log"], {"detail_log": ["timestamp", "seq"]})
    if job == "retention":
        streamed = run_twice(retention_report_stream, spark, root, later)
        assert same(streamed, traffic.retention_report(spark, sf001))
        return
    streamed = run_twice(traffic_stream_sessions, spark, root, later)
    batch = traffic.traffic_rows(spark, sf001)
    keys = ["guid", "seq", "sub", "eventId", "ts", "splitSessionId", "pageLoadTime"]
    assert streamed.join(batch, keys, "left_anti").count() == 0
    assert streamed.count() >= 0.95 * batch.count()


def test_sessions_take_numpy_numbers_as_users():
    """Spark gives a group's key as a number of numpy where its column has no nulls."""
    event = {"seq": 1, "guid": 5, "sessionid": "s", "eventid": "launch", "timestamp": 1000, "pageId": None,
             **dict.fromkeys(sessions.DIMENSIONS)}
    state = SimpleNamespace(exists=False, getCurrentWatermarkMs=lambda: 2000, update=lambda doc: None,
                            setTimeoutTimestamp=lambda at: None)
    step = sessions._sessionise(5000, sessions.DEFAULT_MARKERS)
    (found,) = step((np.int64(5),), iter([pd.DataFrame({"event": [json.dumps(event)]})]), state)
    assert [row["guid"] for row in json.loads(found["rows"][0])] == [5]
