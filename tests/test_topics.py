"""Keyed topics, and stream joins that forget closed windows."""

import json
import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clickhaven.plans import orders
from clickhaven.streaming import jobs
from tests.compare import assert_same, normalise, spark_pandas
from tests.test_live import FILES, land
from tests.test_totals import shuffled


def rows_of(frame):
    return normalise(spark_pandas(frame), frame.columns)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_window_join_of_streams(spark, data_root, tmp_path, scale):
    source = os.path.join(data_root, scale)
    tables = {t: shuffled(source, t) for t in ("order_changes", "order_item_changes")}
    for numbers in (range(2), range(2, FILES)):
        for table, rows in tables.items():
            land(rows, str(tmp_path / f"{table}.parquet"), numbers, repeated=True)
        found = jobs.order_item_window_join_stream(spark, str(tmp_path), max_files_per_trigger=1)
    assert_same(found, source, orders.ORDER_ITEM_WINDOW_JOIN_SQL)


def test_closed_windows_are_forgotten(spark, sf001, tmp_path, monkeypatch):
    tables = {t: pq.read_table(os.path.join(sf001, f"{t}.parquet")).sort_by("change_time")
              for t in ("order_changes", "order_item_changes")}
    for table, rows in tables.items():
        land(rows, str(tmp_path / f"{table}.parquet"), range(FILES))
    held = []
    run = jobs.run_available_now
    monkeypatch.setattr(jobs, "run_available_now", lambda *a: held.append(run(*a)))
    found = jobs.order_item_window_join_stream(spark, str(tmp_path), max_files_per_trigger=1, delay="1 hour")
    assert_same(found, sf001, orders.ORDER_ITEM_WINDOW_JOIN_SQL)
    join = [max(s["numRowsTotal"] for s in json.loads(p.json)["stateOperators"] if s["operatorName"] == "symmetricHashJoin")
            for p in held[0].recentProgress]
    inserted = sum(rows.filter(pc.equal(rows["op"], "+I")).num_rows for rows in tables.values())
    assert max(join) < inserted / 2 and join[-1] < inserted / 20
