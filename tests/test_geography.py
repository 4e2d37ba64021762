"""The live dictionary, and filters that remember coordinates between batches."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from clickhaven.functions.membership import GrowingFilter
from clickhaven.plans.geo import LIVE_GEO_BACKFILL_SQL
from clickhaven.schemas import UNKNOWN_PLACE
from clickhaven.streaming import geography
from tests.compare import assert_same, spark_pandas
from tests.test_live import FILES, land


def stored_tables(source, folder, *tables):
    for table in tables:
        pq.write_table(pq.read_table(os.path.join(source, f"{table}.parquet")), folder / f"{table}.parquet")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_dictionary_learns_places(spark, data_root, tmp_path, scale):
    source = os.path.join(data_root, scale)
    lines = pq.read_table(os.path.join(source, "log_lines.parquet")).sort_by("msg_id")
    stored_tables(source, tmp_path, "areas", "gazetteer")
    land(lines, str(tmp_path / "log_lines.parquet"), range(2))
    geography.live_geo_backfill(spark, str(tmp_path), max_files_per_trigger=1, compact_every=2)
    first = geography.placed_messages(spark, str(tmp_path))
    before = {r.msg_id: r for r in first.collect()}
    land(lines, str(tmp_path / "log_lines.parquet"), range(2, FILES))
    found = geography.live_geo_backfill(spark, str(tmp_path), max_files_per_trigger=1, compact_every=2)
    assert_same(found, source, LIVE_GEO_BACKFILL_SQL)

    after = {r.msg_id: r for r in geography.placed_messages(spark, str(tmp_path)).collect()}
    assert all(after[k] == row for k, row in before.items())  # stored rows stay as they were
    unknown = {r.geoHashCode for r in before.values() if r.province == UNKNOWN_PLACE}
    learned = [r for k, r in after.items() if k not in before and r.geoHashCode in unknown and r.province != UNKNOWN_PLACE]
    assert learned or scale == "odd"
    root = geography.job_dir(spark, "live_geo_backfill", str(tmp_path))
    asked = spark_pandas(spark.read.parquet(os.path.join(root, "unknown_gps")))
    assert len(asked) and not asked["coord"].duplicated().any()  # nothing is looked up twice


def test_unknown_coordinates_pass_once(spark, sf001, tmp_path):
    lines = pq.read_table(os.path.join(sf001, "log_lines.parquet"))
    stored_tables(sf001, tmp_path, "areas")
    for number in (range(2), range(2, FILES)):
        land(lines, str(tmp_path / "log_lines.parquet"), number, repeated=True)
        found = geography.live_unknown_coordinates(spark, str(tmp_path), max_files_per_trigger=1, capacity=64)
    found = [tuple(r) for r in found.collect()]
    from clickhaven.operators import cleaning, geo
    from clickhaven.sources.logs import parse_log_messages
    events = cleaning.clean_events(parse_log_messages(spark.read.parquet(os.path.join(sf001, "log_lines.parquet"))))
    cells = geo.geo_dict_build(spark.read.parquet(os.path.join(sf001, "areas.parquet")))
    exact = {tuple(r) for r in geo.unknown_coordinates(events.withColumnRenamed("msg_id", "seq"), cells).select(
        "longitude", "latitude").distinct().collect()}
    assert len(found) == len(set(found)) and set(found) <= exact
    assert len(found) >= 0.99 * len(exact) > 0


def test_saved_filter_goes_on():
    rng = np.random.RandomState(5)
    h1, h2 = rng.randint(-2**62, 2**62, (2, 30_000))
    whole = GrowingFilter(1000, 0.01)
    expected = np.concatenate([k * 10_000 + whole.pass_new(h1[k * 10_000:][:10_000], h2[k * 10_000:][:10_000]) for k in range(3)])
    layers, room, passed = (), 0, []
    for k in range(3):
        part = GrowingFilter(1000, 0.01, layers, room)
        passed.append(k * 10_000 + part.pass_new(h1[k * 10_000:][:10_000], h2[k * 10_000:][:10_000]))
        layers, room = [x.tobytes() for x in part.layers], part.room
    assert np.array_equal(np.concatenate(passed), expected) and len(expected) > 0.99 * 30_000
    assert len(GrowingFilter(1000, 0.01, layers, room).pass_new(h1, h2)) == 0
