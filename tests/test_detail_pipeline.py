"""The raw-to-detail pipeline and the stored dictionary, run twice over changing input."""

import json
import os

from clickhaven.plans.geo import geo_dict_backfill
from clickhaven.session import job_dir

T0 = 1_772_668_800_000  # 2026-03-05 00:00 UTC
DAY = 86_400_000
TEXTS = ["appid", "appversion", "carrier", "devicetype", "ip", "nettype", "osname", "osversion", "releasechannel",
         "resolution", "sessionid"]
EVENTS = ("seq BIGINT, deviceid STRING, account STRING, eventid STRING, latitude DOUBLE, longitude DOUBLE, "
          "properties MAP<STRING,STRING>, timestamp BIGINT, " + ", ".join(f"{c} STRING" for c in TEXTS))
AREAS = "ID BIGINT, PARENTID BIGINT, LEVEL INT, AREANAME STRING, BD09_LAT DOUBLE, BD09_LNG DOUBLE"
AREA_ROWS = [(1, 0, 1, "P", None, None), (2, 1, 2, "C", None, None), (3, 2, 3, "D", 30.0, 120.0)]


def event(seq, device, account, lat, lng, time):
    return (seq, device, account, "pageload", lat, lng, {"k": "v"}, time, *[f"{c}-{seq}" for c in TEXTS])


def store(spark, folder, name, rows, ddl):
    spark.createDataFrame(rows, ddl).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


def test_backfilled_cells_outlive_their_events(spark, tmp_path):
    folder = str(tmp_path)
    store(spark, folder, "areas", AREA_ROWS, AREAS)
    store(spark, folder, "gazetteer", [(20.0, 10.0, "P1", "C1", None), (21.0, 11.0, "P2", "C2", "D2")],
          "lng DOUBLE, lat DOUBLE, province STRING, city STRING, district STRING")
    found = []
    for seq, lat, lng in ((1, 10.0, 20.0), (2, 11.0, 21.0), (3, 30.0, 120.0)):
        store(spark, folder, "app_log", [event(seq, "d", None, lat, lng, T0)], EVENTS)
        found.append(sorted(r.province for r in geo_dict_backfill(spark, folder).collect()))
    assert found == [["P", "P1"], ["P", "P1", "P2"], ["P", "P1", "P2"]]
