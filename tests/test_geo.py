"""Geohash cells, the dictionary, enrichment, unknown coordinates and backfill."""

from pyspark.sql import functions as F

from clickhaven.functions.geohash import geohash5
from clickhaven.operators import geo

AREAS_DDL = "ID BIGINT, PARENTID BIGINT, LEVEL INT, AREANAME STRING, BD09_LAT DOUBLE, BD09_LNG DOUBLE"


def test_known_cells(spark):
    points = [(42.6, -5.6, "ezs42"), (57.64911, 10.40744, "u4pru"), (0.0, 0.0, "s0000"),
              (90.0, 180.0, "zzzzz"), (-90.0, -180.0, "00000"),
              (34.756984446036, 113.65004531926762, "ww0vd"), (91.0, 0.0, ""), (None, 1.0, ""),
              (float("nan"), 1.0, ""), (0.0, 180.5, "")]
    df = spark.createDataFrame([(a, b) for a, b, _ in points], "lat DOUBLE, lng DOUBLE")
    got = [r.c for r in df.select(geohash5(F.col("lat"), F.col("lng")).alias("c")).collect()]
    assert got == [c for _, _, c in points]


def areas(spark):
    rows = [
        (1, 0, 1, "P", None, None), (2, 1, 2, "C", None, None),
        (3, 2, 3, "D", 30.0, 110.0),            # district point
        (4, 3, 4, "T1", 30.001, 110.001),       # town in the district's cell
        (5, 3, 4, "A1", 30.001, 110.001),       # same cell: the smaller triple wins anyway
        (6, 99, 4, "orphan", 31.0, 111.0),      # parent missing: dropped
        (7, None, 1, "Q", None, None), (8, 7, 2, "C2", None, None), (9, 8, 3, "E ", 35.0, 115.0),
    ]
    return spark.createDataFrame(rows, AREAS_DDL)


def test_reference_points_and_dictionary(spark):
    pts = sorted(tuple(r) for r in geo.area_reference_points(areas(spark)).collect())
    assert pts == sorted([("P", "C", "D", 30.001, 110.001), ("P", "C", "D", 30.001, 110.001),
                          ("P", "C", "D", 30.0, 110.0), ("Q", "C2", "E ", 35.0, 115.0)])
    d = {r.geoHashCode: (r.province, r.city, r.region) for r in geo.geo_dict_build(areas(spark)).collect()}
    assert len(d) == 2 and ("Q", "C2", "E ") in d.values()


def test_enrich_split_and_backfill(spark):
    ev = spark.createDataFrame([
        (1, 30.0, 110.0), (2, 0.0, 0.0), (3, 91.5, 200.25), (4, 40.0, 120.0), (5, 40.0, 120.0), (6, 41.0, 121.0),
    ], "seq BIGINT, latitude DOUBLE, longitude DOUBLE")
    gd = geo.geo_dict_build(areas(spark))
    enriched = {r.seq: (r.geoHashCode, r.province) for r in geo.geo_enrich(ev, gd).collect()}
    assert enriched[1][1] == "P" and enriched[2] == ("s0000", "未知") and enriched[3] == ("", "未知")
    side = sorted((r.seq, r.coord) for r in geo.unknown_gps_split(geo.geo_enrich(ev, gd)).collect())
    assert side == [(4, "120.0,40.0"), (5, "120.0,40.0"), (6, "121.0,41.0")]
    unknown = geo.unknown_gps_dedup(geo.unknown_coordinates(ev, gd))
    assert sorted((r.longitude, r.latitude, r.first_seq) for r in unknown.collect()) == [(120.0, 40.0, 4), (121.0, 41.0, 6)]
    gaz = spark.createDataFrame([(120.0, 40.0, "GP", "", None), (120.0, 40.0, "GA", "x", "y")],
                                "lng DOUBLE, lat DOUBLE, province STRING, city STRING, district STRING")
    updated = geo.geo_dict_backfill(unknown.select("longitude", "latitude"), gaz, gd)
    rows = {r.geoHashCode: (r.province, r.city, r.region) for r in updated.collect()}
    cell = [r.c for r in spark.createDataFrame([(40.0, 120.0)], "lat DOUBLE, lng DOUBLE")
            .select(geohash5(F.col("lat"), F.col("lng")).alias("c")).collect()][0]
    assert rows[cell] == ("GA", "x", "y")   # the smaller answer wins; 121,41 stays unknown
    assert len(rows) == 3
    # After backfill the missed cell resolves.
    assert {r.seq: r.province for r in geo.geo_enrich(ev, updated).collect()}[4] == "GA"


def test_bloom_dedup_passes_each_at_most_once(spark):
    coords = spark.range(0, 5000).select((F.col("id") % 1000).cast("double").alias("longitude"),
                                         F.lit(1.0).alias("latitude"), F.col("id").alias("seq"))
    out = geo.unknown_gps_bloom_dedup(coords, capacity=100_000).collect()
    pairs = [(r.longitude, r.latitude) for r in out]
    assert len(pairs) == len(set(pairs))
    assert len(pairs) >= 990   # at most 1% may be lost to false positives


def test_bloom_dedup_grows_past_its_first_capacity(spark):
    # Ten times the starting capacity, in many Arrow batches per task.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "500")
    try:
        coords = spark.range(0, 40_000).select((F.col("id") % 20_000).cast("double").alias("longitude"),
                                               F.lit(1.0).alias("latitude"), F.col("id").alias("seq"))
        out = [r.longitude for r in geo.unknown_gps_bloom_dedup(coords, capacity=2_000).collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert len(out) == len(set(out))
    assert len(out) >= 19_800


def test_coordinate_text_has_no_exponent(spark):
    rows = [(0.00005, 10.0), (-0.00012345, 120.123456), (0.0, 0.001)]
    df = spark.createDataFrame(rows, "longitude DOUBLE, latitude DOUBLE").select(geo.coord_text().alias("t"))
    assert [r.t for r in df.collect()] == ["0.00005,10.0", "-0.00012345,120.123456", "0.0,0.001"]
