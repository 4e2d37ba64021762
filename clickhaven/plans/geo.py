"""Geography jobs: reference points, the cell dictionary, enrichment, unknown coordinates,
de-duplication and dictionary backfill."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.operators import geo
from clickhaven.operators.cleaning import clean_events
from clickhaven.plans.common import clean_app_events
from clickhaven.plans.events import LOG_JSON_INGEST_SQL
from clickhaven.session import job_dir, materialize
from clickhaven.sources import sinks
from clickhaven.sources.tables import read_table

GEO_DICT_DDL = "geoHashCode STRING, province STRING, city STRING, region STRING"


def area_reference_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Towns and districts of the area tree with their named ancestors and coordinates."""
    return geo.area_reference_points(read_table(spark, data_dir, "areas"))


def geo_dict(spark: SparkSession, data_dir: str) -> DataFrame:
    """The geography dictionary of the area tree, broadcast when its row count allows."""
    return geo.geo_dict_build(read_table(spark, data_dir, "areas"))


def geo_dict_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the dictionary and stores it as a keyed table version; returns the stored table."""
    path = job_dir(spark, "geo_dict", data_dir)
    sinks.write_version(geo.geo_dict_build(read_table(spark, data_dir, "areas")), path, 0)
    return sinks.read_latest(spark, path, GEO_DICT_DDL)


def geo_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adds ``geoHashCode`` and the dictionary's place names; a miss gives 未知 in all three."""
    events = clean_app_events(spark, data_dir, ["seq", "latitude", "longitude"])
    return geo.geo_enrich(events, geo_dict(spark, data_dir)).select("seq", "geoHashCode", "province", "city", "region")


def unknown_gps_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the side output of unknown coordinates to its own table and returns it."""
    events = clean_app_events(spark, data_dir, ["seq", "latitude", "longitude"])
    side = geo.unknown_gps_split(geo.geo_enrich(events, geo_dict(spark, data_dir)))
    path = job_dir(spark, "unknown_gps", data_dir)
    side.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    events = clean_app_events(spark, data_dir, ["seq", "latitude", "longitude"])
    return geo.unknown_coordinates(events, geo_dict(spark, data_dir))


def unknown_gps_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct coordinate outside the dictionary once, with the first seq that carried it."""
    return geo.unknown_gps_dedup(_unknown(spark, data_dir))


def unknown_gps_bloom_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates outside the dictionary passed at most once through fixed-size Bloom filters."""
    return geo.unknown_gps_bloom_dedup(_unknown(spark, data_dir))


def geo_dict_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolves distinct unknown coordinates through the gazetteer and upserts their cells into
    the stored dictionary, as its next version; past detail rows are left as they are.

    Cells that earlier runs resolved stay, also when their events have left the input; the
    area tree renews its own cells.
    """
    path = job_dir(spark, "geo_dict_backfill", data_dir)
    # Both are small and read more than once, so they are written first.
    base = materialize(geo_dict(spark, data_dir))
    events = clean_events(read_table(spark, data_dir, "app_log")).select("latitude", "longitude").distinct()
    unknown = materialize(geo.unknown_coordinates(events.withColumn("seq", F.lit(0)), base).select("longitude", "latitude"))
    stored = sinks.keyed_table_upsert(sinks.read_latest(spark, path, GEO_DICT_DDL), base, "geoHashCode")
    updated = geo.geo_dict_backfill(unknown, read_table(spark, data_dir, "gazetteer"), stored)
    sinks.write_version(updated, path, max(sinks.committed_versions(spark, path), default=0) + 1)
    return sinks.read_latest(spark, path, GEO_DICT_DDL)


# ---- DuckDB reference SQL ---------------------------------------------------------------

# Five-character geohash of (lat, lng); '' when missing or out of range.
def _geohash_sql(lat: str, lng: str) -> str:
    x = f"least(floor(({lng} + 180) / 360 * 8192), 8191)::BIGINT"
    y = f"least(floor(({lat} + 90) / 180 * 4096), 4095)::BIGINT"
    bits = " | ".join(
        [f"(((({x}) >> {12 - i}) & 1) << {24 - 2 * i})" for i in range(13)]
        + [f"(((({y}) >> {11 - i}) & 1) << {23 - 2 * i})" for i in range(12)])
    code = f"({bits})"
    chars = " || ".join(
        f"substr('0123456789bcdefghjkmnpqrstuvwxyz', (((({code}) >> {20 - 5 * i}) & 31)::INT) + 1, 1)"
        for i in range(5))
    valid = (f"({lat} IS NOT NULL AND {lng} IS NOT NULL AND NOT isnan({lat}) AND NOT isnan({lng}) "
             f"AND {lat} BETWEEN -90 AND 90 AND {lng} BETWEEN -180 AND 180)")
    return f"(CASE WHEN {valid} THEN {chars} ELSE '' END)"


CLEAN_MESSAGES_SQL = f"""
SELECT * FROM ({LOG_JSON_INGEST_SQL}) m
WHERE regexp_matches(deviceid, '[^\\s]') AND regexp_matches(eventid, '[^\\s]')
  AND "timestamp" > 1000000000000 AND properties IS NOT NULL"""

GEO_CELL_TAG_SQL = f"""
SELECT seq, latitude, longitude, {_geohash_sql('latitude', 'longitude')} AS geoHashCode FROM app_log"""

AREA_REFERENCE_POINTS_SQL = """
SELECT p.AREANAME AS province, c.AREANAME AS city, d.AREANAME AS region, t.BD09_LAT AS lat, t.BD09_LNG AS lng
FROM areas t JOIN areas d ON t.PARENTID = d.ID JOIN areas c ON d.PARENTID = c.ID JOIN areas p ON c.PARENTID = p.ID
WHERE t.LEVEL = 4
UNION ALL
SELECT p.AREANAME, c.AREANAME, d.AREANAME, d.BD09_LAT, d.BD09_LNG
FROM areas d JOIN areas c ON d.PARENTID = c.ID JOIN areas p ON c.PARENTID = p.ID
WHERE d.LEVEL = 3"""

GEO_DICT_CTE = f"""
WITH points AS ({AREA_REFERENCE_POINTS_SQL}),
dict AS (
    SELECT cell AS geoHashCode,
           first({{'p': province, 'c': city, 'r': region}}
                 ORDER BY province NULLS FIRST, city NULLS FIRST, region NULLS FIRST) AS m
    FROM (SELECT *, {_geohash_sql('lat', 'lng')} AS cell FROM points) q
    WHERE cell <> '' GROUP BY cell
)
"""

GEO_DICT_BUILD_SQL = GEO_DICT_CTE + "SELECT geoHashCode, m.p AS province, m.c AS city, m.r AS region FROM dict"

GEO_ENRICH_SQL = GEO_DICT_CTE + r"""
, clean AS (
    SELECT DISTINCT ON (seq) * FROM app_log
    WHERE regexp_matches(deviceid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND regexp_matches(eventid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND "timestamp" > 1000000000000 AND properties IS NOT NULL
    ORDER BY seq
), tagged AS (SELECT seq, """ + _geohash_sql("latitude", "longitude") + r""" AS cell FROM clean)
SELECT t.seq, t.cell AS geoHashCode,
       CASE WHEN d.geoHashCode IS NULL THEN '未知' ELSE d.m.p END AS province,
       CASE WHEN d.geoHashCode IS NULL THEN '未知' ELSE d.m.c END AS city,
       CASE WHEN d.geoHashCode IS NULL THEN '未知' ELSE d.m.r END AS region
FROM tagged t LEFT JOIN dict d ON t.cell = d.geoHashCode"""

UNKNOWN_GPS_DEDUP_SQL = GEO_DICT_CTE + r"""
, clean AS (
    SELECT DISTINCT ON (seq) * FROM app_log
    WHERE regexp_matches(deviceid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND regexp_matches(eventid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND "timestamp" > 1000000000000 AND properties IS NOT NULL
    ORDER BY seq
), tagged AS (
    SELECT seq, longitude, latitude, """ + _geohash_sql("latitude", "longitude") + r""" AS cell FROM clean
    WHERE NOT (latitude = 0 AND longitude = 0)
)
SELECT longitude, latitude, min(seq) AS first_seq
FROM tagged t WHERE cell <> '' AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.geoHashCode = t.cell)
GROUP BY longitude, latitude"""

GEO_DICT_BACKFILL_SQL = GEO_DICT_CTE + r"""
, clean AS (
    SELECT DISTINCT ON (seq) * FROM app_log
    WHERE regexp_matches(deviceid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND regexp_matches(eventid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND "timestamp" > 1000000000000 AND properties IS NOT NULL
    ORDER BY seq
), unknown AS (
    SELECT DISTINCT longitude, latitude FROM (
        SELECT longitude, latitude, """ + _geohash_sql("latitude", "longitude") + r""" AS cell FROM clean
        WHERE NOT (latitude = 0 AND longitude = 0)) t
    WHERE cell <> '' AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.geoHashCode = t.cell)
), resolved AS (
    SELECT """ + _geohash_sql("g.lat", "g.lng") + r""" AS cell, g.province, g.city, g.district AS region
    FROM unknown u JOIN gazetteer g ON g.lng = u.longitude AND g.lat = u.latitude
), cells AS (
    SELECT cell AS geoHashCode,
           first({'p': province, 'c': city, 'r': region}
                 ORDER BY province NULLS FIRST, city NULLS FIRST, region NULLS FIRST) AS m
    FROM resolved GROUP BY cell
)
SELECT geoHashCode, m.p AS province, m.c AS city, m.r AS region FROM dict
WHERE geoHashCode NOT IN (SELECT geoHashCode FROM cells)
UNION ALL
SELECT geoHashCode, m.p, m.c, m.r FROM cells"""

UNKNOWN_GPS_SPLIT_SQL = GEO_DICT_CTE + r"""
, clean AS (
    SELECT DISTINCT ON (seq) * FROM app_log
    WHERE regexp_matches(deviceid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND regexp_matches(eventid, '[^\s\x{00A0}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1680}\x{0085}]')
      AND "timestamp" > 1000000000000 AND properties IS NOT NULL
    ORDER BY seq
), tagged AS (
    SELECT seq, longitude, latitude, """ + _geohash_sql("latitude", "longitude") + r""" AS cell FROM clean
    WHERE NOT (latitude = 0 AND longitude = 0)
)
SELECT seq, CAST(longitude AS VARCHAR) || ',' || CAST(latitude AS VARCHAR) AS coord
FROM tagged t WHERE cell <> '' AND NOT EXISTS (SELECT 1 FROM dict d WHERE d.geoHashCode = t.cell)"""


# Messages as in the live log jobs; cells learn their place from the first answered message.
LIVE_GEO_BACKFILL_SQL = GEO_DICT_CTE + f"""
, answers AS (
    SELECT lng, lat, first({{'p': province, 'c': city, 'r': district}}
                           ORDER BY province NULLS FIRST, city NULLS FIRST, district NULLS FIRST) AS m
    FROM gazetteer GROUP BY lng, lat
), located AS (
    SELECT msg_id, longitude, latitude, {_geohash_sql('latitude', 'longitude')} AS cell FROM ({CLEAN_MESSAGES_SQL}) e
    WHERE NOT (latitude = 0 AND longitude = 0)
), learned AS (
    SELECT cell, arg_min(a.m, msg_id) AS m FROM located JOIN answers a ON a.lng = longitude AND a.lat = latitude
    WHERE cell <> '' AND cell NOT IN (SELECT geoHashCode FROM dict) GROUP BY cell
)
SELECT geoHashCode, m.p AS province, m.c AS city, m.r AS region FROM dict
UNION ALL SELECT cell, m.p, m.c, m.r FROM learned"""
