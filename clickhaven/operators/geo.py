"""Geography: geohash cells, the area dictionary, enrichment and unknown coordinates.

The dictionary has at most one row per area of the administrative tree, which does not
grow with event volume; adaptive execution broadcasts it after measuring its size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions.geohash import geohash5, valid_coordinates
from clickhaven.functions.membership import GrowingFilter
from clickhaven.schemas import UNKNOWN_PLACE


def geo_cell_tag(df: DataFrame, lat: str = "latitude", lng: str = "longitude",
                 out: str = "geoHashCode") -> DataFrame:
    """Tags every row with its 5-character geohash cell, ``""`` when invalid."""
    return df.withColumn(out, geohash5(F.col(lat), F.col(lng)))


def area_reference_points(areas: DataFrame) -> DataFrame:
    """Towns (level 4) and districts (level 3) with their named ancestors.

    A town is named (province, city, district); a district (province, city, itself).
    Ancestor levels are not checked and a missing ancestor drops the row.
    """
    a = areas.select("ID", "PARENTID", "LEVEL", "AREANAME", "BD09_LAT", "BD09_LNG")

    def node(alias: str) -> DataFrame:
        return a.select(*[F.col(c).alias(f"{alias}_{c}") for c in a.columns])

    t, d, c, p = node("t"), node("d"), node("c"), node("p")
    towns = (t.filter(F.col("t_LEVEL") == 4)
             .join(d, F.col("t_PARENTID") == F.col("d_ID"))
             .join(c, F.col("d_PARENTID") == F.col("c_ID"))
             .join(p, F.col("c_PARENTID") == F.col("p_ID"))
             .select(F.col("p_AREANAME").alias("province"), F.col("c_AREANAME").alias("city"),
                     F.col("d_AREANAME").alias("region"), F.col("t_BD09_LAT").alias("lat"),
                     F.col("t_BD09_LNG").alias("lng")))
    districts = (d.filter(F.col("d_LEVEL") == 3)
                 .join(c, F.col("d_PARENTID") == F.col("c_ID"))
                 .join(p, F.col("c_PARENTID") == F.col("p_ID"))
                 .select(F.col("p_AREANAME").alias("province"), F.col("c_AREANAME").alias("city"),
                         F.col("d_AREANAME").alias("region"), F.col("d_BD09_LAT").alias("lat"),
                         F.col("d_BD09_LNG").alias("lng")))
    return towns.unionByName(districts)


def cells_from_points(points: DataFrame) -> DataFrame:
    """One row per cell; when several named points share a cell the smallest triple wins."""
    return (points.filter(valid_coordinates(F.col("lat"), F.col("lng")))
            .withColumn("geoHashCode", geohash5(F.col("lat"), F.col("lng")))
            .groupBy("geoHashCode")
            .agg(F.min(F.struct("province", "city", "region")).alias("p"))
            .select("geoHashCode", "p.province", "p.city", "p.region"))


def geo_dict_build(areas: DataFrame) -> DataFrame:
    """The geography dictionary: one (province, city, region) per geohash cell."""
    return cells_from_points(area_reference_points(areas))


def geo_enrich(events: DataFrame, geo_dict: DataFrame) -> DataFrame:
    """Adds ``geoHashCode`` and the dictionary's place names; a miss gives 未知 in all three."""
    tagged = events if "geoHashCode" in events.columns else geo_cell_tag(events)
    d = geo_dict.select(F.col("geoHashCode").alias("_cell"),
                        F.col("province").alias("_province"), F.col("city").alias("_city"),
                        F.col("region").alias("_region"), F.lit(True).alias("_known"))
    joined = tagged.join(d, tagged.geoHashCode == d._cell, "left")
    unknown = F.lit(UNKNOWN_PLACE)
    keep = [c for c in tagged.columns if c not in ("province", "city", "region")]
    return joined.select(
        *keep,
        F.when(F.col("_known"), F.col("_province")).otherwise(unknown).alias("province"),
        F.when(F.col("_known"), F.col("_city")).otherwise(unknown).alias("city"),
        F.when(F.col("_known"), F.col("_region")).otherwise(unknown).alias("region"),
        F.coalesce(F.col("_known"), F.lit(False)).alias("geoKnown"),
    )


def unknown_coordinate(lat: str = "latitude", lng: str = "longitude"):
    """Valid coordinates that are not the (0, 0) placeholder of a missing position."""
    return valid_coordinates(F.col(lat), F.col(lng)) & ~((F.col(lat) == 0.0) & (F.col(lng) == 0.0))


def coord_text(lat: str = "latitude", lng: str = "longitude"):
    """``"lng,lat"``, longitude first."""
    return F.concat_ws(",", *[plain_decimal(F.col(c)) for c in (lng, lat)])


def plain_decimal(number):
    """Shortest decimal text of a coordinate; small ones without an exponent."""
    small = (F.abs(number) < 1e-3) & (number != 0.0)
    digits = F.regexp_replace(F.format_number(number, 30), "0+$", "")
    return F.when(small, digits).otherwise(number.cast("string"))


def unknown_gps_split(enriched: DataFrame) -> DataFrame:
    """Side output of :func:`geo_enrich`: events whose valid cell is not in the dictionary."""
    return (enriched.filter(~F.col("geoKnown") & unknown_coordinate())
            .select("seq", coord_text().alias("coord")))


def unknown_coordinates(events: DataFrame, geo_dict: DataFrame) -> DataFrame:
    """Events (seq, longitude, latitude) with a valid cell missing from the dictionary."""
    tagged = geo_cell_tag(events.filter(unknown_coordinate()))
    missing = tagged.join(geo_dict.select("geoHashCode"), "geoHashCode", "left_anti")
    return missing.select("seq", "longitude", "latitude")


def unknown_gps_dedup(coords: DataFrame) -> DataFrame:
    """Each distinct coordinate once, with the smallest seq that carried it."""
    return coords.groupBy("longitude", "latitude").agg(F.min("seq").alias("first_seq"))


# ---- approximate de-duplication with a fixed-size membership filter ---------------------

BLOOM_CAPACITY = 10_000_000
BLOOM_FPP = 0.01


def unknown_gps_bloom_dedup(coords: DataFrame, capacity: int = BLOOM_CAPACITY,
                            fpp: float = BLOOM_FPP, partitions: int | None = None) -> DataFrame:
    """Pass each coordinate at most once through Bloom filters, one chain per task.

    Coordinates are hash-partitioned so equal pairs always meet the same filter; each task
    starts with a filter for ``capacity / partitions`` entries.  When it is full, the task
    opens another of twice the size and half the error rate and asks all of them, so however
    many coordinates come, at most about ``fpp`` of them are wrongly taken as seen.  Within
    one Arrow batch exact duplicates are removed before the filters are consulted.
    """
    spark = coords.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    first_size = max(1, capacity // n)

    def drop_batch_copies(batches):
        # Before the shuffle: a device that repeats one position (a shared kiosk) sends it
        # once per Arrow batch instead of once per event, so no task inherits its volume.
        for pdf in batches:
            yield pdf.drop_duplicates()

    local_unique = coords.select("longitude", "latitude").mapInPandas(
        drop_batch_copies, "longitude DOUBLE, latitude DOUBLE")
    hashed = (local_unique
              .withColumn("_h1", F.xxhash64("longitude", "latitude"))
              .withColumn("_h2", F.xxhash64("latitude", "longitude", F.lit("salt")))
              .repartition(n, "longitude", "latitude"))

    def run(batches):
        seen = GrowingFilter(first_size, fpp)
        for pdf in batches:
            pdf = pdf.drop_duplicates(["longitude", "latitude"])
            fresh = seen.pass_new(*(pdf[h].to_numpy(dtype=np.int64) for h in ("_h1", "_h2")))
            yield pdf[["longitude", "latitude"]].iloc[fresh]

    return hashed.mapInPandas(run, "longitude DOUBLE, latitude DOUBLE")


def geo_dict_backfill(unknown: DataFrame, gazetteer: DataFrame, geo_dict: DataFrame) -> DataFrame:
    """Resolve unknown coordinates through geocoding answers and upsert their cells.

    ``unknown`` holds distinct (longitude, latitude) pairs; each exact match in the
    gazetteer names (province, city, district) for the coordinate's cell.  Among answers
    for one cell the smallest triple wins; resolved cells replace dictionary cells.
    """
    answers = gazetteer.select(F.col("lng").alias("longitude"), F.col("lat").alias("latitude"),
                               "province", "city", F.col("district").alias("region"))
    resolved = unknown.join(answers, ["longitude", "latitude"], "inner")
    cells = (geo_cell_tag(resolved)
             .groupBy("geoHashCode")
             .agg(F.min(F.struct("province", "city", "region")).alias("p"))
             .select("geoHashCode", "p.province", "p.city", "p.region"))
    kept = geo_dict.join(cells.select("geoHashCode"), "geoHashCode", "left_anti")
    return kept.unionByName(cells)
