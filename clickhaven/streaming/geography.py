"""Live geography: unknown coordinates of events, and the dictionary that learns their places."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.functions.membership import GrowingFilter
from clickhaven.operators import cleaning, geo
from clickhaven.plans.geo import GEO_DICT_DDL
from clickhaven.session import job_dir, materialize
from clickhaven.sources import sinks
from clickhaven.sources.logs import parse_log_messages
from clickhaven.sources.tables import read_table
from clickhaven.streaming.runner import foreach_batch, table_stream

ASKED_DDL = "longitude DOUBLE, latitude DOUBLE, msg_id BIGINT"
PLACED_DDL = ("msg_id BIGINT, deviceid STRING, eventid STRING, timestamp BIGINT, latitude DOUBLE, longitude DOUBLE, "
              "geoHashCode STRING, province STRING, city STRING, region STRING, dw_date STRING")
FILTER_DDL = "part INT, room INT, layers ARRAY<BINARY>"


def _located_messages(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return cleaning.clean_events(parse_log_messages(table_stream(spark, data_dir, "log_lines", max_files_per_trigger))).select(
        "msg_id", "deviceid", "eventid", "timestamp", "latitude", "longitude")


def live_geo_backfill(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                      compact_every: int = 8) -> DataFrame:
    """The geography dictionary, which learns the places of unknown coordinates while events arrive.

    A batch places its events with the dictionary of the batches before and stores them by day.
    Coordinates of unknown cells that were never looked up are written to ``unknown_gps``, longitude
    first, and looked up in the gazetteer.  The first message with an answer names its cell, for all
    later batches; rows already stored stay as they are.  Batches take messages in ``msg_id`` order.
    """
    root = job_dir(spark, "live_geo_backfill", data_dir)
    dictionary, asked_path, unknown_path, detail_path = (
        os.path.join(root, name) for name in ("dictionary", "asked", "unknown_gps", "detail"))
    base = materialize(geo.geo_dict_build(read_table(spark, data_dir, "areas")))
    answers = materialize(read_table(spark, data_dir, "gazetteer").groupBy(
        F.col("lng").alias("longitude"), F.col("lat").alias("latitude")).agg(
        F.min(F.struct("province", "city", F.col("district").alias("region"))).alias("place")))

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = any(v < batch_id for v in sinks.committed_versions(session, dictionary))
        known = sinks.read_latest(session, dictionary, GEO_DICT_DDL, before=batch_id) if stored else base
        placed = materialize(geo.geo_enrich(cleaning.derive_dw_date(batch), known))
        number = F.lit(batch_id).cast("long").alias("batch")
        sinks.replace_days(placed.drop("geoKnown").withColumn("batch", number), detail_path, ("dw_date", "batch"))

        asked = sinks.read_keyed_state(session, asked_path, ["longitude", "latitude"], ASKED_DDL, upto=batch_id - 1)
        unknown = placed.where(~F.col("geoKnown") & geo.unknown_coordinate()).groupBy("longitude", "latitude").agg(
            F.min("msg_id").alias("msg_id"))
        new = materialize(unknown.join(asked, ["longitude", "latitude"], "left_anti"))
        sinks.write_keyed_delta(new, asked_path, batch_id)
        if batch_id % compact_every == compact_every - 1:
            sinks.compact_keyed_state(session, asked_path, ["longitude", "latitude"], ASKED_DDL, batch_id)
        sinks.replace_days(new.select("msg_id", geo.coord_text().alias("coord"), number), unknown_path, ("batch",))

        found = materialize(geo.geo_cell_tag(new.join(answers, ["longitude", "latitude"])).groupBy("geoHashCode").agg(
            F.min_by("place", "msg_id").alias("place")).select("geoHashCode", "place.*"))
        if not stored or not found.isEmpty():
            sinks.write_version(known.unionByName(found), dictionary, batch_id)

    foreach_batch(_located_messages(spark, data_dir, max_files_per_trigger), update, os.path.join(root, "_checkpoint"))
    return sinks.read_latest(spark, dictionary, GEO_DICT_DDL) if sinks.committed_versions(spark, dictionary) else base


def placed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events that ``live_geo_backfill`` has stored, each with its place as known at the time."""
    return sinks.read_stored(spark, os.path.join(job_dir(spark, "live_geo_backfill", data_dir), "detail"), PLACED_DDL)


def live_unknown_coordinates(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None,
                             capacity: int = geo.BLOOM_CAPACITY, fpp: float = geo.BLOOM_FPP, parts: int = 16) -> DataFrame:
    """Coordinates outside the dictionary, each passed at most once, over all batches and restarts.

    Bloom filters remember what has been passed, in a few megabytes however many events come; about
    ``fpp`` of the new coordinates are lost to them.  Each of the ``parts`` holds the coordinates of
    one range of hashes.  The filters are written with every batch, so a repeated batch starts from
    the same ones.
    """
    root = job_dir(spark, "live_unknown_coordinates", data_dir)
    filters_path, passed_path = os.path.join(root, "filters"), os.path.join(root, "passed")
    cells = materialize(geo.geo_dict_build(read_table(spark, data_dir, "areas")))
    first_size = max(1, capacity // parts)

    def pass_once(coords: pa.Table, saved: pa.Table) -> pa.Table:
        layers, room = (saved["layers"][0].as_py(), saved["room"][0].as_py()) if len(saved) else ((), 0)
        seen = GrowingFilter(first_size, fpp, layers, room)
        new = coords.take(pa.array(seen.pass_new(*(coords[h].to_numpy().astype(np.int64) for h in ("h1", "h2")))))
        part = (coords if len(coords) else saved)["part"][0].as_py()
        return pa.table({
            "part": pa.array([part] * (len(new) + 1), pa.int32()),
            "longitude": pa.concat_arrays([*new["longitude"].chunks, pa.array([None], pa.float64())]),
            "latitude": pa.concat_arrays([*new["latitude"].chunks, pa.array([None], pa.float64())]),
            "room": pa.array([None] * len(new) + [seen.room], pa.int32()),
            "layers": pa.array([None] * len(new) + [[layer.tobytes() for layer in seen.layers]], pa.list_(pa.binary())),
        })

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        coords = geo.unknown_coordinates(batch.withColumnRenamed("msg_id", "seq"), cells).select(
            "longitude", "latitude").distinct().select(
            F.pmod(F.xxhash64("longitude", "latitude"), F.lit(parts)).cast("int").alias("part"), "longitude", "latitude",
            F.xxhash64("latitude", "longitude").alias("h1"), F.xxhash64("latitude", "longitude", F.lit("salt")).alias("h2"))
        saved = sinks.read_latest(session, filters_path, FILTER_DDL, before=batch_id)
        both = materialize(coords.groupBy("part").cogroup(saved.groupBy("part")).applyInArrow(
            pass_once, "part INT, longitude DOUBLE, latitude DOUBLE, room INT, layers ARRAY<BINARY>"))
        passed = both.where("layers is null").select("longitude", "latitude", F.lit(batch_id).cast("long").alias("batch"))
        sinks.replace_days(passed, passed_path, ("batch",))
        sinks.write_version(both.where("layers is not null").select("part", "room", "layers"), filters_path, batch_id)

    foreach_batch(_located_messages(spark, data_dir, max_files_per_trigger), update, os.path.join(root, "_checkpoint"))
    return sinks.read_stored(spark, passed_path, "longitude DOUBLE, latitude DOUBLE")
