"""Dimension lookups: product categories for product views, handset attributes by model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEVICE_ATTRIBUTES = ["brand", "screen_inches", "memory_gb", "release_year"]


def product_lookup_join(views: DataFrame, categories: DataFrame) -> DataFrame:
    """Inner join of views to the category table on exact ``pid = id`` text.

    On a stream the category side is re-read in every micro-batch, so each view meets the
    table as it stands when the view is processed.
    """
    cats = categories.select(F.col("id").alias("_id"), "name", "description")
    return (views.join(cats, views.pid == cats._id, "inner")
            .select("uid", "actTime", "pid", "name", "description"))


def device_dim_enrich(events: DataFrame, devices: DataFrame) -> DataFrame:
    """Adds brand, screen, memory and release year of each event's device model.

    Models match by exact text; events of an unknown or missing model keep their row.
    """
    return events.join(devices.select("devicetype", *DEVICE_ATTRIBUTES), "devicetype", "left").select(
        *events.columns, *DEVICE_ATTRIBUTES)
