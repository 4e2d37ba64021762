"""Sliding event-time windows computed from slice totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_UNITS = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}


def _seconds(duration: str) -> int:
    """``"10 minutes"`` -> 600; the duration forms used for window sizes here."""
    amount, unit = duration.split()
    return int(amount) * _UNITS[unit.lower().rstrip("s")]


def sliced_hop(df: DataFrame, time_col: str, size: str, slide: str, keys: list[str],
               partial: list[Column], final: list[Column], slice_keys: list[str] = ()) -> DataFrame:
    """Sliding-window totals computed from per-slice totals.

    Rows are first aggregated per slide-wide slice (each row in exactly one), then every
    slice total is credited to the ``size / slide`` windows that contain the slice, and
    the windows are summed.  Only slice totals are expanded, never the input rows.  The
    ``partial`` aggregates must be re-aggregable by the ``final`` ones (counts and sums).
    ``slice_keys`` are extra keys of the slice step only, such as the id a final distinct
    count runs over: distinct ids per window are the distinct ids of its slices.  Final
    aggregates may also use ``_ws``, the window's start.
    Output: ``w`` (struct start, end) plus the keys and the final aggregates.
    """
    size_s, slide_s = _seconds(size), _seconds(slide)
    if size_s % slide_s:
        raise ValueError("size must be a multiple of slide")
    slices = (df.filter(F.col(time_col).isNotNull())
              .groupBy(F.window(time_col, slide).start.alias("_slice"), *keys, *slice_keys).agg(*partial))
    spread = slices.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(size_s // slide_s - 1))).alias("_j"))
    start = F.col("_slice") - F.make_dt_interval(secs=F.col("_j") * slide_s)
    windows = spread.withColumn("_ws", start)
    return (windows.groupBy("_ws", *keys).agg(*final)
            .withColumn("w", F.struct(F.col("_ws").alias("start"),
                                      (F.col("_ws") + F.make_dt_interval(secs=F.lit(size_s))).alias("end")))
            .drop("_ws"))
