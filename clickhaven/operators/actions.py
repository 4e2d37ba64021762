"""Reports over the action stream: distinct visitors, durations, ranks and time windows.

Distinct counts are exact.  Spark plans ``countDistinct`` as a two-level aggregation
keyed by (group, guid) with map-side partial aggregation, so a channel holding half of
all actions, or a guid shared across the data set, never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.operators.windows import sliced_hop
from clickhaven.sources.actions import with_event_time


def filter_long_actions(actions: DataFrame, threshold: int = 50) -> DataFrame:
    """Actions longer than ``threshold``, duration scaled by 1000."""
    return (actions.filter(F.col("action_timelong") > threshold)
            .select("guid", "action_time", "event_id",
                    (F.col("action_timelong") * 1000).alias("action_timelong")))


def uv_total(actions: DataFrame) -> DataFrame:
    return actions.agg(F.countDistinct("guid").alias("uv"))


def uv_by_channel(actions: DataFrame) -> DataFrame:
    return actions.groupBy("channel").agg(F.countDistinct("guid").alias("uv"))


def uv_by_event(actions: DataFrame) -> DataFrame:
    return actions.groupBy("event_id").agg(F.countDistinct("guid").alias("uv"))


def duration_by_event(actions: DataFrame) -> DataFrame:
    return actions.groupBy("event_id").agg(F.sum("action_timelong").alias("sum_actiontime"))


def event_kinds_by_channel(actions: DataFrame) -> DataFrame:
    return actions.groupBy("channel").agg(F.countDistinct("event_id").alias("events"))


def uv_cube(actions: DataFrame) -> DataFrame:
    """Distinct visitors for all four groupings of channel and event type.

    ``gid`` is Spark's grouping id: 0 both columns, 1 channel alone, 2 event alone,
    3 the total, so a rolled-up null is told apart from a null value.  Rows are first
    reduced to distinct (channel, event_id, guid) so the fourfold expansion runs over
    the smallest input.
    """
    distinct = actions.select("channel", "event_id", "guid").distinct()
    return (distinct.cube("channel", "event_id")
            .agg(F.grouping_id().cast("int").alias("gid"), F.countDistinct("guid").alias("uv"))
            .select("channel", "event_id", "gid", "uv"))


def user_durations(actions: DataFrame) -> DataFrame:
    """Each user's total duration per channel."""
    return (actions.filter(F.col("guid").isNotNull())
            .groupBy("channel", "guid")
            .agg(F.sum("action_timelong").alias("sum_actiontime")))


def top_users(totals: DataFrame, n: int = 5) -> DataFrame:
    """Per channel the ``n`` users with the largest total (ties by guid).

    The rank filter lets Spark insert a partial per-partition top-n before the shuffle
    by channel, so a dominant channel sends only n rows per partition.
    """
    w = Window.partitionBy("channel").orderBy(F.col("sum_actiontime").desc_nulls_last(), F.col("guid").asc())
    return (totals.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= n)
            .select("channel", "guid", "sum_actiontime", F.col("rn").cast("int").alias("rn")))


def top_users_per_channel(actions: DataFrame, n: int = 5) -> DataFrame:
    return top_users(user_durations(actions), n)


def tumble_uv(actions: DataFrame, size: str = "2 seconds") -> DataFrame:
    """Distinct visitors per channel in tumbling event-time windows."""
    timed = with_event_time(actions)
    return (timed.groupBy(F.window("rt", size).alias("w"), "channel")
            .agg(F.countDistinct("guid").alias("uv"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "channel", "uv"))


def hop_uv(actions: DataFrame, size: str = "6 seconds", slide: str = "2 seconds") -> DataFrame:
    """Distinct visitors per channel in sliding windows, with ``window_time`` = end - 1 ms.

    Actions are first reduced to distinct (slice, channel, guid) rows, which is exact for
    distinct counts; only those are expanded into the windows containing each slice.
    """
    timed = with_event_time(actions)
    return (sliced_hop(timed, "rt", size, slide, ["channel"], [F.count("*").alias("_n")],
                       [F.countDistinct("guid").alias("uv")], slice_keys=["guid"])
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    (F.col("w.end") - F.expr("INTERVAL 1 MILLISECOND")).alias("window_time"),
                    "channel", "uv"))


def cumulate_uv(actions: DataFrame, step_ms: int = 2_000, size_ms: int = 86_400_000) -> DataFrame:
    """Distinct visitors per channel since the start of each ``size`` period, every ``step``.

    A row for (window_start, window_end, channel) exists once the channel has an action in
    the period before ``window_end``.  Input rows are never exploded: each (period, channel,
    guid) contributes only its first step; running sums run over the sparse table of steps
    where the count changes (at most ``size / step`` rows per period and channel), and the
    dense steps in between are filled by one narrow ``explode`` after the last shuffle.
    """
    keyed = action_steps(actions, step_ms, size_ms)
    first_steps = (keyed.filter(F.col("guid").isNotNull())
                   .groupBy("period", "channel", "guid").agg(F.min("k").alias("k"))
                   .groupBy("period", "channel", "k").agg(F.count("*").alias("new_uv")))
    starts = (keyed.groupBy("period", "channel").agg(F.min("k").alias("k"))
              .withColumn("new_uv", F.lit(0).cast("bigint")))
    sparse = (starts.unionByName(first_steps)
              .groupBy("period", "channel", "k").agg(F.sum("new_uv").alias("new_uv")))
    return uv_by_step(uv_stretches(sparse, size_ms // step_ms), step_ms, size_ms)


def action_steps(actions: DataFrame, step_ms: int, size_ms: int) -> DataFrame:
    """The period that each timed action falls in, and its step ``k`` there, from 1."""
    if size_ms % step_ms:
        raise ValueError("size must be a multiple of step")
    period = F.floor(F.col("action_time") / size_ms)
    step = F.floor((F.col("action_time") - period * size_ms) / step_ms) + 1
    return actions.filter(F.col("action_time").isNotNull()).select(
        period.alias("period"), "channel", "guid", step.cast("int").alias("k"))


def uv_stretches(new_visitors: DataFrame, steps: int) -> DataFrame:
    """Stretches of steps ``k`` to ``k_last`` with the same count, from the new visitors of single steps."""
    w = Window.partitionBy("period", "channel").orderBy("k")
    return new_visitors.select(
        "period", "channel", "k", F.coalesce(F.lead("k").over(w) - 1, F.lit(steps)).alias("k_last"),
        F.sum("new_uv").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("uv"))


def uv_by_step(stretches: DataFrame, step_ms: int, size_ms: int) -> DataFrame:
    """One row for every step of the stretches."""
    dense = stretches.select("period", "channel", "uv",
                             F.explode(F.sequence(F.col("k"), F.col("k_last"))).alias("k"))
    start_ms = F.col("period") * size_ms
    return dense.select(
        F.timestamp_millis(start_ms).alias("window_start"),
        F.timestamp_millis(start_ms + F.col("k") * step_ms).alias("window_end"),
        "channel", F.col("uv").cast("bigint").alias("uv"))
