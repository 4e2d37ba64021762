"""Visitors of any period, counted from stored daily sets.

A set of visitors is a table of bitmaps, each for one range of 32,768 ids.  The union of sets is
a bitwise or, so distinct visitors of a period come from the days' sets alone, without actions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.functions.time import millis_to_date

GROUPS = ["grouping", "channel", "event_id"]


def daily_visitors(actions: DataFrame) -> DataFrame:
    """The visitors of each UTC day, channel and event type, as bitmaps.

    Actions without a visitor give an empty set, which still says that the day had actions.
    """
    timed = actions.where(F.col("action_time").isNotNull())
    return timed.groupBy(
        millis_to_date(F.col("action_time")).alias("day"), "channel", "event_id",
        F.bitmap_bucket_number("guid").alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("guid")).alias("visitors"))


def visitors_by_period(daily: DataFrame, periods: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Distinct visitors of the periods that end with each day: in total, per channel and per event type.

    ``periods`` are lengths in days.  A group has a row for each day on which it has an action;
    columns outside the grouping are null.
    """
    nothing = F.lit(None).cast("string")
    groupings = F.array(*(F.struct(F.lit(name).alias("grouping"), channel.alias("channel"), event.alias("event_id"))
                          for name, channel, event in (("all", nothing, nothing), ("channel", F.col("channel"), nothing),
                                                       ("event", nothing, F.col("event_id")))))
    sets = daily.select("day", "bucket", "visitors", F.explode(groupings).alias("g")).groupBy(
        *(F.col(f"g.{c}") for c in GROUPS), "day", "bucket").agg(F.bitmap_or_agg("visitors").alias("visitors"))
    # Each day's set counts for the days after it, as far as the group has actions on them.
    reached = sets.withColumn("ago", F.explode(F.sequence(F.lit(0), F.lit(max(periods) - 1)))).withColumn(
        "day", F.date_add("day", F.col("ago")))
    active = sets.select(*(F.col(c).alias(f"_{c}") for c in (*GROUPS, "day"))).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in (*GROUPS, "day")]
    unions = reached.join(active, same, "left_semi").groupBy(*GROUPS, "day", "bucket").agg(
        *(F.bitmap_or_agg(F.when(F.col("ago") < n, F.col("visitors"))).alias(f"of_{n}") for n in periods))
    return unions.groupBy("grouping", "day", "channel", "event_id").agg(
        *(F.sum(F.bitmap_count(f"of_{n}")).alias("uv_1day" if n == 1 else f"uv_{n}days") for n in periods))
