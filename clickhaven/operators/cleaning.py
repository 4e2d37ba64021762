"""Cleaning and per-row enrichment of raw app events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.functions.text import has_text, sorted_map_json
from clickhaven.functions.time import millis_to_date, millis_to_date_str
from clickhaven.sources.logs import event_fields, read_objects

MIN_MILLIS = 1_000_000_000_000  # timestamps at or below this are seconds or missing


def faults() -> dict[str, Column]:
    """What makes a raw event unusable, by the field at fault."""
    return {"deviceid": ~has_text(F.col("deviceid")), "eventid": ~has_text(F.col("eventid")),
            "timestamp": ~F.coalesce(F.col("timestamp") > MIN_MILLIS, F.lit(False)), "properties": F.col("properties").isNull()}


def clean_events(log: DataFrame) -> DataFrame:
    """Keep events with a device, an event name, a millisecond timestamp and a property map."""
    return log.filter(
        has_text(F.col("deviceid")) & has_text(F.col("eventid"))
        & (F.col("timestamp") > MIN_MILLIS) & F.col("properties").isNotNull()
    )


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Messages that give no clean event: msg_id, reason and value.

    The reason is ``unreadable``, or the first field at fault.
    """
    event = read_objects(messages, "value", ("msg_id", "value")).select("msg_id", "value", "message", *event_fields())
    reason = F.when(F.col("message").isNull(), "unreadable")
    for name, fault in faults().items():
        reason = reason.when(fault, name)
    return event.select("msg_id", reason.alias("reason"), "value").where("reason is not null")


def once_per_seq(df: DataFrame) -> DataFrame:
    """Drop repeated deliveries: rows sharing a ``seq`` are copies."""
    return df.dropDuplicates(["seq"])


def signed_in(c=None):
    """True when the event carries an account (a non-blank ``account``)."""
    return has_text(F.col("account") if c is None else c)


def props_to_json(log: DataFrame) -> DataFrame:
    """Adds ``propsJson``: the property map as JSON text, keys sorted."""
    return log.withColumn("propsJson", sorted_map_json(F.col("properties")))


def derive_dw_date(events: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    """Adds ``dw_date``, the UTC calendar date of the event as ``yyyy-MM-dd``."""
    return events.withColumn("dw_date", millis_to_date_str(F.col(ts_col)))


def flag_new_visitor(events: DataFrame) -> DataFrame:
    """``isNew`` = 1 when the event falls on the day the user registered or first appeared.

    The base time is ``registerTime`` unless it is 0, else ``firstAccessTime``; a base of 0
    gives 0.  Comparing with the event's own date keeps replays stable.
    """
    base = F.when(F.col("registerTime") != 0, F.col("registerTime")).otherwise(F.col("firstAccessTime"))
    same_day = millis_to_date(base) == millis_to_date(F.col("timestamp"))
    return events.withColumn(
        "isNew", F.when(F.coalesce(base, F.lit(0)) != 0, F.when(same_day, 1).otherwise(0)).otherwise(0).cast("int"))


def with_time_columns(df: DataFrame, millis_col: str, event_col: str = "rt",
                      proc_col: str = "pt") -> DataFrame:
    """Adds event time from epoch milliseconds and the processing time."""
    return df.withColumn(event_col, F.timestamp_millis(F.col(millis_col))).withColumn(proc_col, F.current_timestamp())
