"""Action topic messages: CSV lines to typed actions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.functions.text import plain_integer

_STRICT_TEXT_DDL = "guid STRING, action_time STRING, event_id STRING, action_timelong STRING"
_ACTION_TEXT_DDL = "guid STRING, action_time STRING, event_id STRING, action_timelong STRING, channel STRING"


def csv_field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    return F.size(F.split(F.regexp_replace(line, r'"[^"]*"', ""), ",", -1))


def parse_actions(lines: DataFrame, line_col: str = "line",
                  keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Lenient CSV parse of ``guid,action_time,event_id,action_timelong,channel``.

    Lines without exactly five fields (empty lines included) are skipped; an empty field
    is null; numbers that are not plain integers become null; text is kept exactly.
    """
    line = F.col(line_col)
    parsed = (lines
              .filter(line.isNotNull() & (csv_field_count(line) == 5))
              .select(*keep, F.from_csv(line, _ACTION_TEXT_DDL,
                                        {"mode": "PERMISSIVE", "quote": '"'}).alias("a")))
    return parsed.select(
        *keep,
        plain_integer(F.col("a.guid")).alias("guid"),
        plain_integer(F.col("a.action_time")).alias("action_time"),
        F.col("a.event_id").alias("event_id"),
        plain_integer(F.col("a.action_timelong")).alias("action_timelong"),
        F.col("a.channel").alias("channel"),
    )


def parse_actions_strict(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Strict four-field parse: the first line that does not fit, or holds a number that is
    not a plain integer, fails the whole job."""
    def integer(name: str) -> Column:
        text = F.col(f"a.{name}")
        return F.when(plain_integer(text).isNotNull(), plain_integer(text)).otherwise(F.raise_error(
            F.concat(F.lit(f"{name} is not a plain integer: "), F.coalesce(text, F.lit("missing"))))).cast("bigint")

    # The null test keeps the parse in the plan even when a caller only counts rows.
    return (lines
            .select(F.from_csv(F.col(line_col), _STRICT_TEXT_DDL, {"mode": "FAILFAST"}).alias("a"))
            .filter(F.col("a").isNotNull())
            .select(integer("guid").alias("guid"), integer("action_time").alias("action_time"), "a.event_id",
                    integer("action_timelong").alias("action_timelong")))


def with_source_metadata(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parsed actions with the topic, partition and offset of their message."""
    parsed = parse_actions(lines, line_col,
                           keep=("topic", "kafka_partition", "kafka_offset"))
    return parsed.select(
        "guid", "action_time", "event_id", "action_timelong", "channel",
        F.col("topic").alias("tpc"),
        F.col("kafka_partition").cast("int").alias("partition"),
        F.col("kafka_offset").cast("bigint").alias("offset"),
    )


def with_event_time(actions: DataFrame, col: str = "action_time", name: str = "rt") -> DataFrame:
    """Adds the action's event time as TIMESTAMP and drops actions without one."""
    return actions.filter(F.col(col).isNotNull()).withColumn(name, F.timestamp_millis(F.col(col)))
