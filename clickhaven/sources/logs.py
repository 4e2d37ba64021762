"""Raw JSON log messages to typed app events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.schemas import APP_LOG_COLUMNS, CAMEL_CASE_KEYS

_STRICT_JSON = {"allowSingleQuotes": "false"}


def _field(message: Column, name: str) -> Column:
    """A message's field as text; the lowercase key wins wherever it is present, even if null."""
    lower = F.element_at(message, name)
    if name in CAMEL_CASE_KEYS:
        return F.when(F.map_contains_key(message, name), lower).otherwise(
            F.element_at(message, CAMEL_CASE_KEYS[name]))
    return lower


def read_objects(messages: DataFrame, value_col: str, keep: tuple[str, ...]) -> DataFrame:
    """Each message as the map ``message`` of its top-level fields; null unless it is exactly one JSON object."""
    # Wrapped in an array, only a value that is exactly one object parses to one element:
    # text after it, a second object or a cut-off end all show.
    wrapped = F.from_json(F.concat(F.lit("["), F.col(value_col), F.lit("]")), "ARRAY<MAP<STRING,STRING>>", _STRICT_JSON)
    return messages.select(*keep, wrapped.alias("objects")).select(
        *keep, F.when(F.size("objects") == 1, F.get("objects", F.lit(0))).alias("message"))


def parse_log_messages(messages: DataFrame, value_col: str = "value",
                       keep: tuple[str, ...] = ("msg_id",)) -> DataFrame:
    """Typed raw events from JSON messages, accepting lowercase and camelCase keys.

    The lowercase key wins when both spellings are present.  Missing text is null, a
    missing latitude, longitude or timestamp is 0.  Messages that are empty, malformed,
    truncated or not a JSON object give no row.
    """
    parsed = read_objects(messages, value_col, keep).where("message is not null")
    return parsed.select(*keep, *event_fields())


def event_fields() -> list[Column]:
    """The typed fields of a raw event from the map ``message``."""
    out = []
    for name in APP_LOG_COLUMNS:
        value = _field(F.col("message"), name)
        if name == "properties":
            value = F.from_json(value, "MAP<STRING,STRING>", _STRICT_JSON)
        elif name in ("latitude", "longitude"):
            value = F.coalesce(value.try_cast("double"), F.lit(0.0))
        elif name == "timestamp":
            value = F.coalesce(value.try_cast("decimal(38,6)").try_cast("bigint"), F.lit(0)).cast("bigint")
        out.append(value.alias(name))
    return out


def log_stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed log messages read as a stream with an explicit schema, from the earliest file.

    Locally a topic is a Parquet table of messages; on a cluster the same parser runs over
    ``spark.readStream.format("kafka")`` with ``CAST(value AS STRING)`` as the value.
    """
    from clickhaven.streaming.runner import stream_table
    return stream_table(spark, path, schema, max_files_per_trigger)
