"""Shared inputs of the jobs: typed actions, clean events and detail events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickhaven.operators.cleaning import clean_events, once_per_seq
from clickhaven.sources.actions import parse_actions
from clickhaven.sources.tables import read_table


def actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action message parsed leniently (redelivered messages count again)."""
    return parse_actions(read_table(spark, data_dir, "action_lines"))


def clean_app_events(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Clean raw events, each delivery once.

    With ``columns`` (scalar columns only) the rows are projected first and repeated
    deliveries, which are identical rows, are removed by a hash ``distinct``.
    """
    clean = clean_events(read_table(spark, data_dir, "app_log"))
    if columns:
        return clean.select(*columns).distinct()
    return once_per_seq(clean)


def detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detail_log")
