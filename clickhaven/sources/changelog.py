"""Change logs (``+I``, ``-U``, ``+U``, ``-D`` rows ordered by ``seq``) as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STATE_OPS = ("+I", "+U", "-D")


def inserts_only(changes: DataFrame) -> DataFrame:
    """Inserted rows only, each change once: later updates never alter a windowed report."""
    return changes.filter(F.col("op") == "+I").dropDuplicates(["seq"])


def current_state(changes: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The table a change log describes: per key the change with the greatest seq wins.

    ``-U`` rows are retractions and are ignored; a winning ``-D`` removes the key.  This is
    one hash aggregation with map-side partial ``max_by`` per column, so a hot key never
    gathers its rows in one task and numbers and times need no sort.
    """
    value_cols = [c for c in columns if c != key]
    latest = (changes
              .filter(F.col("op").isin(*STATE_OPS) & F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max_by(F.col("op") == "-D", "seq").alias("_deleted"),
                   *[F.max_by(c, "seq").alias(c) for c in value_cols]))
    return latest.filter(~F.col("_deleted")).select(key, *value_cols)
