"""Text predicates and conversions used by cleaning and parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware: tabs, no-break and other Unicode spaces count as white space.
_NON_SPACE = r"(?U)[^\s]"
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def has_text(c: Column) -> Column:
    """True when the string holds at least one character that is not white space."""
    return F.coalesce(c.rlike(_NON_SPACE), F.lit(False))


def plain_integer(c: Column) -> Column:
    """The string as BIGINT when it is a plain integer literal, else null."""
    return F.when(c.rlike(_PLAIN_INTEGER), c.try_cast("bigint"))


def sorted_map_json(c: Column) -> Column:
    """A string map as JSON text with keys in ascending code-point order; null stays null."""
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(c))))
