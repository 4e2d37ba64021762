"""Five-character geohash cells as pure column arithmetic (no UDF).

x takes 13 bits of longitude and y 12 bits of latitude; their bits are interleaved from
the top, x first, and every five bits become one character of the base-32 alphabet.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The standard geohash base-32 alphabet (digits and letters without a, i, l, o).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"

_X_BITS = 13
_Y_BITS = 12


def valid_coordinates(lat: Column, lng: Column) -> Column:
    """Both present, not NaN and within [-90, 90] x [-180, 180]."""
    return F.coalesce(
        lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)
        & lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0),
        F.lit(False),
    )


def _bit(v: Column, i: int) -> Column:
    return F.shiftright(v, i).bitwiseAND(F.lit(1))


def geohash5(lat: Column, lng: Column) -> Column:
    """The 5-character geohash of (lat, lng); ``""`` for missing or out-of-range input.

    Bit k (from the top, k = 0..24) of the interleaved code is bit ``12 - k/2`` of x for
    even k and bit ``11 - (k-1)/2`` of y for odd k; character i takes bits 5i..5i+4.  The
    expression is flat, so x and y are computed once per row by subexpression elimination.
    """
    x = F.least(F.floor((lng + 180.0) / 360.0 * (1 << _X_BITS)), F.lit((1 << _X_BITS) - 1)).cast("int")
    y = F.least(F.floor((lat + 90.0) / 180.0 * (1 << _Y_BITS)), F.lit((1 << _Y_BITS) - 1)).cast("int")
    chars = []
    for i in range(5):
        value = None
        for m in range(5):
            k = 5 * i + m
            bit = _bit(x, _X_BITS - 1 - k // 2) if k % 2 == 0 else _bit(y, _Y_BITS - 1 - (k - 1) // 2)
            term = F.shiftleft(bit, 4 - m)
            value = term if value is None else value.bitwiseOR(term)
        chars.append(F.substring(F.lit(GEOHASH_ALPHABET), value + 1, 1))
    return F.when(valid_coordinates(lat, lng), F.concat(*chars)).otherwise(F.lit(""))
