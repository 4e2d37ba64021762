"""Column-expression helpers; all of them stay inside Spark's generated code."""

from clickhaven.functions.geohash import GEOHASH_ALPHABET, geohash5, valid_coordinates
from clickhaven.functions.text import has_text, plain_integer, sorted_map_json
from clickhaven.functions.time import millis_to_date, millis_to_date_str, millis_to_ts

__all__ = [
    "GEOHASH_ALPHABET", "geohash5", "valid_coordinates", "has_text", "plain_integer",
    "sorted_map_json", "millis_to_date", "millis_to_date_str", "millis_to_ts",
]
