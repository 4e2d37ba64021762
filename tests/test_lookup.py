"""Dimension lookups."""

from clickhaven.operators.lookup import product_lookup_join


def test_product_lookup_is_exact_text(spark):
    views = spark.createDataFrame([(1, 10, "17"), (2, 11, "17 "), (3, 12, None), (4, 13, "99"), (1, 10, "17")],
                                  "uid BIGINT, actTime BIGINT, pid STRING")
    cats = spark.createDataFrame([("17", "n", None)], "id STRING, name STRING, description STRING")
    got = sorted(tuple(r) for r in product_lookup_join(views, cats).collect())
    assert got == [(1, 10, "17", "n", None), (1, 10, "17", "n", None)]
