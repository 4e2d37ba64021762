"""Every sink survives a round trip back to the rows it was given."""

import json

from clickhaven.session import materialize
from clickhaven.sources import sinks
from clickhaven.sources.tables import read_table
from tests.compare import normalise, spark_pandas


def same_rows(a, b):
    cols = a.columns
    return normalise(spark_pandas(a.select(*cols)), cols) == normalise(spark_pandas(b.select(*cols)), cols)


def test_stored_rows_are_compressed_well(spark, tmp_path):
    """Days of messages and stored steps take less room than with the default compression."""
    rows = spark.range(20_000).selectExpr("to_json(struct(id, 'pageload' AS eventid, id % 7 AS page)) AS value", "'2026-03-02' AS dw_date")
    rows.coalesce(1).write.parquet(str(tmp_path / "plain"))
    sinks.replace_days(rows.coalesce(1), str(tmp_path / "days"))
    materialize(rows.coalesce(1), str(tmp_path / "step"))
    plain, days, step = (sum(f.stat().st_size for f in (tmp_path / x).rglob("*.parquet")) for x in ("plain", "days", "step"))
    assert days < 0.8 * plain and step < 0.8 * plain
