"""Rows that a keyed stream takes back and puts in their place, so that totals can follow updates."""

from __future__ import annotations

import os
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickhaven.sources import sinks


def beside_stored(rows: DataFrame, path: str, keys: list[str], schema, batch_id: int) -> DataFrame:
    """The rows of a batch with ``old``: what earlier batches stored under their keys, or null."""
    stored = sinks.read_keyed_state(rows.sparkSession, path, keys, schema, upto=batch_id - 1)
    stored = stored.select(*(F.col(k).alias(f"_{k}") for k in keys),
                           F.struct(*(c for c in stored.columns if c not in keys)).alias("old"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys))
    return rows.join(stored, same, "left").drop(*(f"_{k}" for k in keys))


def store(rows: DataFrame, path: str, keys: list[str], schema, batch_id: int, compact_every: int = 8) -> DataFrame:
    """Stores a batch's new values and returns its rows from there; columns outside ``schema`` are not part of the state."""
    sinks.write_keyed_delta(rows, path, batch_id)
    if batch_id % compact_every == compact_every - 1:
        sinks.compact_keyed_state(rows.sparkSession, path, keys, schema, batch_id)
    return rows.sparkSession.read.schema(rows.schema).parquet(sinks.version_path(os.path.join(path, "deltas"), batch_id))


def replaced_rows(batch: DataFrame, keys: list[str], path: str, batch_id: int) -> DataFrame:
    """Columns value and sign: what a key's present value replaces (-1) and the new one (+1).

    ``batch`` has the keys, ``rank`` and ``value``.  A key's value is that of the row with the greatest
    rank, a long, whenever it arrives; a null value means that the key has none.  Rows of one key and
    rank are copies.  The sum of ``sign`` over all batches so far is therefore the table of present
    values, however rows are ordered, repeated or cut into batches.  Present values are stored below
    ``path`` by batch, so a repeated batch meets the same old values.
    """
    latest = batch.groupBy(*keys).agg(F.max_by(F.struct("rank", "value"), "rank").alias("new")).select(*keys, "new.*")
    found = beside_stored(latest, path, keys, latest.schema, batch_id).where("old is null or rank > old.rank")
    changed = store(found.select(*latest.columns, F.col("old.value").alias("before")), path, keys, latest.schema, batch_id)

    def signed(value: str, sign: int) -> Column:
        return F.struct(F.col(value).alias("value"), F.lit(sign).alias("sign"))
    return changed.where(~F.col("before").eqNullSafe(F.col("value"))).select(
        F.inline(F.array(signed("before", -1), signed("value", 1)))).where("value is not null")
