"""Ordered per-key running aggregates that never gather one key in one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task; a
shared device or user holding a large share of all events then becomes the whole job.
:func:`chunked_running` splits every key's rows into time chunks and runs in two levels:

1. windows over ``(key, chunk)`` give each row its running value *within* its chunk;
2. each chunk is summarised by an aggregation that Spark combines map-side (its total,
   minimum, last non-null value, first row), and a window over the small per-key table of
   chunk summaries gives each chunk the value carried in from all earlier chunks, the
   key's first row and the next chunk's first row;
3. one equi-join on ``(key, chunk)`` combines the two.

A key's chunk table holds at most ``time span / chunk width`` rows, and a chunk holds only
that key's rows for one chunk width, so both levels stay bounded however hot a key is.
Small keys can stay whole, as one chunk each.
Running sum, minimum and last-non-null are associative, which is what makes the carry
exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.session import materialize

DEFAULT_CHUNK_MS = 60_000
#: As many rows of a group as Spark's windows hold before they use memory that can be spilled.
SMALL_KEY_ROWS = 4096
#: Where small keys stay whole, at most so many keys are cut: their list is sent to every task, however large the input.
MOST_CUT_KEYS = 10_000


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` is ``sum``, ``min`` or ``last`` (last non-null).

    ``before`` ends the frame at the previous row instead of the current one.
    """

    name: str
    kind: str
    value: Column
    before: bool = False


def _local(spec: Running, w) -> Column:
    frame = w.rowsBetween(Window.unboundedPreceding, -1 if spec.before else Window.currentRow)
    if spec.kind == "sum":
        return F.sum(spec.value).over(frame)
    if spec.kind == "min":
        return F.min(spec.value).over(frame)
    if spec.kind == "last":
        return F.last(spec.value, ignorenulls=True).over(frame)
    raise ValueError(spec.kind)


def _chunk_total(spec: Running, order: Column) -> Column:
    """The spec's value over a whole chunk, as an aggregate that combines map-side."""
    if spec.kind == "sum":
        return F.sum(spec.value)
    if spec.kind == "min":
        return F.min(spec.value)
    return F.max_by(spec.value, F.when(spec.value.isNotNull(), order))


def _carry(kind: str, col: str, frame) -> Column:
    if kind == "sum":
        return F.sum(col).over(frame)
    if kind == "min":
        return F.min(col).over(frame)
    return F.last(col, ignorenulls=True).over(frame)


def _combine(kind: str, local: Column, carry: Column) -> Column:
    if kind == "sum":
        return F.coalesce(local, F.lit(0)) + F.coalesce(carry, F.lit(0))
    if kind == "min":
        return F.least(local, carry)
    return F.coalesce(local, carry)


def _large_keys(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The keys with more than ``rows`` rows, the largest ``MOST_CUT_KEYS`` of them, the same ones each time."""
    counts = df.groupBy(*keys).agg(F.count("*").alias("_rows")).where(F.col("_rows") > rows)
    return counts.orderBy(F.col("_rows").desc(), *keys).limit(MOST_CUT_KEYS).select(*keys)


def chunked_running(df: DataFrame, keys: list[str], order: list[str], time_col: str,
                    specs: list[Running], next_cols: tuple[str, ...] = (),
                    first_cols: tuple[str, ...] = (), chunk_ms: int = DEFAULT_CHUNK_MS,
                    materialize_input: bool = False, dedup_col: str | None = None,
                    whole_rows: int = 0) -> DataFrame:
    """Adds each spec's running value in ``order`` per key, plus ``next_<c>`` (the next
    row's value of c, null after a key's last row) and ``first_<c>`` (the key's first row).

    Rows with a null key or time are left out.  ``time_col`` is the leading order
    column (epoch milliseconds) and defines the chunks.  The input feeds both levels, so
    it is computed twice unless Spark reuses its shuffle; ``materialize_input`` writes it
    once to the shared checkpoint folder first, which is what chained scans need (each
    scan's output is the next one's input, and recomputation would multiply per level).

    ``dedup_col`` names a column whose equal values mark identical copies of a row (for
    example a delivery sequence number that is also the last order column); copies sit
    next to each other in the scan's own partitions, so they are dropped there without a
    separate de-duplication shuffle.

    Keys with at most ``whole_rows`` rows are one chunk each, which takes a count of rows per key
    first.  Where most keys have only a few rows in a chunk width, this leaves far fewer chunk
    summaries to shuffle.
    """
    if materialize_input:
        df = materialize(df)
    chunk = F.floor(F.col(time_col) / chunk_ms)
    if whole_rows:
        cut = _large_keys(df, keys, whole_rows).withColumn("_cut", F.lit(True))
        data = df.join(F.broadcast(cut), keys, "left").withColumn(
            "_chunk", F.when(F.col("_cut"), chunk).when(chunk.isNotNull(), 0)).drop("_cut")
    else:
        data = df.withColumn("_chunk", chunk)
    part = [*keys, "_chunk"]
    w = Window.partitionBy(*part).orderBy(*order)
    row_cols = list(dict.fromkeys([*next_cols, *first_cols]))
    row_struct = F.struct(*[F.col(c).alias(c) for c in row_cols]) if row_cols else F.lit(None)

    if dedup_col is not None and any(sp.kind == "sum" for sp in specs):
        raise ValueError("running sums need input without repeated rows")
    raw = data
    if dedup_col is not None:
        copy = F.coalesce(F.lag(F.col(dedup_col)).over(w) == F.col(dedup_col), F.lit(False))
        data = data.withColumn("_copy", copy).filter(~F.col("_copy")).drop("_copy")
    local_cols = [_local(s, w).alias(f"_l_{s.name}") for s in specs]
    local_cols += [F.lead(F.col(c)).over(w).alias(f"_n_{c}") for c in next_cols]
    local_cols.append(F.lead(F.lit(True)).over(w).alias("_has_next"))
    local = data.select("*", *local_cols)

    # Chunk summaries are aggregations over the input, combined map-side before their
    # shuffle, so this branch moves about one row per chunk and map task, not every row.
    # Repeated rows cannot change a minimum, a last value or a first row.
    order_struct = F.struct(*[F.col(c) for c in order])
    summary = raw.groupBy(*part).agg(
        *[_chunk_total(sp, order_struct).alias(f"_t_{sp.name}") for sp in specs],
        F.min_by(row_struct, order_struct).alias("_chunk_first"))
    wc = Window.partitionBy(*keys).orderBy("_chunk")
    earlier = wc.rowsBetween(Window.unboundedPreceding, -1)
    carried = [_carry(s.kind, f"_t_{s.name}", earlier).alias(f"_c_{s.name}") for s in specs]
    carried.append(F.first("_chunk_first").over(wc.rowsBetween(Window.unboundedPreceding, 0)).alias("_key_first"))
    carried.append(F.lead("_chunk_first").over(wc).alias("_next_first"))
    carry = summary.select(*[F.col(c).alias(f"_k_{c}") for c in part], *carried)

    # Plain equality keeps the partitioning of the window above, so its rows are not dealt again.
    cond = None
    for c in part:
        term = local[c] == carry[f"_k_{c}"]
        cond = term if cond is None else cond & term
    joined = local.join(carry, cond, "inner")

    out = [F.col(c) for c in df.columns]
    for s in specs:
        out.append(_combine(s.kind, F.col(f"_l_{s.name}"), F.col(f"_c_{s.name}")).alias(s.name))
    for c in next_cols:
        out.append(F.when(F.col("_has_next"), F.col(f"_n_{c}"))
                   .otherwise(F.col("_next_first")[c]).alias(f"next_{c}"))
    for c in first_cols:
        out.append(F.col("_key_first")[c].alias(f"first_{c}"))
    return joined.select(*out)
