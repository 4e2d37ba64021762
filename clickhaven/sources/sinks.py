"""Sinks: the partitioned detail table, message topics, CSV, keyed tables and JDBC upserts.

Topics are modelled as folders of ``(key, value)`` Parquet files when no broker is
configured; the same DataFrames feed ``format("kafka")`` writers unchanged.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.functions.text import sorted_map_json

CSV_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS",
}


def detail_rows_for_storage(detail: DataFrame) -> DataFrame:
    """Detail events as stored: the property map is replaced by its sorted JSON text."""
    cols = [c for c in detail.columns if c not in ("properties", "dw_date")]
    return detail.select(*cols, sorted_map_json(F.col("properties")).alias("propsJson"), "dw_date")


def replace_days(rows: DataFrame, path: str, by: tuple[str, ...] = ("dw_date",)) -> None:
    """Write rows to a table partitioned by day: the partitions that they hold are replaced and
    all others stay as they are, so a job can be repeated for any day.

    A stream adds its batch number to ``by``, so that a repeated batch replaces its own rows alone.
    """
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd").partitionBy(*by).parquet(path)


def json_messages(df: DataFrame, key: Column | None = None) -> DataFrame:
    """One JSON text message per row; null fields are omitted, maps become objects."""
    cols = [key.alias("key")] if key is not None else []
    return df.select(*cols, F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("value"))


def csv_line(cols: list[str]) -> Column:
    """The given columns as one CSV line with millisecond timestamps."""
    return F.to_csv(F.struct(*[F.col(c) for c in cols]), CSV_OPTIONS)


def read_csv_lines(lines: DataFrame, ddl: str, line_col: str = "value") -> DataFrame:
    """CSV lines read back with a schema; the inverse of :func:`csv_line`."""
    return lines.select(F.from_csv(F.col(line_col), ddl, CSV_OPTIONS).alias("r")).select("r.*")


def keyed_changelog_messages(changes: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Keyed CSV messages of a change log: ``-U`` publishes nothing, ``-D`` a null value."""
    return (changes
            .filter(F.col("op").isin("+I", "+U", "-D"))
            .dropDuplicates(["seq"])
            .select("seq",
                    F.col(key).cast("string").alias("key"),
                    F.when(F.col("op") != "-D", csv_line(value_cols)).alias("value")))


def changelog_messages_to_table(messages: DataFrame, ddl: str, key: str = "id",
                                key_type: str = "bigint") -> DataFrame:
    """Read keyed messages back as a table: last value per key by seq, null values dropped."""
    latest = (messages.groupBy("key").agg(F.max_by("value", "seq").alias("value"))
              .filter(F.col("value").isNotNull()))
    return latest.select(F.col("key").cast(key_type).alias(key),
                         F.from_csv(F.col("value"), ddl, CSV_OPTIONS).alias("r")).select(key, "r.*")


def keyed_table_upsert(base: DataFrame, updates: DataFrame, key: str | list[str]) -> DataFrame:
    """Insert or replace rows of ``base`` by key (null keys match null keys); the caller
    writes the result as a new version."""
    keys = [key] if isinstance(key, str) else key
    upd_keys = updates.select(*[F.col(k).alias(f"_u_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = base[k].eqNullSafe(upd_keys[f"_u_{k}"])
        cond = c if cond is None else cond & c
    kept = base.join(upd_keys, cond, "left_anti")
    return kept.unionByName(updates)


# ---- versioned keyed tables -------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions of a table folder that finished writing (``v=N`` holding ``_SUCCESS``)."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` from a table folder; one that no run has written yet is an empty table."""
    fs, jpath, _ = _fs(spark, path)
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*empty.columns) if fs.exists(jpath) else empty


def made_folder(spark: SparkSession, path: str) -> str:
    """The path of a folder that is there, so that a stream can read it before anything is written."""
    fs, jpath, _ = _fs(spark, path)
    fs.mkdirs(jpath)
    return path


def version_path(path: str, version: int) -> str:
    return os.path.join(path, f"v={version:010d}")


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest committed version (older than ``before`` if given), or an empty table."""
    versions = [v for v in committed_versions(spark, path) if before is None or v < before]
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(path, versions[-1]))


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write one table version; rewriting the same version is idempotent for retried batches."""
    df.write.mode("overwrite").parquet(version_path(path, version))


def jdbc_upsert(df: DataFrame, url: str, table: str, key: str, order_col: str,
                properties: dict | None = None) -> None:
    """The last row of each key, written to ``{table}_staging``, which the database then merges by ``key``.

    The merge itself is left to the database: Spark only inserts over JDBC.
    """
    latest = df.groupBy(key).agg(F.max_by(F.struct(*df.columns), F.col(order_col)).alias("r")).select("r.*")
    writer = latest.write.format("jdbc").option("url", url).option("dbtable", f"{table}_staging")
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.mode("overwrite").save()


def console_sink(stream: DataFrame, mode: str = "update"):
    """Print a live result (development aid); tests use the ``memory`` sink instead."""
    return stream.writeStream.outputMode(mode).format("console").option("truncate", False).start()


# ---- keyed state as per-batch deltas plus periodic snapshots -------------------------------

def write_keyed_delta(df: DataFrame, path: str, version: int) -> None:
    """Write the rows that changed in one batch (full new values per key) as a delta."""
    write_version(df, os.path.join(path, "deltas"), version)


def _snapshot_and_deltas(spark: SparkSession, path: str, schema: str, upto: int | None,
                         compacting: bool = False) -> DataFrame:
    """The newest snapshot's rows and those of all later deltas, each with its ``_version``.

    When ``compacting``, a snapshot of version ``upto`` is left out: a stopped attempt made it, and it is to be replaced.
    """
    limit = upto if upto is not None else 2 ** 62
    newest = limit - 1 if compacting else limit
    snapshots = [(v, "snapshots") for v in committed_versions(spark, os.path.join(path, "snapshots")) if v <= newest][-1:]
    oldest = snapshots[0][0] if snapshots else -1
    deltas = [(v, "deltas") for v in committed_versions(spark, os.path.join(path, "deltas")) if oldest < v <= limit]
    union = spark.createDataFrame([], schema).withColumn("_version", F.lit(-1).cast("bigint"))
    for version, kind in snapshots + deltas:
        rows = spark.read.schema(schema).parquet(version_path(os.path.join(path, kind), version))
        union = union.unionByName(rows.withColumn("_version", F.lit(version).cast("bigint")))
    return union


def read_restarted(spark: SparkSession, path: str, restarts_path: str, key: str, schema: str,
                   upto: int | None = None, compacting: bool = False) -> DataFrame:
    """The rows that still hold in a table whose deltas replace a key's rows from some point on.

    A row lies at its column ``start``.  The restarts, one for each key and delta, say in ``since``
    from where on the delta replaces the key's earlier rows.
    """
    rows = _snapshot_and_deltas(spark, path, schema, upto, compacting)
    key_type = rows.schema[key].dataType.simpleString()
    # A key has at most one restart for each delta since the last snapshot.
    later = _snapshot_and_deltas(spark, restarts_path, f"{key} {key_type}, since BIGINT", upto, compacting).groupBy(key).agg(
        F.collect_list(F.struct("_version", "since")).alias("_restarts"))
    replaced = F.exists("_restarts", lambda r: (r["_version"] > F.col("_version")) & (r["since"] <= F.col("start")))
    return rows.join(later, key, "left").where(~F.coalesce(replaced, F.lit(False))).drop("_version", "_restarts")


def compact_restarted(spark: SparkSession, tables: dict[str, str], restarts_path: str, key: str, version: int) -> None:
    """Fold the deltas up to ``version`` of all tables (path to schema) that share restarts into new snapshots.

    The restarts go last, so a job that stops between two tables still finds what it needs.
    """
    for path, schema in tables.items():
        rows = read_restarted(spark, path, restarts_path, key, schema, version, compacting=True)
        write_version(rows, os.path.join(path, "snapshots"), version)
    nothing = rows.select(key, F.lit(0).cast("bigint").alias("since")).limit(0)
    write_version(nothing, os.path.join(restarts_path, "snapshots"), version)


def read_keyed_state(spark: SparkSession, path: str, keys: list[str], schema: str,
                     upto: int | None = None, compacting: bool = False) -> DataFrame:
    """Keyed state as of version ``upto``: the newest snapshot plus the later deltas, the
    newest delta winning per key."""
    union = _snapshot_and_deltas(spark, path, schema, upto, compacting)
    values = [c for c in union.columns if c not in keys and c != "_version"]
    latest = union.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("_version")).alias("_s"))
    return latest.select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values])


def compact_keyed_state(spark: SparkSession, path: str, keys: list[str], schema: str, version: int) -> None:
    """Fold the deltas up to ``version`` into a new snapshot (idempotent for a version)."""
    write_version(read_keyed_state(spark, path, keys, schema, version, compacting=True), os.path.join(path, "snapshots"), version)
