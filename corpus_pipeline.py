"""Turn raw documents into packed training sequences, stage by stage.

Each stage is written as a Parquet table and read again by the next, so a lost executor costs
one stage at most.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.llm import language_id, packing, quality, simhash, substring_dedup
from clickhaven.llm.queries import tokenizer_file
from clickhaven.session import materialize
from clickhaven.sources.tables import read_table

def narrowed(docs: DataFrame, *needed: str) -> DataFrame:
    """The needed columns, and all but the text in the struct ``carried``, where no name can clash."""
    quoted = (F.col("`" + c.replace("`", "``") + "`") for c in docs.columns if c != "text")
    return docs.select(*needed, F.struct(*quoted).alias("carried"))


def restored(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns that ``narrowed`` was given, with the present text and what else changed."""
    changed["text"] = F.col("text")
    return found.select(*(changed.get(c, F.col("carried").getField(c)).alias(c) for c in columns))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    found = quality.judge_quality(narrowed(docs, "doc_id", "text"), carry=["carried"])
    return restored(found.where("kept"), docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language; the labels of the others teach the languages.

    A text is in its likeliest language if it fits that nearly as well as labelled texts do.
    Without any labelled text no language is known, and all documents stay.
    """
    model = language_id.learn_languages(docs)
    least = language_id.least_fits(docs, model)
    if not least:
        return docs
    found = language_id.predict_languages(
        narrowed(docs, "doc_id", "text"), model, carry=["text", "carried"], with_fit=True)
    fits = F.lit(False)
    for language, fit in least.items():
        fits = fits | ((F.col("lang_pred") == language) & (F.col("fit") >= fit))
    return restored(found.where(fits), docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row from each group of near copies: that of the smallest id.

    Rows without an id are compared like any others, and kept if no row of their group has
    one.  Of rows that repeat an id within a group, one is kept.
    """
    # Written once, so that every reader and every retry sees the same keys.
    rows = materialize(narrowed(docs, "text").withColumn("row_id", F.monotonically_increasing_id()))
    groups = simhash.near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_id"), "component_id")
    ids = rows.select("row_id", F.col("carried.doc_id").alias("doc_id"))
    first = groups.join(ids, "row_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_id")).alias("first"))
    return restored(rows.join(first.select("first.row_id"), "row_id", "left_semi"), docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds out of the texts.

    Documents come in the order of their ids, those without one first.  Each row is a document
    of its own, also where ids repeat.
    """
    rows = materialize(narrowed(docs, "text").orderBy("carried.doc_id", F.xxhash64("text"))
                       .withColumn("row_id", F.monotonically_increasing_id()))
    found = substring_dedup.remove_repeated_passages(
        rows.select(F.col("row_id").alias("doc_id"), "text", "carried"), carry=["carried"])
    return restored(found, docs.columns, n_chars=F.length("text").cast("long"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("language ID", known_language),
    ("SimHash near-dedup", one_of_near_duplicates),
    ("substring dedup", without_repeated_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
