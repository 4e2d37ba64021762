"""The text operators applied to the stored tables, with their results in digest form."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickhaven.llm import chat, clusters, jaccard_join, language_id, lm_scoring, neighbours, packing, quality
from clickhaven.llm import ranked_search, sentencepiece_codec, simhash, substring_dedup, url_filter
from clickhaven.sources.tables import read_table

#: Urls that are let through or kept out whatever else is known of them.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block",
             "com/fr/": "allow", "com/de/": "block"}


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document, from the checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(-1))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of those kept."""
    found = substring_dedup.remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), quality.SPACES, " ")
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those with a label."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = fold_of(F.col("doc_id"), 4) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.predict_languages(docs, model).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(read_table(spark, sf_dir, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty vectors nearest to every twentieth one."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20)


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Digests of all conversations, read back from their formatted tokens."""
    tokenizer = tokenizer_file("byte_bpe_50k.json").decode()
    read = chat.read_conversations(chat.format_conversations(conversations, tokenizer), tokenizer)
    turns = F.array_join(F.zip_with("roles", "texts", lambda r, t: F.concat(r, F.lit("\n"), t, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("roles").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "rejected_by")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    pieces = packing.pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    columns = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]
    return pieces.select(*columns, "ids").mapInArrow(
        _checksums, pieces.select(*columns).schema.add("ids_crc32", "long"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch.column(batch.num_columns - 1)]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                         [*batch.schema.names[:-1], "ids_crc32"])


def document_likelihood(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's log probability under a model learned from nine tenths of them."""
    held_out = fold_of(F.col("doc_id"), 10) == 0
    docs = read_table(spark, sf_dir, "documents").withColumn("training", ~held_out)
    return lm_scoring.score_texts(docs).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the url rules let each page through."""
    return url_filter.judge_urls(read_table(spark, sf_dir, "pages"), URL_RULES)


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's pieces and of the text they decode to."""
    coded = sentencepiece_codec.encode_texts(
        read_table(spark, sf_dir, "documents"), tokenizer_file("piece_bpe_32k.model"), decode=True)
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id of those that share four fifths of its five-word phrases."""
    return jaccard_join.similar_texts(read_table(spark, sf_dir, "documents"))


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The cluster of every embedding, with a digest of its centroid."""
    return clusters.cluster_vectors(read_table(spark, sf_dir, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256"))


def documents_for_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return ranked_search.rank_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
