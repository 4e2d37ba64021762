"""The whole way from documents to packed sequences; all texts written out here are made up for the tests."""
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet")


def through(spark, docs, *stages):
    for name, stage in corpus_pipeline.STAGES:
        if not stages or stage in stages:
            docs = corpus_pipeline.materialize(stage(spark, docs, ""))
    return docs


def test_extra_and_clashing_columns_pass_through(spark, stored, tmp_path):
    extra = {"n_words": F.lit("a"), "score": F.lit(1.5), "row_id": F.col("doc_id"), "carried": F.lit("b"),
             "a.b": F.array(F.lit(1)), "fingerprint": F.lit(None).cast("string")}
    docs = stored.limit(200).withColumns(extra)
    found = through(spark, docs, *(stage for _, stage in corpus_pipeline.STAGES[:-1]))
    assert found.columns == docs.columns
    rows = found.collect()
    assert len(rows) > 50 and all(
        (r.n_words, r.score, r.row_id, r.carried, r["a.b"], r.fingerprint) == ("a", 1.5, r.doc_id, "b", [1], None) for r in rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {r.doc_id for r in rows}


def test_rows_without_id_and_repeated_rows(spark):
    rnd = random.Random(3)
    text = lambda n=80: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))
    alone, shared, twice, again, passage = text(), text(), text(), text(), text(30)
    rows = [(None, alone), (None, shared), (7, shared), (5, shared), (3, twice), (3, twice), (3, twice), (3, again),
            (None, f"{text()} {passage}"), (None, f"{passage} {text(90)}"), (9, f"{text(70)} {passage} {text(70)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = through(spark, docs, corpus_pipeline.one_of_near_duplicates)
    order = lambda found: sorted(found, key=str)
    assert order((r.doc_id, r.text) for r in kept.collect()) == order(
        [(None, alone), (5, shared), (3, twice), (3, again), *rows[-3:]])
    cut = through(spark, kept, corpus_pipeline.without_repeated_passages).collect()
    assert len(cut) == 7 and sum(passage in r.text for r in cut) == 1
    assert next(len(r.text.split()) for r in cut if r.doc_id == 9) == 140
    assert sorted(len(r.text.split()) for r in cut if r.doc_id is None) in ([80, 80, 120], [80, 90, 110])


ITALIAN = """Il governo ha annunciato ieri che la nuova legge sulla scuola entrerà in vigore il prossimo anno, dopo una
lunga discussione in parlamento. Gli insegnanti chiedono più risorse e classi meno numerose, mentre le famiglie sperano
che gli edifici vengano finalmente ristrutturati. Nella piccola città vicino al mare i bambini giocano ancora per strada."""


def test_only_known_languages_are_kept(spark, stored):
    rnd = random.Random(1)
    noise = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=rnd.randint(2, 9))) for _ in range(80))
             for _ in range(50)]
    clean = through(spark, stored, corpus_pipeline.quality_rules).select(
        "doc_id", "text", F.when(F.col("doc_id") % 4 > 0, F.col("lang")).alias("lang"))
    strange = spark.createDataFrame([(-k - 1, t, None) for k, t in enumerate([ITALIAN, *noise])], clean.schema)
    found = {r.doc_id for r in corpus_pipeline.known_language(spark, clean.unionByName(strange), "").collect()}
    assert found == {r.doc_id for r in clean.collect()}


def test_without_labels_no_document_is_dropped(spark, stored):
    unlabelled = stored.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == stored.count()
