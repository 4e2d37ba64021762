"""Results over the stored tables against plain versions; empty tables and clashing column names."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clickhaven.llm import language_id, packing, quality, queries, sentencepiece_codec, simhash, substring_dedup, url_filter


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def test_languages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    held_out = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in docs}
    counts, prior = defaultdict(Counter), Counter()
    grams = {r.doc_id: language_id.features([r.text])[0].tolist() if r.text else [] for r in docs}
    for r in docs:
        if not held_out[r.doc_id] and r.lang is not None and r.text is not None:
            counts[r.lang].update(grams[r.doc_id])
            prior[r.lang] += 1
    logs = {}
    for lang in sorted(prior):
        seen = np.full(language_id.BUCKETS, language_id.SMOOTHING, float)
        for bucket, n in counts[lang].items():
            seen[bucket] += n
        logs[lang] = np.log(seen / seen.sum())
    for r in queries.document_languages(spark, sf001).collect():
        assert r.held_out == held_out[r.doc_id]
        if not grams[r.doc_id]:
            assert (r.lang_pred, r.score) == ("und", 0)
            continue
        total = {lang: logs[lang][grams[r.doc_id]].sum() + np.log(prior[lang] / prior.total()) for lang in logs}
        best = max(total.values())
        assert total[r.lang_pred] > best - 0.01
        assert abs(r.score - 1 / sum(np.exp(x - best) for x in total.values())) < 0.01


def test_fingerprints(spark, sf001, texts):
    for r in queries.near_duplicate_documents(spark, sf001).collect():
        own = [w.encode().lower() for w in words(texts[r.doc_id])]
        shingles = [b" ".join(own[k: k + 4]) for k in range(max(1, len(own) - 3))] if own else []
        ones = [sum(xxhash.xxh64_intdigest(s, 42) >> bit & 1 for s in shingles) for bit in range(64)] if len(own) < 400 else None
        if ones:
            assert r.fingerprint == f"{sum(1 << bit for bit in range(64) if 2 * ones[bit] > len(shingles)):016x}"


def test_kept_by_quality(spark, sf001, texts):
    letters = re.compile(r"[^\W\d_]")
    for r in queries.document_quality(spark, sf001).collect():
        text, own = texts[r.doc_id] or "", words(texts[r.doc_id])
        lines = text.split("\n")
        rules = {
            "symbols": 10 * r.n_symbols > len(own), "word_length": not 2 * len(own) <= r.word_chars <= 15 * len(own),
            "repeated_lines": 10 * r.n_dup_lines > 3 * len(lines), "few_letters": 10 * len(letters.findall(text)) < 6 * r.word_chars,
            "bullets": 10 * sum(x.lstrip(" ")[:1] in ("-", "*", "•") for x in lines) > 9 * len(lines),
            "cut_off_lines": 10 * sum(x.rstrip(" ").endswith(("...", "…")) for x in lines) > 3 * len(lines)}
        expected = "base" if r.base_failed else next((name for name, rejects in rules.items() if rejects), None)
        assert (r.kept, r.rejected_by) == (expected is None, expected)


def test_checksums_of_packed_pieces(spark, sf001, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_str(queries.tokenizer_file("byte_bpe_50k.json").decode())
    ids = {k: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for k, t in texts.items()}
    covered = Counter()
    for r in queries.packed_documents(spark, sf001).collect():
        assert r.ids_crc32 == zlib.crc32(np.array(ids[r.doc_id][r.start: r.start + r.length], "<u4").tobytes())
        covered[r.doc_id] += r.length
    assert covered == {k: len(x) for k, x in ids.items()}


def test_digests_of_conversations(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/conversations.parquet")
    turns = defaultdict(list)
    for r in stored.orderBy("turn").collect():
        turns[r.conv_id].append((r.role, r.text or ""))
    found = queries.formatted_conversations(stored).collect()
    assert len(found) == len(turns)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for r in found:
        own = turns[r.conv_id]
        answers = "".join(text for role, text in own if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)))
        assert (r.loss_chars, r.loss_sha256) == (len(answers), digest(answers))
        assert r.formatted_chars >= sum(len(text) for _, text in own)


def test_verdicts_of_stored_pages(spark, sf001):
    for r in queries.page_verdicts(spark, sf001).join(
            spark.read.parquet(f"{sf001}/pages.parquet").select("page_id", "url"), "page_id").collect():
        host = path = ""
        if r.url and "://" in r.url:
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", r.url.split("://", 1)[1], re.S).groups()
            host = host.translate({c: c + 32 for c in range(65, 91)})
        fits = [rule for rule in queries.URL_RULES
                if f".{host}".endswith("." + rule.split("/")[0]) and path.startswith("/" + rule.split("/", 1)[1])]
        rule = max(fits, key=len, default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, queries.URL_RULES.get(rule, "allow"))


def test_empty_tables_and_clashing_names(spark):
    """Extra columns named like results change nothing, and no rows give no rows."""
    model, ranks = queries.tokenizer_file("piece_bpe_32k.model"), queries.tokenizer_file("byte_bpe_50k.tiktoken")
    clashes = ("n_words", "fingerprint", "component_id", "ids", "length", "kept", "sequence_id", "score", "decoded")
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for operator in (substring_dedup.remove_repeated_passages, simhash.near_duplicates, quality.judge_quality,
                     lambda d: packing.pack_documents(d, ranks), lambda d: sentencepiece_codec.encode_texts(d, model, decode=True)):
        plain = operator(docs)
        clashing = operator(docs.withColumns({c: F.lit("made up") for c in clashes}))
        assert clashing.columns == plain.columns
        assert sorted(map(str, clashing.collect())) == sorted(map(str, plain.collect()))
        assert operator(docs.limit(0)).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, host string")
    assert url_filter.judge_urls(pages, queries.URL_RULES).collect() == []
    talks = spark.createDataFrame([], "conv_id long, turn int, role string, text string, roles string")
    assert queries.formatted_conversations(talks).collect() == []
