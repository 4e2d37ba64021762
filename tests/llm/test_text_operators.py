"""Text operators against plain Python on small and stored tables.

All texts, chat turns and urls written out here are made up for the tests.
"""
import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
import xxhash
from pyspark.sql import functions as F

from clickhaven.llm import (chat, frequency_filter, language_id, lm_scoring, neighbours, packing, quality, queries,
                            sentencepiece_codec, simhash, substring_dedup, url_filter)
from clickhaven.llm.words import mix
from clickhaven.operators import graph

DOCS = "doc_id long, text string"
ODD_TEXTS = [None, "", " ", "\n\n", "x", "é", "a b", " lead", "trail ", "a\u00a0b  \u00a0 c", "<|endoftext|> x",
             "a\x00b", "▁ ▁▁ x", "日本語 テキスト", "\u2003\u2003wide", "don't  stop\t\tnow", "word " * 3000, "y" * 5000]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Odd texts, a repeated row, a null id, and a column that clashes with a result's name."""
    rows = [(k, t, "clash") for k, t in enumerate(ODD_TEXTS)] + [(4, "x", "clash"), (None, "no id at all", None)]
    return spark.createDataFrame(rows, DOCS + ", n_words string").repartition(3)


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return spark.read.parquet(os.path.join(sf001, "documents.parquet"))


@pytest.fixture(scope="module")
def tokenizer_json():
    return queries.tokenizer_file("byte_bpe_50k.json").decode()


# -- repeated passages


def without_repeats(rows, window=20):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        own = words(text)
        gone = set()
        for k in range(len(own) - window + 1):
            key = tuple(own[k: k + window])
            if key in seen:
                gone |= set(range(k, k + window))
            seen.add(key)
        out[doc] = (len(own), len(gone), [w for k, w in enumerate(own) if k not in gone])
    return out


def assert_repeats_removed(docs, rows):
    found = {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in
             substring_dedup.remove_repeated_passages(docs).collect()}
    assert found == without_repeats(rows)


@pytest.mark.parametrize("frequent, least_megabytes", [(2, 32), (8, 1), (substring_dedup.FREQUENT, 32)])
def test_repeated_passages_of_made_up_texts(spark, monkeypatch, frequent, least_megabytes):
    monkeypatch.setattr(substring_dedup, "FREQUENT", frequent)
    monkeypatch.setattr(frequency_filter, "LEAST_MEGABYTES", least_megabytes)
    rnd = random.Random(1)
    base = [rnd.choice("abcdefghij") * rnd.randint(1, 2) for _ in range(400)]
    rows = []
    for doc in range(200):
        text = []
        for _ in range(rnd.randint(0, 6)):
            at = rnd.randint(0, 370)
            text += base[at: at + rnd.randint(5, 60)] + ["x"] * rnd.choice([0, 0, 0, 50]) + ["x", "y"] * rnd.choice([0, 0, 30])
        rows.append((doc, rnd.choice([" ", "\n", "  "]).join(text)))
    assert_repeats_removed(spark.createDataFrame(rows, DOCS).repartition(5), rows)


def test_repeated_passages_of_stored_documents(stored):
    assert_repeats_removed(stored, [(r.doc_id, r.text) for r in stored.select("doc_id", "text").collect()])


def test_text_without_repeats_is_untouched(odd_docs):
    found = substring_dedup.remove_repeated_passages(odd_docs.where("doc_id < 16")).collect()
    assert Counter((r.doc_id, r.text) for r in found) == Counter((k, ODD_TEXTS[k]) for k in [*range(16), 4])
    assert all(r.n_removed == 0 for r in found)


def test_full_filter_sends_frequent_phrases_alone_only(spark):
    """A filter grows up to its limit; a full one doesn't make phrases frequent."""
    rng = np.random.RandomState(2)
    keys = mix(rng.randint(0, 2**62, 200_000).astype(np.uint64))
    keys = np.concatenate((keys, keys[:5].repeat(50)))
    packed = spark.range(1, numPartitions=1).select("id").mapInArrow(
        lambda batches: (frequency_filter.pack_counts(keys, 1) for _ in batches), frequency_filter.COUNTS_SCHEMA)
    small, often = frequency_filter.build(packed, 1, 1, 1, 40)
    assert len(often) == 5 and small.among(keys[:10], often).tolist() == [True] * 5 + [False] * 5
    assert small.contains(keys, 1).all()


def test_automaton_reports_earlier_windows():
    assert substring_dedup.seen_before([[1, 2, 3, 4], [9, 2, 3, 4], [5, 5, 5, 5]], 3) == [0, 0b10, 0b10]


# -- languages


def test_languages_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001)
    labels = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "lang")
    rows = found.where("held_out and lang_pred <> 'und'").join(labels, "doc_id").collect()
    assert len(rows) > 100
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_languages_of_odd_texts(spark, odd_docs):
    model = language_id.learn_languages(spark.createDataFrame(
        [("the cat", "en"), ("le chat", "fr"), (None, "de"), ("x", None)], "text string, lang string"))
    assert model.languages == ["en", "fr"]
    found = {r.doc_id: r for r in language_id.predict_languages(odd_docs, model).collect()}
    assert {k for k, r in found.items() if r.lang_pred == "und"} == {0, 1, 2, 3}
    nothing = language_id.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language_id.predict_languages(odd_docs, nothing).collect()} == {"und"}


# -- near duplicates


def plain_fingerprint(text, shingle=4):
    own = [w.encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))) for w in words(text)]
    parts = [b" ".join(own[k: k + shingle]) for k in range(max(1, len(own) - shingle + 1))] if own else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups_of(pairs, nodes):
    least = {n: n for n in nodes}

    def root(n):
        while least[n] != n:
            n = least[n]
        return n
    for a, b in pairs:
        a, b = sorted((root(a), root(b)))
        least[b] = a
    return {n: root(n) for n in nodes}


def test_near_duplicates_of_stored_documents(spark, stored):
    docs = stored.select("doc_id", "text").unionByName(spark.createDataFrame([(10**6, None), (10**6 + 1, "")], DOCS))
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    ids = sorted(prints)
    values = np.array([prints[k] for k in ids], np.uint64)
    pairs = [(ids[a], ids[b]) for a in range(len(ids)) for b in np.flatnonzero(np.bitwise_count(values ^ values[a]) <= 4)]
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == groups_of(pairs, ids)


def test_close_pairs_equals_counting_bits():
    rng = np.random.RandomState(3)
    values = np.repeat(rng.randint(0, 2**62, 60).astype(np.uint64), 5)
    for _ in range(5):
        values ^= np.uint64(1) << rng.randint(0, 64, len(values)).astype(np.uint64)
    for most in (1, 3, 4, 7, 10):
        want = np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= most, 1)
        assert (simhash.close_pairs(values, most) == want).all()


def test_large_groups_are_split_without_loss(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LARGEST", 16)
    rows = [(k, " ".join(f"w{i}" if i != k else "changed" for i in range(300))) for k in range(120)]
    assert {r.component_id for r in simhash.near_duplicates(spark.createDataFrame(rows, DOCS), most=14).collect()} == {0}


def test_near_duplicates_without_ids(spark):
    """Rows without an id link like others: one near copy of a row with an id, and two of each other."""
    texts = [" ".join(f"w{k}x{n}" for n in range(400)) for k in (2, 3)]
    assert all(0 < (simhash.fingerprint(t, 4) ^ simhash.fingerprint(t + " end", 4)).bit_count() <= 4 for t in texts)
    rows = [(5, texts[0]), (None, texts[0] + " end"), (None, texts[1]), (None, texts[1] + " end")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 0), (0, 5), (5, 5)]


def test_long_texts_are_cut_at_spaces(monkeypatch):
    text = "Ein Satz, dann noch einer: \u03a3\u03a3 \u0130x. " * 60
    whole = np.sort(language_id.features([text, "ab"])[0])
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 1500)
    parts, owner = language_id._cut([text, "ab", ""])
    assert "".join(parts[:-2]) == text and owner.tolist() == [0] * (len(parts) - 2) + [1, 2] and len(parts) > 3
    assert (np.sort(language_id.features(parts)[0]) == whole).all()
    unbroken, _ = language_id._cut(["x" * 4000])
    assert list(map(len, unbroken)) == [1500, 1500, 1000]


def test_components_of_chains_and_stars(spark):
    pairs = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    found = {r.node: r.component for r in
             graph.connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == groups_of(pairs, {n for p in pairs for n in p})
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


# -- neighbours


def test_neighbours_recall_and_order(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "embeddings.parquet")).collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], float)
    found = defaultdict(list)
    for r in queries.similar_embeddings(spark, sf001).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    assert sorted(found) == sorted(ids[ids % 20 == 0])
    hits = 0
    for query, answers in found.items():
        scores = (vectors * vectors[ids == query][0]).sum(1)
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        hits += len({ids[k] for k in best} & {v for _, v, _ in answers})
        assert [n for n, _, _ in answers] == list(range(1, 21))
        assert all(abs(s - scores[ids == v][0]) < 1e-9 for _, v, s in answers)
    assert hits / 20 / len(found) >= 0.9


@pytest.mark.parametrize("spread", [0, 0.5, 1])
def test_neighbours_in_a_full_shard_of_unequal_lengths(spark, spread):
    rng = np.random.RandomState(2)
    vectors = rng.normal(size=(neighbours.SHARD_ROWS, 64))
    vectors *= np.exp(spread * rng.normal(size=len(vectors)))[:, None] / np.linalg.norm(vectors, axis=1)[:, None]
    table = spark.createDataFrame(pd.DataFrame({"vec_id": range(len(vectors)), "embedding": list(vectors)}))
    found = defaultdict(set)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id < 100"), 20).collect():
        found[r.query_id].add(r.vec_id)
    scores = vectors[:100] @ vectors.T
    scores[np.arange(100), np.arange(100)] = -np.inf
    assert sum(len(found[q] & set(np.argsort(-scores[q])[:20])) for q in range(100)) / 2000 >= 0.95


def test_neighbours_of_odd_vectors(spark):
    rows = [(k, [1.0, 0.0]) for k in range(30)] + [
        (40, None), (41, []), (42, [0.0, 0.0]), (43, [None, 1.0]), (44, [float("nan"), 1.0]), (45, [float("inf"), 1.0]),
        (46, [2.0, 0.0]), (47, [1.0, 2.0, 3.0]), (None, [1.0, 0.0]), (3, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_neighbours(vectors, vectors, 5).orderBy("query_id", "rank").collect()
    assert [r.vec_id for r in found if r.query_id == 2] == [46, 0, 1, 3, 4]
    assert {r.query_id for r in found} == {*range(30), 46}
    assert neighbours.nearest_neighbours(vectors.limit(0), vectors.limit(0)).count() == 0


# -- chat


def test_conversations_survive_the_template(spark, tokenizer_json):
    nasty = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\nhi", "<\\|im_end|>", "\\", "", None, "é\n日本", "<|endoftext|>"]
    rows = [(conv, turn, role, text) for conv in range(20) for turn, (role, text) in enumerate(
        [("user", "same start")] + [(random.Random(conv + k).choice(["user", "assistant", "odd\nrole\\n", None]), t)
                                    for k, t in enumerate(nasty)])]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    trees = chat.format_conversations(table, tokenizer_json)
    found = {r.conv_id: r for r in chat.read_conversations(trees, tokenizer_json).collect()}
    assert len(found) == 20
    for conv, row in found.items():
        want = [(role or "", text or "") for c, _, role, text in rows if c == conv]
        assert list(zip(row.roles, row.texts)) == want
        assert row.loss_text == "".join(t for r, t in want if r == "assistant")


def test_shared_turns_are_stored_once_with_their_positions(tokenizer_json):
    tree = chat.PrefixTree(lambda texts: [list(t.encode()) for t in texts])
    first, second = [("user", "a"), ("assistant", "b")], [("user", "a"), ("assistant", "c")]
    tree.add(1, first)
    tree.add(2, second)
    assert len(tree.nodes) == 3
    for conversation, turns in zip(tree.conversations, (first, second)):
        seen = tree.nodes[conversation["node"]]["attends_to"]
        at = [k for x in seen for k in range(x["start"], x["end"])]
        assert bytes(tree.ids[k] for k in at).decode() == "".join("".join(chat.turn_parts(*t)) for t in turns)
        assert [tree.positions[k] for k in at] == list(range(len(at)))


# -- quality


def test_quality_measures(stored, odd_docs):
    docs = stored.select("doc_id", "text").unionByName(odd_docs.where("doc_id is not null").select(
        (F.col("doc_id") + 10**6).alias("doc_id"), "text")).distinct()
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    for r in quality.judge_quality(docs).collect():
        text, own = texts[r.doc_id], words(texts[r.doc_id])
        times = Counter(zip(own, own[1:], own[2:]))
        repeated = {i for k in range(len(own) - 2) if times[tuple(own[k: k + 3])] > 1 for i in range(k, k + 3)}
        lines = [x for x in text.split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))
        assert r.kept == (r.rejected_by is None) and not (r.kept and r.base_failed)


def test_quality_order_does_not_change_verdicts(stored, monkeypatch):
    first = {r.doc_id: (r.kept, r.rejected_by) for r in quality.judge_quality(stored).collect()}
    monkeypatch.setattr(quality, "order_rules", lambda docs, rules: sorted(rules, reverse=True))
    assert {r.doc_id: (r.kept, r.rejected_by) for r in quality.judge_quality(stored).collect()} == first


# -- packing


@pytest.mark.parametrize("rests_at_once, most_shorter", [(packing.RESTS_AT_ONCE, 1), (2, 4)])
def test_packing_round_trip(stored, odd_docs, tokenizer_json, monkeypatch, rests_at_once, most_shorter):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "RESTS_AT_ONCE", rests_at_once)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    docs = stored.select("doc_id", "text").unionByName(
        odd_docs.where("doc_id is not null").select((F.col("doc_id") + 10**6).alias("doc_id"), "text").distinct()).repartition(4)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.tiktoken")).collect():
        assert len(r.ids) == r.length > 0
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        ids = [x for _, part, _ in sorted(pieces[r.doc_id]) for x in part]
        assert ids == tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0]
        assert {n for _, _, n in pieces[r.doc_id]} == {len(ids)}
    sizes = []
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        sizes.append(at)
    assert max(sizes) == 1024 and sum(n < 1024 for n in sizes) <= most_shorter


# -- language model


def test_base_score_and_held_out_gain(stored):
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    found = lm_scoring.score_texts(stored.withColumn("training", ~held_out)).withColumn("held", held_out).collect()
    texts = {r.doc_id: [w.encode().lower() for w in words(r.text)] + [None] for r in stored.collect()}
    counts = Counter(t for r in found if not r.held for t in texts[r.doc_id])
    total = sum(counts.values())
    for r in found:
        own = texts[r.doc_id]
        base = sum(np.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[t] > 0 for t in own), total)
        assert abs(r.base_score - base) < 1e-6 * max(1, -base)
    assert sum(r.score for r in found if r.held) > sum(r.base_score for r in found if r.held)


@pytest.mark.parametrize("chunk_rows", [lm_scoring.CHUNK_ROWS, 100])
def test_every_pair_counts_however_rare(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(lm_scoring, "CHUNK_ROWS", chunk_rows)
    rnd = random.Random(4)
    rows = [(k, " ".join(f"w{int(rnd.paretovariate(0.5)) % 300}" for _ in range(20)), k % 4 > 0) for k in range(1000)]
    texts = {k: [None, *t.split(), None] for k, t, _ in rows}
    learned = [texts[k] for k, _, learns in rows if learns]
    single = Counter(w for t in learned for w in t[1:])
    pairs = Counter(p for t in learned for p in zip(t, t[1:]))
    total = sum(single.values())
    assert sum(n == 1 for n in pairs.values()) > 1000

    def score(text):
        out = 0
        for before, word in zip(text, text[1:]):
            share = (single[word] + 0.1) / (total + 0.1 * (len(single) + 1))
            level = 1 << pairs[before, word].bit_length() - 1 if pairs[before, word] else 0
            follows = min(level, single[before], single[word]) / max(single[before], 1)
            out += np.log10(0.4 * follows + 0.6 * share if single[before] else share)
        return out
    found = spark.createDataFrame(rows, DOCS + ", training boolean").repartition(3)
    found = lm_scoring.score_texts(found).collect()
    assert len(found) == 1000 and all(abs(r.score - score(texts[r.doc_id])) < 1e-6 for r in found)


def test_rows_exchanged_grow_no_faster_than_documents():
    for documents in (0, 1, 10_000, 300_000, 10**7, 10**9):
        chunks, parts = lm_scoring.layout(documents)
        assert chunks * parts <= max(4, 1.1 * documents) and parts & (parts - 1) == 0


def test_scores_of_odd_texts(odd_docs):
    found = lm_scoring.score_texts(odd_docs.withColumn("training", F.lit(None).cast("boolean"))).collect()
    assert len(found) == len(ODD_TEXTS) + 2
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.base_score == 0 for r in found)
    assert lm_scoring.score_texts(odd_docs.limit(0).withColumn("training", F.lit(True))).count() == 0


# -- urls


@pytest.mark.parametrize("url, host, path, rule, verdict", [
    ("http://a.example.org/es/1?q", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://EXAMPLE.org/en/123#x", "example.org", "/en/123", "example.org/en/1", "block"),
    ("https://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
    ("http://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
    ("http://x.com/de/", "x.com", "/de/", "com/de/", "block"),
    ("http://x.com/DE/", "x.com", "/DE/", None, "allow"),
    ("http://x.org", "x.org", "", None, "allow"),
    ("x.org/es/", "", "", None, "allow"), (None, "", "", None, "allow"), ("", "", "", None, "allow"),
    ("a://b?c://d/e", "b", "", None, "allow"), ("http://x.net?a/fr/", "x.net", "", None, "allow"),
])
def test_url_verdicts(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url, "clash")], "page_id long, url string, verdict string")
    assert tuple(url_filter.judge_urls(pages, queries.URL_RULES).first()) == (1, host, path, rule, verdict)


# -- SentencePiece


def test_pieces_equal_the_library(stored, odd_docs):
    model = queries.tokenizer_file("piece_bpe_32k.model")
    library = sentencepiece_codec.load_processor(model)
    docs = stored.select("doc_id", "text").unionByName(odd_docs.where("doc_id is not null").select(
        (F.col("doc_id") + 10**6).alias("doc_id"), "text").distinct())
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    coded = sentencepiece_codec.encode_texts(docs, model, decode=True)
    for r in coded.collect():
        assert r.ids == library.encode(texts[r.doc_id])
        assert r.decoded == library.decode(r.ids)
    assert {r.doc_id: r.text for r in sentencepiece_codec.decode_ids(coded, model).collect()} == {
        k: library.decode(library.encode(t)) for k, t in texts.items()}


def test_agendas_in_step_equal_a_heap():
    vocabulary = sentencepiece_codec.MergeVocabulary(
        sentencepiece_codec.load_processor(queries.tokenizer_file("piece_bpe_32k.model")))
    rnd = random.Random(5)
    texts = ["▁" + "".join(rnd.choice("aaabeinst▁\n日é\u0378") for _ in range(rnd.randint(0, 70))) for _ in range(2000)]
    assert vocabulary.reachable and vocabulary.cuts_at_spaces
    assert vocabulary.encode_many(texts) == [vocabulary.encode(t) for t in texts]
    assert vocabulary.encode_many([]) == []


def test_query_digests(spark, sf001, stored):
    own = {r.doc_id: r.text or "" for r in stored.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    kept = without_repeats(list(own.items()))
    for r in queries.repeated_passages(spark, sf001).collect():
        assert r.kept_sha256 == digest(" ".join(kept[r.doc_id][2]))
    for r in queries.sentencepiece_round_trip(spark, sf001).collect():
        assert r.decoded_sha256 == digest(own[r.doc_id])
