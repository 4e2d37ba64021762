"""Similar texts, vector clusters and ranked search, each against a plain version over small rows."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from clickhaven.llm import clusters, jaccard_join, queries, ranked_search


def words_of(text):
    return [w for w in re.split(r"[ \t-\r]+", (text or "").translate({c: c + 32 for c in range(65, 91)})) if w]


# ---- similar texts -----------------------------------------------------------------------

def plain_components(rows, shingle=5):
    sets = []
    for _, text in rows:
        w = words_of(text)
        sets.append({tuple(w[k: k + shingle]) for k in range(max(1, len(w) - shingle + 1))} if w else set())
    root = list(range(len(rows)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[find(a)] = find(b)
    least = {}
    for k, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            least[find(k)] = min(doc_id, least.get(find(k), doc_id))
    return Counter((doc_id, len(sets[k]), least.get(find(k))) for k, (doc_id, _) in enumerate(rows))


def edited(rng, words, changes):
    words = list(words)
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


@pytest.mark.parametrize("largest", [2048, 20])
def test_similar_texts(spark, monkeypatch, largest):
    monkeypatch.setattr(jaccard_join, "LARGEST", largest)
    rng = random.Random(largest)
    passage = [f"common{k}" for k in range(40)]
    texts = [None, "", " \n", "one", "One", "two words", "four words in all", "Four  words in\tall", "five words are one shingle",
             "a b c d e f g h", "a b c d e f g h i", "a b c d e f g h x"]
    for size in (8, 12, 30, 90, 130, 159, 161, 300, 700, 3000):
        base = [f"w{rng.randrange(size * 3)}" for _ in range(size)]
        texts += [" ".join(edited(rng, base, changes)) for changes in (0, 0, 1, size // 60, size // 50, size // 45, size // 40)]
        texts.append(" ".join(base[: int(size * 0.82)]))
        texts.append(" ".join([*base, *base[: size // 3]]))
    for _ in range(60):  # many texts that share a passage, and near copies of one of them
        texts.append(" ".join([*passage, *(f"u{rng.randrange(10**6)}" for _ in range(30))]))
    hub = texts[-1].split()
    texts += [" ".join(edited(rng, hub, 1 + k % 2)) for k in range(60)]
    rng.shuffle(texts)
    rows = [(3 * k, t) for k, t in enumerate(texts)]
    rows += [rows[5], (None, texts[7]), (None, "a text that no other row has anywhere at all")]
    found = jaccard_join.similar_texts(spark.createDataFrame(
        [(i, t, 1) for i, t in rows], "doc_id long, text string, n_shingles int").repartition(4))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert Counter(map(tuple, found.collect())) == plain_components(rows)


@pytest.mark.parametrize("largest", [2048, 20])
def test_texts_of_one_template(spark, monkeypatch, largest):
    """Each may be similar to all others; those that were edited more are not."""
    monkeypatch.setattr(jaccard_join, "LARGEST", largest)
    rng = random.Random(largest)
    rows = []
    for template in range(3):
        base = [f"w{template}x{k}" for k in range(1000)]
        rows += [(len(rows) + k, " ".join(edited(rng, base, rng.randrange(10, 17)))) for k in range(60)]
    found = jaccard_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    expected = plain_components(rows)
    assert len({component for *_, component in expected}) > 3
    assert Counter(map(tuple, found.collect())) == expected


def test_a_signature_of_many_sets_proposes_fewer_pairs_than_sets():
    n = 300
    same = [pa.array(np.full(n, x)) for x in (7, 0, 0)]
    batch = pa.RecordBatch.from_arrays(
        [*same, pa.array(np.arange(n)), pa.array(np.full(n, 400)), pa.array(np.arange(n)), *[pa.array(np.zeros(n, np.int64))] * 4],
        ["key", "low", "high", "set_id", "size", "group", *"0123"])
    found = [row for b in jaccard_join._propose(True)(iter([batch])) for row in b.to_pylist()]
    assert len(found) == n - 1 and {x for row in found for x in (row["a"], row["b"])} == set(range(n))


def test_similar_texts_of_nothing(spark):
    assert jaccard_join.similar_texts(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_sets_with_too_few_partitions_send_the_empty_ones():
    shingles = np.arange(40, dtype=np.uint64)  # all in the first partition
    keys, of = jaccard_join.signatures(shingles, np.array([0, 40]), np.array([6]), np.array([True]))
    assert len(keys) == 64 and set(of.tolist()) == {0}


# ---- vector clusters ---------------------------------------------------------------------

def plain_clusters(rows, count, rounds, dimensions):
    kept = [(i, [math.floor(256 * float(x)) for x in v]) for i, v in rows if v is not None and len(v) == dimensions
            and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in first[:count]]

    def nearest(v):
        return min((sum((x - y) ** 2 for x, y in zip(v, c)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        groups = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        for k, members in groups.items():
            centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return Counter((i, nearest(v)[1], nearest(v)[0], tuple(centroids[nearest(v)[1]])) for i, v in kept)


@pytest.mark.parametrize("count, dimensions, scale", [(7, 5, 1.0), (40, 4, 100.0), (3, 1, 0.1)])
def test_clusters(spark, monkeypatch, count, dimensions, scale):
    monkeypatch.setattr(clusters, "SHARED", 20)
    rng = np.random.RandomState(count)
    rows = [(k, [float(np.float32(x)) for x in rng.normal(0, scale, dimensions)]) for k in range(150)]
    rows += [(200, [0.0] * dimensions), (201, [0.0] * dimensions), rows[3], (202, None), (203, []), (204, [None] * dimensions),
             (205, [float("nan")] * dimensions), (206, [float("inf")] * dimensions), (207, [0.5] * (dimensions + 1))]
    frame = spark.createDataFrame([(i, v, 9) for i, v in rows], "vec_id long, embedding array<float>, cluster int")
    found = clusters.cluster_vectors(frame, count, 3, dimensions).collect()
    assert Counter((r.vec_id, r.cluster, r.distance, tuple(r.centroid)) for r in found) == plain_clusters(rows, count, 3, dimensions)
    assert {r.inertia for r in found} == {sum(r.distance for r in found)}
    for r in found:
        assert r.cluster_inertia == sum(x.distance for x in found if x.cluster == r.cluster)


def test_clusters_of_nothing(spark):
    assert clusters.cluster_vectors(spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")).collect() == []


# ---- ranked search -----------------------------------------------------------------------

def plain_ranking(docs, items, most=20):
    def terms(text):
        folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)
    held = [(i, Counter(terms(t))) for i, t in docs]
    held = [(i, c) for i, c in held if c]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc, c in held:
            m = 75 + 25 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                                for t in terms(text) if c[t]), doc))
        out += [(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most])]
    return sorted(out)


def test_ranked_search(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 15)
    monkeypatch.setattr(ranked_search, "LEAF_TERMS", 3)
    monkeypatch.setattr(ranked_search, "DOCUMENTS_AT_ONCE", 16)
    rng = random.Random(1)
    vocabulary = ["the", "of", "É", "é", "日本", "x1", "Abc", "aBC", *(f"t{k}" for k in range(60))]

    def text(n):
        return "".join(rng.choice(vocabulary[: rng.choice([8, 68])]) + rng.choice([" ", ", ", "\n", "_", "\x7f"]) for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(300)]
    docs += [(900, None), (901, ""), (902, "... !"), (903, docs[0][1]), (904, docs[0][1]), (905, text(20000)), (906, "unknown")]
    shared = text(12)
    items = [(k, text(10) + (shared if k % 3 else "")) for k in range(30)]
    items += [(40, None), (41, "-"), (42, "nowhere"), (43, "the the the of"), (44, items[2][1])]
    found = ranked_search.rank_documents(
        spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame([(i, t, 0) for i, t in items], "item_id long, text string, rank int"))
    assert sorted(map(tuple, found.collect())) == plain_ranking(docs, items)


def test_ranked_search_of_nothing(spark):
    docs, items = (spark.createDataFrame([], f"{x} long, text string") for x in ("doc_id", "item_id"))
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.rank_documents(docs, items).collect() == []
    assert ranked_search.rank_documents(docs, some).collect() == []
    assert ranked_search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), items).collect() == []


def test_queries_over_stored_tables(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf001}/benchmark.parquet").select("item_id", "text").collect()]
    vectors = [tuple(r) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, queries.documents_for_items(spark, sf001).collect())) == plain_ranking(docs, items)
    assert Counter(map(tuple, queries.similar_documents(spark, sf001).collect())) == plain_components(docs)
    expected = Counter((i, k, d, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
                       for i, k, d, c in plain_clusters(vectors, 40, 5, 64))
    assert Counter((r.vec_id, r.cluster, r.distance, r.centroid_sha256)
                   for r in queries.embedding_clusters(spark, sf001).collect()) == expected
