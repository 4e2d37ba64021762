"""Score texts with a language model whose bigram counts sit in log-frequency Bloom filters.

Words and bigrams are counted exactly, however rare.  Both grow with the corpus, so neither is
ever broadcast: documents are dealt into chunks, each chunk asks the key ranges for the counts
of its own words and bigrams, and the answers travel to where the chunk is scored.  Bigrams are
answered with a filter as large as those asked for need, and with the few levels that it reads too
high, so equal texts have equal scores wherever they are scored.  The chance of a word is a blend of its share among all words and of its share after
the word before it, the latter read from the filter by probing one level of frequency after
another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import frequency_filter
from clickhaven.llm.words import buffers, mix, slices, words
from clickhaven.session import materialize

#: Documents in a chunk.  Larger corpora have larger chunks, up to the second, so that chunks and key
#: ranges, and with them the rows that they exchange, stay few.
CHUNK_ROWS, MOST_CHUNK_ROWS, MANY_CHUNKS = 8192, 131_072, 2048
#: Documents for each key range: their bigrams fit a task.
RANGE_ROWS = 8192
#: Added to every count in the share of a word among all.
ADDED = 0.1
#: Weight of what follows a word against what is frequent anywhere.
BIGRAM_WEIGHT = 0.4
#: Stand for the end of a text, and for what comes before its first word.
END, START = np.uint64(0x5851F42D4C957F2D), np.uint64(0x14057B7EF767814F)
ASKED = "part int, chunk int, keys binary, counts binary, pair_keys binary, pair_counts binary"


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by an end, and where each text's begin."""
    _, _, hashes, firsts = words(data, offsets, lower=True)
    out = np.full(len(hashes) + len(offsets) - 1, END)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    out[np.arange(len(hashes)) + texts] = hashes
    return out, firsts + np.arange(len(offsets))


def bigrams(hashes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Hash of every token together with the one before it."""
    before = np.concatenate(([START], hashes[:-1]))[: len(hashes)]
    before[firsts[:-1]] = START
    return mix(before * np.uint64(0x9E3779B97F4A7C15) + hashes)


def token_batches(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    data, offsets = buffers(texts)
    for a, b in slices(offsets):
        yield a, b, *tokens(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])


def layout(documents: int) -> tuple[int, int]:
    """How many chunks and key ranges there are; the latter are a power of two."""
    size = max(CHUNK_ROWS, min(MOST_CHUNK_ROWS, documents // MANY_CHUNKS))
    ranges = max(4, -(-documents // RANGE_ROWS))
    return max(1, -(-documents // size)), 1 << (ranges - 1).bit_length()


def score_texts(docs: DataFrame) -> DataFrame:
    """Learn from the rows where the boolean column ``training`` is true, and score all.

    Returns doc_id, n_tokens (words in A-Z lower case, and an end), n_known (those that occur
    in training), train_tokens, base_score (log10 of the smoothed shares of the words alone)
    and score (log10 of the model's probability of the text).  A null or empty text is an end
    alone; a null in ``training`` counts as false.  If nothing is learned from, all tokens are
    equally likely.  Rows with a repeated or null id are scored like any others.  Other columns
    are ignored.
    """
    chunks, parts = layout(docs.count())
    narrow = docs.select(
        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).cast("int").alias("chunk"),
        "doc_id", F.coalesce("training", F.lit(False)).alias("training"), "text")

    asked = (narrow.select("chunk", "training", "text").repartition("chunk").sortWithinPartitions("chunk")
             .mapInArrow(_ask(parts), ASKED))
    answers = materialize(asked.groupBy("part").applyInArrow(
        _answer, "chunk int, part int, keys binary, counts binary, pairs binary, misread binary, total long, distinct long"))
    total, distinct = answers.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    nothing = lambda kind: F.lit(None).cast(kind)
    return (
        answers.select("chunk", F.lit(False).alias("is_text"), "part", "keys", "counts", "pairs", "misread",
                       nothing(narrow.schema["doc_id"].dataType).alias("doc_id"), nothing("string").alias("text"))
        .unionByName(narrow.select("chunk", F.lit(True).alias("is_text"), nothing("int").alias("part"),
                                   *(nothing("binary").alias(x) for x in ("keys", "counts", "pairs", "misread")), "doc_id", "text"))
        .repartition("chunk").sortWithinPartitions("chunk", "is_text")
        .mapInArrow(_score(parts, total, distinct), docs.select("doc_id").schema.add("n_tokens", "long")
                    .add("n_known", "long").add("base_score", "double").add("score", "double"))
        .withColumn("train_tokens", F.lit(total).cast("long")))


def _short(pairs: np.ndarray, parts: int) -> np.ndarray:
    """The bits that name a bigram's key range, and 32 more.

    Ranges grow in number with the corpus, so the chance that two bigrams meet does not.
    """
    return pairs >> np.uint64(33 - parts.bit_length())


def _ask(parts: int) -> Callable:
    def ranges(held: list[tuple[np.ndarray, np.ndarray]], low_bits: int, kind: type) -> list[pa.Array]:
        keys, counts = _sum(held)
        edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) << np.uint64(low_bits)).tolist()
        return [pa.array([x[a:b].tobytes() for a, b in zip([0, *edges], [*edges, len(keys)])], pa.binary())
                for x in (keys.astype(kind), counts.astype(np.uint32))]

    def questions(chunk: int, words_held: list, pairs_held: list) -> pa.RecordBatch:
        asked = pa.RecordBatch.from_arrays([
            pa.array(np.arange(parts), pa.int32()), pa.array(np.full(parts, chunk), pa.int32()),
            *ranges(words_held, 65 - parts.bit_length(), np.uint64), *ranges(pairs_held, 32, np.uint32),
        ], ["part", "chunk", "keys", "counts", "pair_keys", "pair_counts"])
        return asked.filter(pc.greater(pc.add(pc.binary_length(asked["keys"]), pc.binary_length(asked["pair_keys"])), 0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[list, list]] = {}
        for batch in batches:
            chunk, training = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for c in [c for c in held if len(chunk) and c != chunk[0]]:  # rows come by chunk, so these are whole
                yield questions(c, *held.pop(c))
            for a, b, hashes, firsts in token_batches(batch.column(2)):
                sizes = np.diff(firsts)
                of, learns = np.repeat(chunk[a:b], sizes), np.repeat(training[a:b], sizes)
                pairs = _short(bigrams(hashes, firsts), parts)
                for c in np.unique(of):
                    own = of == c
                    for kind, keys in zip(held.setdefault(int(c), ([], [])), (hashes, pairs)):
                        kind.append(_sum([(keys[own], learns[own])]))
                        if len(kind) >= 32:
                            kind[:] = [_sum(kind)]
        for c in list(held):
            yield questions(c, *held.pop(c))
    return run


def _sum(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
    return keys, np.bincount(where, np.concatenate([c for _, c in held]), len(keys))


def _answer(table: pa.Table) -> pa.Table:
    """The corpus counts of what each chunk asked for, and this range's totals of words."""
    def summed(keys: str, counts: str, kind: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        asked = [np.frombuffer(k, kind) for k in table[keys].to_pylist()]
        distinct, where = np.unique(np.concatenate(asked), return_inverse=True)
        sums = np.bincount(where, np.frombuffer(b"".join(table[counts].to_pylist()), np.uint32), len(distinct))
        return distinct, where, sums.astype(np.int64), np.array([len(x) for x in asked])

    _, where, sums, sizes = summed("keys", "counts", np.uint64)
    edges = np.cumsum([0, *sizes])
    replies = sums[where]
    pairs, pair_where, pair_sums, pair_sizes = summed("pair_keys", "pair_counts", np.uint32)
    pairs = pairs | np.uint64(table["part"][0].as_py() << 32)
    filters, misread = frequency_filter.fill(pairs[pair_where], pair_sums[pair_where],
                                             np.repeat(np.arange(len(pair_sizes)), pair_sizes), len(pair_sizes))
    # The full key of a misread bigram, and its level.
    right = np.stack((pairs[pair_where], frequency_filter.level_of(pair_sums[pair_where]).astype(np.uint64)), axis=1)
    right = [right[a:b][misread[a:b]].tobytes() for a, b in zip(np.cumsum(pair_sizes) - pair_sizes, np.cumsum(pair_sizes))]
    first = np.arange(len(sizes)) == 0
    return pa.table([
        table["chunk"], table["part"], table["keys"],
        pa.array([replies[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()), pa.array(filters, pa.binary()),
        pa.array(right, pa.binary()),
        pa.array(np.where(first, sums.sum(), 0)), pa.array(np.where(first, (sums > 0).sum(), 0)),
    ], ["chunk", "part", "keys", "counts", "pairs", "misread", "total", "distinct"])


def _score(parts: int, total: int, distinct: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, held, keys, counts, model = None, [], None, None, None
        for batch in batches:
            chunks, is_text = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            edges = np.flatnonzero((chunks[1:] != chunks[:-1]) | (is_text[1:] != is_text[:-1])) + 1
            for first, last in zip([0, *edges], [*edges, len(chunks)]):
                own = batch.slice(first, last - first)
                if not len(own):
                    continue
                if chunks[first] != chunk:
                    chunk, held = chunks[first], []
                if not is_text[first]:
                    held += zip(*(own.column(k).to_pylist() for k in range(2, 7)))
                    continue
                if held:
                    # By key range, which is also the order of the keys.
                    answered, keys, counts, pairs, misread = zip(*sorted(held))
                    keys, counts = np.frombuffer(b"".join(keys), np.uint64), np.frombuffer(b"".join(counts), np.int64)
                    filters = [b""] * parts
                    for part, own_filter in zip(answered, pairs):
                        filters[part] = own_filter
                    model = frequency_filter.RangedFilter(filters, np.frombuffer(b"".join(misread), np.uint64).reshape(-1, 2))
                    held = []
                for a, b, hashes, firsts in token_batches(own.column(8)):
                    found = counts[np.searchsorted(keys, hashes)]
                    share = (found + ADDED) / (total + ADDED * (distinct + 1))
                    # Before a text's first word stands its start, seen once for every end.
                    ends = counts[np.searchsorted(keys, END)]
                    before = np.concatenate(([0], found[:-1]))
                    before[firsts[:-1]] = ends
                    levels = model.levels(_short(bigrams(hashes, firsts), parts)).astype(np.int64)
                    pair = np.where(levels > 0, 1 << np.maximum(levels - 1, 0), 0)
                    follows = np.minimum(pair, np.minimum(before, found)) / np.maximum(before, 1)
                    blend = np.where(before > 0, BIGRAM_WEIGHT * follows + (1 - BIGRAM_WEIGHT) * share, share)
                    sums = [np.add.reduceat(x, firsts[:-1]) for x in (
                        (found > 0).astype(np.int64), np.log10(share), np.log10(blend))]
                    yield pa.RecordBatch.from_arrays(
                        [own.column(7).slice(a, b - a), pa.array(np.diff(firsts)), *map(pa.array, sums)],
                        ["doc_id", "n_tokens", "n_known", "base_score", "score"])
    return run
