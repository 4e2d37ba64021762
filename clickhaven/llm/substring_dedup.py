"""Remove passages that occur earlier in the corpus, found with suffix automata.

A window is ``window`` consecutive words of one document.  Every word is removed that lies
in a window whose words also start earlier: in a document of smaller id, or earlier in the
same one.

1. Each window is represented by its least eight-word phrase, so equal windows share it.
   Neighbouring windows with the same phrase form a fragment.  Phrases are counted over the
   whole corpus, and those seen twice go into a Bloom filter of limited size.
2. Fragments whose phrase passes the filter are the reference.  They are dealt into shards
   by phrase, so that equal windows meet.  A shard's fragments are streamed in document
   order through suffix automata, each over a bounded number of words.  The matching
   statistic at a word is the length of the longest passage ending there that the
   automaton has already read; at ``window`` or more, the window is a repeat.
3. Documents are joined with the first occurrences, and every other window of the reference
   is cut out.

Equal fragments of one task are sent once, so a passage in a third of all documents costs a
shard one entry per task.  A phrase that many documents hold in different surroundings would
still fill one shard; its windows are dealt one by one instead, each by all of its words.  Such
phrases are known by their exact counts.  A false answer of the Bloom filter only adds a fragment
that turns out to be a first occurrence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm import frequency_filter
from clickhaven.llm.words import buffers, mix, slices, window_hashes, words

PHRASE = 8
MOST_FILTER_MB = 128
#: Words of one automaton; whole phrases beyond it go to the next.
REFERENCE_WORDS = 50_000
#: Fragments that a task gathers before it sends them on.
BUFFERED_FRAGMENTS = 100_000
#: A phrase with this many fragments has its windows dealt one by one.
FREQUENT = 4096
#: Shards for each key range of the filter; their number grows with the corpus.
SHARDS = 128
NO_ID = -(2**63)


def fragments(hashes: np.ndarray, firsts: np.ndarray, window: int):
    """Key, first window and number of windows of each fragment; ``firsts`` as from ``words``."""
    phrases = window_hashes(hashes, PHRASE)
    reach = window - PHRASE + 1
    if len(hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    # The least phrase of each window, the leftmost of equals: high bits rank, low bits are the place.
    least = ((phrases >> np.uint64(32)) << np.uint64(32)) | np.arange(len(phrases), dtype=np.uint64)
    width = 1
    while 2 * width <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: len(least) - (reach - width)], least[reach - width:])
    lengths = np.diff(firsts)
    starts = np.flatnonzero(np.arange(len(least)) + window <= np.repeat(firsts[1:], lengths)[: len(least)])
    place = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate((np.ones(min(1, len(place)), bool), place[1:] != place[:-1])))
    return mix(phrases[place[new]]), starts[new], np.diff(np.concatenate((new, [len(place)])))


def seen_before(sequences: Sequence[list[int]], window: int) -> list[int]:
    """Per sequence, a bit mask of its windows that an earlier one, or its own past, holds.

    The sequences extend one suffix automaton in turn.  After each word, the longest suffix
    read before is the link of the newest state, or the state itself if it was there.
    """
    follow: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    masks = []
    for sequence in sequences:
        last, mask = 0, 0
        for at, word in enumerate(sequence):
            state = last
            known = follow[state].get(word)
            if known is None:
                last = len(length)
                follow.append({})
                length.append(length[state] + 1)
                link.append(0)
                while state >= 0 and word not in follow[state]:
                    follow[state][word] = last
                    state = link[state]
                known = follow[state][word] if state >= 0 else None
                new = True
            else:
                new = False
            if known is None:
                matched = 0
            else:
                matched = length[state] + 1
                if length[known] != matched:
                    copy = len(length)
                    follow.append(dict(follow[known]))
                    length.append(matched)
                    link.append(link[known])
                    link[known] = copy
                    while state >= 0 and follow[state].get(word) == known:
                        follow[state][word] = copy
                        state = link[state]
                    known = copy
                if new:
                    link[last] = known
                else:
                    last = known
            if matched >= window:
                mask |= 1 << (at - window + 1)
        masks.append(mask)
    return masks


def remove_repeated_passages(docs: DataFrame, window: int = 20, carry: Sequence[str] = ()) -> DataFrame:
    """Documents with repeated passages cut out of their texts.

    Returns doc_id, the columns named in ``carry``, text, n_words and n_removed (counts of
    words before and of those removed).  Other columns are ignored, whatever their names.
    White space between kept words stays; that after a removed word goes with it.  A null
    text stays null and has no words; texts shorter than a window are unchanged.  Of equal
    texts the one with the smallest id stays.  Rows that share an id count as one document
    and should be copies; a null id comes before all others.
    """
    if not PHRASE <= window <= PHRASE + 50:
        raise ValueError(f"window must be {PHRASE} to {PHRASE + 50} words")
    spark = docs.sparkSession
    narrow = docs.select(F.coalesce(F.col("doc_id"), F.lit(NO_ID)).cast("long").alias("doc_id"), "text")
    parts = frequency_filter.parts_for(docs.count())
    repeated, frequent = frequency_filter.build(
        narrow.select("text").mapInArrow(_count_phrases(window, parts), frequency_filter.COUNTS_SCHEMA),
        MOST_FILTER_MB, parts, 2, FREQUENT)
    shared = spark.sparkContext.broadcast(repeated.bits)
    firsts = (
        narrow.mapInArrow(_reference(window, shared, parts, spark.sparkContext.broadcast(frequent)),
                          "shard int, keys binary, marks binary, docs binary, starts binary, sizes binary, words binary")
        .groupBy("shard").applyInArrow(_first_occurrences(window), "first_id long, start int, mask long")
        .groupBy("first_id").agg(F.collect_list("start").alias("starts"), F.collect_list("mask").alias("masks")))
    joined = docs.select("doc_id", *carry, "text").join(
        firsts, F.coalesce(F.col("doc_id"), F.lit(NO_ID)) == F.col("first_id"), "left")
    fields = docs.select("doc_id", *carry, "text").schema
    return joined.select(*(joined[c] for c in fields.names), "starts", "masks").mapInArrow(
        _cut(window, shared, parts), fields.add("n_words", "long").add("n_removed", "long"))


def _count_phrases(window: int, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            keys = [np.empty(0, np.uint64)]
            for a, b in slices(offsets):
                _, _, hashes, firsts = words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                keys.append(fragments(hashes, firsts, window)[0])
            yield frequency_filter.pack_counts(np.concatenate(keys), parts)
    return run


def _spread(keys: np.ndarray, starts: np.ndarray, sizes: np.ndarray, frequent: np.ndarray, whole: np.ndarray):
    """Fragments of frequent phrases as single windows, which get keys of their own."""
    ends = np.cumsum(sizes[frequent])
    alone = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[frequent] - ends + sizes[frequent], sizes[frequent])
    return (np.concatenate((keys[~frequent], mix(whole[alone]))), np.concatenate((starts[~frequent], alone)),
            np.concatenate((sizes[~frequent], np.ones(len(alone), sizes.dtype))))


def _reference(window: int, shared, parts: int, frequent) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = frequency_filter.FrequencyFilter(shared.value, 2, parts)
        held, n = [], 0
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            data, offsets = buffers(batch.column(1))
            for a, b in slices(offsets):
                _, _, hashes, firsts = words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                keys, starts, sizes = fragments(hashes, firsts, window)
                hit = repeated.contains(keys, 2)
                keys, starts, sizes = keys[hit], starts[hit], sizes[hit]
                whole = window_hashes(hashes, window)  # the first and the last window hold all words of a fragment
                keys, starts, sizes = _spread(keys, starts, sizes, repeated.among(keys, frequent.value), whole)
                doc = np.searchsorted(firsts, starts, "right") - 1
                marks = mix(whole[starts] + mix(whole[starts + sizes - 1] + sizes.astype(np.uint64)))
                lengths = sizes + window - 1
                ends = np.cumsum(lengths)
                at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
                held.append((keys, marks, ids[a:b][doc], starts - firsts[doc], sizes,
                             hashes[at].astype(np.uint32)))
                n += len(keys)
                if n >= BUFFERED_FRAGMENTS:
                    yield _by_shard(held, window, SHARDS * parts)
                    held, n = [], 0
        if n:
            yield _by_shard(held, window, SHARDS * parts)
    return run


def _distinct(columns: list[np.ndarray], window: int) -> list[np.ndarray]:
    """The first occurrence of each distinct fragment, by key."""
    keys, marks, ids, starts, sizes, symbols = columns
    order = np.lexsort((starts, ids, marks, keys))
    k, m = keys[order], marks[order]
    chosen = order[np.concatenate((np.ones(min(1, len(k)), bool), (k[1:] != k[:-1]) | (m[1:] != m[:-1])))]
    lengths = sizes + window - 1
    first = np.cumsum(lengths) - lengths
    picked = lengths[chosen]
    ends = np.cumsum(picked)
    at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(first[chosen] - ends + picked, picked)
    return [keys[chosen], marks[chosen], ids[chosen], starts[chosen], sizes[chosen], symbols[at]]


_TYPES = (np.uint64, np.uint64, np.int64, np.int32, np.uint8, np.uint32)
_NAMES = ("keys", "marks", "docs", "starts", "sizes", "words")


def _by_shard(held: list[tuple], window: int, shards: int) -> pa.RecordBatch:
    columns = _distinct([np.concatenate(x) for x in zip(*held)], window)
    edges = np.searchsorted(columns[0], np.arange(1, shards, dtype=np.uint64) * np.uint64(2**64 // shards))
    edges = np.concatenate(([0], edges, [len(columns[0])]))
    word_edges = np.concatenate(([0], np.cumsum(columns[4] + window - 1)))[edges]
    full = np.flatnonzero(np.diff(edges))
    out = [pa.array(full, pa.int32())]
    for name, kind, values in zip(_NAMES, _TYPES, columns):
        cut = word_edges if name == "words" else edges
        values = values.astype(kind)
        out.append(pa.array([values[cut[k]: cut[k + 1]].tobytes() for k in full], pa.binary()))
    return pa.RecordBatch.from_arrays(out, ["shard", *_NAMES])


def _first_occurrences(window: int) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        columns = [np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in zip(_NAMES, _TYPES)]
        columns[4] = columns[4].astype(np.int64)
        keys, _, ids, starts, sizes, symbols = _distinct(columns, window)
        lengths = sizes + window - 1
        ends = np.cumsum(lengths)
        masks = np.zeros(len(keys), np.int64)
        a = 0
        while a < len(keys):
            b = int(np.searchsorted(ends, ends[a] - lengths[a] + REFERENCE_WORDS, "right"))
            b = int(np.searchsorted(keys, keys[max(a, b - 1)], "right"))  # all fragments of a phrase together
            order = a + np.lexsort((starts[a:b], ids[a:b]))
            repeats = seen_before([symbols[ends[k] - lengths[k]: ends[k]].tolist() for k in order], window)
            masks[order] = [~r & (1 << int(sizes[k])) - 1 for r, k in zip(repeats, order)]
            a = b
        new = masks != 0
        return pa.table({"first_id": ids[new], "start": starts[new], "mask": masks[new]})
    return run


def _cut(window: int, shared, parts: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated = frequency_filter.FrequencyFilter(shared.value, 2, parts)
        for batch in batches:
            names = batch.schema.names[:-2]
            texts = batch.column(names.index("text"))
            data, offsets = buffers(texts)
            keep = np.ones(len(data), bool)
            n_words, n_removed = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
            known = [batch.column(k) for k in (-2, -1)]
            counts = np.concatenate(([0], np.cumsum(known[0].value_lengths().fill_null(0).to_numpy())))
            first_at, first_mask = (x.flatten().to_numpy(zero_copy_only=False).astype(np.int64) for x in known)
            for a, b in slices(offsets):
                at, _, hashes, firsts = words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a])
                n_words[a:b] = np.diff(firsts)
                keys, starts, sizes = fragments(hashes, firsts, window)
                hit = repeated.contains(keys, 2)
                starts, sizes = starts[hit], sizes[hit]
                change = np.zeros(len(hashes) + 1, np.int64)  # +1 where a repeated window starts, -1 past its end
                ends = np.cumsum(sizes)
                candidate = np.zeros(len(hashes), bool)
                candidate[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)] = True
                own = slice(counts[a], counts[b])
                begin = first_at[own] + np.repeat(firsts[:-1], np.diff(counts[a: b + 1]))
                for k in range(window - PHRASE + 1):
                    candidate[begin[(first_mask[own] >> k) & 1 == 1] + k] = False
                gone = np.flatnonzero(candidate)
                change[gone] += 1
                change[gone + window] -= 1
                removed = np.cumsum(change)[:-1] > 0
                n_removed[a:b] = np.diff(np.concatenate(([0], np.cumsum(removed)))[firsts])
                # A removed word takes the bytes up to the next word of its text, or to the text's end.
                doc_end = np.repeat(offsets[a + 1: b + 1] - offsets[a], np.diff(firsts))
                until = np.minimum(np.concatenate((at[1:], [offsets[b] - offsets[a]]))[: len(at)], doc_end)
                edge = np.zeros(offsets[b] - offsets[a] + 1, np.int8)
                np.add.at(edge, at[removed], 1)
                np.add.at(edge, until[removed], -1)
                keep[offsets[a]: offsets[b]] = np.cumsum(edge, dtype=np.int8)[:-1] == 0
            new_offsets = np.concatenate(([0], np.cumsum(keep)))[offsets]
            text = pa.LargeStringArray.from_buffers(
                len(texts), pa.py_buffer(new_offsets.astype(np.int64)), pa.py_buffer(data[keep]))
            text = pa.compute.if_else(texts.is_valid(), text, None).cast(texts.type)
            columns = [text if name == "text" else batch.column(k) for k, name in enumerate(names)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(n_words), pa.array(n_removed)],
                                             [*names, "n_words", "n_removed"])
    return run
