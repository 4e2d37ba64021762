"""Tokenize many texts by tokenizing each distinct segment once.

A segment is white space with the word that follows it, cut where a tokenizer can never join
what stands on both sides.  Words repeat far more often than texts, so a task passes each
distinct segment of a few megabytes to the tokenizer once, and puts the ids of all texts
together from the answers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from clickhaven.llm.words import SLICE_BYTES, hash_runs, slices

TEXT_BYTES = 4 << 20


def take_ranges(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The values of several ranges, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.arange(total) + np.repeat(starts - ends + lengths, lengths)]


class SegmentEncoder:
    """``cuts`` marks the bytes that start a segment.

    ``encode`` takes many segments and returns their ids, one after another, and how many each has.
    """

    def __init__(self, cuts: Callable[[np.ndarray], np.ndarray],
                 encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self.cuts, self.encode = cuts, encode

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For ranges of texts: their first and last number, all their ids, and where each text's begin."""
        for a, b in slices(offsets, TEXT_BYTES):
            base, at = offsets[a], offsets[a: b + 1] - offsets[a]
            text = data[base: offsets[b]]
            new = self.cuts(text)
            new[at[:-1][np.diff(at) > 0]] = True
            starts = np.flatnonzero(new)
            lengths = np.diff(np.concatenate((starts, [len(text)])))
            hashes = [np.empty(0, np.uint64)]
            first = 0
            while first < len(starts):  # hashed in pieces that fit the cache
                last = max(first + 1, int(np.searchsorted(starts, starts[first] + SLICE_BYTES)))
                piece = text[starts[first]: starts[last - 1] + lengths[last - 1]]
                hashes.append(hash_runs(piece, starts[first:last] - starts[first], lengths[first:last]))
                first = last
            codes, distinct = pd.factorize(np.concatenate(hashes))
            example = np.empty(len(distinct), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            raw = text.tobytes()
            flat, counts = self.encode([raw[s: s + n] for s, n in zip(starts[example].tolist(), lengths[example].tolist())])
            where = np.cumsum(counts) - counts
            ids = take_ranges(flat, where[codes], counts[codes])
            by_segment = np.concatenate(([0], np.cumsum(counts[codes])))
            yield a, b, ids, by_segment[np.searchsorted(starts, at)]
