"""Pack tokenized documents into training sequences of equal length.

Every task keeps a fixed number of open sequences.  A document gives as many full sequences
as it can; its rest goes into the open sequence that it fills best.  When none has room, the
fullest is filled up with the head of the rest and closed.  At its end a task joins what is
open, so that at most one sequence of it is not full; a last step joins those of all tasks,
in a task of its own for every ``RESTS_AT_ONCE`` pieces.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.llm.segments import SegmentEncoder, take_ranges
from clickhaven.llm.words import buffers
from clickhaven.session import materialize

OPEN_SEQUENCES = 16
END_OF_TEXT = "<|endoftext|>"
#: How byte-level BPE splits a text before it merges.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = ("doc_id long, start long, length long, ids array<int>, doc_tokens long, sequence_id long, "
          "offset long, full boolean")
#: Sequence numbers of one task lie this far apart from the next task's; packing tasks take the
#: even multiples and joining tasks the odd ones.
TASK_STRIDE = 1 << 33
PIECES_PER_BATCH = 2000
#: Pieces that the last step joins in one task; each such task leaves at most one shorter sequence.
RESTS_AT_ONCE = 200_000


def byte_level_cuts(text: np.ndarray) -> np.ndarray:
    """White space after a letter, digit or mark: no byte-level token holds both.

    The byte before must end a character that is surely not white space itself: an ASCII one,
    or one of two bytes other than those led by C2.
    """
    space = (text == 0x20) | ((text >= 0x09) & (text <= 0x0D))
    cut = np.zeros(len(text), bool)
    if len(text) > 1:
        before = text[:-1]
        lead = np.concatenate((np.zeros(1, np.uint8), text[:-2]))
        solid = ((before > 0x20) & (before < 0x7F)) | ((before >= 0x80) & (lead >= 0xC3) & (lead <= 0xDF))
        cut[1:] = space[1:] & solid
    return cut


def byte_level_encoder(ranks: bytes) -> SegmentEncoder:
    """The ids of whole texts under a byte-level BPE vocabulary, special tokens in them included.

    ``ranks`` is the content of a rank file: a token in base64 and its id on every line.  Segments
    that join safely are encoded as one text, which the lengths of its tokens take apart again.
    """
    import tiktoken

    ids = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: len(ids)}
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens=special)
    sizes = np.zeros(len(ids) + 1, np.int64)
    for token, rank in [*ids.items(), (END_OF_TEXT.encode(), len(ids))]:
        sizes[rank] = len(token)

    def encode(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        joins = [s[0] in b" \t\n\x0b\x0c\r" and 0x20 < s[-1] < 0x7F for s in segments]
        order = np.argsort(joins, kind="stable")
        alone = len(segments) - sum(joins)
        texts = [segments[k] for k in order[:alone]] + [b"".join(segments[k] for k in order[alone:])]
        tokens = np.fromiter(chain.from_iterable(
            encoding.encode(t.decode(), allowed_special="all") for t in texts), np.int32)
        ends = np.searchsorted(np.cumsum(sizes[tokens]), np.cumsum([len(segments[k]) for k in order])) + 1
        counts = np.diff(np.concatenate(([0], ends)))
        back = np.argsort(order)
        return take_ranges(tokens, (ends - counts)[back], counts[back]), counts[back]

    return SegmentEncoder(byte_level_cuts, encode)


class Packer:
    """Places pieces of documents; ``closed`` gathers those of finished sequences."""

    def __init__(self, size: int, first_sequence: int, open_sequences: int = OPEN_SEQUENCES):
        self.size, self.most, self.next = size, open_sequences, first_sequence
        self.open: list[tuple[int, list[tuple]]] = []  # room left and pieces, by rising room
        self.closed: list[tuple] = []

    def _close(self, pieces: list[tuple], full: bool = True) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            self.closed.append((doc, start, len(ids), ids, total, self.next, offset, full))
            offset += len(ids)
        self.next += 1

    def add(self, doc, start: int, ids: np.ndarray, total: int) -> None:
        while len(ids) >= self.size:
            self._close([(doc, start, ids[: self.size], total)])
            start, ids = start + self.size, ids[self.size:]
        while len(ids):
            fits = next((k for k, (room, _) in enumerate(self.open) if room >= len(ids)), None)
            if fits is None and len(self.open) < self.most:
                room, pieces = self.size, []
            else:
                room, pieces = self.open.pop(0 if fits is None else fits)
            pieces.append((doc, start, ids[:room], total))
            used = min(room, len(ids))
            start, ids, room = start + used, ids[used:], room - used
            if room:
                self.open.append((room, pieces))
                self.open.sort(key=lambda x: x[0])
            else:
                self._close(pieces)

    def finish(self, last_is_full: bool = False) -> None:
        """Join the open sequences; at most one is left that is not full."""
        rest = [piece for _, pieces in self.open for piece in pieces]
        self.open, self.most = [], 1
        for piece in rest:
            self.add(*piece)
        for _, pieces in self.open:
            self._close(pieces, last_is_full)
        self.open = []

    def take(self) -> pa.RecordBatch:
        rows, self.closed = self.closed, []
        doc, start, length, ids, total, sequence, offset, full = zip(*rows) if rows else ([],) * 8
        ends = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
        values = np.concatenate(ids) if rows else np.empty(0, np.int32)
        long = lambda x: pa.array(x, pa.int64())
        return pa.RecordBatch.from_arrays(
            [long(doc), long(start), long(length), pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())),
             long(total), long(sequence), long(offset), pa.array(full, pa.bool_())],
            ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "full"])


def pack_documents(docs: DataFrame, ranks: bytes, size: int = 1024, end_id: int = 0) -> DataFrame:
    """Token ids of all texts in sequences of at most ``size``; only the last of each joining task is shorter.

    ``ranks`` is the content of a byte-level BPE vocabulary's rank file.
    Each document's ids are followed by ``end_id``; a null or empty text has only that.  One
    row per piece: doc_id, start (ids of the document before it), length, ids, doc_tokens (ids
    of the document with the last), sequence_id and offset (its place in the sequence).  Rows
    with a null or repeated id are packed like any others; other columns are ignored.
    """
    pieces = materialize(docs.select(F.col("doc_id").cast("long"), "text")
                         .mapInArrow(_pack(ranks, size, end_id), PIECES))
    rest = pieces.where("not full")
    rest = (rest.repartition(1 + rest.count() // RESTS_AT_ONCE, "sequence_id").sortWithinPartitions("sequence_id", "offset")
            .mapInArrow(_join(size), PIECES))
    return pieces.where("full").unionByName(rest).drop("full")


def _pack(ranks: bytes, size: int, end_id: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(ranks)
        packer = Packer(size, 2 * TaskContext.get().partitionId() * TASK_STRIDE)
        for batch in batches:
            docs = batch.column(0).to_pylist()
            for a, b, ids, firsts in encoder(*buffers(batch.column(1))):
                for doc, first, last in zip(docs[a:b], firsts.tolist(), firsts[1:].tolist()):
                    packer.add(doc, 0, np.append(ids[first:last], np.int32(end_id)), last - first + 1)
                    if len(packer.closed) >= PIECES_PER_BATCH:
                        yield packer.take()
        packer.finish()
        yield packer.take()
    return run


def _join(size: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, (2 * TaskContext.get().partitionId() + 1) * TASK_STRIDE, open_sequences=1)
        for batch in batches:
            ids = batch.column(3)
            for k, (doc, start, total) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 4)))):
                packer.add(doc, start, ids[k].values.to_numpy(), total)
            yield packer.take()
        packer.finish(last_is_full=True)
        yield packer.take()
    return run
