"""Encode and decode texts with a SentencePiece model of the merge (BPE) type.

The symbols of a segment start as single characters.  An agenda holds the adjacent pairs that
form a piece of the vocabulary, ordered by score and then from the left; the best pair merges
and its new neighbours join the agenda, until none is left.  Characters that are no piece
become bytes.  The agendas of many short segments advance together in numpy, each by its own
best pair; long segments have a heap.  Every batch of distinct segments is checked against the
``sentencepiece`` library, and a difference stops the job.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from clickhaven.llm.segments import SegmentEncoder
from clickhaven.llm.words import buffers

SPACE = "▁"
#: Segments whose ids a worker keeps; it starts anew when it has more.
REMEMBERED = 400_000
CHECKED_AT_ONCE = 20_000
#: Characters of a segment that merges in step with others.
LONGEST_TOGETHER = 64


class MergeVocabulary:
    """Pieces and scores of a model, and the agenda that merges by them."""

    def __init__(self, processor):
        n = processor.get_piece_size()
        self.pieces = {processor.id_to_piece(k): (k, -processor.get_score(k)) for k in range(n)
                       if not (processor.is_control(k) or processor.is_unknown(k) or processor.is_byte(k))}
        self.bytes = [processor.piece_to_id(f"<0x{k:02X}>") for k in range(256)]
        self._pair_table(n)
        #: Where a piece could hold a space after another character, words may not be cut apart.
        self.cuts_at_spaces = not any(SPACE in p.lstrip(SPACE) for p in self.pieces)

    def _pair_table(self, n: int) -> None:
        """Pieces as numbers: those of single characters, and what each pair of pieces merges to."""
        self.size, pieces = n, self.pieces
        self.of_char = -1 - np.arange(0x110000)  # a character that is no piece, to be spelled in bytes
        self.of_char[:128] = self.bytes[:128]
        for piece, (k, _) in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = k
        pairs = sorted((pieces[p[:k]][0] * n + pieces[p[k:]][0], made) for p, (made, _) in pieces.items()
                       for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        costs = np.zeros(n)
        costs[[k for k, _ in pieces.values()]] = [cost for _, cost in pieces.values()]
        self.rank = np.unique(costs, return_inverse=True)[1].astype(np.int64)
        #: A piece with a character that is none itself could not be reached by pairs of pieces.
        self.reachable = all(self.of_char[ord(c)] in (pieces.get(c) or (None,)) for p in pieces for c in p)

    def _merge(self, left: np.ndarray, right: np.ndarray, joined: np.ndarray) -> np.ndarray:
        """The piece that each pair makes, or -1."""
        keys = np.where(joined & (left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], -1)

    def encode_many(self, texts: list[str]) -> list[list[int]]:
        """Ids of many texts; in each round, every text merges the best pair of its agenda."""
        if not self.reachable:
            return [self.encode(t) for t in texts]
        out = {k: self.encode(t) for k, t in enumerate(texts) if len(t) > LONGEST_TOGETHER}
        lengths = np.array([0 if k in out else len(t) for k, t in enumerate(texts)], np.int64)
        codes = np.frombuffer("".join(t for k, t in enumerate(texts) if k not in out).encode("utf-32-le"), np.uint32)
        result = self.of_char[codes]
        text, place, symbol = np.repeat(np.arange(len(texts)), lengths), np.arange(len(codes)), result.copy()
        live = np.zeros(len(codes), bool)
        pair = np.append(self._merge(symbol[:-1], symbol[1:], text[:-1] == text[1:]), -1)[: len(codes)]
        while len(symbol):
            at = np.flatnonzero(pair >= 0)
            owner = text[at]
            first = np.flatnonzero(np.concatenate((np.ones(min(1, len(at)), bool), owner[1:] != owner[:-1])))
            # The lowest rank wins, and of equal ones the leftmost.
            best = np.minimum.reduceat(self.rank[pair[at]] << 32 | at, first) & 0xFFFFFFFF if len(at) else at
            going = np.zeros(len(texts), bool)
            going[text[best]] = True
            done = ~going[text]
            live[place[done]], result[place[done]] = True, symbol[done]
            symbol[best], pair[best] = pair[best], -2
            keep = ~done
            keep[best + 1] = False
            text, place, symbol, pair = text[keep], place[keep], symbol[keep], pair[keep]
            new = np.flatnonzero(pair == -2)
            for left in (new, new[new > 0] - 1):
                right = np.minimum(left + 1, len(symbol) - 1)
                pair[left] = self._merge(symbol[left], symbol[right], (text[left] == text[right]) & (right > left))
        ends = np.concatenate(([0], np.cumsum(live)))[np.concatenate(([0], np.cumsum(lengths)))].tolist()
        ids = result[live].tolist()
        for k, (a, b) in enumerate(zip(ends, ends[1:])):
            if k not in out:
                own = ids[a:b]
                if own and min(own) < 0:
                    own = [x for i in own for x in ([i] if i >= 0 else [self.bytes[b] for b in chr(-1 - i).encode()])]
                out[k] = own
        return [out[k] for k in range(len(texts))]

    def encode(self, text: str) -> list[int]:
        """Ids of a text whose spaces are written as in the vocabulary."""
        pieces = self.pieces
        whole = pieces.get(text)
        if len(text) == 1 and whole:
            return [whole[0]]
        symbols: list[str | None] = list(text)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for k in range(n - 1):
            pair = symbols[k] + symbols[k + 1]
            if pair in pieces:
                agenda.append((pieces[pair][1], k, pair))
        heapify(agenda)
        while agenda:
            _, left, merged = heappop(agenda)
            right = after[left]
            # An entry is stale when either side has merged since.
            if symbols[left] is None or right >= n or len(symbols[left]) + len(symbols[right]) != len(merged):
                continue
            symbols[left], symbols[right] = merged, None
            after[left] = far = after[right]
            if far < n:
                before[far] = left
                pair = merged + symbols[far]
                if pair in pieces:
                    heappush(agenda, (pieces[pair][1], left, pair))
            near = before[left]
            if near >= 0:
                pair = symbols[near] + merged
                if pair in pieces:
                    heappush(agenda, (pieces[pair][1], near, pair))
        out = []
        for symbol in symbols:
            if symbol is not None:
                known = pieces.get(symbol)
                out += [known[0]] if known else [self.bytes[b] for b in symbol.encode()]
        return out


def word_cuts(text: np.ndarray) -> np.ndarray:
    """A space after anything but a space, or the sign that stands for one, starts a segment."""
    cut = np.zeros(len(text), bool)
    cut[1:] = (text[1:] == 0x20) & (text[:-1] != 0x20)
    cut[3:] &= (text[2:-1] != 0x81) | (text[1:-2] != 0x96) | (text[:-3] != 0xE2)
    return cut


def load_processor(model: bytes):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def checked_encoder(processor) -> SegmentEncoder:
    """Encodes texts that each start with the space a model puts there, segment by segment."""
    vocabulary = MergeVocabulary(processor)

    known: dict[bytes, bytes] = {}

    def encode(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if len(known) > REMEMBERED:
            known.clear()
        found = [known.get(s) for s in segments]
        new = [k for k, ids in enumerate(found) if ids is None]
        for first in range(0, len(new), CHECKED_AT_ONCE):
            some = new[first: first + CHECKED_AT_ONCE]
            own = vocabulary.encode_many([segments[k].decode().replace(" ", SPACE) for k in some])
            # The library puts a space before a text, so it gets each segment without its first one.
            theirs = processor.encode([segments[k][1:].decode() for k in some], num_threads=1)
            for k, ids, expected in zip(some, own, theirs):
                if ids != expected and len(segments[k]) > 1:
                    raise ValueError("the merged pieces differ from the sentencepiece library's")
                found[k] = array("i", ids).tobytes()
                if len(segments[k]) <= 64:
                    known[segments[k]] = found[k]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4

    return SegmentEncoder(word_cuts if vocabulary.cuts_at_spaces else lambda t: np.zeros(len(t), bool), encode)


def encode_texts(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """Ids of every whole text, without begin or end ids, as the library gives them.

    ``model`` is the content of a model file.  Returns doc_id and ids, and with ``decode`` also
    decoded, the text that the library makes of the ids.  A null or empty text has no ids and
    decodes to an empty text.  Other columns are ignored; repeated rows are kept.
    """
    schema = docs.select("doc_id").schema.add("ids", ArrayType(IntegerType()))
    return docs.select("doc_id", "text").mapInArrow(
        _encode(model, decode), schema.add("decoded", "string") if decode else schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """The text of each row's ids: doc_id and text.  Null ids decode to an empty text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _decode(model), encoded.select("doc_id").schema.add("text", "string"))


def _encode(model: bytes, decode: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_processor(model)
        encoder = checked_encoder(processor)
        for batch in batches:
            texts = pc.fill_null(batch.column(1).cast(pa.large_string()), "")
            start = pc.if_else(pc.equal(pc.binary_length(texts), 0), "", " ").cast(pa.large_string())
            spaced = pc.binary_join_element_wise(start, texts, pa.scalar("", pa.large_string()))
            for a, b, ids, firsts in encoder(*buffers(spaced)):
                columns = [batch.column(0).slice(a, b - a), pa.ListArray.from_arrays(firsts.astype(np.int32), ids)]
                if decode:
                    columns.append(pa.array(_texts(processor, ids, firsts), pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][: len(columns)])
    return run


def _texts(processor, ids: np.ndarray, firsts: np.ndarray) -> list[str]:
    flat, edges = ids.tolist(), firsts.tolist()
    return processor.decode([flat[a:b] for a, b in zip(edges, edges[1:])], num_threads=1)


def _decode(model: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = load_processor(model)
        for batch in batches:
            texts = [processor.decode(ids) if ids else "" for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["doc_id", "text"])
    return run
