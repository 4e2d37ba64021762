"""Format conversations for training, with shared first turns stored once.

Sorted by their turns, conversations that begin alike stand together.  A task merges them
into prefix trees: each turn is a node whose tokens are written once, depth first.  Position
ids count along a conversation, not along the tree, and every node names the intervals of
tokens that it may attend to: its ancestors and itself.

Turns are marked as ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.  Control
strings inside a text get a backslash after their first character, which reading back takes
away again, so no text can open or close a turn.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
#: What follows the first character of a control string, with the backslashes already there.
_MARKS = r"(?:(?<=<)(\\{})(?=\|(?:im_start|im_end|endoftext)\|>|/?s>)|(?<=\[)(\\{})(?=/?INST\]))"
_TO_ESCAPE, _ESCAPED = (re.compile(_MARKS.format(n, n)) for n in "*+")
TRAINED_ROLE = "assistant"
#: Tokens after which a tree is written out and the next one begun.
TREE_TOKENS = 32_768
#: Conversations whose distinct turns are tokenized in one call.
ENCODED_AT_ONCE = 1000
TASK_STRIDE = 1 << 33
INTERVALS = "array<struct<start: int, end: int>>"
TREES = (f"tree_id long, ids array<int>, position_ids array<int>, loss_mask array<boolean>, "
         f"nodes array<struct<start: int, end: int, attends_to: {INTERVALS}>>, "
         "conversations array<struct<conv_id: long, node: int>>")


def escape(text: str) -> str:
    return _TO_ESCAPE.sub(lambda m: m[0] + "\\", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: m[0][1:], text)


def turn_parts(role: str, text: str) -> tuple[str, str, str]:
    """What stands before the text, the escaped text, and what ends the turn."""
    role = escape(role).replace("\\", "\\\\").replace("\n", "\\n")
    return f"{OPEN}{role}\n", escape(text), CLOSE


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    turns = []
    for part in formatted.split(CLOSE)[:-1]:
        role, _, text = part[len(OPEN):].partition("\n")
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)
        turns.append((unescape(role), unescape(text)))
    return turns


class PrefixTree:
    """Conversations added in the order of their turns."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self.encode = encode
        self.ids, self.positions, self.loss = [], [], []
        self.nodes, self.conversations = [], []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns from the root and their nodes

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        own = turns[shared:]
        encoded = iter(self.encode([part for turn in own for part in turn_parts(*turn)]))
        for turn in own:
            head, text, tail = next(encoded), next(encoded), next(encoded)
            seen = self.nodes[self.path[-1][1]]["attends_to"] if self.path else []
            position = sum(x["end"] - x["start"] for x in seen)
            start, end = len(self.ids), len(self.ids) + len(head) + len(text) + len(tail)
            self.ids += head + text + tail
            self.positions += range(position, position + end - start)
            self.loss += [False] * len(head) + [turn[0] == TRAINED_ROLE] * len(text) + [False] * len(tail)
            if seen and seen[-1]["end"] == start:  # a first child goes on where its parent ends
                seen = [*seen[:-1], {"start": seen[-1]["start"], "end": end}]
            else:
                seen = [*seen, {"start": start, "end": end}]
            self.path.append((turn, len(self.nodes)))
            self.nodes.append({"start": start, "end": end, "attends_to": seen})
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """Prefix trees over all conversations, one row each with the columns of ``TREES``.

    Takes conv_id, turn, role and text, and ignores other columns.  The rows of a conversation
    follow each other by turn, ties by role and text; repeated rows are turns of their own.  A
    null role or text counts as empty.  A conversation has the tokens that its node attends to.
    A tree that grows long is closed, and the next one starts with a copy of the shared turns,
    so neither a common first turn nor a common conversation gathers in one task.
    """
    empty = F.lit("")
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))))
    whole = conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    order = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    return (whole.select("conv_id", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"),
                         order.alias("path"))
            .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
            .mapInArrow(_grow(tokenizer_json, to_arrow_schema(StructType.fromDDL(TREES))), TREES))


def read_conversations(trees: DataFrame, tokenizer_json: str) -> DataFrame:
    """Every conversation as its tokens say: conv_id, formatted, roles, texts and loss_text.

    loss_text is all unescaped text under the loss mask, in order and with nothing between.
    """
    return trees.mapInArrow(_read(tokenizer_json), "conv_id long, formatted string, roles array<string>, "
                                                   "texts array<string>, loss_text string")


def _grow(tokenizer_json: str, schema: pa.Schema) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        known: dict[str, list[int]] = {}
        encode = lambda texts: [known[t] for t in texts]
        number = TaskContext.get().partitionId() * TASK_STRIDE

        def row(tree: PrefixTree) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{
                "tree_id": number, "ids": tree.ids, "position_ids": tree.positions, "loss_mask": tree.loss,
                "nodes": tree.nodes, "conversations": tree.conversations}], schema)

        tree = PrefixTree(encode)
        for batch in batches:
            for a in range(0, len(batch), ENCODED_AT_ONCE):
                rows = list(zip(*(batch.column(k).slice(a, ENCODED_AT_ONCE).to_pylist() for k in range(3))))
                parts = list({part for _, roles, texts in rows for turn in set(zip(roles, texts)) for part in turn_parts(*turn)})
                known.clear()
                known.update(zip(parts, (e.ids for e in tokenizer.encode_batch_fast(parts, add_special_tokens=False))))
                for conv_id, roles, texts in rows:
                    tree.add(conv_id, list(zip(roles, texts)))
                    if len(tree.ids) + len(tree.conversations) >= TREE_TOKENS:
                        yield row(tree)
                        number, tree = number + 1, PrefixTree(encode)
        if tree.conversations:
            yield row(tree)
    return run


def _read(tokenizer_json: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        for batch in batches:
            columns = {name: batch.column(k) for k, name in enumerate(batch.schema.names)}
            for k in range(len(batch)):
                ids = columns["ids"][k].values.to_numpy()
                loss = columns["loss_mask"][k].values.to_numpy(zero_copy_only=False)
                attends_to = [node["attends_to"] for node in columns["nodes"][k].as_py()]
                conversations = columns["conversations"][k].as_py()
                coded, sizes = [], []  # of each conversation: all of it, then its trained texts
                for conversation in conversations:
                    seen = attends_to[conversation["node"]]
                    own = np.concatenate([ids[x["start"]: x["end"]] for x in seen])
                    trained = np.concatenate([loss[x["start"]: x["end"]] for x in seen])
                    edges = np.flatnonzero(np.diff(np.concatenate(([0], trained.astype(np.int8), [0]))))
                    coded += [own.tolist(), *(own[a:b].tolist() for a, b in zip(edges[::2], edges[1::2]))]
                    sizes.append(len(edges) // 2)
                decoded, out = iter(tokenizer.decode_batch(coded, skip_special_tokens=False)), []
                for conversation, size in zip(conversations, sizes):
                    formatted = next(decoded)
                    turns = parse_turns(formatted)
                    out.append((conversation["conv_id"], formatted, [r for r, _ in turns], [t for _, t in turns],
                                "".join(unescape(next(decoded)) for _ in range(size))))
                kinds = (pa.int64(), pa.string(), pa.list_(pa.string()), pa.list_(pa.string()), pa.string())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*out), kinds)],
                                                 ["conv_id", "formatted", "roles", "texts", "loss_text"])
    return run
