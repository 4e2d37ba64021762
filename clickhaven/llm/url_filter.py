"""Judge urls by a list of host and path rules held as a sorted array of digests.

The list is written once as three flat parts: the sorted 64-bit digests of the rules, where
each rule's text begins, and the texts.  Spark sends the file to every executor, whose tasks
map it into memory.  For a url, each parent domain is paired with each path length that the
rules use; one binary search looks up all digests of a batch, and the stored text confirms a
hit.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.session import write_shared_file

ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def packed_rules(rules: Mapping[str, str]) -> bytes:
    """The content of a rule file for rules like ``{"example.org/es/": "block"}``; each is a host, a slash and the start of a path."""
    for rule, verdict in rules.items():
        if "/" not in rule or verdict not in (ALLOW, BLOCK):
            raise ValueError(f"not a rule: {rule!r}: {verdict!r}")
    digests = np.array([xxhash.xxh64_intdigest(r) for r in rules], np.uint64)
    order = np.argsort(digests, kind="stable")
    texts = [list(rules)[k] for k in order]
    stored = [(("+" if rules[t] == ALLOW else "-") + t).encode() for t in texts]
    lengths = sorted({len(t) - t.index("/") for t in texts})
    parts = [np.array([len(texts), len(lengths)], np.int64), digests[order],
             np.cumsum([0, *map(len, stored)]).astype(np.int64), np.array(lengths, np.int64)]
    return b"".join([*(x.tobytes() for x in parts), *stored])


class Rules:
    """A rule file mapped into memory."""

    def __init__(self, path: str):
        raw = np.memmap(path, np.uint8, "r")
        n, lengths = raw[:16].view(np.int64).tolist()
        self.digests = raw[16: 16 + 8 * n].view(np.uint64)
        self.starts = raw[16 + 8 * n: 24 + 16 * n].view(np.int64)
        self.path_lengths = raw[24 + 16 * n: 24 + 16 * n + 8 * lengths].view(np.int64).tolist()
        self.texts = raw[24 + 16 * n + 8 * lengths:]

    def find(self, keys: list[str]) -> list[str | None]:
        """The verdict of each key that is a rule."""
        found: list[str | None] = [None] * len(keys)
        digests = np.array([xxhash.xxh64_intdigest(k) for k in keys], np.uint64)
        first = np.searchsorted(self.digests, digests, "left")
        last = np.searchsorted(self.digests, digests, "right")
        for k in np.flatnonzero(first < last):
            for at in range(first[k], last[k]):
                text = self.texts[self.starts[at]: self.starts[at + 1]].tobytes().decode()
                if text[1:] == keys[k]:
                    found[k] = ALLOW if text[0] == "+" else BLOCK
        return found


def url_parts(url) -> tuple:
    """Host, with A-Z in lower case, and path of a url column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    return (F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), UPPER, LOWER),
            F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1))


def judge_urls(pages: DataFrame, rules: Mapping[str, str], default: str = ALLOW) -> DataFrame:
    """page_id, host, path, rule and verdict of every row.

    A rule fits its host and all hosts below it if the url's path starts with the rule's; the
    longest rule decides, of equally long ones that with the longer host.  Where none fits,
    rule is null and the verdict is ``default``; that holds for null urls and those without a
    host, too.  Other columns are ignored; repeated rows are kept.
    """
    file = write_shared_file(pages.sparkSession, packed_rules(rules))
    pages.sparkSession.sparkContext.addFile(file)
    host, path = url_parts(F.col("url"))
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        _judge(os.path.basename(file), default), pages.select("page_id").schema.add("host", "string").add("path", "string")
        .add("rule", "string").add("verdict", "string"))


def _judge(name: str, default: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = Rules(SparkFiles.get(name))
        for batch in batches:
            keys, owner = [], []
            for k, (host, path) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())):
                starts = [path[:n] for n in rules.path_lengths if n <= len(path)]
                at = 0
                while starts:
                    keys += [host[at:] + start for start in starts]
                    owner += [k] * len(starts)
                    dot = host.find(".", at)
                    if dot < 0:
                        break
                    at = dot + 1
            best: list[str | None] = [None] * len(batch)
            verdicts = [default] * len(batch)
            for k, key, verdict in zip(owner, keys, rules.find(keys)):
                # Longer hosts come first, so an equally long rule does not replace an earlier one.
                if verdict and (best[k] is None or len(key) > len(best[k])):
                    best[k], verdicts[k] = key, verdict
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(best, pa.string()), pa.array(verdicts, pa.string())],
                ["page_id", "host", "path", "rule", "verdict"])
    return run
