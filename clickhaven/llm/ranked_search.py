"""Rank all documents for many queries at once, computing what queries share a single time.

Queries are bags of terms, and a document's score is a sum over them.  Terms that occur in the
same queries form a shared set, whose partial scores are added up once for every document.  Sets
that many queries hold together are joined into larger ones, two at a time, so the queries form
a graph: its leaves are sets of terms, each inner node adds two others, and a query adds the few
nodes that are left to it.

Documents are read once, into a table of the query terms that each one holds.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickhaven.llm.words import buffers, slices, words
from clickhaven.session import materialize

#: Queries answered in one pass over the documents.
QUERIES_AT_ONCE = 500
#: Terms in one leaf at most, so that its sums are exact in double precision.
LEAF_TERMS = 100_000
#: Nodes looked at when sets are joined, the most shared ones first, and how often.
MINED_NODES, MINING_ROUNDS = 3000, 12
DOCUMENTS_AT_ONCE = 256
#: Letters and digits of ASCII, and every byte of other characters.
TERM_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
NO_ID = -(2**63)


@dataclass
class SharedSums:
    """The graph of shared sums: leaves come first, then the nodes that ``joined`` adds up."""

    terms: np.ndarray        # hashes of all query terms, ascending
    leaf_of: np.ndarray      # leaves of each term, one after another
    leaf_counts: np.ndarray  # how many leaves each term has
    leaves: int
    joined: list[tuple[int, int]]
    queries: list[list[int]]  # nodes whose sum is the query


def share_sums(queries: list[np.ndarray]) -> SharedSums:
    """Find the term sets that queries share; ``queries`` hold the hashes of their terms, repeats included."""
    holders = defaultdict(list)  # the n-th occurrence of a term is a token of its own
    for number, hashes in enumerate(queries):
        for term, count in zip(*(x.tolist() for x in np.unique(hashes, return_counts=True))):
            for nth in range(count):
                holders[term, nth].append(number)
    sizes, leaves, by_term = defaultdict(int), {}, defaultdict(list)
    for (term, _), held_by in sorted(holders.items()):
        group = tuple(held_by)
        leaf = leaves.setdefault((group, sizes[group] // LEAF_TERMS), len(leaves))
        sizes[group] += 1
        by_term[term].append(leaf)
    nodes = [set(group) for group, _ in leaves]
    joined = []
    for _ in range(MINING_ROUNDS):
        often = sorted((n for n in range(len(nodes)) if len(nodes[n]) > 1), key=lambda n: -len(nodes[n]))[:MINED_NODES]
        if len(often) < 2:
            break
        member = np.zeros((len(often), len(queries)), np.float32)
        for k, n in enumerate(often):
            member[k, list(nodes[n])] = 1
        common = np.triu(member @ member.T, 1)
        a, b = np.nonzero(common > 1)
        free, found = set(range(len(often))), False
        for k in np.argsort(-common[a, b], kind="stable").tolist():
            x, y = int(a[k]), int(b[k])
            if x in free and y in free:
                free -= {x, y}
                both = nodes[often[x]] & nodes[often[y]]
                nodes[often[x]] -= both
                nodes[often[y]] -= both
                nodes.append(both)
                joined.append((often[x], often[y]))
                found = True
        if not found:
            break
    own = [[] for _ in queries]
    for n, held_by in enumerate(nodes):
        for number in held_by:
            own[number].append(n)
    terms = sorted(by_term)
    return SharedSums(np.array(terms, np.uint64), np.array([x for t in terms for x in by_term[t]], np.int64),
                      np.array([len(by_term[t]) for t in terms], np.int64), len(leaves), joined, own)


def query_terms(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = buffers(texts)
    _, _, hashes, firsts = words(data, offsets, lower=True, solid_bytes=TERM_BYTES)
    return [hashes[a:b] for a, b in zip(firsts, firsts[1:])]


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """item_id, rank, doc_id and score of the ``most`` best documents for each query.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower
    case.  A term's weight falls with the documents that hold it, and its part of a score rises
    with its occurrences and falls with the document's length; see ``_score`` for the sums, all
    in whole numbers.  Scores of zero are left out, and equal ones ranked by doc_id.  Null and
    empty texts have no terms.  Repeated rows, of queries too, are ranked one by one; a row
    without a doc_id comes first among equals.  Other columns are ignored.
    """
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    found = [_rank_block(docs, queries.where(block == k).select("item_id", "text").toArrow(), most) for k in range(blocks)]
    out = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for part in found:
        out = out.unionByName(part)
    return out


def _rank_block(docs: DataFrame, queries: pa.Table, most: int) -> DataFrame:
    sums = share_sums(query_terms(queries["text"]))
    held = materialize(docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "text").mapInArrow(
        _held_terms(sums.terms), "doc_id long, n_terms long, terms array<int>, counts array<int>"))
    totals = held.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n_terms"), F.lit(0)).alias("terms")).first()
    with_term = np.zeros(len(sums.terms), np.int64)
    for row in held.mapInArrow(_count_documents(len(sums.terms)), "term int, n long").groupBy("term").agg(
            F.sum("n").alias("n")).collect():
        with_term[row.term] = row.n
    weights = np.array([math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * n + 1))) for n in with_term.tolist()],
                       np.int64)
    best = held.mapInArrow(_best(sums, weights, totals.documents, totals.terms, most), "query int, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    names = docs.sparkSession.createDataFrame(
        list(enumerate(queries["item_id"].to_pylist())), "query int, item_id long")  # at most QUERIES_AT_ONCE rows
    return ranked.join(F.broadcast(names), "query").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _held_terms(terms: np.ndarray) -> Callable:
    """Per document with any term: how many it has, and the query terms among them with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            for a, b in slices(offsets):
                _, _, hashes, firsts = words(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], lower=True,
                                             solid_bytes=TERM_BYTES)
                length = np.diff(firsts)
                number = np.searchsorted(terms, hashes)
                known = np.flatnonzero(terms[np.minimum(number, len(terms) - 1)] == hashes) if len(terms) else number[:0]
                doc = np.repeat(np.arange(b - a), length)[known]
                pair, counts = np.unique(doc * len(terms) + number[known], return_counts=True)
                doc, number = np.divmod(pair, max(1, len(terms)))
                full = np.flatnonzero(length)
                edges = pa.array(np.append(np.searchsorted(doc, full), len(doc)), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, b - a).take(pa.array(full)), pa.array(length[full]),
                    *(pa.ListArray.from_arrays(edges, pa.array(x, pa.int32())) for x in (number, counts)),
                ], ["doc_id", "n_terms", "terms", "counts"])
    return run


def _count_documents(terms: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(2).flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], ["term", "n"])
    return run


def _score(weights: np.ndarray, counts: np.ndarray, length: np.ndarray, documents: int, all_terms: int) -> np.ndarray:
    """A term's part of a document's score; a document of mean length has 100 in place of ``long``."""
    long = 100 - 25 + (25 * length * documents) // all_terms
    return weights * ((10**9 * counts) // (1000 * counts + 12 * long))


def _best(sums: SharedSums, weights: np.ndarray, documents: int, all_terms: int, most: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_leaf = np.cumsum(sums.leaf_counts) - sums.leaf_counts
        flat = np.array([n for nodes in sums.queries for n in nodes], np.int64)
        sizes = np.array([len(nodes) for nodes in sums.queries], np.int64)
        answered = np.flatnonzero(sizes)  # queries without a term find nothing
        starts = (np.cumsum(sizes) - sizes)[answered]
        best = [np.empty(0, np.int64)] * 3
        least = np.ones(len(sums.queries), np.int64)  # the score that a document must reach to matter

        for batch in batches:
            for a in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part = batch.slice(a, DOCUMENTS_AT_ONCE)
                n = len(part)
                held = part.column(2).value_lengths().to_numpy()
                terms, counts = (part.column(k).flatten().to_numpy().astype(np.int64) for k in (2, 3))
                doc = np.repeat(np.arange(n), held)
                score = _score(weights[terms], counts, part.column(1).to_numpy()[doc], documents, all_terms)
                # Each term adds to all of its leaves.
                times = sums.leaf_counts[terms]
                ends = np.cumsum(times)
                leaf = sums.leaf_of[np.arange(ends[-1] if len(ends) else 0) + np.repeat(first_leaf[terms] - ends + times, times)]
                nodes = np.empty((sums.leaves + len(sums.joined), n), np.int64)
                nodes[:sums.leaves] = np.bincount(leaf * n + np.repeat(doc, times), np.repeat(score, times),
                                                  sums.leaves * n).reshape(sums.leaves, n)
                for k, (x, y) in enumerate(sums.joined, sums.leaves):
                    np.add(nodes[x], nodes[y], out=nodes[k])
                if not len(answered):
                    continue
                total = np.add.reduceat(nodes[flat], starts, axis=0)
                query, found = np.nonzero(total >= least[answered, None])
                best = [np.concatenate(x) for x in zip(best, (
                    answered[query], part.column(0).to_numpy()[found], total[query, found]))]
                if len(best[0]) > 4 * most * len(sums.queries):
                    best = _top(best, most)
                    full = np.bincount(best[0], minlength=len(least)) == most
                    last = np.zeros(len(least), np.int64)
                    last[best[0]] = best[2]  # in order, so the lowest score of each query remains
                    least = np.where(full, last, 1)
        query, doc, score = _top(best, most)
        yield pa.RecordBatch.from_arrays([pa.array(query, pa.int32()), pa.array(doc), pa.array(score)],
                                         ["query", "doc_id", "score"])
    return run


def _top(found: list[np.ndarray], most: int) -> list[np.ndarray]:
    """The best ``most`` rows of each query, in order."""
    query, doc, score = found
    order = np.lexsort((doc, -score, query))
    query = query[order]
    place = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[place < most] for x in (query, doc[order], score[order])]
