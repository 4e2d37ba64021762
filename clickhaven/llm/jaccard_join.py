"""Group texts whose sets of word shingles have a Jaccard similarity of 0.8 or more, exactly.

Sets that similar differ in at most a quarter as many shingles as the smaller one has.  Shingles
are dealt over partitions of their domain, about as many as a set has shingles, so two such sets
agree in all partitions but that quarter.  What a set holds in one partition is a signature.  Of
its signatures, each set sends the smallest ones by hash: a quarter of its size and a few more,
of which two similar sets share at least those few.  The number of partitions follows the size
band of a set; one near the lower end of its band also sends signatures of the band below.

1. Equal sets are one class, and each class sends its signatures once from each task.
2. Classes that share too few signatures with others are out: most texts, and those that only
   have a passage in common.
3. The others meet by signature.  A task compares parities of their sets, which never
   underestimate similarity, and proposes the pairs that may be similar.
4. Proposed pairs are compared by their whole sets, and links joined into groups.  Where a signature
   would propose many pairs for each class, its classes join a crowd instead.  Crowds are compared in
   blocks that give back only the links they need to hold together, so rows grow with the classes and
   not with their pairs.

Most similar classes also share one of their few smallest signatures.  So these alone go through
the last two steps first, with one earlier class proposed for each.  All steps then follow for
the signatures that different groups share, and all pairs between groups, so that no link is lost.

64-bit hashes stand for shingles, signatures and sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickhaven.operators.graph import connected_components
from clickhaven.llm.words import buffers, mix, slices, window_hashes, words
from clickhaven.session import materialize

#: Partitions are a power of two; this one for sets of fewer than 128 shingles.
LEAST_LEVEL = 6
PARITY_WORDS = 4
#: Classes compared at a time; small groups share a block, larger ones than the second are split.
BLOCK, LARGEST = 128, 2048
#: Times a signature occurs in one batch before it counts as shared without being looked up.
FREQUENT = 32
#: Signatures by which a class first looks for one similar class.
FIRST = 8
#: Pairs for each row of a signature beyond which its classes are compared as a crowd.
FEW = 4
#: Shingles of a crowd in one part of it.
HEAVIEST = 1 << 21
#: Rows of one signature that wait for a second group.
HELD = 1 << 20
#: Classes a task remembers having sent.
REMEMBERED = 1 << 20
NO_ID = -(2**63)


def shared_at_least(size):
    """How many of the signatures sent two similar sets share, if the smaller has so many shingles."""
    return np.maximum(1, size // 16)


def level_of(size: np.ndarray) -> np.ndarray:
    """Partitions for a set, as a power of two: one for every one or two shingles."""
    return np.maximum(LEAST_LEVEL, np.frexp(np.maximum(size, 1).astype(np.float64))[1] - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, ascending, and where each text's begin.

    A text of fewer words than a shingle is one; a text without words has none.
    """
    _, _, hashes, firsts = words(data, offsets, lower=True)
    count = np.diff(firsts)
    whole = window_hashes(hashes, shingle)
    doc = np.repeat(np.arange(len(count)), count)
    inside = np.flatnonzero(np.arange(len(whole)) + shingle <= firsts[1:][doc[: len(whole)]])
    short = np.flatnonzero((count > 0) & (count < shingle))
    alone = [window_hashes(hashes[firsts[k]: firsts[k + 1]], int(count[k])) for k in short]
    found = mix(np.concatenate([whole[inside], *alone]))
    doc = np.concatenate((doc[inside], short))
    order = np.lexsort((found, doc))
    found, doc = found[order], doc[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (doc[1:] != doc[:-1])
    return found[new], np.searchsorted(doc[new], np.arange(len(count) + 1))


def set_ids(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """A number for each set, from its size and the sum of its shingles' hashes."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))))
    return mix(sums[firsts[1:]] - sums[firsts[:-1]] + np.diff(firsts).astype(np.uint64)).view(np.int64)


def signatures(shingles: np.ndarray, firsts: np.ndarray, levels: np.ndarray,
               wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The signatures that each wanted set sends at its level, and the set of each.

    Sets of under four shingles have none: what is similar to them is equal.  The level stands in
    the low five bits.
    """
    size = np.diff(firsts)
    sent = np.where(wanted & (size >= 4), size // 4 + shared_at_least(size), 0)
    of = np.repeat(np.arange(len(size)), size)
    shingles, of = shingles[sent[of] > 0], of[sent[of] > 0]
    part = shingles >> (64 - levels[of]).astype(np.uint64)
    new = np.ones(len(part), bool)
    new[1:] = (part[1:] != part[:-1]) | (of[1:] != of[:-1])
    starts = np.flatnonzero(new)
    held = np.add.reduceat(mix(shingles + np.uint64(1)), starts) if len(starts) else shingles
    of, part = of[starts], part[starts]
    used = np.bincount(of, minlength=len(size))
    # So few partitions are used that two similar sets may agree in empty ones alone: these count too.
    crowded = np.flatnonzero((used < sent) & (sent > 0))
    for k in crowded.tolist():
        empty = np.setdiff1d(np.arange(1 << int(levels[k]), dtype=np.uint64), part[of == k])
        held, part = np.concatenate((held, np.zeros(len(empty), np.uint64))), np.concatenate((part, empty))
        of = np.concatenate((of, np.full(len(empty), k)))
        sent[k] = 1 << int(levels[k])
    keys = mix(held + mix(part * np.uint64(64) + levels[of].astype(np.uint64)))
    keys = (keys >> np.uint64(5) << np.uint64(5)) | levels[of].astype(np.uint64)
    order = np.lexsort((keys, of))
    keys, of = keys[order], of[order]
    chosen = np.arange(len(of)) - np.searchsorted(of, of) < sent[of]
    return keys[chosen], of[chosen]


def parities(shingles: np.ndarray, firsts: np.ndarray, width: int = PARITY_WORDS) -> np.ndarray:
    """For each set and each of 64 * width shares of the domain, whether it holds an odd number of shingles there."""
    sets = len(firsts) - 1
    place = np.repeat(np.arange(sets), np.diff(firsts)) * 64 * width + (
        shingles & np.uint64(64 * width - 1)).astype(np.int64)
    odd = (np.bincount(place, minlength=sets * 64 * width) & 1).astype(np.uint8)
    return np.packbits(odd, bitorder="little").view(np.int64).reshape(sets, width)


def similar_texts(docs: DataFrame, shingle: int = 5) -> DataFrame:
    """doc_id, n_shingles and component_id of every row.

    Words are lower-cased in A-Z only, and n_shingles counts distinct ones.  component_id is the
    smallest doc_id reachable over links of similarity 0.8 or more.  Null texts and those without
    words have no shingles and link with nothing.  Repeated rows are kept; a row without an id is
    linked like any other, and a group of such rows alone has none.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = materialize(texts.mapInArrow(
        _describe(shingle), "doc_id long, set_id long, size long, parity array<long>, keys array<long>, known array<long>"))
    sets = materialize(described.where("size > 0").groupBy("set_id").agg(
        F.min(F.coalesce("doc_id", F.lit(NO_ID))).alias("text_id"), F.min("doc_id").alias("first_id"),
        F.first("size").alias("size"), F.max("parity").alias("parity")))
    first = described.select("set_id", F.explode(F.slice(F.array_sort(F.concat("keys", "known")), 1, FIRST)).alias("key"))
    near = _proposed(_dealt(materialize(first.distinct().join(sets, "set_id").withColumn("group", F.col("set_id")))), False)
    links = materialize(_verified(near.groupBy("b").agg(F.min("a").alias("a")), sets, texts, shingle))
    classes = _groups(sets, links)
    grouped = sets.join(classes, "set_id")
    apart = materialize(_proposed(_meetings(described, grouped), True))
    more = materialize(_links_apart(apart, grouped, texts, shingle))
    if not more.isEmpty():
        classes = _groups(sets, links.unionByName(more))
    smallest = sets.join(classes, "set_id").groupBy("group").agg(F.min("first_id").alias("component_id"))
    named = classes.join(smallest, "group").select("set_id", "component_id")
    return described.join(named, "set_id", "left").select(
        "doc_id", F.col("size").alias("n_shingles"),
        F.when(F.col("size") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def _describe(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: set[int] = set()
        for batch in batches:
            data, offsets = buffers(batch.column(1))
            columns, keys, of = [], [], []
            for a, b in slices(offsets):
                shingles, firsts = shingle_sets(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], shingle)
                size = np.diff(firsts)
                set_id = set_ids(shingles, firsts)
                columns.append((set_id, size, parities(shingles, firsts)))
                new = np.zeros(b - a, bool)
                for k, one in enumerate(set_id.tolist()):
                    if one not in sent:
                        sent.add(one)
                        new[k] = True
                if len(sent) > REMEMBERED:
                    sent.clear()
                own = level_of(size)
                below = level_of(-(-4 * size // 5))  # where the smallest similar sets are
                for levels, wanted in ((own, new), (below, new & (below < own))):
                    found, texts = signatures(shingles, firsts, levels, wanted)
                    keys.append(found)
                    of.append(texts + a)
            set_id, size, parity = (np.concatenate(x) for x in zip(*columns)) if columns else (
                np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, PARITY_WORDS), np.int64))
            keys, of = np.concatenate([np.empty(0, np.uint64), *keys]), np.concatenate([np.empty(0, np.int64), *of])
            # Two rows of a signature that is frequent here stand for it in the search for shared ones.
            order = np.lexsort((of, keys))
            keys, of = keys[order], of[order]
            first = np.searchsorted(keys, keys)
            count = np.searchsorted(keys, keys, "right") - first
            known = (count > FREQUENT) & (np.arange(len(keys)) - first >= 2)
            lists = []
            for chosen in (~known, known):
                by_text = np.argsort(of[chosen], kind="stable")
                edges = np.searchsorted(of[chosen][by_text], np.arange(len(batch) + 1))
                lists.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()),
                                                      pa.array(keys[chosen][by_text].view(np.int64))))
            words_of = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1) * PARITY_WORDS, pa.int32()),
                                                pa.array(parity.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(set_id), pa.array(size), words_of, *lists],
                                             ["doc_id", "set_id", "size", "parity", "keys", "known"])
    return run


def _meetings(described: DataFrame, sets: DataFrame) -> DataFrame:
    """Signatures of the classes that may have a similar one in another group, cut into parts that fit a task."""
    # Most sets are groups of their own.  The few others are a small table, so that signatures need not move to meet it.
    moved = materialize(sets.where("group <> set_id").select("set_id", "group"))
    grouped = described.where("size(keys) + size(known) > 0").select("set_id", "keys", "known").join(moved, "set_id", "left")
    keys = grouped.select(F.explode(F.concat("keys", "known")).alias("key"), "set_id", F.coalesce("group", "set_id").alias("group"))
    shared = materialize(keys.repartition("key").sortWithinPartitions("key", "group", "set_id").mapInArrow(
        _shared, "key long, set_id long"))
    level = F.col("key").bitwiseAND(31).alias("level")
    least = F.greatest(F.lit(1), F.floor(F.ceil(F.col("size") * 4 / 5) / 16))
    possible = shared.groupBy("set_id", level).agg(F.count("*").alias("n")).join(sets, "set_id").where(
        F.col("n") >= least).select("set_id", "level", "size", "group", "parity", least.alias("least"))
    return _dealt(materialize(shared.withColumn("level", level).join(possible, ["set_id", "level"])), True)


def _dealt(rows: DataFrame, drop_frequent: bool = False) -> DataFrame:
    """Rows by signature, those of a frequent one in parts of which each two meet."""
    large = rows.groupBy("key").count().where(F.col("count") > LARGEST).select(
        "key", F.ceil(F.col("count") / LARGEST).cast("int").alias("parts"))
    dealt = rows.join(large, "key", "left")
    if drop_frequent:
        # Without fewer frequent signatures than it shares with similar sets, a set keeps a rare one in common with each.
        frequent = dealt.where("parts is not null").groupBy("set_id", "level").agg(F.count("*").alias("frequent"))
        dealt = dealt.join(frequent, ["set_id", "level"], "left").where("parts is null or frequent >= least")
    return materialize(_in_parts(dealt).select(
        "key", "low", "high", "set_id", "size", "group",
        *(F.get("parity", F.lit(k)).alias(f"parity{k}") for k in range(PARITY_WORDS))))


def _in_parts(rows: DataFrame) -> DataFrame:
    """Each row once for each part, with the numbers of its own and that part: low and high."""
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("set_id"), parts).cast("int")
    return rows.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")})


def _groups_of(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Columns of whole groups, equal in their first ``keys`` columns, and where each group begins."""
    held = None
    for batch in batches:
        columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
        if held is not None:
            columns = [np.concatenate(x) for x in zip(held, columns)]
        change = np.zeros(max(0, len(columns[0]) - 1), bool)
        for c in columns[:keys]:
            change |= c[1:] != c[:-1]
        edges = np.concatenate(([0], np.flatnonzero(change) + 1))
        yield [c[: edges[-1]] for c in columns], edges  # the last group may go on in the next batch
        held = [c[edges[-1]:] for c in columns]
    if held is not None:
        yield held, np.array([0, len(held[0])])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows, each once, whose signature another group has too.

    They come by signature and group.  Those of a signature's first group wait for a second one as long as memory
    for them is small; a longer group is sent whole, which costs room but loses nothing.
    """
    held = [np.empty(0, np.int64)] * 3
    sent = False  # whether the rows of the last signature were sent already
    for batch in batches:
        key, set_id, group = (np.concatenate((x, c.to_numpy())) for x, c in zip(held, batch.columns))
        if not len(key):
            continue
        starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        ends = np.append(starts[1:], len(key))
        chosen = np.repeat(group[starts] != group[ends - 1], ends - starts)
        new = np.append(True, (key[1:] != key[:-1]) | (set_id[1:] != set_id[:-1]))
        last = int(starts[-1])
        if sent:  # the first row stands for those sent before
            chosen[: ends[0]] = True
            new[0] = False
        open_ended = chosen[last] or len(key) - last > HELD
        if open_ended:
            chosen[last:] = True
            held, sent = [x[-1:] for x in (key, set_id, group)], True
        else:
            chosen[last:] = False
            held, sent = [x[last:] for x in (key, set_id, group)], False
        chosen &= new
        yield pa.RecordBatch.from_arrays([pa.array(key[chosen]), pa.array(set_id[chosen])], ["key", "set_id"])


def _proposed(rows: DataFrame, all_pairs: bool) -> DataFrame:
    """Pairs of sets in different groups that may be similar: all, or one earlier set for each.

    Of all pairs, those of a crowd are only implied: its ``crowded`` pairs connect the same sets.
    """
    columns = ["key", "low", "high", "set_id", "size", "group", *(f"parity{k}" for k in range(PARITY_WORDS))]
    together = ["key", "low", "high"]
    dealt = rows.select(*columns).repartition(*together).sortWithinPartitions(*together, "set_id")
    return dealt.mapInArrow(_propose(all_pairs), "a long, b long, crowded boolean").distinct()


def _connected(possible: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect what the given symmetric ones do, one for each row but the first of its kind."""
    left = possible.any(1)
    firsts, others = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    while left.any():
        own, new = np.zeros(len(left), bool), np.zeros(len(left), bool)
        new[left.argmax()] = True
        while new.any():
            own |= new
            new = possible[new].any(0) & ~own
        left &= ~own
        members = np.flatnonzero(own)
        firsts.append(np.full(len(members) - 1, members[0]))
        others.append(members[1:])
    return np.concatenate(firsts), np.concatenate(others)


def _propose(all_pairs: bool) -> Callable:
    def compare(columns: list[np.ndarray], number: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs among consecutive rows, of which ``number`` names the group by signature."""
        set_id, size, group = columns[3:6]
        parity = np.stack(columns[6:]).view(np.uint64)
        found = []
        pairs = np.zeros((len(size), len(size) if all_pairs else 0), bool)
        for a in range(0, len(size), BLOCK):
            own = slice(a, a + BLOCK)
            upto = min(len(size), a + BLOCK)
            x, y = size[own, None], size[None, :upto]
            possible = (number[own, None] == number[None, :upto]) & (group[own, None] != group[None, :upto])
            possible &= (5 * np.minimum(x, y) >= 4 * np.maximum(x, y)) & (
                np.arange(upto)[None, :] < np.arange(a, upto)[:, None])
            differ = np.zeros(possible.shape, np.int64)
            for one in parity:
                differ += np.bitwise_count(one[own, None] ^ one[None, :upto])
            possible &= 9 * differ <= x + y
            if all_pairs:
                pairs[own, :upto] = possible
            else:
                later = np.flatnonzero(possible.any(1))
                earlier = possible[later].argmax(1)
                found.append((set_id[earlier], set_id[later + a], np.zeros(len(later), bool)))
        if all_pairs:
            number = number - number[0]
            crowded = (np.bincount(number, pairs.sum(1)) > FEW * np.bincount(number))[number]
            later, earlier = np.nonzero(pairs & ~crowded[:, None])
            found.append((set_id[earlier], set_id[later], np.zeros(len(later), bool)))
            if crowded.any():
                pairs, set_id = pairs[np.ix_(crowded, crowded)], set_id[crowded]
                earlier, later = _connected(pairs | pairs.T)
                found.append((set_id[earlier], set_id[later], np.ones(len(later), bool)))
        return tuple(np.concatenate(x) for x in zip(*found))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns, edges in _groups_of(batches, 3):
            n, k = len(edges) - 1, 0
            number = np.repeat(np.arange(n), np.diff(edges))
            while k < n:  # whole groups, as many as fit a block
                last = max(k + 1, int(np.searchsorted(edges, edges[k] + BLOCK, "right")) - 1)
                own = slice(edges[k], edges[last])
                if edges[last] > edges[k]:
                    a, b, crowded = compare([c[own] for c in columns], number[own])
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(crowded)], ["a", "b", "crowded"])
                k = last
    return run


def _links_apart(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """Links between groups: of proposed pairs those that are similar, of crowds enough to connect what is."""
    if pairs.where("crowded").isEmpty():
        return _verified(pairs.select("a", "b"), sets, texts, shingle)
    crowds = materialize(connected_components(pairs.where("crowded").select("a", "b")))
    of_a, of_b = (crowds.select(F.col("node").alias(x), F.col("component").alias(f"crowd_{x}")) for x in "ab")
    others = pairs.where("not crowded").join(of_a, "a", "left").join(of_b, "b", "left").where(
        "crowd_a is null or crowd_b is null or crowd_a <> crowd_b").select("a", "b")
    members = crowds.select(F.col("node").alias("set_id"), F.col("component").alias("crowd")).join(sets, "set_id")
    parts = members.groupBy("crowd").agg(F.greatest(
        F.ceil(F.count("*") / LARGEST), F.ceil(F.sum("size") / HEAVIEST)).cast("int").alias("parts"))
    whole = _whole(members.select("set_id"), sets, texts, shingle).dropDuplicates(["set_id"])
    together = ["crowd", "low", "high"]
    linked = _in_parts(members.join(parts, "crowd")).select(*together, "set_id", "size", "group").join(whole, "set_id").select(
        *together, "set_id", "size", "group", "shingles").repartition(*together).sortWithinPartitions(*together).mapInArrow(
        _link_crowds, "a long, b long")
    return _verified(others, sets, texts, shingle).unionByName(linked)


def _link_crowds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect all similar sets of a crowd's part, none between sets that are connected already."""
    for columns, edges in _groups_of(batches, 3):
        for start, end in zip(edges, edges[1:]):
            if start == end:
                continue
            set_id, size, group = (c[start:end] for c in columns[3:6])
            sets = [np.frombuffer(x, np.uint64) for x in columns[6][start:end]]
            width = 1 << max(2, int(size.max() // 32).bit_length())  # two shares or more for each shingle
            parity = np.concatenate([parities(x, np.array([0, len(x)]), width) for x in sets]).view(np.uint64)
            found = []
            for k in range(1, end - start):
                near = np.flatnonzero((group[:k] != group[k]) & (
                    5 * np.minimum(size[:k], size[k]) >= 4 * np.maximum(size[:k], size[k])))
                differ = np.bitwise_count(parity[near] ^ parity[k]).sum(1, dtype=np.int64)
                near = near[9 * differ <= size[near] + size[k]]
                while len(near):
                    if _alike(sets[near[0]], sets[k]):
                        found.append((set_id[near[0]], set_id[k]))
                        group = np.where(group == group[near[0]], group[k], group)
                    near = near[1:][group[near[1:]] != group[k]]
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], ["a", "b"])


def _whole(ids: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The shingles of the sets with these ids, and perhaps of others, made again from one text each."""
    chosen = materialize(sets.join(ids, "set_id", "left_semi").select("text_id").distinct())
    return materialize(texts.join(chosen, F.coalesce("doc_id", F.lit(NO_ID)) == F.col("text_id"), "left_semi").select(
        "text").mapInArrow(_whole_sets(shingle), "set_id long, shingles binary"))


def _verified(pairs: DataFrame, sets: DataFrame, texts: DataFrame, shingle: int) -> DataFrame:
    """The pairs whose whole sets are similar."""
    pairs = materialize(pairs)
    whole = _whole(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), sets, texts, shingle)
    a, b = (whole.select(F.col("set_id").alias(x), F.col("shingles").alias(f"of_{x}")) for x in "ab")
    return pairs.join(b, "b").join(a, "a").select("a", "b", "of_a", "of_b").mapInArrow(_similar, "a long, b long").distinct()


def _whole_sets(shingle: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(0))
            for a, b in slices(offsets):
                found, firsts = shingle_sets(data[offsets[a]: offsets[b]], offsets[a: b + 1] - offsets[a], shingle)
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(found, firsts)), pa.array(
                    [found[x:y].tobytes() for x, y in zip(firsts, firsts[1:])], pa.binary())], ["set_id", "shingles"])
    return run


def _alike(x: np.ndarray, y: np.ndarray) -> bool:
    """Whether two sets have a Jaccard similarity of 0.8 or more."""
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= 80 * (len(x) + len(y) - common)


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for x, y in zip(*(batch.column(k).to_pylist() for k in (2, 3))):
            kept.append(_alike(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)))
        yield pa.RecordBatch.from_arrays([batch.column(k).filter(pa.array(kept, pa.bool_())) for k in (0, 1)], ["a", "b"])


def _groups(sets: DataFrame, links: DataFrame) -> DataFrame:
    """set_id and group of every set; one without links is its own group."""
    found = connected_components(links)
    return materialize(sets.join(found, sets.set_id == found.node, "left").select(
        "set_id", F.coalesce("component", "set_id").alias("group")))
