"""Group texts whose sets of word shingles are nearly equal, with a prefix-tree join.

Sets that may be linked are joined in a prefix tree: sets that begin alike
share a path, a search follows the paths adding up overlaps, and leaves a
subtree as soon as nothing in it can still qualify.  Which sets meet in a tree
is found in two rounds:

1. Sets that share a band of minimum hashes with another set, and by all their
   minima look like it, form clusters.  That brings nearly all links together,
   cheaply, but gives no guarantee.
2. Two linked sets always share several of their first few shingles in one
   global order, rare ones first.  Sets of different groups that share enough
   of them meet again, so no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lorekeep.llm.components import connect
from lorekeep.llm.tables import stored
from lorekeep.llm.text_units import SpanHash, Words, mix, text_chunks

LOT_SHINGLES = 4_000_000
ESTIMATE_SLACK = 15  # per cent that an estimate from sixty-four minima may fall short
_PARTS = np.arange(64, dtype=np.uint64) << np.uint64(58)
_EIGHTHS = np.arange(8, dtype=np.uint64) << np.uint64(61)
_WEIGHTS = np.array([3, 5, 7, 11], np.uint64)


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of each text with words."""
    for row, _, data, offsets in text_chunks(column):
        words = Words(data, offsets, lower=True)
        span = SpanHash(words.hashes)
        grams = span.grams(width)
        for doc in np.flatnonzero(words.counts).tolist():
            low, high = words.bounds[doc], words.bounds[doc + 1]
            if high - low < width:
                yield row + doc, span.spans(np.array([low]), np.array([high]))
            else:
                yield row + doc, np.unique(grams[low:high - width + 1])


def _lists(values: list[np.ndarray | None], of: type = np.int64) -> pa.ListArray:
    ends = np.cumsum([0, *[0 if v is None else len(v) for v in values]])
    flat = np.concatenate([np.zeros(0, of), *[v for v in values if v is not None]])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))


def _signature(own: np.ndarray) -> int:
    """One number for a whole set; equal sets have equal ones."""
    return int(SpanHash(own).spans(np.array([0]), np.array([len(own)])).view(np.int64)[0])


def common_shingles(texts: DataFrame, width: int, limit: int, least: int = 4) -> np.ndarray:
    """The corpus's ``limit`` most frequent shingles, most frequent last.

    Every text is counted.  Each lot of texts, about ``LOT_SHINGLES`` shingles,
    reports those that ``least`` or more of them hold, and these are summed up.
    """

    def lots(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
        sets, held = [], 0
        for batch in batches:
            for _, own in shingle_sets(batch.column(0), width):
                sets.append(own)
                held += len(own)
                if held >= LOT_SHINGLES:
                    yield sets
                    sets, held = [], 0
        yield sets

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in lots(batches):
            for low, high in zip(_EIGHTHS, [*_EIGHTHS[1:], None], strict=True):  # by value, to sort less at once
                part = [own[np.searchsorted(own, low):None if high is None else np.searchsorted(own, high)] for own in sets]
                if not part:
                    continue
                shingles, counts = np.unique(np.concatenate(part), return_counts=True)
                often = counts >= least
                yield pa.RecordBatch.from_arrays([pa.array(shingles[often].view(np.int64)), pa.array(counts[often])],
                                                 names=["shingle", "n"])

    top = (texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
           .orderBy(F.desc("n"), "shingle").limit(limit).select("shingle").collect())
    return np.array([row[0] for row in reversed(top)], np.int64).view(np.uint64)


class PrefixTree:
    """Sets in one order as paths; finds a partner in every group that is not yet linked."""

    def __init__(self, universe: int, share: tuple[int, int]) -> None:
        self._part, self._whole = share  # linked: whole * intersection >= part * union
        self._present = np.zeros(universe, bool)
        self._root = _Node(np.zeros(0, np.int64))
        self._group: list[int] = []
        self._first: dict[int, int] = {}  # the first member of each group known beforehand

    def _find(self, member: int) -> int:
        while self._group[member] != member:
            self._group[member] = member = self._group[self._group[member]]
        return member

    def add(self, own: np.ndarray, known: int) -> int:
        """Add a set and join the groups of all sets it is linked with; returns its number.

        Sets with the same ``known`` are in one group from the start and not compared.
        """
        number = len(self._group)
        self._group.append(self._first.setdefault(known, number))
        self._present[own] = True
        pending = [(self._root, 0, 0)] if number else []
        while pending:
            node, depth, overlap = pending.pop()
            if node.group is not None and self._find(node.group) == self._find(number):
                continue  # everything below is in this set's group already
            if self._whole * node.longest < self._part * len(own) or self._whole * len(own) < self._part * node.shortest:
                continue  # all lengths below are too far from this set's
            overlap += int(np.count_nonzero(self._present[node.path]))
            depth += len(node.path)
            # With everything still to come in common, the most favourable length is the shortest that holds it.
            ahead = len(own) - overlap
            most = overlap + min(ahead, node.longest - depth)
            if self._whole * most < self._part * (len(own) + max(node.shortest, depth + most - overlap) - most):
                continue
            for member in node.members:
                if self._whole * overlap >= self._part * (len(own) + depth - overlap):
                    self._group[self._find(member)] = self._find(number)
                    break
            pending += [(child, depth, overlap) for child in node.children.values()]
        self._present[own] = False
        self._insert(own, number)
        return number

    def _insert(self, own: np.ndarray, number: int) -> None:
        node, at = self._root, 0
        while True:
            node.note(len(own), number, self._find)
            if at == len(own):
                node.members.append(number)
                return
            child = node.children.get(int(own[at]))
            if child is None:
                child = _Node(own[at:])
                node.children[int(own[at])] = child
                child.note(len(own), number, self._find)
                child.members.append(number)
                return
            span = min(len(child.path), len(own) - at)
            differ = np.flatnonzero(child.path[:span] != own[at:at + span])
            shared = int(differ[0]) if len(differ) else span
            if shared < len(child.path):
                upper = _Node(child.path[:shared])
                upper.longest, upper.shortest, upper.group = child.longest, child.shortest, child.group
                child.path = child.path[shared:]
                upper.children[int(child.path[0])] = child
                node.children[int(own[at])] = upper
                child = upper
            node, at = child, at + shared

    def groups(self) -> list[int]:
        return [self._find(member) for member in range(len(self._group))]


class _Node:
    __slots__ = ("path", "children", "members", "longest", "shortest", "group")

    def __init__(self, path: np.ndarray) -> None:
        self.path, self.children, self.members = path, {}, []
        self.longest, self.shortest = 0, 1 << 62
        self.group: int | None = -1  # one member if all below are in one group, -1 while empty

    def note(self, length: int, number: int, find) -> None:
        self.longest, self.shortest = max(self.longest, length), min(self.shortest, length)
        if self.group == -1:
            self.group = number
        elif self.group is not None and find(self.group) != find(number):
            self.group = None


def linked_groups(sets: list[np.ndarray], known: list[int], share: tuple[int, int]) -> list[int]:
    """A group number for each set; sets are in one group if links or equal ``known`` lead from one to the other."""
    _, number, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Common shingles first, so that near copies share long paths.
    rank = np.empty(len(counts), np.int64)
    rank[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    tree = PrefixTree(len(rank), share)
    for own, group in zip(np.split(number, np.cumsum([len(own) for own in sets[:-1]])), known, strict=True):
        tree.add(np.sort(rank[own]), group)
    return tree.groups()


def group_near_copies(docs: DataFrame, shingle_words: int = 4, percent: int = 85, text: str = "text",
                      key: str = "doc_id", common: int = 300_000, cluster_sets: int = 3000,
                      crowd: int = 100) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` of every document.

    A text's set holds its distinct ``shingle_words``-word sequences, ASCII
    letters lower-cased; a shorter text is one sequence.  Two texts are linked
    when ``100 * intersection >= percent * union``, and ``component_id`` is the
    smallest key that links lead to.  A null or wordless text has no shingles
    and no links.  Rows with a null key are left out, since no result could
    name them.  No task holds more than ``cluster_sets`` sets of a cluster, and
    sets are paired off by a shared shingle only where at most ``crowd`` hold it.
    """
    texts = docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    frequent = common_shingles(texts.select("text"), shingle_words, common)
    by_value = np.argsort(frequent)
    ordered = frequent[by_value]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.zeros(batch.num_rows, np.int64)
            sign = np.zeros(batch.num_rows, np.int64)
            prefixes, bands, minima = [None] * batch.num_rows, [None] * batch.num_rows, [None] * batch.num_rows
            for row, own in shingle_sets(batch.column(1), shingle_words):
                size[row] = len(own)
                sign[row] = _signature(own)
                least = _minima(own)
                bands[row], minima[row] = _bands(least), least.astype(np.uint8).view(np.int8)
                prefixes[row] = _rarest(own, ordered, by_value, len(own) - -(-percent * len(own) // 100) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(size), pa.array(sign), _lists(bands),
                                              _lists(minima, np.int8), _lists(prefixes)],
                                             names=["doc_id", "n_shingles", "same", "bands", "minima", "prefix"])

    signed = stored(texts.mapInArrow(sign, "doc_id long, n_shingles long, same long, bands array<long>, "
                                           "minima array<tinyint>, prefix array<long>"), "shingle-prefixes")
    one_each = signed.where("n_shingles > 0").groupBy("same").agg(F.min("doc_id").alias("doc_id"))

    def linked(clusters: DataFrame, sets: DataFrame) -> DataFrame:
        return _join_clusters(texts, sets, clusters, shingle_words, percent, cluster_sets)

    met = _to_leader(signed.select("same", F.explode("bands").alias("band")), "band")
    alike = connect(_look_alike(met, signed, percent), "same", "leader")
    links = stored(linked(alike.select(F.col("root").alias("cluster"), F.col("node").alias("same")),
                          one_each.withColumn("grp", F.col("same"))), "links")
    groups = connect(links, "same", "linked")
    grouped = one_each.join(groups.select(F.col("node").alias("same"), F.col("root").alias("grp")), "same", "left")
    more = stored(linked(_still_open(signed, groups, percent, crowd, cluster_sets),
                         grouped.withColumn("grp", F.coalesce("grp", "same"))), "more-links")
    groups = connect(links.unionByName(more), "same", "linked").select(F.col("node").alias("same"), "root")

    least = one_each.join(groups, "same", "left").withColumn("root", F.coalesce("root", "same"))
    smallest = least.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = least.join(smallest, "root").select("same", "component_id")
    return (signed.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("same")).alias("same"))
            .join(component, "same", "left")
            .select(F.col("doc_id").alias(key), "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _to_leader(holders: DataFrame, by: str) -> DataFrame:
    """Pairs of ``same`` and the smallest ``same`` that holds the same value of ``by``."""
    leaders = holders.groupBy(by).agg(F.min("same").alias("leader"), F.max("same").alias("last")).where("leader < last")
    return holders.join(leaders.select(by, "leader"), by).where("same <> leader").select("same", "leader").distinct()


def _look_alike(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """The pairs whose share of equal minima, an estimate of intersection by union, is near ``percent`` or above.

    Without this, texts that have only a passage in common would chain up into
    one cluster that grows faster than the corpus.
    """
    minima = signed.where("n_shingles > 0").select("same", "minima").dropDuplicates(["same"])
    both = pairs.join(minima, "same").join(minima.toDF("leader", "other"), "leader")
    equal = F.size(F.filter(F.zip_with("minima", "other", lambda a, b: a == b), lambda e: e))
    return both.where(100 * equal >= (percent - ESTIMATE_SLACK) * F.size("minima")).select("same", "leader")


def _still_open(signed: DataFrame, groups: DataFrame, percent: int, crowd: int,
                cluster_sets: int) -> DataFrame:
    """Clusters of sets from different groups that by their first shingles could still be linked."""
    known = groups.select(F.col("node").alias("same"), F.col("root").alias("grp"))
    holders = (signed.where("n_shingles > 0").select("same", "n_shingles", "prefix").join(known, "same", "left")
               .select("same", F.col("n_shingles").alias("n"), F.coalesce("grp", "same").alias("grp"),
                       F.explode("prefix").alias("shingle")))
    # One shuffle by shingle serves the choice of shingles, the removal of copies and the count.
    same_shingle = Window.partitionBy("shingle")
    torn = F.min("grp").over(same_shingle) < F.max("grp").over(same_shingle)
    held = holders.withColumn("torn", torn).where("torn").drop("torn").distinct()
    held = stored(held.withColumn("crowded", F.count("*").over(same_shingle) > crowd), "open-shingles")
    few = held.where("not crowded").select("shingle", "same", "n", "grp")
    other = few.toDF("shingle", "same_b", "n_b", "grp_b")
    # Of two sets with n and n_b shingles, at least this many must be shared among the first ones.
    needed = F.ceil(percent * (F.col("n") + F.col("n_b")) / (100 + percent)) - F.greatest(
        F.ceil(percent * F.col("n") / 100), F.ceil(percent * F.col("n_b") / 100)) + 1
    pairs = (few.join(other, "shingle").where("same < same_b and grp <> grp_b")
             .where((100 * F.col("n") >= percent * F.col("n_b")) & (100 * F.col("n_b") >= percent * F.col("n")))
             .groupBy("same", "same_b", "n", "n_b").agg(F.count("*").alias("shared")).where(F.col("shared") >= needed))
    # Shingles of one passage have the same holders, who need to meet only once.
    crowds = held.where("crowded").select(F.bit_xor(F.xxhash64("same")).over(same_shingle).alias("cluster"), "same").distinct()
    pairs = pairs.select(F.xxhash64("same", "same_b").alias("cluster"), F.explode(F.array("same", "same_b")).alias("same"))
    return _together(stored(pairs.unionByName(crowds).distinct(), "open-clusters"), cluster_sets)


def _blocks(sets: Column, cluster_sets: int) -> Column:
    """Into how many blocks a cluster of ``sets`` is dealt, which is also how often each of its sets is read."""
    blocks = F.ceil(sets * 2 / cluster_sets).cast("int")
    return F.when(blocks <= 2, 1).otherwise(blocks)


def _together(clusters: DataFrame, cluster_sets: int) -> DataFrame:
    """Clusters in which all sets of each given cluster meet.

    Clusters that hang together become one, so that a set in many of them is
    read once.  Where that would read more sets in all, they stay as they are.
    """
    chains = stored(connect(_to_leader(clusters, "cluster"), "same", "leader"), "cluster-chains")
    placed = clusters.join(chains.select(F.col("node").alias("same"), "root"), "same")
    apart = (placed.groupBy("root", "cluster").agg(F.count("*").alias("sets"))
             .groupBy("root").agg(F.sum(F.col("sets") * _blocks(F.col("sets"), cluster_sets)).alias("apart")))
    whole = chains.groupBy("root").agg((F.count("*") * _blocks(F.count("*"), cluster_sets)).alias("whole"))
    joined = stored(whole.join(apart, "root").select("root", (F.col("whole") <= F.col("apart")).alias("joined")), "joined-chains")
    return placed.join(joined, "root").select(F.when(F.col("joined"), F.col("root")).otherwise(F.col("cluster")).alias("cluster"),
                                              "same").distinct()


def _join_clusters(texts: DataFrame, sets: DataFrame, clusters: DataFrame, shingle_words: int, percent: int,
                   cluster_sets: int) -> DataFrame:
    """``same`` and ``linked`` for the sets of each cluster that links connect.

    ``sets`` has one ``(same, doc_id, grp)`` row for each set; those of one
    ``grp`` are known to be connected, and nothing is returned for them.
    A cluster above ``cluster_sets`` sets is dealt into blocks, and every two
    blocks meet in a task.
    """
    members = stored(sets.join(clusters, "same"), "cluster-members")
    blocks = members.groupBy("cluster").agg(_blocks(F.count("*"), cluster_sets).alias("blocks"))
    dealt = (members.join(blocks, "cluster")
             .withColumn("own", F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("doc_id", "grp", "cluster", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    placed = stored(dealt.groupBy("doc_id").agg(F.collect_list(F.struct("cluster", "low", "high", "grp")).alias("tasks")),
                    "cluster-tasks")
    held = (_likely_among(texts, placed).join(placed, "doc_id").select(F.explode("tasks").alias("task"), "text")
            .select("task.cluster", "task.low", "task.high", "task.grp", "text"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple[tuple, int, np.ndarray]]:
            for batch in batches:
                cluster = list(zip(*[batch.column(i).to_pylist() for i in range(3)], strict=True))
                known = batch.column(3).to_pylist()
                for row, own in shingle_sets(batch.column(4), shingle_words):
                    yield cluster[row], known[row], own

        for _, group in groupby(rows(), key=lambda row: row[0]):
            _, known, sets = zip(*group, strict=True)
            names = [_signature(own) for own in sets]
            pairs = [(names[i], names[g]) for i, g in enumerate(linked_groups(sets, known, (percent, 100)))
                     if known[i] != known[g]]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.int64()) for side in zip(*pairs, strict=True)],
                                                 names=["same", "linked"])

    task = ["cluster", "low", "high"]
    return held.repartition(*task).sortWithinPartitions(*task).mapInArrow(join, "same long, linked long")


def _likely_among(texts: DataFrame, wanted: DataFrame, words: int = 1 << 19) -> DataFrame:
    """``texts`` without most rows whose ``doc_id`` is not in ``wanted``, so that few texts are shuffled to join it.

    Every wanted id sets one bit of a table of ``words`` 64-bit rows, which is
    small enough to broadcast however many ids there are.  Rows that hit
    another id's bit stay and are left to the join.
    """
    place = F.pmod(F.xxhash64("doc_id"), F.lit(words * 64))
    bit = F.expr(f"shiftleft(1L, cast(pmod(xxhash64(doc_id), {words * 64}) % 64 as int))")
    table = wanted.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    hit = (F.shiftright(place, 6) == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return texts.join(F.broadcast(table), hit, "left_semi")


def _minima(own: np.ndarray) -> np.ndarray:
    """The least hash in each of sixty-four equal parts of the hash range; an empty part takes the next one's."""
    return own[np.searchsorted(own, _PARTS) % len(own)]


def _bands(minima: np.ndarray) -> np.ndarray:
    """Hashes of four minima each."""
    least = minima.reshape(-1, len(_WEIGHTS))
    return mix((least * _WEIGHTS).sum(axis=1, dtype=np.uint64) + np.arange(len(least), dtype=np.uint64)).view(np.int64)


def _rarest(own: np.ndarray, ordered: np.ndarray, rank: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of a set in global order: uncommon shingles by value, then common ones by frequency."""
    if not len(ordered):
        return own[:count].view(np.int64)
    at = np.minimum(np.searchsorted(ordered, own), len(ordered) - 1)
    known = ordered[at] == own
    rare = own[~known][:count]
    if len(rare) < count:
        listed = np.flatnonzero(known)
        listed = listed[np.argsort(rank[at[listed]])][:count - len(rare)]
        rare = np.concatenate([rare, own[listed]])
    return rare.view(np.int64)
