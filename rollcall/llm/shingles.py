"""N-gram Jaccard join: exact near duplicates by word shingles, with a token-group matrix.

Documents that may be similar are put into groups by the rare shingles they
share. Inside a group, small blocks of similar documents keep the union of their
shingles. A document's overlap with a block's union bounds its similarity to each
member, so only blocks that can hold a partner are opened and compared exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.common import components, likely, per_text, small_batches, staged

#: A shingle in at least this share of the documents is common: it is looked at last.
COMMON_SHARE = 0.005
#: Shingles that one task compares at a time, and that it counts at a time.
BLOCK_SHINGLES = 2_000_000
COUNTED_SHINGLES = 1_000_000
#: Documents to a block of the token-group matrix.
BLOCK_DOCS = 16
MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str, words: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run.

    Words are split at ASCII white space, and A-Z count as lower case.
    """
    found = text.encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    runs = np.full(len(found) - size + 1, np.uint64(size))
    for i in range(size):
        runs = (runs * MIX) ^ hashes[i : i + len(runs)]
        runs ^= runs >> np.uint64(29)
    return np.unique(runs.view(np.int64))


class Common(NamedTuple):
    """Common shingles in order of their hashes, their rank by frequency, and one document that holds each."""

    shingles: np.ndarray
    rank: np.ndarray
    holder: np.ndarray


def common_shingles(texts: DataFrame, words: int) -> Common:
    """Shingles in at least ``COMMON_SHARE`` of the documents.

    Every task reports the shingles that are this common among its own documents,
    so there are at most (mean set size / ``COMMON_SHARE``) of them. They only set
    the order in which shingles are looked at, which no result depends on.
    """

    def report(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        found, first, counts = np.unique(np.concatenate(sets), return_index=True, return_counts=True)
        often = counts >= max(4, COMMON_SHARE * len(ids))
        holder = np.repeat(np.array(ids, np.int64), [len(s) for s in sets])[first[often]]
        return columns(found[often], counts[often], holder, np.zeros(len(holder), np.int64))

    def columns(*arrays) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()) for a in arrays], names=["shingle", "n", "holder", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, ids, sets, size = 0, [], [], 0
        for batch in small_batches(batches):
            total += batch.num_rows
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids.append(doc_id)
                sets.append(shingle_set(text, words))
                size += len(sets[-1])
            if size >= COUNTED_SHINGLES:
                yield report(ids, sets)
                ids, sets, size = [], [], 0
        if ids:
            yield report(ids, sets)
        yield columns([0], [0], [0], [total])

    counted = staged(texts.mapInArrow(count, "shingle long, n long, holder long, docs long").groupBy("shingle").agg(F.sum("n").alias("n"), F.min("holder").alias("holder"), F.sum("docs").alias("docs")))
    docs = counted.agg(F.sum("docs")).first()[0] or 0
    often = counted.filter(F.col("n") >= max(4, COMMON_SHARE * docs)).select("shingle", "n", "holder").toPandas().sort_values("shingle")
    rank = np.lexsort((often["shingle"], often["n"])).argsort()
    return Common(often["shingle"].to_numpy(np.int64), rank, often["holder"].to_numpy(np.int64))


def least_shared(n):
    """How many of its first shingles a set of ``n`` must share with a partner at least as large (a number or a column's expression)."""
    return n // 10 + 1


def signature(shingles: np.ndarray, common: Common, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rare shingles of a set's prefix, and a holder for each common one in it.

    A partner needs an overlap of at least ``percent`` hundredths of the set. If each
    prefix has ``least_shared`` more shingles than the set can lack, in any order that is the
    same for all sets, then two partners share at least as many as the smaller set's
    ``least_shared`` there. Rare shingles come first.
    """
    n = len(shingles)
    first = min(n, n - (percent * n + 99) // 100 + least_shared(n))
    place = np.searchsorted(common.shingles, shingles)
    is_common = np.zeros(n, bool)
    if len(common.shingles):
        is_common = common.shingles[np.minimum(place, len(common.shingles) - 1)] == shingles
    rare = shingles[~is_common][:first]
    ranked = place[is_common][np.argsort(common.rank[place[is_common]])]
    return rare, common.holder[ranked[: first - len(rare)]]


def links(ids: list[int], sets: list[np.ndarray], percent: int = 80) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of at least ``percent``, directly or over others.

    Documents that are already connected are not compared again.
    """
    if len(ids) < 2:
        return []
    order = sorted(range(len(ids)), key=lambda i: (sets[i][0], len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    found = []
    block = np.arange(len(ids)) // BLOCK_DOCS
    matrix = _TokenGroupMatrix(sets, block) if len(ids) > 2 * BLOCK_DOCS else None
    for i, own in enumerate(sets):
        opened = matrix.overlaps(own)[block[i] :] * 100 >= percent * len(own) if matrix else np.ones(block[-1] + 1 - block[i], bool)
        for b in np.flatnonzero(opened) + block[i]:
            for j in range(max(i + 1, b * BLOCK_DOCS), min(len(ids), (b + 1) * BLOCK_DOCS)):
                small, large = sorted((len(own), len(sets[j])))
                if 100 * small < percent * large or (a := find(i)) == (c := find(j)):
                    continue
                both = len(own) + len(sets[j]) - len(np.union1d(own, sets[j]))
                if 100 * both >= percent * (small + large - both):
                    root[max(a, c)] = min(a, c)
                    found.append((ids[i], ids[j]))
    return found


class _TokenGroupMatrix:
    """Which blocks of documents hold a shingle."""

    def __init__(self, sets: list[np.ndarray], block: np.ndarray):
        tokens, blocks = np.concatenate(sets), np.repeat(block, [len(s) for s in sets])
        order = np.lexsort((blocks, tokens))
        tokens, blocks = tokens[order], blocks[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (blocks[1:] != blocks[:-1])
        self.blocks = blocks[new]
        self.tokens, self.starts, self.counts = np.unique(tokens[new], return_index=True, return_counts=True)
        self.n = int(block[-1]) + 1

    def overlaps(self, shingles: np.ndarray) -> np.ndarray:
        """How many of ``shingles`` each block's union holds."""
        at = np.searchsorted(self.tokens, shingles)
        counts = self.counts[at]
        offsets = np.arange(counts.sum()) - np.repeat(counts.cumsum() - counts, counts)
        return np.bincount(self.blocks[np.repeat(self.starts[at], counts) + offsets], minlength=self.n)


def _compare(visits: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` among the rows of each ``task``; rows are ``task, doc_id, text``."""

    def columns(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        a, b = zip(*pairs) if pairs else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, ids, sets = None, [], []
        for batch in small_batches(batches):
            found = []
            for key, doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                if key != task:
                    found += links(ids, sets, percent)
                    task, ids, sets = key, [], []
                ids.append(doc_id)
                sets.append(shingle_set(text, words))
            yield columns(found)
        yield columns(links(ids, sets, percent))

    return visits.select("task", "doc_id", "text").repartition("task").sortWithinPartitions("task").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, task_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Groups of near duplicates: ``doc_id, n_shingles, component_id``.

    Two documents are linked when the Jaccard similarity of their sets of ``words``
    successive words is at least ``percent`` hundredths. ``component_id`` is the
    smallest ``doc_id`` that links reach, directly or over other documents. There is
    one row for each input row. A NULL or blank text has no shingles and is linked
    with nothing; the component of a row with a NULL id is NULL. Rows that repeat an
    id count as linked.

    Equal sets are first reduced to one document. A group with more than
    ``task_shingles`` shingles is split over several tasks, see ``_split_groups``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    some = texts.filter("doc_id is not null and text is not null")
    common = common_shingles(some, words)

    def sign(batch: list[str]):
        sets = [shingle_set(t, words) for t in batch]
        signed = [signature(s, common, percent) for s in sets]
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
        return [len(s) for s in sets], digests, [r for r, _ in signed], [h for _, h in signed]

    signed = staged(per_text(texts, sign, {"n_shingles": "long", "digest": "binary", "rare": "array<long>", "holders": "array<long>"}))
    sized = signed.filter("doc_id is not null and digest is not null")
    first = sized.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("n_shingles").alias("n"))
    copies = sized.join(first, "digest").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    members = _memberships(sized, percent)
    members = staged(members.join(first.select(F.col("first").alias("doc_id"), "n"), "doc_id"))
    groups = members.groupBy("hub").agg(F.count("*").alias("docs"), F.ceil(F.sum("n") / task_shingles).alias("parts")).filter("docs > 1")
    members = staged(members.join(groups, "hub"))

    def compare(visits: DataFrame) -> DataFrame:
        return _compare(visits.join(likely(some, visits), "doc_id"), words, percent)

    found = staged(compare(_deals(members)).union(copies))
    grouped = components(found)
    split = members.filter("parts > 1")
    if not split.isEmpty():
        more = _split_groups(split, grouped, task_shingles, compare)
        grouped = components(found.union(more))
    return signed.select("doc_id", "n_shingles").join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _memberships(signed: DataFrame, percent: int) -> DataFrame:
    """Groups that any two similar documents meet in: ``doc_id, hub``.

    A shingle's group is named by the smallest document that has it, or by the
    holder of a common one. A document needs as many shared shingles as its smallest
    possible partner's ``least_shared``. It leaves the groups that account for fewer than half of
    these: two partners can't both have left all groups that they share.
    """
    same = Window.partitionBy("shingle")
    rare = signed.select("doc_id", "n_shingles", F.explode("rare").alias("shingle"))
    rare = rare.select("doc_id", "n_shingles", F.min("doc_id").over(same).alias("hub"), F.count("*").over(same).alias("documents")).filter("documents > 1")
    shared = rare.drop("documents").union(signed.select("doc_id", "n_shingles", F.explode("holders").alias("hub")))
    needed = F.floor(F.ceil(F.col("n_shingles") * percent / 100) / 10) + 1
    by_size = Window.partitionBy("doc_id").orderBy("shared", "hub").rowsBetween(Window.unboundedPreceding, 0)
    counted = shared.groupBy("doc_id", "n_shingles", "hub").agg(F.count("*").alias("shared")).withColumn("up_to", F.sum("shared").over(by_size))
    counted = counted.withColumn("all", F.sum("shared").over(Window.partitionBy("doc_id")))
    return counted.filter((F.col("all") >= needed) & (F.col("up_to") > F.floor((needed - 1) / 2))).select("doc_id", "hub")


def _deals(members: DataFrame) -> DataFrame:
    """Tasks for the members of each group; a large group is dealt out twice, in two different ways.

    Similar documents then meet in one deal or are linked over others that do.
    """
    deal = F.explode(F.when(F.col("parts") > 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    dealt = members.select("doc_id", "hub", "parts", deal.alias("deal"))
    return dealt.select("doc_id", F.xxhash64("hub", "deal", F.pmod(F.xxhash64("doc_id", "deal"), "parts")).alias("task"))


def _split_groups(members: DataFrame, grouped: DataFrame, task_shingles: int, compare: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The links that large groups still lack after both deals.

    Most members of a large group are by then in one component and need no more
    comparisons with each other. All other members are compared with every part of
    the group.
    """
    known = members.join(grouped.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    known = staged(known.select("doc_id", "hub", "n", "parts", "component"))
    largest = known.groupBy("hub", "component").agg(F.count("*").alias("size")).groupBy("hub").agg(F.max_by("component", F.struct("size", "component")).alias("largest"))
    rest = known.join(largest, "hub").filter("component <> largest")
    shares = rest.groupBy("hub").agg(F.ceil(F.sum("n") / task_shingles).alias("shares"))

    def visits(rows: DataFrame, part, share) -> DataFrame:
        rows = rows.withColumn("part", part).withColumn("share", share)
        return rows.select("doc_id", F.xxhash64("hub", F.col("part").cast("long"), F.col("share").cast("long"), F.lit("rest")).alias("task"))

    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    one = lambda n: F.pmod(F.xxhash64("doc_id", F.lit(n)), n)
    rest_visits = visits(rest.join(shares, "hub"), every("parts"), one("shares"))
    return compare(rest_visits.union(visits(known.join(shares, "hub"), one("parts"), every("shares"))).distinct())
