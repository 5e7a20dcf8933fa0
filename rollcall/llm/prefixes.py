"""Conversation prefix trie: which conversations begin with the same turns, and what sharing them would save.

Equal conversations are merged first. The others are dealt into shards by the
order of their turns. Each shard holds them as a matrix of turn ids, padded at the
end, and sorts it; where a column, or any before it, differs from the row above, a
node begins. Only nodes at a shard's edges can go on in the next one: their counts
are put together between two passes over the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"
#: Stands for the end of a conversation in the matrix; no turn has this id.
END = -(2**63)
#: Turns that the matrix holds side by side; longer conversations go on in another matrix.
WIDTH = 16
#: Turns that one shard holds.
SHARD_TURNS = 500_000
#: Conversations in one piece of a long list of ids.
PIECE = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()

EDGE = "shard int, node binary, conv_id long, n_convs long, has_children boolean"
NODE = "node binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Nodes of the trie over the turns of all conversations.

    ``turns`` has ``conv_id, turn, role, text``. A conversation's turns follow
    ``turn``, NULL first; those that share a number follow their role and then a hash of
    their text. A repeated row is a turn of its own, a NULL role or text is an empty
    one, and rows with a NULL ``conv_id`` are left out. ``conversations`` names
    (``conv_id``) further ones, which may have no turns. Without any conversation there
    is no node.

    Returns a row for each node, which stands for the first ``depth`` turns of its
    conversations: ``conv_id`` (the smallest of them), ``depth``, ``parent_conv_id``,
    ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree, itself
    included), ``saved_tokens`` (words that need not be processed again if each
    node of the subtree is processed once), and ``ends_sha256`` (digest of the sorted ids of those that
    end there). Turns are told apart by 64-bit hashes of role and text.
    """
    distinct = staged(_distinct(_sequences(turns, conversations)))
    total = distinct.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    shards = max(distinct.sparkSession.sparkContext.defaultParallelism, -(-total // SHARD_TURNS))
    dealt = staged(distinct.repartitionByRange(shards, "ids").withColumn("shard", F.spark_partition_id()))

    edges = dealt.groupBy("shard").applyInArrow(_edges, EDGE)
    same = Window.partitionBy("node")
    whole = [F.min("conv_id").over(same).alias("conv_id"), F.sum("n_convs").over(same).alias("n_convs"), F.bool_or("has_children").over(same).alias("has_children")]
    edges = edges.select("shard", "node", *whole, (F.min("shard").over(same) == F.col("shard")).alias("own"))

    nodes = staged(dealt.groupBy("shard").cogroup(edges.groupBy("shard")).applyInArrow(_nodes, NODE))
    parts = nodes.filter("node is not null").groupBy("node", "conv_id", "depth", "parent_conv_id", "n_convs")
    joined = parts.agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")), F.max("ends_sha256").alias("ends_sha256"))
    return nodes.filter("node is null").unionByName(joined).drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS)))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, ids, words``: what each turn is, and its number of words, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").alias("turn"), role.alias("role"), F.greatest(F.xxhash64(role, text), F.lit(END + 1)).alias("id"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")), allowMissingColumns=True)
    ordered = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return ordered.select("conv_id", F.col("t.id").alias("ids"), F.col("t.words").alias("words"))


def _distinct(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence once: ``ids, words, conv_id`` (the smallest), ``n_convs, ends``.

    However many conversations are equal, their ids arrive in sorted pieces and are digested one after the other.
    """
    pieces = sequences.groupBy("ids", "words", F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("text")
    )
    in_order = Window.partitionBy("ids").orderBy("piece")
    pieces = pieces.select("ids", "words", "conv_id", "n_convs", "text", F.lead("piece").over(in_order).isNull().alias("last"))
    return pieces.mapInArrow(_digest_pieces, "ids array<long>, words array<long>, conv_id long, n_convs long, ends string")


def _digest_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    digest, first, n = None, 0, 0
    for batch in batches:
        last = batch.column(5)
        rows = []
        for conv_id, count, text, ends in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4, 5))):
            if digest is None:
                digest, first, n = hashlib.sha256(), conv_id, 0
            else:
                digest.update(b",")
            digest.update(text.encode())
            n += count
            if ends:
                rows.append((first, n, digest.hexdigest()))
                digest = None
        kept = batch.filter(last)
        conv_id, count, ends = zip(*rows) if rows else ((), (), ())
        arrays = [kept.column(0), kept.column(1), pa.array(conv_id, pa.int64()), pa.array(count, pa.int64()), pa.array(ends, pa.string())]
        yield pa.RecordBatch.from_arrays(arrays, names=["ids", "words", "conv_id", "n_convs", "ends"])


class Level(NamedTuple):
    """The nodes of one depth in their order: index of the parent, counts, words of the last turn, and the row that ends there or -1."""

    parent: np.ndarray
    conv_id: np.ndarray
    n_convs: np.ndarray
    words: np.ndarray
    ends: np.ndarray


class Shard:
    """The part of the trie over one shard's conversations, and the nodes at its edges."""

    def __init__(self, table: pa.Table):
        ids, words = (table.column(c).combine_chunks() for c in ("ids", "words"))
        self.starts = ids.offsets.to_numpy().astype(np.int64)[:-1]
        self.lengths = np.diff(ids.offsets.to_numpy().astype(np.int64))
        self.ids, self.words = ids.values.to_numpy(zero_copy_only=False), words.values.to_numpy(zero_copy_only=False)
        self.conv_id, self.n_convs = (table.column(c).to_numpy() for c in ("conv_id", "n_convs"))
        self.levels = [self._root(), *self._deeper()]

    def _root(self) -> Level:
        empty = np.flatnonzero(self.lengths == 0)
        return Level(np.array([-1]), self.conv_id.min(keepdims=True), self.n_convs.sum(keepdims=True), np.array([0]), empty[:1] if len(empty) else np.array([-1]))

    def _deeper(self) -> Iterator[Level]:
        rows, node = np.arange(len(self.lengths)), np.zeros(len(self.lengths), np.int64)
        for base in range(0, int(self.lengths.max()), WIDTH):
            long = self.lengths[rows] > base
            rows, node = rows[long], node[long]
            at = base + np.arange(WIDTH)
            inside = at < self.lengths[rows][:, None]
            matrix = np.where(inside, self.ids[np.where(inside, self.starts[rows][:, None] + at, 0)], END)
            order = np.lexsort((*matrix.T[::-1], node))
            rows, node, matrix, inside = rows[order], node[order], matrix[order], inside[order]
            changed = np.ones(matrix.shape, bool)
            changed[1:] = matrix[1:] != matrix[:-1]
            changed[1:, 0] |= node[1:] != node[:-1]
            changed = np.logical_or.accumulate(changed, axis=1)
            for j in range(WIDTH):
                here = np.flatnonzero(inside[:, j])
                if not len(here):
                    return
                begins = np.flatnonzero(changed[here, j])
                own, top = rows[here], rows[here[begins]]
                ends = np.where(self.lengths[top] == base + j + 1, top, -1)
                yield Level(node[here[begins]], np.minimum.reduceat(self.conv_id[own], begins), np.add.reduceat(self.n_convs[own], begins), self.words[self.starts[top] + base + j], ends)
                node = node.copy()
                node[here] = np.cumsum(changed[here, j]) - 1

    def edges(self) -> dict[bytes, tuple[int, int]]:
        """Nodes that hold the first or the last conversation of the shard, and so may go on in another: depth and index by key."""
        found = {}
        for index in (0, -1):
            # the lowest or highest id at each step leads to the first or last conversation
            digest, row = hashlib.blake2b(digest_size=16), self._row(index)
            for depth in range(int(self.lengths[row]) + 1):
                if depth:
                    digest.update(self.ids[self.starts[row] + depth - 1].tobytes())
                found[digest.digest()] = (depth, index % len(self.levels[depth].parent))
        return found

    def _row(self, index: int) -> int:
        """The first or the last conversation in the order of their turns."""
        rows, depth = np.arange(len(self.lengths)), 0
        while len(rows) > 1:
            over = self.lengths[rows] <= depth
            if over.any() and (index == 0 or over.all()):
                return int(rows[over][0])
            rows = rows[~over]
            ids = self.ids[self.starts[rows] + depth]
            rows, depth = rows[ids == (ids.min() if index == 0 else ids.max())], depth + 1
        return int(rows[0])


def _edges(table: pa.Table) -> pa.Table:
    shard, number = Shard(table), table.column("shard")[0].as_py()
    rows = []
    for key, (depth, i) in shard.edges().items():
        level = shard.levels[depth]
        below = depth + 1 < len(shard.levels) and bool((shard.levels[depth + 1].parent == i).any())
        rows.append({"shard": number, "node": key, "conv_id": int(level.conv_id[i]), "n_convs": int(level.n_convs[i]), "has_children": below})
    types = [pa.int32(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    return pa.Table.from_pylist(rows, pa.schema(list(zip(("shard", "node", "conv_id", "n_convs", "has_children"), types))))


def _nodes(table: pa.Table, edges: pa.Table) -> pa.Table:
    """The shard's nodes. Those at its edges have a key, and count only children and subtrees that belong to this shard."""
    shard = Shard(table)
    known = {row["node"]: row for row in edges.to_pylist()}
    own = [np.ones(len(level.parent), bool) for level in shard.levels]
    keys: list[dict[int, bytes]] = [{} for _ in shard.levels]
    childless = [np.ones(len(level.parent), bool) for level in shard.levels]
    for depth, level in enumerate(shard.levels[1:]):
        childless[depth][level.parent] = False
    for key, (depth, i) in shard.edges().items():
        row = known[key]
        keys[depth][i], own[depth][i] = key, row["own"]
        shard.levels[depth].conv_id[i], shard.levels[depth].n_convs[i] = row["conv_id"], row["n_convs"]
        childless[depth][i] = not row["has_children"]

    parts, below = [], None
    ends = table.column("ends").combine_chunks()
    for depth in range(len(shard.levels) - 1, -1, -1):
        level, n = shard.levels[depth], len(shard.levels[depth].parent)
        children = np.zeros(n, np.int64)
        leaves = (childless[depth] & own[depth]).astype(np.int64)
        saved = np.where(own[depth], (level.n_convs - 1) * level.words, 0)
        if below is not None:
            parent = shard.levels[depth + 1].parent
            for total, part in zip((children, leaves, saved), below):
                np.add.at(total, parent, part)
        below = own[depth].astype(np.int64), leaves, saved
        parents = pa.array(shard.levels[depth - 1].conv_id[level.parent]) if depth else pa.nulls(n, pa.int64())
        key = pa.array(_sparse(keys[depth], n), pa.binary())
        ended = ends.take(pa.array(level.ends, mask=level.ends < 0))
        columns = [key, pa.array(level.conv_id), pa.array(np.full(n, depth)), parents, pa.array(level.n_convs), pa.array(children), pa.array(leaves), pa.array(saved), ended]
        parts.append(pa.table(columns, names=[c.split()[0] for c in NODE.split(", ")]))
    return pa.concat_tables(parts)


def _sparse(found: dict[int, bytes], n: int) -> list[bytes | None]:
    out: list[bytes | None] = [None] * n
    for i, key in found.items():
        out[i] = key
    return out
