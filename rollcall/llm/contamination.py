"""Benchmark decontamination: passages within a small edit distance of a benchmark item.

A damaged copy still has many short runs of bytes of its item, and they lie on
neighbouring diagonals (place in the text less place in the item). How many stay
in nearly all copies with the most edits allowed follows from the item's length.
Places with as many runs are then verified by their edit distance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import small_batches, staged

#: Share of copies with the most edits allowed, at random places, that are found; those with fewer edits are found more often.
RECALL = 0.99
#: Runs get shorter until copies keep at least this many bytes in them, or two fifths of a short item: less lets too many other texts through.
ENOUGH = 14
LONGEST_RUN = 8
#: Hits that are sorted at once, and bytes of text that are searched at once.
MOST_HITS = 1 << 20
BLOCK_BYTES = 1 << 20


def normalized(text: str) -> bytes:
    """Lower case, with single spaces."""
    return " ".join(text.lower().split()).encode("utf-8", "replace")


def edit_distance_within(pattern: bytes, text: bytes) -> tuple[int, int]:
    """The least edit distance between ``pattern`` and any part of ``text``, and where that part ends (bit-parallel)."""
    m = len(pattern)
    if not m:
        return 0, 0
    masks: dict[int, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, last = (1 << m) - 1, 1 << (m - 1)
    plus, minus, score = full, 0, m
    best, end = m, 0
    for j, c in enumerate(text, 1):
        equal = masks.get(c, 0)
        diagonal = ((((equal & plus) + plus) ^ plus) | equal | minus) & full
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal
        score += bool(up & last) - bool(down & last)
        up, down = (up << 1) & full, (down << 1) & full
        plus, minus = (down | ~(diagonal | up)) & full, up & diagonal
        if score < best:
            best, end = score, j
    return best, end


def surviving_runs(length: int, max_edits: float) -> tuple[int, int]:
    """The length of the runs to look for in an item of ``length`` bytes, and how many of them ``RECALL`` of its copies keep."""
    edits = int(max_edits * length)
    places = np.sort(np.random.default_rng(length).random((1000, length)).argsort(axis=1)[:, :edits], axis=1)
    between = np.diff(places, axis=1, prepend=-1, append=length) - 1
    best = (0, 1, 1)
    for size in range(min(LONGEST_RUN, length), 0, -1):
        runs = int(np.quantile(np.maximum(between - size + 1, 0).sum(axis=1), 1 - RECALL, method="lower"))
        if runs and size + runs - 1 > best[0]:
            best = (size + runs - 1, size, runs)
        if best[0] >= min(ENOUGH, 2 * length // 5):
            break
    return best[1:]


def eights(text: bytes) -> np.ndarray:
    """The eight bytes from each place of ``text``, as a number; zeros follow the end."""
    size = -(-len(text) // 8)
    padded, out = text.ljust(8 * size + 8, b"\0"), np.empty(8 * size, np.uint64)
    for i in range(8):
        out[i::8] = np.frombuffer(padded, "<u8", size, i)
    return out[: len(text)]


class RunTable:
    """Where the items have each run of ``size`` bytes, by a hash of the run."""

    def __init__(self, size: int, items: list[tuple[int, bytes]]):
        self.size = size
        starts = [len(text) - size + 1 for _, text in items]
        self.bits = min(22, 5 + sum(starts).bit_length())
        slots = np.concatenate([self.slots(eights(text)[:n]) for (_, text), n in zip(items, starts)])
        order = np.argsort(slots, kind="stable")
        self.first = np.searchsorted(slots[order], np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.known = np.diff(self.first) > 0
        self.item = np.repeat([k for k, _ in items], starts)[order]
        self.offset = np.concatenate([np.arange(n) for n in starts])[order]

    def slots(self, numbers: np.ndarray) -> np.ndarray:
        return (((numbers << np.uint64(64 - 8 * self.size)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def hits(self, numbers: np.ndarray, reach: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Items and diagonals of all runs in a text, in parts that overlap by ``reach`` bytes."""
        slots = self.slots(numbers)
        at = np.flatnonzero(self.known[slots])
        first = self.first[slots[at]].astype(np.int64)
        counts = self.first[slots[at] + 1] - first
        total = np.concatenate([[0], np.cumsum(counts)])
        start = 0
        while start < len(at):
            end = min(len(at), max(np.searchsorted(total, total[start] + MOST_HITS), np.searchsorted(at, at[start] + 2 * reach)))
            n = counts[start:end]
            row = np.repeat(first[start:end] - total[start:end] + total[start], n) + np.arange(n.sum())
            yield self.item[row], np.repeat(at[start:end], n) - self.offset[row]
            start = np.searchsorted(at, at[end] - reach) if end < len(at) else end


class ItemIndex:
    """Tables over the runs of a block of benchmark items."""

    def __init__(self, items: list[tuple[int, str]], max_edits: float):
        self.items = [(i, n) for i, t in items if (n := normalized(t))]
        by_size = defaultdict(list)
        needed = []
        known: dict[int, tuple[int, int]] = {}
        for k, (_, text) in enumerate(self.items):
            # few lengths to work out; a longer item's copies keep no fewer runs
            length = min(len(text) - len(text) % 8 if len(text) > 64 else len(text), 1024)
            if length not in known:
                known[length] = surviving_runs(length, max_edits)
            size, runs = known[length]
            runs = runs * max(len(text), 1024) // 1024
            by_size[size].append((k, text))
            needed.append(runs)
        self.needed = np.array(needed, np.int64)
        self.lengths = np.array([len(t) for _, t in self.items], np.int64)
        self.slack = np.array([int(max_edits * len(t)) for _, t in self.items], np.int64)
        self.tables = [RunTable(size, own) for size, own in sorted(by_size.items())]

    def search(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Stretches of ``text`` that may hold a copy: item, start and end."""
        numbers = eights(text)
        reach = int((self.lengths + 2 * self.slack).max())
        for table in self.tables:
            for item, diagonal in table.hits(numbers, reach):
                # a diagonal may start before the text
                keys = np.sort((item << 40) + diagonal + reach)
                item = keys >> 40
                last = np.arange(len(keys)) + self.needed[item] - 1
                enough = last < len(keys)
                enough[enough] = keys[last[enough]] - keys[enough] <= self.slack[item[enough]]
                keys, item = keys[enough], item[enough]
                if not len(keys):
                    continue
                length, slack = self.lengths[item], self.slack[item]
                # stretches that overlap are searched as one
                new = np.flatnonzero(np.diff(keys, prepend=-(1 << 40)) > length + 3 * slack)
                ends = np.append(new[1:], len(keys)) - 1
                place = (keys & ((1 << 40) - 1)) - reach
                yield from zip(item[new].tolist(), (place[new] - slack[new]).tolist(), (place[ends] + length[ends] + 2 * slack[ends]).tolist())

    def passages(self, ids: list[int], texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
        """Verified passages: document, item, where the passage ends in the normalised text, edits and item length."""
        if not self.tables:
            return
        parts = [normalized(text) for text in texts]
        starts = np.cumsum([0, *(len(p) + 1 for p in parts)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for item, low, high in self.search(b"\0".join(parts)):
            pattern, slack = self.items[item][1], int(self.slack[item])
            for doc in range(max(0, int(np.searchsorted(starts, low, side="right")) - 1), min(len(parts), int(np.searchsorted(starts, high)))):
                begin = max(0, low - int(starts[doc]))
                window = parts[doc][begin : high - int(starts[doc])]
                known = best.get((doc, item), (slack + 1, 0))
                if len(window) < len(pattern) - slack or not known[0]:
                    continue
                exact = window.find(pattern)
                edits, end = (0, exact + len(pattern)) if exact >= 0 else edit_distance_within(pattern, window)
                best[doc, item] = min(known, (edits, begin + end))
        for (doc, item), (edits, end) in best.items():
            if edits <= self.slack[item]:
                yield ids[doc], self.items[item][0], end, edits, len(self.items[item][1])


def contaminated(docs: DataFrame, benchmark: DataFrame, max_edits: float = 0.2, block_rows: int = 20_000) -> DataFrame:
    """Documents that hold a passage close to a whole benchmark item: ``doc_id, item_id, passage_end, edits, item_chars``.

    One row for each document and item with an edit distance of at most
    ``max_edits`` times the item's length in bytes, ignoring case and the amount of
    white space. Exact copies are always found, and at least ``RECALL`` of those with
    edits at random places. ``passage_end`` counts UTF-8 bytes of the text normalised that way. Items
    go to the tasks in blocks of about ``block_rows``, so that a larger benchmark
    takes more passes and not more memory: with more than one block, each pass is
    written before the next block is read. Rows with a NULL id, and NULL and empty
    texts and items, match nothing.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("item_id is not null and text is not null")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null and text is not null")
    blocks = max(1, -(-items.count() // block_rows))
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = ItemIndex(sorted((r["item_id"], r["text"]) for r in rows), max_edits)
        part = texts.mapInArrow(_searcher(index), "doc_id long, item_id long, passage_end long, edits long, item_chars long")
        part = part if blocks == 1 else staged(part)
        found = part if found is None else found.union(part)
    return found


def _searcher(index: ItemIndex):
    names = ["doc_id", "item_id", "passage_end", "edits", "item_chars"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1000):
            ids, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows, first, size = [], 0, 0
            for i, text in enumerate(texts):
                size += len(text)
                if size >= BLOCK_BYTES or i == len(texts) - 1:
                    rows += index.passages(ids[first : i + 1], texts[first : i + 1])
                    first, size = i + 1, 0
            columns = list(zip(*rows)) or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    return run
