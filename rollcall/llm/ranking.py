"""Ranked lexical search: the best documents for each item, with posting lists in blocks of similar documents.

A task takes its documents in parts. Each part has a posting list for every term of
the items, cut into blocks of documents that lie close together, and a summary of
each block: the highest contribution of every term in it. The sum of an item's
terms in a summary bounds the score of every document in the block, so a block is
skipped only when none of them can be among the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.common import small_batches, staged

#: A-Z in lower case; other ASCII characters that are neither letters nor digits part the terms.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Numbers in the table of documents and terms that a task holds at a time.
PART_CELLS = 6_000_000
#: Documents to a block, on average.
BLOCK_DOCS = 16
#: Directions in which documents are compared.
DIRECTIONS = 8


def terms(text: str) -> list[bytes]:
    """The terms of a text, repeats included."""
    return text.encode("utf-8", "surrogatepass").translate(FOLD).split()


class Items(NamedTuple):
    """Items as sorted lists of term numbers, with the weight of each term and all terms of the items that have it."""

    ids: list[int]
    terms: list[np.ndarray]
    weights: np.ndarray
    beside: list[np.ndarray]


class Best:
    """The highest scores found so far for one item; equal scores rank by document."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """A lower score can't be among the best."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        if not good.any():
            return
        scores, docs = np.concatenate([self.scores, scores[good]]), np.concatenate([self.docs, docs[good]])
        order = np.lexsort((docs, -scores))[: self.most]
        self.scores, self.docs = scores[order], docs[order]


class Part:
    """Posting lists over some documents, from what each term adds to each document's score."""

    def __init__(self, docs: np.ndarray, gains: np.ndarray, rows: np.ndarray, found: np.ndarray, beside: list[np.ndarray]):
        self.docs, self.gains, self.beside = docs, gains, beside
        self.highest = gains.max(axis=0)
        directions = np.random.default_rng(11).standard_normal((gains.shape[1], DIRECTIONS)).astype(np.float32)
        places = np.sqrt(gains.astype(np.float32)) @ directions
        self.places = places / np.maximum(np.linalg.norm(places, axis=1, keepdims=True), 1e-9)
        order = np.argsort(found, kind="stable")
        self.postings = np.split(rows[order], np.searchsorted(found[order], np.arange(1, gains.shape[1])))
        self.lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in blocks around some of them, the size of each block, and the summaries over the terms beside this one."""
        if term not in self.lists:
            rows = self.postings[term]
            if len(rows) <= BLOCK_DOCS:
                starts = np.zeros(min(1, len(rows)), np.int64)
            else:
                nearest = (self.places[rows] @ self.places[rows[::BLOCK_DOCS]].T).argmax(axis=1)
                order = np.argsort(nearest, kind="stable")
                rows, nearest = rows[order], nearest[order]
                starts = np.flatnonzero(np.concatenate([[True], nearest[1:] != nearest[:-1]]))
            sizes = np.append(starts[1:], len(rows)) - starts
            self.lists[term] = rows, sizes, np.maximum.reduceat(self.gains[np.ix_(rows, self.beside[term])], starts, axis=0)
        return self.lists[term]

    def search(self, item: np.ndarray, best: Best) -> None:
        """Adds the item's best documents of this part to ``best``."""
        by_gain = item[np.argsort(-self.highest[item], kind="stable")]
        # the most that a document can score with this term and those after it alone
        rest = np.cumsum(self.highest[by_gain][::-1])[::-1]
        seen = np.zeros(len(self.docs), bool)
        for term, bound in zip(by_gain.tolist(), rest.tolist()):
            if bound < best.least:
                return
            rows, sizes, summaries = self.blocks(term)
            open_ = summaries[:, np.searchsorted(self.beside[term], item)].sum(axis=1) >= best.least
            if open_.any():
                rows = rows[np.repeat(open_, sizes)]
                rows = rows[~seen[rows]]
                seen[rows] = True
                best.add(self.gains[np.ix_(rows, item)].sum(axis=1), self.docs[rows])


def search(docs: DataFrame, items: DataFrame, most: int = 10, block_rows: int = 2_000) -> DataFrame:
    """The ``most`` best documents for each item: ``item_id, rank, doc_id, score``.

    Terms are runs of ASCII letters and digits and of other characters beyond ASCII,
    with A-Z in lower case. A rare term counts more than a frequent one, further
    repeats of a term in a document count less and less, and so do terms in long
    documents. Only scores above 0 count, and equal ones rank by the smaller
    ``doc_id``. The terms of items that share an id are taken together. Rows with a
    NULL id match nothing, a NULL or blank text has no terms, and a repeated document
    ranks once for each of its rows.

    Items go to the tasks in blocks of about ``block_rows``, so a longer list of items takes
    more passes and not more memory.
    """
    wanted = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text")).filter("item_id is not null and text is not null")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).filter("doc_id is not null and text is not null")
    blocks = max(1, -(-wanted.count() // block_rows))
    found = None
    for block in range(blocks):
        part = _search_block(texts, wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), most)
        part = part if blocks == 1 else staged(part)
        found = part if found is None else found.union(part)
    return found


def _search_block(texts: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    by_item: dict[int, set[bytes]] = {}
    for row in wanted.collect():
        by_item.setdefault(row["item_id"], set()).update(terms(row["text"]))
    known = {term: i for i, term in enumerate(sorted(set().union(*by_item.values())))}
    counted = staged(texts.mapInArrow(_counter(known), "doc_id long, n long, terms array<int>, counts array<int>"))
    totals = counted.agg(F.count("*").alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    # a row for each term of this block of items
    holding = {r["term"]: r["docs"] for r in counted.select("terms").mapInArrow(_holders(len(known)), "term int, docs long").groupBy("term").agg(F.sum("docs").alias("docs")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * totals["docs"] + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(known))], np.int64)
    ids = sorted(by_item)
    numbered = [np.array(sorted(known[t] for t in by_item[i]), np.int64) for i in ids]
    beside: list[set[int]] = [set() for _ in known]
    for item in numbered:
        for term in item:
            beside[term].update(item.tolist())
    index = Items(ids, numbered, weights, [np.array(sorted(b), np.int64) for b in beside])
    best = counted.mapInArrow(_searcher(index, totals["docs"], totals["terms"], most), "item_id long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).filter(F.col("rank") <= most).select("item_id", "rank", "doc_id", "score")


def _counter(known: dict[bytes, int]):
    """Length of each document with terms, and how often it has each of the ``known`` ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            ids, sizes, found, counts = [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = terms(text)
                if words:
                    own = [(known[word], n) for word, n in Counter(words).items() if word in known]
                    ids.append(doc_id)
                    sizes.append(len(words))
                    found.append([term for term, _ in own])
                    counts.append([n for _, n in own])
            types = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip((ids, sizes, found, counts), types)], names=["doc_id", "n", "terms", "counts"])

    return run


def _holders(size: int):
    """How many documents of a task hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(total[held])], names=["term", "docs"])

    return run


def _searcher(items: Items, n_docs: int, n_terms: int, most: int):
    """The best documents of a task for each item."""
    part_docs = max(64, PART_CELLS // max(1, len(items.weights)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(most) for _ in items.ids]
        for batch in small_batches(batches, part_docs):
            size = batch.column(1).to_numpy()
            rows = np.repeat(np.arange(batch.num_rows), np.diff(batch.column(2).offsets.to_numpy()))
            found, counts = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            damping = 10 + 90 * size * n_docs // n_terms
            gains = np.zeros((batch.num_rows, len(items.weights)), np.int64)
            gains[rows, found] = items.weights[found] * (1_000_000_000 * counts // (1000 * counts + 8 * damping[rows]))
            part = Part(batch.column(0).to_numpy(), gains, rows, found, items.beside)
            for item, own in zip(items.terms, best):
                part.search(item, own)
        columns = [np.repeat(np.array(items.ids, np.int64), [len(b.docs) for b in best]), *(np.concatenate([getattr(b, c) for b in best] or [np.empty(0, np.int64)]) for c in ("docs", "scores"))]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["item_id", "doc_id", "score"])

    return run
