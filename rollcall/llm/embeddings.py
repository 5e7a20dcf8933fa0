"""Near duplicates among embeddings, found through an inverted multi-index.

Vectors are cut into two halves with a codebook each; a pair of codewords is a
cell of the product grid. Every vector lies in its own cell and also visits the
nearest others, in order of distance (multi-sequence traversal). Their number is
set so that partners at the similarity threshold are met with the wanted recall.
Cosines are then computed exactly.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import components, staged

#: Vectors of a cell, and visitors to it, that one task compares at a time.
TASK_VECTORS = 4096


@dataclass
class MultiIndex:
    """Codebooks of the two halves, and how many cells a vector visits."""

    left: np.ndarray
    right: np.ndarray
    visits: int

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        cut = self.left.shape[1]
        return _squared(vectors[:, :cut], self.left), _squared(vectors[:, cut:], self.right)

    def cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """For each vector its ``visits`` nearest cells, the nearest (its own) first."""
        left, right = self.distances(vectors)
        order = np.argsort(left, axis=1, kind="stable"), np.argsort(right, axis=1, kind="stable")
        near = np.take_along_axis(left, order[0], 1), np.take_along_axis(right, order[1], 1)
        n = min(visits or self.visits, left.shape[1] * right.shape[1])
        return np.array([[order[0][k, i] * right.shape[1] + order[1][k, j] for i, j in multi_sequence(near[0][k], near[1][k], n)] for k in range(len(vectors))], np.int32).reshape(len(vectors), n)


def multi_sequence(left: np.ndarray, right: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The ``n`` pairs of positions in two ascending lists with the least sums, in order."""
    heap, seen, out = [(left[0] + right[0], 0, 0)], {(0, 0)}, []
    while heap and len(out) < n:
        _, i, j = heapq.heappop(heap)
        out.append((i, j))
        for a, b in ((i + 1, j), (i, j + 1)):
            if a < len(left) and b < len(right) and (a, b) not in seen:
                seen.add((a, b))
                heapq.heappush(heap, (left[a] + right[b], a, b))
    return out


def _squared(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return (vectors**2).sum(1)[:, None] - 2 * vectors @ centers.T + (centers**2).sum(1)


def _codebook(vectors: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """k-means centres."""
    centers = vectors[rng.permutation(len(vectors))[:size]].copy()
    for _ in range(15):
        nearest = _squared(vectors, centers).argmin(1)
        for k in range(len(centers)):
            if (own := nearest == k).any():
                centers[k] = vectors[own].mean(0)
    return centers


def fit_index(sample: np.ndarray, codewords: int, threshold: float, recall: float = 0.99, seed: int = 5) -> MultiIndex:
    """An index fitted to unit vectors.

    Each sampled vector gets a made partner at exactly the threshold cosine, in a
    random direction. ``visits`` is the least number of cells with which the share
    ``recall`` of these hardest pairs meet.
    """
    rng = np.random.default_rng(seed)
    cut = max(1, sample.shape[1] // 2)
    index = MultiIndex(_codebook(sample[:, :cut], codewords, rng), _codebook(sample[:, cut:], codewords, rng), 1)
    probes = sample[:2000]
    aside = rng.normal(size=probes.shape)
    aside -= (aside * probes).sum(1, keepdims=True) * probes
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partners = threshold * probes + math.sqrt(max(0.0, 1 - threshold**2)) * aside
    index.visits = int(np.quantile(_cells_up_to(index, probes, partners), recall, method="higher"))
    return index


def _cells_up_to(index: MultiIndex, probes: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """How many cells each probe visits until it reaches its partner's cell.

    These are the cells no farther than the partner's. They are counted for each codeword
    of one half by a search among the sorted distances of the other, not listed.
    """
    left, right = index.distances(probes)
    own = [d.argmin(1) for d in index.distances(partners)]
    rows = np.arange(len(probes))
    reach = left[rows, own[0]] + right[rows, own[1]] + 1e-9
    right.sort(axis=1)
    return np.array([np.searchsorted(r, far - l, side="right").sum() for l, r, far in zip(left, right, reach)])


def near_vectors(rows: DataFrame, threshold: float = 0.93, recall: float = 0.99, sample_rows: int = 10_000, cell_vectors: int = 4096) -> DataFrame:
    """Groups of near-duplicate vectors: ``vec_id, n_links, component_id, kept``.

    ``rows`` holds ``vec_id, embedding, label``. Two vectors are linked when their
    labels are equal and not NULL and their cosine in double precision is at least
    ``threshold``. Links below it are never made; of those at it, the share ``recall``
    is found, and of closer ones more. ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` that links reach, and ``kept`` marks
    it. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    components, and rows with a NULL id, are linked with nothing, nor are vectors
    of different lengths. Rows that repeat an id count as vectors of their own.

    Codebooks are fitted to about ``sample_rows`` vectors, and grow with the square
    root of the table so that cells keep about ``cell_vectors`` vectors. Equal
    vectors are compared once.
    """
    given = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), F.col("label").alias("label"))
    finite = "vec_id is not null and label is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(embedding, x -> x <> 0)"
    is_usable = F.coalesce(F.expr(finite), F.lit(False))
    usable = given.filter(is_usable)
    distinct = staged(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")))
    n, length = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    single = given.filter(~is_usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not n:
        return single
    drawn = distinct.filter(F.size("embedding") == length).filter(F.pmod(F.xxhash64("first", F.lit("index")), F.lit(1_000_000)) < max(1, 1_000_000 * min(1.0, sample_rows / n)))
    sample = drawn.orderBy("first").limit(2 * sample_rows).select("embedding").toPandas()["embedding"]
    if not len(sample):
        sample = distinct.filter(F.size("embedding") == length).limit(1).toPandas()["embedding"]
    index = fit_index(_unit(np.vstack(sample)), min(len(sample), math.ceil(math.sqrt(n / cell_vectors)) + 1), threshold, recall)

    visits = staged(distinct.select("label", F.size("embedding").alias("length"), "first", "copies", "embedding").mapInPandas(_placer(index, length), f"label {dict(rows.dtypes)['label']}, length int, cell int, home int, visited array<int>, first long, copies long, embedding binary"))
    sizes = visits.groupBy("label", "length", "cell").agg(
        F.ceil(F.count(F.when(F.col("cell") == F.col("home"), 1)) / TASK_VECTORS).alias("parts"), F.ceil(F.count("*") / TASK_VECTORS).alias("shares")
    )
    sized = visits.join(sizes, ["label", "length", "cell"]).filter("parts > 0")
    every = lambda k: F.sequence(F.lit(0).cast("long"), F.col(k) - 1)
    one = lambda k: F.array(F.pmod(F.xxhash64("first", F.lit(k)), k))
    columns = ["label", "length", "cell", "home", "visited", "first", "copies", "embedding"]
    visitors = sized.select(*columns, F.lit(False).alias("resident"), F.explode(one("shares")).alias("share"), "parts").select(*columns, "resident", "share", F.explode(every("parts")).alias("part"))
    residents = sized.filter("cell = home").select(*columns, F.lit(True).alias("resident"), "shares", F.explode(one("parts")).alias("part")).select(*columns, "resident", F.explode(every("shares")).alias("share"), "part")
    found = staged(visitors.union(residents).groupBy("label", "length", "cell", "share", "part").applyInPandas(_comparer(threshold), "a long, b long, n long"))

    counts = found.groupBy("a").agg(F.sum("n").alias("n"))
    alike = usable.join(distinct.select("label", "embedding", "first", "copies"), ["label", "embedding"]).select("vec_id", "first", "copies")
    linked = alike.join(counts.withColumnRenamed("a", "first"), "first", "left")
    grouped = components(found.select("a", "b")).select(F.col("node").alias("first"), "component")
    linked = linked.join(grouped, "first", "left").select(
        "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id")
    )
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id")).union(single)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _placer(index: MultiIndex, length: int):
    """A row for each cell that a vector visits; that of its own cell, the first, lists them all.

    Vectors of another length than the index's share one cell.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for own, part in batch.groupby(batch["length"] == length):
                vectors = [np.asarray(v, np.float64) for v in part["embedding"]]
                cells = index.cells(_unit(np.vstack(vectors))) if own else np.zeros((len(part), 1), np.int32)
                rows = part.loc[part.index.repeat(cells.shape[1]), ["label", "length", "first", "copies"]]
                repeated = np.repeat(np.arange(len(part)), cells.shape[1])
                at_home = np.arange(len(repeated)) % cells.shape[1] == 0
                yield rows.assign(cell=cells.ravel(), home=cells[repeated, 0], visited=[cells[i] if first else None for i, first in zip(repeated, at_home)], embedding=[vectors[i].tobytes() for i in repeated])[["label", "length", "cell", "home", "visited", "first", "copies", "embedding"]]

    return run


def _comparer(threshold: float):
    """Links between the visitors and residents of one cell, as sums and a spanning forest.

    A pair whose vectors visit each other's cells meets twice and counts in the
    cell with the larger number. Rows ``(a, a, n)`` add ``n`` links to ``a``;
    the rest connect the linked vectors.
    """

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        here, there = rows[~rows["resident"]].reset_index(drop=True), rows[rows["resident"]].reset_index(drop=True)
        if not len(here) or not len(there):
            return pd.DataFrame({"a": [], "b": [], "n": []}, dtype="int64")
        cell = int(rows["cell"].iloc[0])
        x, y = (np.frombuffer(b"".join(s["embedding"]), np.float64).reshape(len(s), -1) for s in (here, there))
        close = _unit(x) @ _unit(y).T >= threshold
        homes, at = np.unique(here["home"].to_numpy(), return_inverse=True)
        visited = np.vstack(there["visited"].to_numpy())
        mutual = np.stack([(visited == h).any(axis=1) for h in homes])
        close &= ~(mutual & (homes > cell)[:, None])[at]
        a, b = here["first"].to_numpy(), there["first"].to_numpy()
        inside = (here["home"] == cell).to_numpy()
        close[inside] &= a[inside][:, None] < b
        mass_a, mass_b = here["copies"].to_numpy(), there["copies"].to_numpy()
        per_a, per_b = close @ mass_b, mass_a @ close
        forest = _forest(close)
        ends = np.concatenate((a[per_a > 0], b[per_b > 0]))
        return pd.DataFrame({
            "a": np.concatenate((ends, a[forest[0]])),
            "b": np.concatenate((ends, b[forest[1]])),
            "n": np.concatenate((per_a[per_a > 0], per_b[per_b > 0], np.zeros(len(forest[0]), np.int64))),
        })

    return run


def _forest(close: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row, column) of ``close`` that connect what all of its pairs connect, fewer than rows and columns."""
    rows, columns = [], []
    new_rows, new_columns = close.any(axis=1), close.any(axis=0)
    while new_rows.any():
        edge = [int(new_rows.argmax())]
        new_rows[edge] = False
        while edge:
            i = edge.pop()
            for j in np.flatnonzero(close[i] & new_columns):
                new_columns[j] = False
                rows.append(i)
                columns.append(j)
                more = np.flatnonzero(close[:, j] & new_rows)
                new_rows[more] = False
                rows += more.tolist()
                columns += [j] * len(more)
                edge += more.tolist()
    return np.array(rows, np.int64), np.array(columns, np.int64)
