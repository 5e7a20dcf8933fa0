"""Near-duplicate joins and passage search against brute force over all pairs."""

import math
import os
import random

import numpy as np
import pytest
from corpus import ODD_TEXTS, frame, prose

from rollcall.llm import contamination, embeddings, shingles


def components(ids, linked):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def word_runs(text):
    words = bytes(text or "", "utf-8").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force_duplicates(texts):
    sets = {i: word_runs(t) for i, t in texts.items()}
    with_run = {}
    for i, s in sets.items():
        for run in s:
            with_run.setdefault(run, []).append(i)
    pairs = {(a, b) for group in with_run.values() for a in group for b in group if a < b}
    linked = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {i: (len(sets[i]), c) for i, c in components(texts, linked).items()}


def near_copies(seed=1):
    rng = random.Random(seed)
    texts = [*ODD_TEXTS, "a b c", "A  B\nc", "a b c d"]
    shared = prose(rng, 60)
    for size in (7, 40, 200):
        base = prose(rng, size).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = f"v{rng.randrange(1000)}"
            texts.append(" ".join(copy))
    texts += [prose(rng, 100) + " " + shared for _ in range(40)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("task_shingles", [shingles.BLOCK_SHINGLES, 1500])
def test_near_duplicates_match_brute_force(spark, task_shingles):
    texts = near_copies()
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(frame(spark, texts), task_shingles=task_shingles).collect()}
    assert got == brute_force_duplicates(dict(enumerate(texts)))


def test_near_duplicates_of_given_tables(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(docs).collect()}
    assert got == brute_force_duplicates({r.doc_id: r.text for r in docs.collect()})


def test_token_group_matrix_bounds_every_overlap():
    rng = np.random.default_rng(0)
    sets = [np.unique(rng.integers(0, 300, rng.integers(1, 60))) for _ in range(100)]
    block = np.arange(100) // 7
    matrix = shingles._TokenGroupMatrix(sets, block)
    unions = [np.unique(np.concatenate([s for s, b in zip(sets, block) if b == k])) for k in range(block[-1] + 1)]
    for s in sets[:20]:
        assert matrix.overlaps(s).tolist() == [len(np.intersect1d(s, u)) for u in unions]


def test_near_duplicates_without_rows_or_ids(spark):
    docs = frame(spark, ["a b c d e f"] * 2)
    assert shingles.near_duplicates(docs.limit(0)).count() == 0
    no_id = docs.selectExpr("cast(null as long)", *docs.columns[1:])
    rows = shingles.near_duplicates(docs.union(docs).union(no_id)).collect()
    assert sorted((r.doc_id is None, r.component_id) for r in rows if r.doc_id is not None) == [(False, 0)] * 4
    assert [r.component_id for r in rows if r.doc_id is None] == [None, None]


def brute_force_vectors(rows, threshold):
    good = [(i, np.array(v, float) / np.linalg.norm(v), y) for i, v, y in rows if y is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    linked = [(a, b) for k, (a, x, y) in enumerate(good) for b, z, w in good[k + 1 :] if y == w and len(x) == len(z) and x @ z >= threshold]
    n = {i: 0 for i, _, _ in rows}
    for a, b in linked:
        n[a] += 1
        n[b] += 1
    group = components(n, linked)
    return {i: (n[i], group[i], group[i] == i) for i in n}


def test_cells_are_counted_as_they_are_visited():
    rng = np.random.default_rng(3)
    probes, partners = rng.normal(size=(2, 50, 8))
    index = embeddings.MultiIndex(rng.normal(size=(9, 4)), rng.normal(size=(7, 4)), 1)
    visited = index.cells(probes, 63)
    assert (embeddings._cells_up_to(index, probes, partners) == (visited == index.cells(partners, 1)).argmax(1) + 1).all()


def test_near_vectors_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = []
    for label in (0, 1, None):
        for _ in range(30):
            center = rng.normal(size=16)
            rows += [(center + rng.normal(size=16) * 0.05 * rng.integers(0, 3), label) for _ in range(6)]
    rows = [(i, [float(np.float32(x)) for x in v], y) for i, (v, y) in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [None] * 16, [math.nan] * 16, [math.inf] * 16, [1.0, 2.0], [2.0, 4.0], [1e-30] * 16, [1e30] * 16]
    rows += [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "'x' as cell", "1 as n")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.near_vectors(table, cell_vectors=20, recall=1.0).collect()}
    want = brute_force_vectors(rows, 0.93)
    assert got.keys() == want.keys()
    found, there = sum(n for n, _, _ in got.values()), sum(n for n, _, _ in want.values())
    assert 0.98 * there <= found <= there
    assert sum(got[i] == want[i] for i in want) >= 0.97 * len(want)
    assert embeddings.near_vectors(table.limit(0)).count() == 0
    repeated = table.filter("vec_id = 0").union(table.filter("vec_id = 1000").selectExpr("0L", *table.columns[1:]))
    assert [tuple(r) for r in embeddings.near_vectors(repeated).collect()] == [(0, 0, 0, True)] * 2


def test_a_cell_split_over_tasks_counts_every_link_once(spark):
    rng = np.random.default_rng(5)
    center = rng.normal(size=8)
    rows = [(i, (center + 0.01 * rng.normal(size=8)).tolist(), 1) for i in range(60)] + [(60 + i, center.tolist(), 1) for i in range(20)]
    before = embeddings.TASK_VECTORS
    try:
        embeddings.TASK_VECTORS = 7
        got = embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), cell_vectors=10).collect()
    finally:
        embeddings.TASK_VECTORS = before
    assert {(r.n_links, r.component_id) for r in got} == {(79, 0)}


def test_given_vectors_reach_the_wanted_recall(spark):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "embeddings.parquet"))
    got = {r.vec_id: r.n_links for r in embeddings.near_vectors(table, cell_vectors=100).collect()}
    want = brute_force_vectors([(r.vec_id, r.embedding, r.label) for r in table.collect()], 0.93)
    found, there = sum(got.values()), sum(n for n, _, _ in want.values())
    assert 0.98 * there <= found <= there


def plain_edit_distance(pattern, text):
    row = list(range(len(pattern) + 1))
    best = row[-1]
    for c in text:
        new = [0]
        for i, p in enumerate(pattern, 1):
            new.append(min(row[i - 1] + (p != c), row[i] + 1, new[-1] + 1))
        row = new
        best = min(best, row[-1])
    return best


def test_edit_distance_is_exact():
    rng = random.Random(2)
    for _ in range(300):
        a, b = (bytes(rng.choices(b"abc", k=rng.randrange(1, 90))) for _ in range(2))
        assert contamination.edit_distance_within(a, b)[0] == plain_edit_distance(a, b)


def test_benchmark_passages_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(3)
    # invented words, damaged on purpose
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9)))
    text = lambda n: " ".join(word() for _ in range(n))
    items = [text(rng.randrange(12, 60)) for _ in range(40)]

    def damaged(item, share):
        return "".join(rng.choice("xyz") if rng.random() < share else "" if rng.random() < share / 2 else c for c in item)

    exact = [text(50) + " " + i.upper().replace(" ", "\n ") + " " + text(30) for i in items]
    edited = [text(50) + " " + damaged(i, 0.04) + " " + text(30) for i in items]
    clean = [*ODD_TEXTS, *(text(100) for _ in range(60))]
    docs = frame(spark, exact + edited + clean)
    bench = spark.createDataFrame([*enumerate(items), (98, None), (99, ""), (None, items[0])], "item_id long, text string")
    rows = contamination.contaminated(docs, bench, block_rows=15).collect()
    found = {(r.doc_id, r.item_id): r.edits for r in rows}
    assert all(found[i, i] == 0 for i in range(40))
    assert sum((40 + i, i) in found for i in range(40)) >= 38
    assert all(d < 80 for d, _ in found) and len(found) == len(rows)
    assert contamination.contaminated(docs.limit(0), bench).count() == 0
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.1, 0.15, 0.2])
def test_copies_edited_throughout_are_found(spark, share):
    rng = random.Random(12)
    # invented words, damaged on purpose
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))

    def damaged(item):
        chars = list(item)
        for i in rng.sample(range(len(item)), int(share * len(item))):
            chars[i] = rng.choice(["", "z", chars[i] + "z"])
        return "".join(chars)

    items = [text(rng.randrange(5, 60)) for _ in range(300)]
    docs = frame(spark, [f"{text(30)} {damaged(i)} {text(30)}" for i in items])
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()}
    assert sum((i, i) in found for i in range(300)) >= 0.98 * 300


def test_exact_copies_of_short_items_and_without_spaces_are_found(spark, monkeypatch):
    items = ["水在什么温度下会沸腾", "どの惑星が太陽に一番近いですか", "น้ำเดือดที่อุณหภูมิเท่าไร", "2 + 2 = 4", "why?", "é", "the capital of peru"]
    docs = frame(spark, [f"今天老师问大家{i}然后我们回答了" for i in items] + ["今天老师问大家然后我们回答了", "same " * 3000])
    bench = spark.createDataFrame([*enumerate([*items, "same " * 20])], "item_id long, text string")
    monkeypatch.setattr(contamination, "MOST_HITS", 100)
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(docs, bench).collect() if not r.edits}
    assert found == {*((i, i) for i in range(len(items))), (len(items) + 1, len(items))}
