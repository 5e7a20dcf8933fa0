"""Ranked search against a plain scoring of every document."""

import math
import os
import random
import re
from collections import Counter

import pytest
from corpus import ODD_TEXTS, frame, prose

from rollcall.llm import ranking


def plain_terms(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranks(docs, items, most=10):
    counted = [(doc_id, Counter(plain_terms(text))) for doc_id, text in docs]
    counted = [(d, c, sum(c.values())) for d, c in counted if c]
    n_docs, total = len(counted), sum(n for _, _, n in counted)
    holding = Counter(t for _, c, _ in counted for t in c)
    rows = []
    for item_id, text in items:
        scores = []
        for doc_id, c, n in counted:
            m, score = 10 + 90 * n * n_docs // total, 0
            for t in set(plain_terms(text)) & set(c):
                score += math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0:
                scores.append((-score, doc_id))
        rows += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(rows)


def ranks(found):
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("cells", [1, 6_000_000])
def test_ranks_match_a_plain_scoring(spark, monkeypatch, cells):
    monkeypatch.setattr(ranking, "PART_CELLS", cells)
    rng = random.Random(8)
    # made-up texts, with copies that tie and one word that most of them share
    texts = [*ODD_TEXTS, *("the " + prose(rng, rng.randrange(1, 60), 300) for _ in range(400))]
    texts += texts[20:60] + ["The-same_ WORDS, again"] * 15
    items = [(1, "the w1 w2 w3 w4 W5"), (2, texts[50]), (3, "words AGAIN"), (4, "none of these stand anywhere else"), (5, ""), (6, None), (7, "İK \U0001f600")]
    found = ranking.search(frame(spark, texts), spark.createDataFrame([(*i, "clash") for i in items], "item_id long, text string, score string"))
    assert ranks(found) == plain_ranks(enumerate(texts), items)


def test_missing_and_repeated_ids_and_many_blocks(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "a c"), (None, "a"), (3, "c d")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (1, "d"), (None, "a"), (2, "c")], "item_id long, text string")
    want = plain_ranks([(1, "a b"), (1, "a b"), (2, "a c"), (3, "c d")], [(1, "b d"), (2, "c")])
    assert ranks(ranking.search(docs, items)) == ranks(ranking.search(docs, items, block_rows=1)) == want
    assert ranks(ranking.search(docs.limit(0), items)) == ranks(ranking.search(docs, items.limit(0))) == []


def test_given_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    rows = docs.select("doc_id", "text").collect()
    by_item = {}
    for r in items.collect():
        by_item[r.item_id] = f"{by_item.get(r.item_id, '')} {r.text or ''}"
    want = plain_ranks([(r.doc_id, r.text) for r in rows if r.doc_id is not None], [i for i in by_item.items() if i[0] is not None])
    assert ranks(ranking.search(docs, items)) == want
