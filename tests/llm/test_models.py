"""Token counts, language, toxicity, the mix and the whole pipeline."""

import os
import random
from collections import Counter

import pytest
from corpus import ODD_TEXTS, frame, prose
from pyspark.sql import functions as F

import corpus_pipeline
from rollcall.llm import jobs, language, mixing, tokens, toxicity


def best_segmentation(word, scores, byte_score):
    """Plain dynamic programming over one word."""
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        n = len(word[end - 1].encode())
        options = [(best[end - 1][0] + n * byte_score, best[end - 1][1] - n)]
        options += [(best[a][0] + scores[word[a:end]], best[a][1] - 1) for a in range(end) if word[a:end] in scores]
        best.append(max(options))
    return -best[-1][1]


def test_trie_counts_equal_plain_dynamic_programming():
    rng = random.Random(1)
    scores = {"".join(rng.choices("abc", k=rng.randrange(1, 5))): -rng.random() * 5 for _ in range(40)}
    trie = tokens.PrefixTrie(scores, max_nodes=50)
    for _ in range(400):
        words = ["".join(rng.choices("abcdé", k=rng.randrange(1, 12))) for _ in range(3)]
        assert trie.count(words) == sum(best_segmentation(w, scores, trie.byte_score) for w in words)


def test_token_counts_of_odd_texts(spark):
    scores = tokens.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in tokens.token_counts(frame(spark, [*ODD_TEXTS, "the the"]), scores).collect()}
    assert got[0] == got[1] == got[2] == (0, 0)
    assert got[len(ODD_TEXTS)] == (2, 2)
    assert got[6][0] == 20_000
    assert tokens.token_counts(frame(spark, []), scores).count() == 0


def test_languages_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    held = [r for r in jobs.languages(spark, root).collect() if r.held_out]
    assert len(held) > 3000
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) > 0.98 * len(held)
    assert sum(r.accepted for r in held) > 0.995 * len(held)


def test_language_of_odd_texts(spark):
    model = language.train(["the cat sat on the mat with that hat"] * 20 + ["der hund und die katze sind nicht hier"] * 20, ["en"] * 20 + ["de"] * 20)
    rows = language.identify(frame(spark, [*ODD_TEXTS, "12 .!", "the hat"]), model).collect()
    assert [r.lang_pred for r in rows[:3]] == ["und"] * 3 and rows[-2].lang_pred == "und" and rows[-2].score == 0
    assert rows[-1].lang_pred == "en" and all(0 <= r.score <= 1 for r in rows)
    nothing = language.fit(frame(spark, ["a"], lang=[None]))
    assert language.identify(frame(spark, ["a"]), nothing).first().lang_pred == "und"


def test_toxicity_of_held_out_documents(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    rows = jobs.toxicity_scores(spark, root).collect()
    held = [(r.predicted, truth[r.doc_id]) for r in rows if r.held_out and r.doc_id in truth]
    hits = sum(p == t == 1 for p, t in held)
    assert hits > 0.75 * sum(t for _, t in held) and hits > 0.85 * sum(p for p, _ in held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)


def test_toxicity_with_labels_of_one_kind_or_none(spark):
    docs = frame(spark, [*ODD_TEXTS, "you idiot"], toxic=[0] * 10)
    assert {r.score for r in toxicity.score(docs, docs).collect()} == {0.0}
    assert toxicity.score(docs, docs.limit(0)).count() == 10
    assert toxicity.score(docs.limit(0), docs).count() == 0


@pytest.mark.parametrize("sizes,weights", [([100, 100, 100], [5, 2, 1]), ([1, 100, 100], [5, 2, 1]), ([0, 0, 7], [5, 2, 1]), ([1, 1, 1000], [5, 5, 1]), ([], [])])
def test_targets_share_everything_and_stay_below_the_cap(sizes, weights):
    got = mixing.target_sizes(sizes, weights)
    assert sum(got) == pytest.approx(sum(sizes))
    assert all(t <= 3 * n + 1e-9 for t, n in zip(got, sizes))
    free = [t / w for t, w, n in zip(got, weights, sizes) if t < 3 * n - 1e-9]
    assert free == pytest.approx([free[0]] * len(free) if free else [])


@pytest.mark.parametrize("n", [1, 2, 11, 1000])
def test_blocks_are_permuted_without_a_pattern(spark, n):
    got = [r[0] for r in spark.range(n).select("id", mixing._permuted(F.col("id"), F.lit(n), F.lit(7)).alias("at")).orderBy("id").select("at").collect()]
    assert sorted(got) == list(range(n))
    if n == 1000:
        steps = Counter((b - a) % n for a, b in zip(got, got[1:]))
        assert max(steps.values()) < 10


def test_rows_without_ids_have_places_of_their_own(spark):
    docs = spark.range(12_000).selectExpr("cast(null as long) as doc_id", "concat('w', id) as text", "'a' as source")
    rows = mixing.plan_mix(docs).documents
    assert rows.select("start").distinct().count() == 12_000
    assert rows.filter("start >= 12000 or start < 0").isEmpty()


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(300)) for _ in range(400)] + ODD_TEXTS
    sources = [rng.choice(["b", "a", "a", "a", "é", None]) for _ in texts]
    docs = frame(spark, texts, source=sources)
    rows = mixing.taken_words(mixing.plan_mix(docs, block_words=16)).collect()
    assert len(rows) == len(texts)
    by_source = {}
    for r in rows:
        assert r["size"] == len((texts[r.doc_id] or "").encode().split())
        assert 0 <= r.taken <= 3 * r["size"]
        by_source.setdefault(sources[r.doc_id], []).append(r)
    for own in by_source.values():
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert own[0].source_size == sum(r["size"] for r in own)
    again = mixing.taken_words(mixing.plan_mix(docs.repartition(7), block_words=16)).collect()
    assert sorted(rows) == sorted(again)


def test_mixed_texts_hold_the_words_of_the_plan(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.randrange(200)) for _ in range(60)]
    docs = frame(spark, texts, source=["a", "b"] * 30)
    mix = mixing.plan_mix(docs, block_words=32)
    rows = mixing.mixed_texts(docs, mix).collect()
    assert all(len(r.text.split()) == r.n_words <= 32 for r in rows)
    assert sum(r.n_words for r in rows) == sum(r.taken for r in mixing.taken_words(mix).collect())
    whole = [" ".join(t.split()) for t in texts]
    for r in rows:
        if len(r.doc_ids) == 1:
            assert r.text in whole[r.doc_ids[0]]


def test_mixed_texts_keep_their_white_space(spark):
    texts = ["  def f(x):\n\tif x:\n\t\treturn 1\n\n    return  2", "- one\n- two\n\n| a | b |\r\n", "last words"]
    docs = frame(spark, texts, source=["s"] * 3)
    whole = mixing.mixed_texts(docs, mixing.plan_mix(docs)).first()
    assert whole.text == "".join(texts[i] + "\n" * (k < 2 and i != 1) for k, i in enumerate(whole.doc_ids))
    blocks = mixing.mixed_texts(docs, mixing.plan_mix(docs, block_words=3)).collect()
    assert all(r.text in texts[r.doc_ids[0]] for r in blocks if len(r.doc_ids) == 1)
    assert all(len(r.text.split()) == r.n_words for r in blocks)


def test_a_source_of_few_words_comes_near_its_target(spark):
    docs = frame(spark, ["x1 x2 x3 x4 x5", *("y z " * 50 for _ in range(100))], source=["a"] + ["b"] * 100)
    row = next(r for r in mixing.taken_words(mixing.plan_mix(docs)).collect() if r.doc_id == 0)
    assert row.target == 15 and row.taken in (10, 15)


def test_mixed_texts_of_repeated_rows_and_null_ids(spark):
    docs = frame(spark, ["a b c", "d e f g"], source=["s", None])
    docs = docs.union(docs).union(docs.selectExpr("cast(null as long)", *docs.columns[1:])).union(docs.selectExpr("0L", *docs.columns[1:]))
    mix = mixing.plan_mix(docs, block_words=2)
    rows = mixing.mixed_texts(docs, mix).collect()
    assert all(len(r.text.split()) == r.n_words <= 2 for r in rows)
    assert sum(r.n_words for r in rows) == sum(r.taken for r in mixing.taken_words(mix).collect()) > 0


@pytest.mark.parametrize("table", ["no rows", "one row", "blank"])
def test_mix_of_tiny_tables(spark, table):
    docs = frame(spark, {"no rows": [], "one row": ["a b c"], "blank": [None, ""]}[table], source=["s", None])
    mix = mixing.plan_mix(docs)
    assert sum(r.taken for r in mixing.taken_words(mix).collect()) == (3 if table == "one row" else 0)
    assert mixing.mixed_texts(docs, mix).count() == (table == "one row")


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(9)
    texts = [prose(rng, 50) for _ in range(4)]
    docs = frame(spark, [*texts, texts[0], texts[1] + " more", None, None])
    no_id = docs.filter("doc_id < 2").selectExpr("cast(null as long)", *docs.columns[1:])
    kept = corpus_pipeline.one_of_each_group(spark, docs.union(docs.filter("doc_id in (2, 4, 6)")).union(no_id), "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [(False, i) for i in (0, 1, 2, 3, 6, 6, 7)]


def test_rows_with_missing_or_repeated_ids_are_judged_by_their_texts(spark, tmp_path):
    rng = random.Random(10)
    a, b, c, item = (prose(rng, 40) for _ in range(4))
    docs = spark.createDataFrame([(None, a), (None, a), (None, f"{b} {item}"), (7, b), (7, c), (7, f"{c} {a} {item}")], "doc_id long, text string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert sorted(r.text for r in kept.collect()) == sorted([a, b, c, f"{b} {item}", f"{c} {a} {item}"])
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmarks(spark, docs, str(tmp_path))
    assert sorted(r.text for r in clean.collect()) == sorted([a, a, b, c])


def test_pipeline_stages_keep_clean_documents(spark, data_root):
    root = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, root).cache()
        assert after.columns == docs.columns
        assert 0.6 * before < after.count() <= before
        docs, before = after, after.count()
    before = set(os.listdir(spark.conf.get("spark.checkpoint.dir")))
    mix = corpus_pipeline.run(spark, root)
    assert mix.columns == ["shard", "slot", "source", "n_words", "doc_ids", "text"]
    assert mix.count()
    left = {name for name in os.listdir(spark.conf.get("spark.checkpoint.dir")) if name.startswith("staged-")} - before
    assert left == {mix.inputFiles()[0].rsplit("/", 2)[-2]}
