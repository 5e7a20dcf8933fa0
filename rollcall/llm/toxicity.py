"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The features measure how densely words of three lexicons stand: two short given
ones in English, and one learnt from labelled texts in any language.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import per_text, staged

#: Words that demean a person, and words of threat or disgust.
INSULTS = frozenset("bastard bitch clown coward creep cretin dumb dumbass fool freak idiot idiotic imbecile jerk liar loser moron moronic parasite pig psycho scum stupid trash vermin worthless".split())
HOSTILE = frozenset("crap damn despicable disgrace disgusting filth filthy fuck fucking garbage pathetic repulsive shit sucks ugly useless vile".split())
SECOND_PERSON = frozenset("you your yours yourself youre u ur".split())
#: Digits and signs that stand for letters in disguised words.
DISGUISE = str.maketrans("013457@$!", "oieastasi")

WORD = re.compile(r"[^\W_]+")
DISGUISED = re.compile(r"\b[A-Za-z]+[013457@$!*]+[A-Za-z]+\b")
CAPITALS = re.compile(r"\b[A-Z]{3,}\b")
EMPHASIS = re.compile(r"[!?]{2,}")

FEATURES = (
    "n_insults", "n_hostile", "n_learnt", "insult_density", "hostile_density", "learnt_density", "near_second_person", "second_person",
    "capital_words", "exclamations", "emphasis", "disguised", "disguised_insults", "log_words",
)


def features(text: str, learnt: frozenset[str] = frozenset(), reach: int = 6) -> list[float]:
    """The features of ``FEATURES``; densities are per word. All are 0 for a text without words."""
    words = WORD.findall(text.lower())
    n = len(words) or 1
    insults = [i for i, w in enumerate(words) if w in INSULTS]
    hostile = [i for i, w in enumerate(words) if w in HOSTILE]
    known = [i for i, w in enumerate(words) if w in learnt]
    near = sum(not SECOND_PERSON.isdisjoint(words[max(0, i - reach) : i + reach + 1]) for i in {*insults, *hostile, *known})
    disguised = DISGUISED.findall(text)
    plain = [w.translate(DISGUISE).replace("*", "").lower() for w in disguised]
    return [
        len(insults),
        len(hostile),
        len(known),
        len(insults) / n,
        len(hostile) / n,
        len(known) / n,
        near,
        sum(w in SECOND_PERSON for w in words) / n,
        len(CAPITALS.findall(text)) / n,
        text.count("!") / n,
        len(EMPHASIS.findall(text)) / n,
        len(disguised) / n,
        sum(w in INSULTS or w in HOSTILE for w in plain),
        len(words).bit_length(),
    ]


def learn_lexicon(texts: DataFrame, least: int = 4, odds: float = 30.0, most: int = 5000) -> frozenset[str]:
    """Words that mark toxic texts, from rows with ``text`` and ``toxic``.

    A word counts when at least ``least`` toxic texts have it and its odds of being in a toxic text, rather than another,
    are ``odds`` times those of a common word. The ``most`` frequent of these are kept.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))
    toxic = F.count(F.when(F.col("toxic") == 1, 1))
    totals = texts.agg(toxic.alias("toxic"), F.count("*").alias("n")).first()
    counted = texts.select("toxic", F.explode(words).alias("word")).groupBy("word").agg(toxic.alias("toxic"), F.count("*").alias("n"))
    ratio = (F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5) * ((totals["n"] - totals["toxic"] + 0.5) / (totals["toxic"] + 0.5))
    found = counted.filter((F.col("toxic") >= least) & (ratio >= odds)).orderBy(F.desc("toxic"), "word").limit(most)
    return frozenset(r["word"] for r in found.collect())


def featurize(docs: DataFrame, learnt: frozenset[str]) -> DataFrame:
    """``doc_id`` and the features of every text."""
    return per_text(docs, lambda texts: zip(*(features(t, learnt) for t in texts)) if texts else [[]] * len(FEATURES), dict.fromkeys(FEATURES, "double"))


def score(docs: DataFrame, labelled: DataFrame, max_rows: int = 24_000) -> DataFrame:
    """A calibrated probability of being toxic for every document: ``doc_id, score, predicted``.

    ``labelled`` holds ``doc_id`` and ``toxic`` (0 or 1) of documents to learn from. About
    ``max_rows`` of them at most are used: half for the lexicon, a quarter for the
    trees and a quarter for the calibration. Without labels of both kinds every
    score is the share of toxic labels, or 0. NULL and empty texts are scored as
    texts without words. ``predicted`` is 1 from a score of 0.5.
    """
    labels = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("double").alias("toxic")).filter("doc_id is not null and toxic in (0, 1)")
    found = labels.agg(F.count("*").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()
    if found["share"] in (0.0, 1.0):
        return _decided(docs.select(F.col("doc_id").cast("long").alias("doc_id")), F.lit(found["share"]))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxicity")), F.lit(4_000_000))
    drawn = labels.withColumn("draw", draw).filter(F.col("draw") < 4_000_000 * min(1.0, max_rows / found["n"]))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sample = staged(texts.join(F.broadcast(drawn), "doc_id"))  # at most about max_rows ids
    learnt = learn_lexicon(sample.filter("draw % 4 < 2"))

    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    rest = sample.filter("draw % 4 >= 2")
    rest = staged(featurize(rest, learnt).join(F.broadcast(rest.select("doc_id", "toxic", "draw")), "doc_id").coalesce(4))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=3, maxBins=64)
    model = trees.fit(vectors.transform(rest.filter("draw % 4 = 2")))

    def raw(frame: DataFrame) -> DataFrame:
        return model.transform(vectors.transform(frame)).withColumn("raw", vector_to_array("probability")[1])

    calibration = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="score").fit(raw(rest.filter("draw % 4 = 3")).select("raw", "toxic"))
    return _decided(calibration.transform(raw(featurize(docs, learnt)).select("doc_id", "raw")), F.col("score"))


def _decided(frame: DataFrame, probability) -> DataFrame:
    return frame.select("doc_id", probability.cast("double").alias("score"), (probability >= 0.5).cast("int").alias("predicted"))
