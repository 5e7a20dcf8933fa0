"""Language identification: averaged hashed subword embeddings and a linear softmax."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import keep_texts, per_text

#: The answer for a text without letters.
UNKNOWN = "und"
BUCKETS = 1 << 15
CHUNK = 1 << 20


def _subwords(text: str) -> np.ndarray:
    """Buckets of the text's character pairs and triples. ASCII characters other than letters count as spaces."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)])).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(2654435761) + codes[1:] * np.uint32(2246822519)
    triples = pairs[:-1] * np.uint32(3266489917) + codes[2:] * np.uint32(668265263)
    return (np.concatenate((pairs, triples)) >> np.uint32(17)).astype(np.int32)


@dataclass
class LanguageModel:
    """Scores of each bucket for each language (embeddings times output weights), and the calibration."""

    languages: list[str]
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def logits(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for start in range(0, len(text), CHUNK):  # bounds memory for very long texts
            buckets = _subwords(text[start : start + CHUNK])
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def predict(self, text: str) -> tuple[str, float]:
        """The likeliest language and its calibrated probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        p = _softmax(self.logits(text) / self.temperature)
        best = int(p.argmax())
        return self.languages[best], float(p[best])


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], dim: int = 16, epochs: int = 6, rate: float = 0.5, keep: float = 0.999, seed: int = 7) -> LanguageModel:
    """Fits embeddings and output weights by stochastic gradient descent, then calibrates on a fifth held back.

    The temperature minimises the loss on the held-back texts. The rejection
    threshold keeps the share ``keep`` of those rightly named, and is at most 0.5.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32), np.zeros(0))
    rng = np.random.default_rng(seed)
    place = {name: i for i, name in enumerate(languages)}
    target = np.array([place[x] for x in labels])
    order = rng.permutation(len(texts))
    held, used = order[: len(texts) // 5], order[len(texts) // 5 :]
    embed = rng.normal(0, 0.1, (BUCKETS, dim)).astype(np.float32)
    out, bias = rng.normal(0, 0.1, (dim, len(languages))), np.zeros(len(languages))
    counted = {i: np.unique(_subwords(texts[i]), return_counts=True) for i in used}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(used):
            buckets, n = counted[i]
            share = (n / n.sum()).astype(np.float32)
            mean = share @ embed[buckets]
            error = _softmax(mean @ out + bias)
            error[target[i]] -= 1
            back = out @ error
            out -= step * np.outer(mean, error)
            bias -= 0.1 * step * error
            # each bucket moves by its share of the text; the factor makes up for the small shares
            embed[buckets] -= (20 * step * share[:, None] * back).astype(np.float32)
    model = LanguageModel(languages, (embed @ out).astype(np.float32), bias)
    if len(held):
        logits = np.array([model.logits(texts[i]) for i in held])
        right = np.arange(len(held)), target[held]
        grid = np.geomspace(0.05, 5, 30)
        model.temperature = float(min(grid, key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-12).mean()))
        p = _softmax(logits / model.temperature)
        sure = p.max(axis=1)[p.argmax(axis=1) == target[held]]
        model.threshold = float(min(0.5, np.quantile(sure, 1 - keep))) if len(sure) else 0.0
    return model


def fit(labelled: DataFrame, max_rows: int = 4000) -> LanguageModel:
    """Trains on at most about ``max_rows`` rows with ``text`` and non-NULL ``lang``, as many of each language as there are."""
    rows = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").filter("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train([], [])
    quota = max_rows / len(counts)
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, min(1.0, quota / n)).otherwise(share)
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("language")), F.lit(1_000_000)) < share * 1_000_000
    sample = rows.filter(drawn).collect()
    sample.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"], r["text"]))
    return train([r["text"] for r in sample], [r["lang"] for r in sample])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every document: ``doc_id, lang_pred, score, accepted``.

    ``lang_pred`` is ``und`` with score 0 where the text is NULL or has no letter.
    ``accepted`` is false for those, and where the calibrated probability of the
    likeliest language is below the model's threshold.
    """

    def measure(texts: list[str]):
        found = [model.predict(t) for t in texts]
        return [x for x, _ in found], [p for _, p in found], [x != UNKNOWN and p >= model.threshold for x, p in found]

    return per_text(docs, measure, {"lang_pred": "string", "score": "double", "accepted": "boolean"})


def accepted(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language the model accepts, with all of their columns."""

    def wanted(texts: list[str]) -> list[bool]:
        return [name != UNKNOWN and p >= model.threshold for name, p in map(model.predict, texts)]

    return keep_texts(docs, wanted)


def fold(remainder: int, of: int) -> Column:
    """Whether ``crc32`` of ``doc_id`` as text leaves ``remainder`` when divided by ``of``; false for a NULL id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % of == remainder, F.lit(False))
