"""Made-up rows for the tests: random words, copies, and odd texts. None of it is real data."""

import random

from pyspark.sql import DataFrame, SparkSession

ODD_TEXTS = [None, "", " \t\n", "one", "A b c D e", "x" * 30_000, "word " * 20_000, "İK \U0001f600 \x00 ok", "same same same same same same"]


def prose(rng: random.Random, n: int, size: int = 400) -> str:
    return " ".join(f"w{rng.randrange(size)}" for _ in range(n))


def frame(spark: SparkSession, texts: list, **columns: list) -> DataFrame:
    """``doc_id, text`` and more columns, with two whose names clash with those of results."""
    names = ["doc_id", "text", *columns, "score", "n"]
    rows = [(i, t, *(c[i] for c in columns.values()), "clash", None) for i, t in enumerate(texts)]
    kinds = {"source": "string", "lang": "string", "toxic": "int"}
    schema = ", ".join(f"{n} {'long' if n == 'doc_id' else kinds.get(n, 'string')}" for n in names)
    return spark.createDataFrame(rows, schema)
