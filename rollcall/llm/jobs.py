"""Runnable jobs: each takes the session and the folder that holds ``documents.parquet`` and the other tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import contamination, embeddings, extraction, language, licenses, mixing, personal_data, ranking, secrets, shingles, tokens, toxicity


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Words and tokens of every document. ``tokenizers`` holds the vocabulary files and defaults to ``TOKENIZER_DIR``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return tokens.token_counts(_table(spark, root, "documents"), tokens.piece_scores(os.path.join(folder, "piece_bpe_32k.model")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out."""
    held_out = language.fold(0, 5)
    scored = toxicity.score(_table(spark, root, "documents"), _table(spark, root, "labels").filter(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents with a Jaccard similarity of at least 0.8 over runs of five words."""
    return shingles.near_duplicates(_table(spark, root, "documents"))


def mixture(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document a mix with weights 5, 2 and 1 for the sources in turn takes."""
    return mixing.taken_words(mixing.plan_mix(_table(spark, root, "documents")))


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, or a passage close to one."""
    return contamination.contaminated(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan(_table(spark, root, "documents"))


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.scan(_table(spark, root, "documents"))


def license_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.scan(_table(spark, root, "documents"))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learnt from two thirds of them."""
    docs, held_out = _table(spark, root, "documents"), language.fold(1, 3)
    found = language.identify(docs, language.fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of at least 0.93."""
    return embeddings.near_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extraction.extract(_table(spark, root, "pages"))


def best_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranking.search(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
