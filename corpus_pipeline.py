"""From raw documents to a training mix: each stage works on what the one before it kept.

``run(spark, root)`` applies ``STAGES`` to ``<root>/documents.parquet``. All stages but the
last return the columns of the documents. A stage's result must be written before the next
stage starts, which then deletes what the earlier one staged for it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import rollcall
from rollcall.llm import contamination, language, mixing, secrets, shingles
from rollcall.llm.common import Scratch, staged

# The package's functions travel with the tasks, so executors need not have it installed.
cloudpickle.register_pickle_by_value(rollcall)


#: What the latest stage staged. Its lazy result reads these tables until it is written.
_scratch = Scratch()


def _stage(work: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """``work`` as a stage: it first deletes tables of the stage before it, but for those that ``docs`` still reads."""

    @wraps(work)
    def stage(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
        _scratch.clear(docs)
        with _scratch:
            return work(spark, docs, root)

    return stage


@_stage
def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents without a letter, and those in no language that the labelled ones have."""
    return language.accepted(docs, language.fit(docs))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row in ``_row``, written so that it stays the same: ids may repeat or be missing."""
    return staged(docs.withColumn("_row", F.monotonically_increasing_id()))


@_stage
def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near duplicates: that with the smallest id, or any if none has one."""
    rows = _numbered(docs)
    groups = shingles.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "_row")).alias("least")
    kept = members.groupBy("component_id").agg(least).select("least._row")
    return rows.join(kept, "_row", "left_semi").select(docs.columns)


@_stage
def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    rows = _numbered(docs)
    found = contamination.contaminated(rows.select(F.col("_row").alias("doc_id"), "text"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return rows.join(found.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").select(docs.columns)


@_stage
def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces credentials in the texts; every document stays."""
    clean = secrets.redacted(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


@_stage
def training_mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The mix of the sources, in shards of equal blocks of text."""
    return mixing.mixed_texts(docs, mixing.plan_mix(docs))


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("mix", training_mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The training mix of ``<root>/documents.parquet``.

    Every stage's result is written before the next one starts. Only the last one stays in the shared folder.
    """
    docs, outputs = spark.read.parquet(f"{root}/documents.parquet"), Scratch()
    for _, stage in STAGES:
        with outputs:
            docs = staged(stage(spark, docs, root))
        outputs.clear(docs)
    _scratch.clear(docs)
    return docs
