"""Result tables that a stream keeps up to date, rewriting only the part that a batch changes."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.sources.storage import existing

_VERSION = re.compile(r"/v=(\d+)(?:/bucket=(\d+))?")


class BucketedTable:
    """A table with a row for each entity, or other ``keys``: ``<root>/v=<version>/bucket=<b>``.

    Rows are dealt into buckets by a hash of their keys. A version holds whole buckets,
    and only those that changed, so the table is the newest copy of every bucket.
    Version ``n`` is built from earlier ones alone and replaces what an interrupted
    attempt left, so a batch that runs again gives the same table.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, buckets: int = 64, keys: tuple[str, ...] = ("entity_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.buckets = buckets
        self.keys = keys

    def bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")

    def versions(self) -> list[int]:
        """Complete versions: those whose folder has the mark of a finished write."""
        return sorted(int(_VERSION.search(path)[1]) for path, _ in existing(self.spark, f"{self.root}/v=*/_SUCCESS"))

    def read(self, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
        """The rows of ``buckets`` (all by default) as they were before a version (now by default)."""
        done = {v for v in self.versions() if before is None or v < before}
        newest: dict[int, tuple[int, str]] = {}
        for path, _ in existing(self.spark, f"{self.root}/v=*/bucket=*") if done else []:
            version, bucket = map(int, _VERSION.search(path).groups())
            if version in done and (buckets is None or bucket in buckets):
                newest[bucket] = max(newest.get(bucket, (-1, "")), (version, path))
        if not newest:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(path for _, path in newest.values()))

    def update(self, changes: DataFrame, merge: list[Column], version: int) -> None:
        """Write ``version``: the buckets of ``changes``, each row joined with its changes and turned into ``merge``.

        In ``merge``, ``old`` and ``new`` name the two rows; either may be missing.
        """
        touched = [r[0] for r in changes.select(self.bucket()).distinct().collect()]
        joined = self.read(version, touched).alias("old").join(changes.alias("new"), list(self.keys), "full_outer")
        joined.select(*self.keys, *merge).withColumn("bucket", self.bucket()).write.mode("overwrite").partitionBy("bucket").parquet(f"{self.root}/v={version}")
