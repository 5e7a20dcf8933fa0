"""Helpers that several text operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.sources.storage import shared_dir

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "array<long>": pa.list_(pa.int64()),
    "array<string>": pa.list_(pa.string()),
}


class Scratch:
    """Remembers the tables that ``staged`` writes inside its ``with`` block, to delete them when nothing needs them."""

    #: The blocks that are open now, the innermost last.
    entered: list[Scratch] = []

    def __init__(self):
        self.paths: list[str] = []

    def __enter__(self) -> Scratch:
        Scratch.entered.append(self)
        return self

    def __exit__(self, *error) -> None:
        Scratch.entered.remove(self)

    def clear(self, needed: DataFrame) -> None:
        """Deletes its tables, but for those that ``needed`` reads."""
        spark = needed.sparkSession
        read = {file.rsplit("/", 2)[-2] for file in needed.inputFiles()} if self.paths else set()
        for path in [p for p in self.paths if p.rsplit("/", 1)[-1] not in read]:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.paths.remove(path)


def staged(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared folder, and read back.

    Several readers then scan the files instead of repeating the work, and a lost
    executor's share is redone from them. The table stays unless a ``Scratch`` clears it.
    """
    path = f"{shared_dir(df.sparkSession).rstrip('/')}/staged-{uuid.uuid4().hex}"
    if Scratch.entered:
        Scratch.entered[-1].paths.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``, which bounds the memory that a task's Python objects take."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def per_text(docs: DataFrame, measure: Callable[[list[str]], Iterable], columns: dict[str, str]) -> DataFrame:
    """``doc_id`` and new ``columns`` (name: type) for every row, in one pass over the texts.

    ``measure`` gets a batch of texts (NULL as the empty text) and returns the
    values of each column. There is no shuffle, and memory is bound by the batch.
    """
    types = [ARROW_TYPES[t] for t in columns.values()]
    names = ["doc_id", *columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            values = measure([t or "" for t in batch.column(1).to_pylist()])
            arrays = [pa.array(v, type=t) for v, t in zip(values, types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=names)

    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, f"doc_id long, {schema}")


def keep_texts(docs: DataFrame, wanted: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows of ``docs``, with all of their columns, whose text is ``wanted``."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            yield batch.filter(pa.array(wanted([t or "" for t in batch.column(at).to_pylist()]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def change_texts(docs: DataFrame, change: Callable[[list[str]], list[str]]) -> DataFrame:
    """``docs`` with changed texts; a NULL text stays NULL."""
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = batch.column(at).to_pylist()
            changed = [new if old is not None else None for old, new in zip(texts, change([t or "" for t in texts]))]
            yield batch.set_column(at, batch.schema.field(at), pa.array(changed, batch.schema.field(at).type))

    return docs.mapInArrow(run, docs.schema)


#: Slots of the filter in ``likely``: 2 MB of bits, at any size of the tables.
FILTER_SLOTS = 1 << 24


def likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``doc_id`` is not among ``ids``; all others stay.

    Put before a join on ``doc_id`` that needs few of the rows, so that it shuffles
    few texts. Each id sets one bit, and the bits are broadcast in groups of 64.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_SLOTS))
    bits = ids.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("group")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits"))
    found = rows.withColumn("slot", slot).join(F.broadcast(bits), F.floor(F.col("slot") / 64) == F.col("group"))
    return found.filter(F.getbit("bits", (F.col("slot") % 64).cast("int")) == 1).select(rows.columns)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``: ``node`` and the smallest node it reaches, ``component``.

    Alternates the large-star and small-star steps until the links form stars.
    Each step is an aggregation and a join, which Spark can split for a node with
    many links, and each result is written to the shared folder. A node without
    links to others has no row.
    """
    links = staged(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = staged(small.union(lowest).distinct())
