"""Mixing sources to target weights, in DataFrame operations only.

The words of each source form one stream, packed into blocks of a fixed length.
Each output shard draws how many of its slots go to each source. The slots of a
source are numbered through and mapped to its blocks by a pseudorandom
permutation for each pass over the source, so no block repeats before all others
were used.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollcall.llm.common import staged

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it, and before it at the start of a text.
SPACED_WORD = r"(?:\A[\x20\x09-\x0D]+)?" + WORD + r"[\x20\x09-\x0D]*"
#: Documents of a source that one task numbers through.
STREAM_ROWS = 5_000
#: Stands for a NULL id in joins.
NO_ID = -(2**63)
#: Steps of a permutation. Two neighbours stay neighbours with a chance of about 2 to the power of minus this.
SWAPS = 24


class Mix(NamedTuple):
    """What a mix is made of.

    sources: ``s, source, source_size, target``, a row for each source.
    documents: ``row, doc_id, digest, s, size, start``, the place of each row in its source's stream of words.
    slots: ``shard, slot, s, block``, the block that fills each slot of the output.
    """

    sources: DataFrame
    documents: DataFrame
    slots: DataFrame
    block_words: int


def target_sizes(sizes: list[int], weights: list[float], most: float = 3.0) -> list[float]:
    """Targets in proportion to ``weights`` that add up to all sizes, none above ``most`` times its size.

    What a capped source leaves is shared out again by weight until none is above its cap.
    """
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        weight = sum(weights[i] for i in open_)
        share = {i: left * weights[i] / weight for i in open_}
        above = {i for i in open_ if share[i] > most * sizes[i]}
        for i in above or open_:
            targets[i] = float(most * sizes[i]) if above else share[i]
            left -= targets[i]
        open_ = open_ - above if above else set()
    return targets


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), repeats: int = 3, block_words: int = 64, shard_slots: int = 10_000, seed: int = 17) -> Mix:
    """Plans a mix of ``docs`` (``doc_id, text, source``) with as many words as they have.

    Sources in code point order, NULL last, weigh ``weights`` in turn. Texts count in
    words split at ASCII white space; a NULL or blank text has none and is never
    taken. Each row counts, repeated ones too. No source is used more than
    ``repeats`` times over. The same rows give the same mix again. The list of
    sources must fit on the driver.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), size.alias("size"), F.xxhash64("text").alias("digest")))
    totals = sorted(((r["source"], r["size"], r["n"]) for r in rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()), key=lambda r: (r[0] is None, r[0]))
    targets = target_sizes([n for _, n, _ in totals], [weights[i % len(weights)] for i in range(len(totals))], repeats)
    spark = docs.sparkSession
    known = [(i, source, n, target, -(-n // block_words)) for i, ((source, n, _), target) in enumerate(zip(totals, targets))]
    # blocks of a short source hold fewer words, so it needs more slots for its target
    wanted = [target * blocks / n if n else 0.0 for _, _, n, target, blocks in known]
    sources = spark.createDataFrame(known, "s int, source string, source_size long, target double, blocks long")

    parts = max(1, -(-sum(n for _, _, n in totals) // STREAM_ROWS))
    placed = rows.join(F.broadcast(sources.select("s", F.col("source").alias("name"))), F.col("source").eqNullSafe(F.col("name")))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(parts)))  # rows without an id are spread by their texts
    starts = placed.groupBy("s", "part").agg(F.sum("size").alias("words"))
    starts = starts.select("s", "part", F.coalesce(F.sum("words").over(Window.partitionBy("s").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("first"))
    order = Window.partitionBy("s", "part").orderBy("doc_id", "digest", "row").rowsBetween(Window.unboundedPreceding, -1)
    documents = placed.withColumn("before", F.coalesce(F.sum("size").over(order), F.lit(0))).join(starts, ["s", "part"]).select("row", "doc_id", "digest", "s", "size", (F.col("first") + F.col("before")).alias("start"))

    return Mix(sources, documents, _slots(sources, wanted, repeats, shard_slots, seed), block_words)


def _slots(sources: DataFrame, wanted: list[float], repeats: int, shard_slots: int, seed: int) -> DataFrame:
    """Source and block of every slot; ``wanted`` is how many slots each source should get.

    A shard's slots draw their sources from evenly spread random points (a stratified
    draw), so that every shard comes near the targets. Independent draws would scatter.
    """
    total = sum(wanted)
    n_slots = round(total)
    slots = sources.sparkSession.range(n_slots).select(F.floor(F.col("id") / shard_slots).alias("shard"), (F.col("id") % shard_slots).alias("slot"))
    in_shard = F.least(F.lit(shard_slots).cast("long"), F.lit(n_slots).cast("long") - F.col("shard") * shard_slots)
    point = (F.col("slot") + _uniform("shard", "slot", F.lit(seed))) / in_shard
    bounds, reached = [], 0.0
    for n in wanted[:-1]:
        reached += n
        bounds.append(F.lit(reached / total if total else 1.0))
    drawn = F.size(F.filter(F.array(*bounds), lambda b: b <= F.col("point"))) if bounds else F.lit(0)
    slots = slots.withColumn("point", point).select("shard", "slot", drawn.cast("int").alias("s"))

    counts = slots.groupBy("s", "shard").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("s").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("s", "shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    number = F.row_number().over(Window.partitionBy("s", "shard").orderBy("slot")) - 1
    numbered = slots.withColumn("number", number).join(counts, ["s", "shard"]).withColumn("number", F.col("number") + F.col("earlier"))
    numbered = numbered.join(F.broadcast(sources.select("s", "blocks")), "s").filter(F.col("number") < repeats * F.col("blocks"))
    turn = F.floor(F.col("number") / F.col("blocks"))
    return numbered.select("shard", "slot", "s", _permuted(F.col("number") % F.col("blocks"), F.col("blocks"), F.xxhash64("s", turn, F.lit(seed))).alias("block"))


def _uniform(*columns) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 30)) / float(1 << 30)


def _permuted(index: Column, n: Column, key: Column) -> Column:
    """A pseudorandom permutation of 0 to ``n - 1``, picked by ``key``.

    Each step of this swap-or-not shuffle pairs all numbers off by their sum, and a random bit of
    each pair says whether its two numbers change places. It suits any ``n``.
    """

    def swap(at: Column, step: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, step) % n - at, n)
        return F.when(F.xxhash64(key, step, F.greatest(at, partner)) % 2 == 0, at).otherwise(partner)

    return F.aggregate(F.sequence(F.lit(1), F.lit(SWAPS)), index.cast("long"), swap)


def _pieces(mix: Mix) -> DataFrame:
    """The parts of documents in each block: ``row, doc_id, digest, s, block, first`` (word of the document), ``words``."""
    width = mix.block_words
    some = mix.documents.filter("size > 0")
    last = F.floor((F.col("start") + F.col("size") - 1) / width)
    cut = some.select("*", F.explode(F.sequence(F.floor(F.col("start") / width), last)).alias("block"))
    begin = F.greatest(F.col("start"), F.col("block") * width)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * width)
    return cut.select("row", "doc_id", "digest", "s", "block", (begin - F.col("start")).alias("first"), (end - begin).alias("words"))


def taken_words(mix: Mix) -> DataFrame:
    """How much of every document the mix takes: ``doc_id, size, source_size, target, taken``, repeats counted."""
    uses = mix.slots.groupBy("s", "block").agg(F.count("*").alias("uses"))
    taken = _pieces(mix).join(uses, ["s", "block"]).groupBy("row").agg(F.sum(F.col("words") * F.col("uses")).alias("taken"))
    counted = mix.documents.join(taken, "row", "left").join(F.broadcast(mix.sources), "s")
    return counted.select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """The mix itself, a row for each slot: ``shard, slot, source, n_words, doc_ids, text``.

    ``docs`` are the rows that the mix was planned for. Texts keep their white
    space; a line break parts documents that don't end in any. Rows that repeat an id, or have none, are told apart by their texts.
    """
    key = [F.coalesce(F.col("doc_id"), F.lit(NO_ID)).alias("key"), "digest"]
    used = mix.slots.select("s", "block").distinct()
    pieces = _pieces(mix).join(used, ["s", "block"], "left_semi").groupBy(*key).agg(F.collect_list(F.struct("doc_id", "s", "block", "first", "words")).alias("pieces"))
    words = F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))

    def cut(all_words: Column) -> Column:
        part = lambda p: F.struct(p["doc_id"].alias("doc_id"), p["s"].alias("s"), p["block"].alias("block"), p["first"].alias("first"), p["words"].alias("words"), F.array_join(F.slice(all_words, (p["first"] + 1).cast("int"), p["words"].cast("int")), "").alias("text"))
        return F.transform("pieces", part)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("digest")).filter("text is not null")
    # one of each set of equal rows; the join needs the same order, so this sorts and shuffles nothing more
    equal = Window.partitionBy("key", "digest").orderBy("key", "digest")
    texts = texts.select(*key, "text").withColumn("another", F.lag("key").over(equal)).filter("another is null").join(pieces, ["key", "digest"])
    # the outer transform binds the words once for all pieces of a document
    parts = texts.select(F.explode(F.flatten(F.transform(F.array(words), cut))).alias("p")).select("p.*")
    blocks = parts.groupBy("s", "block").agg(F.sort_array(F.collect_list(F.struct(F.col("first") == 0, "doc_id", "first", "text", "words"))).alias("parts"))
    open_end = lambda p, i: (i < F.size("parts") - 1) & ~p["text"].rlike(r"[\x20\x09-\x0D]\z")
    joined = F.array_join(F.transform("parts", lambda p, i: F.concat(p["text"], F.when(open_end(p, i), "\n").otherwise(""))), "")
    slots = mix.slots.join(blocks, ["s", "block"]).join(F.broadcast(mix.sources), "s")
    return slots.select(
        "shard", "slot", "source",
        F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["words"]).alias("n_words"),
        F.col("parts.doc_id").alias("doc_ids"),
        joined.alias("text"),
    )
