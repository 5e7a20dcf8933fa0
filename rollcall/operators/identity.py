"""Ids that belong together: one person under several ids, and households with nearly equal addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.sources.storage import written

#: Characters by which two addresses of a household may differ.
MOST_EDITS = 2


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``(a, b)``; the component is its smallest node.

    Each round hangs all larger neighbours of a node on its smallest one, and then all smaller
    ones, until every component is a star. Rounds are joins and aggregations whose
    results go to the shared checkpoint folder.
    """
    names = links.filter("a is not null and b is not null")
    links = written(names.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.filter("a <> b").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("low"))
        larger = both.filter("b >= a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = written(smaller.union(lowest).distinct())


def _node(kind: str, value: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("id"))


def same_person(daily: list[DataFrame], entities: DataFrame) -> DataFrame:
    """The person behind each entity of the ``daily`` tables, by shared warehouse and external ids.

    ``person_id`` is the smallest entity id of the person, and the other columns count
    its ids of each kind. External ids are compared without surrounding white space.
    """
    pairs = daily[0].select("entity_id", "warehouse_id").distinct()
    for more in daily[1:]:
        pairs = pairs.union(more.select("entity_id", "warehouse_id").distinct())
    external = F.nullif(F.regexp_replace("external_id", r"^\s+|\s+$", ""), F.lit(""))
    entity, warehouse = _node("entity", F.col("entity_id")), _node("warehouse", F.col("warehouse_id"))
    # an entity without a warehouse id is linked with itself alone
    used = pairs.select(entity.alias("a"), F.when(F.col("warehouse_id").isNotNull(), warehouse).otherwise(entity).alias("b"))
    known = entities.filter(F.col("warehouse_id").isNotNull() & external.isNotNull()).select(warehouse.alias("a"), _node("external", external).alias("b"))
    found = written(connected(used.union(known)))
    count = lambda kind: F.count_if(F.col("node.kind") == kind)
    person = F.when(F.col("node.kind") == "entity", F.col("node.id").cast("long"))
    people = found.groupBy("component").agg(F.min(person).alias("person_id"), count("entity").alias("entity_ids"), count("warehouse").alias("warehouse_ids"), count("external").alias("external_ids"))
    members = found.filter("node.kind = 'entity'").select("component", F.col("node.id").cast("long").alias("entity_id"))
    return members.join(people, "component").select("entity_id", "person_id", "entity_ids", "warehouse_ids", "external_ids")


def similar_addresses(addresses: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` of distinct ``address`` values with the same digits and at most two characters of difference.

    Of three parts of an address, two edits leave at least one as it is. So one of
    the parts stands in the other address too, at most two places further on or back, and
    only addresses that share such a part and all digits are compared.
    """
    parts = MOST_EDITS + 1
    rows = addresses.select("address", F.regexp_replace("address", "[^0-9]", "").alias("digits"), F.length("address").alias("n"))

    def part(length: Column, i: Column) -> tuple[Column, Column]:
        """Where part ``i`` of an address of some length begins (from 1), and its length."""
        begin = F.floor(length * i / parts)
        return begin.cast("int") + 1, (F.floor(length * (i + 1) / parts) - begin).cast("int")

    numbers = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    shorter = rows.select("address", "digits", "n", numbers.alias("i"))
    begin, size = part(F.col("n"), F.col("i"))
    shorter = shorter.select(F.col("address").alias("a"), "digits", "n", "i", F.substring("address", begin, size).alias("piece"))
    longer = rows.select("address", "digits", F.explode(F.sequence(F.greatest(F.col("n") - MOST_EDITS, F.lit(1)), "n")).alias("n"))
    longer = longer.select("*", numbers.alias("i")).select("*", F.explode(F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))).alias("shift"))
    begin, size = part(F.col("n"), F.col("i"))
    longer = longer.filter(begin + F.col("shift") >= 1).select(F.col("address").alias("b"), "digits", "n", "i", F.substring("address", begin + F.col("shift"), size).alias("piece")).distinct()
    near = shorter.join(longer, ["digits", "n", "i", "piece"]).filter("a <> b").select("a", "b").distinct()
    return near.filter(F.levenshtein("a", "b", MOST_EDITS) >= 0)


def households(contacts: DataFrame) -> DataFrame:
    """Entities that share an address, or have nearly equal ones, directly or over others: ``entity_id, household_id, members``.

    Addresses are compared in lower case and with single spaces. Those without a digit are left out.
    """
    address = F.trim(F.regexp_replace(F.lower("address"), r"\s+", " "))
    known = written(contacts.select("entity_id", address.alias("address")).filter(F.col("address").rlike("[0-9]")).distinct())
    near = similar_addresses(known.select("address").distinct())
    of = lambda c: _node("address", F.col(c))
    found = written(connected(known.select(_node("entity", F.col("entity_id")).alias("a"), of("address").alias("b")).union(near.select(of("a"), of("b")))))
    members = found.filter("node.kind = 'entity'").select("component", F.col("node.id").cast("long").alias("entity_id"))
    sizes = members.groupBy("component").agg(F.min("entity_id").alias("household_id"), F.count(F.lit(1)).alias("members"))
    return members.join(sizes, "component").select("entity_id", "household_id", "members")
