"""People and households over made-up ids and addresses, against plain searches."""

import datetime as dt
import random

from rollcall.operators import identity
from rollcall.sources.schemas import INPUT_SCHEMAS


def plain_components(nodes, linked):
    """The smallest node that each one reaches."""
    found = {}
    for node in sorted(nodes):
        todo = [] if node in found else [node]
        while todo:
            at = todo.pop()
            if at not in found:
                found[at] = node
                todo += linked.get(at, ())
    return found


def test_components_of_chains_stars_and_lone_nodes(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 1), (300, 301), (300, 301)] + [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(90)]
    linked = {}
    for a, b in links:
        if a is not None:
            linked.setdefault(a, []).append(b)
            linked.setdefault(b, []).append(a)
    found = identity.connected(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(linked)
    assert {r.node: r.component for r in found} == plain_components(linked, linked)


def test_a_person_behind_several_ids(spark):
    day, load = dt.date(2022, 9, 1), dt.datetime(2022, 9, 1)
    daily = lambda pairs: spark.createDataFrame([(day, w, e, "P", None, load) for e, w in pairs], INPUT_SCHEMAS["daily_status"])
    entities = spark.createDataFrame([(10, " 0123", None), (11, "0123 ", None), (12, "123", None), (13, "", None), (14, None, None), (15, "0123", None)], INPUT_SCHEMAS["entities"])
    found = identity.same_person([daily([(1, 10), (1, 10), (3, 12), (4, 13), (5, 14), (6, None)]), daily([(2, 11), (7, 12)])], entities).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 2, 3, 1), (2, 1, 2, 3, 1), (3, 3, 2, 1, 1), (4, 4, 1, 1, 0), (5, 5, 1, 1, 0), (6, 6, 1, 0, 0), (7, 3, 2, 1, 1)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_households_match_all_pairs_of_addresses(spark):
    rng = random.Random(6)
    addresses = ["12 Oak St, Apt 3", "12 OAK  ST Apt 3 ", "12 Oak St, Apt 4", "no number", None, "", "1", "1a", "a1b", "abc1", "7 Straße é", "7 straße e", "7 STRASSE e"]
    for _ in range(60):
        text = list(rng.choice(["5 elm street, north", "5 elm street, south", "15 main road"]))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(text))
            text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é", " ", "y"])
        addresses.append("".join(text))
    rows = [(i, a) for i, a in enumerate(addresses)] + [(3, "1"), (70, "5 elm street, north"), (70, "5 elm street, north")]
    known = [(i, " ".join(a.lower().split())) for i, a in rows if a and any(c.isdigit() for c in a)]
    digits = lambda a: [c for c in a if c.isdigit()]
    linked = {}
    for i, a in known:
        for j, b in known:
            if digits(a) == digits(b) and edits(a, b) <= 2:
                linked.setdefault(i, set()).add(j)
    want = plain_components(linked, linked)
    got = identity.households(spark.createDataFrame(rows, INPUT_SCHEMAS["contacts"])).collect()
    assert sorted(map(tuple, got)) == sorted((i, h, sum(x == h for x in want.values())) for i, h in want.items())
