"""Personal data: exact formats, and weaker hints weighed by labelers that vote, in DataFrame operations only.

Regular expressions propose spans. Three labelers vote on each (format, gazetteer
and context) or abstain. Expectation-maximisation estimates from their agreement
how reliable each is. The resulting probabilities train a classifier on the shapes
of the weaker spans and the words around them, which decides about these.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.common import staged

KINDS = ("email", "ip", "card", "phone")
#: The exact formats. A match starts where a run of its characters starts or where the last match ended.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must have for a match at all; looked up first because most texts lack it.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][0-9\x20-]{11,}[0-9]", "phone": r"\+[0-9]"}
#: Weaker formats: disguised addresses, numbers without a country code, identity numbers.
WEAK = {
    "email_spelled": r"(?i)(?<![a-z0-9._-])[a-z0-9._-]{2,64}\x20?[\[(]\x20?at\x20?[\])]\x20?[a-z0-9-]{2,63}\x20?(?:\.|[\[(]\x20?dot\x20?[\])])\x20?[a-z]{2,12}",
    "phone_local": r"(?<![0-9+(.-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
    "identity_number": r"(?<![0-9.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9.-])",
}
WEAK_NEEDS = r"(?i)[\[(]\x20?at\x20?[\])]|[0-9]{2}-[0-9]{4}|[0-9]{3}[.-][0-9]{4}"
#: Endings of mail addresses, and area codes reserved for services, that the gazetteer knows.
ENDINGS = ("com", "org", "net", "edu", "gov", "io", "info", "example", "de", "fr", "es", "uk", "it", "nl", "eu", "us")
SERVICE_CODES = ("000", "555", "800", "888", "900", "911")
HINTS = r"(?i)(?:mail|contact|write|reach|phone|tel|call|fax|mobile|ssn|social|identity|number|no\.|id)\W"
NEAR = 40

#: Matches of a text that are numbered through together.
BLOCK = 512
#: Slots for the features of the span classifier; its size doesn't grow with the texts.
FEATURES = 4096

SPAN = "array<struct<kind:string,start:int,end:int,value:string,before:string,after:string>>"


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` worked out once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _blocks(values: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` elements."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.greatest(F.size(values) - 1, F.lit(0)) / BLOCK).cast("int")), lambda k: F.slice(values, k * BLOCK + 1, F.lit(BLOCK)))


def running_totals(widths: Column) -> Column:
    """The sum of an array's numbers up to each of them.

    Sums run inside blocks and then over the blocks, because each step of a sum copies the list before it.
    """
    none = F.array().cast("array<int>")
    run = lambda numbers: F.aggregate(numbers, none, lambda sums, n: F.concat(sums, F.array(F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0)) + n)))
    last = lambda sums: F.coalesce(F.get(sums, F.size(sums) - 1), F.lit(0))

    def shifted(inside: Column) -> Column:
        ends = run(F.transform(inside, last))
        return F.flatten(F.zip_with(inside, ends, lambda sums, end: F.transform(sums, lambda n: n + end - last(sums))))

    return _bound(widths, lambda w: _bound(F.transform(_blocks(w), run), shifted))


def matches(text: Column, pattern: str, kind: str, needs: Column) -> Column:
    """All matches of ``pattern``, in order; none where ``needs`` fails.

    ``kind, start, end, value`` in code points, and up to ``NEAR`` characters ``before`` and ``after`` each.
    """
    parts = F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"))

    def place(p: Column) -> Column:
        gaps, values = p["gaps"], p["values"]
        tail = lambda i: F.coalesce(F.right(F.get(gaps, i), F.lit(NEAR)), F.lit(""))
        before = lambda i: F.right(F.concat(tail(i - 1), F.coalesce(F.get(values, i - 1), F.lit("")), tail(i)), F.lit(NEAR))
        ends = running_totals(F.transform(values, lambda value, i: F.length(F.get(gaps, i)) + F.length(value)))
        near = F.transform(values, lambda value, i: F.struct(value.alias("value"), before(i).alias("before"), F.left(F.get(gaps, i + 1), F.lit(NEAR)).alias("after")))
        return F.zip_with(near, ends, lambda n, end: F.struct(F.lit(kind).alias("kind"), (end - F.length(n["value"])).alias("start"), end.alias("end"), n["value"].alias("value"), n["before"].alias("before"), n["after"].alias("after")))

    return F.when(needs, _bound(parts, place)).otherwise(F.array().cast(SPAN))


def passes_luhn(digits: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") / 5) + d.cast("int") * 2 % 10))
    return F.aggregate(places, F.lit(0).cast("long"), lambda total, d: total + d) % 10 == 0


def _valid(kind: str) -> object:
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    return {
        "email": lambda s: F.lit(True),
        "ip": lambda s: F.forall(F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=[0-9])", "").rlike(r"^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        "card": lambda s: passes_luhn(digits(s)),
        "phone": lambda s: F.length(digits(s)).between(9, 15),
    }[kind]


def find_spans(docs: DataFrame) -> DataFrame:
    """The exact spans of every text, and weaker ones that touch none of them with their votes.

    ``doc_id, base, weak``; ``weak`` also holds ``format``, ``gazetteer`` and ``context``: 1, 0, or -1 where
    a labeler abstains, and the slots of its ``features``.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    needs = {k: F.col("text").contains(NEEDS[k]) if k == "email" else F.col("text").rlike(NEEDS[k]) for k in KINDS}
    exact = F.concat(*(F.filter(matches(F.col("text"), BASE[k], k, needs[k]), _valid(k)) for k in KINDS))
    loose = F.concat(*(matches(F.col("text"), pattern, k, F.lit(True)) for k, pattern in WEAK.items()))
    loose = F.when(F.col("text").rlike(WEAK_NEEDS), loose).otherwise(F.array().cast(SPAN))
    short = F.transform(exact, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    both = F.struct(short.alias("base"), loose.alias("loose"))
    found = source.select("doc_id", _bound(both, lambda b: F.struct(b["base"].alias("base"), F.transform(_apart(b["loose"], b["base"]), _votes).alias("weak"))).alias("found"))
    return found.select("doc_id", "found.base", "found.weak")


def _apart(spans: Column, others: Column) -> Column:
    """The ``spans`` that overlap none of ``others``; blocks of these that end before a span or start after it are passed over."""
    touch = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    bounds = lambda block: F.struct(F.array_min(block["start"]).alias("start"), F.array_max(block["end"]).alias("end"), block.alias("spans"))
    clear = lambda blocks: F.filter(spans, lambda s: ~F.exists(blocks, lambda b: touch(s, b) & F.exists(b["spans"], lambda o: touch(s, o))))
    return F.when((F.size(spans) == 0) | (F.size(others) == 0), spans).otherwise(_bound(F.transform(_blocks(others), bounds), clear))


def _votes(span: Column) -> Column:
    digits = F.regexp_replace(span["value"], "[^0-9]", "")
    mail = span["kind"] == "email_spelled"
    identity = span["kind"] == "identity_number"
    ending = F.lower(F.regexp_extract(span["value"], r"([A-Za-z]+)$", 1))
    group = digits.substr(1, 3)
    form = F.when(mail, F.when(span["value"].rlike(r"(?i)dot"), 1).otherwise(-1)).when(identity, F.when(group.isin("000", "666") | (group >= "900"), 0).otherwise(1)).otherwise(F.when(digits.substr(1, 1).isin("0", "1"), 0).otherwise(1))
    names = F.when(mail, F.when(ending.isin(*ENDINGS), 1).otherwise(0)).when(identity, -1).otherwise(F.when(group.isin(*SERVICE_CODES), 0).otherwise(1))
    context = F.when(F.concat(span["before"], F.lit(" ")).rlike(HINTS), 1).otherwise(0)
    traits = {
        "shape": F.regexp_replace(F.regexp_replace(span["value"], "[0-9]", "9"), "[A-Za-z]+", "a"),
        "word before": F.regexp_extract(F.lower(span["before"]), r"(\p{L}+)\P{L}*$", 1),
        "word after": F.regexp_extract(F.lower(span["after"]), r"^\P{L}*(\p{L}+)", 1),
    }
    features = F.array(*(F.pmod(F.xxhash64(F.lit(name), span["kind"], value), F.lit(FEATURES)).cast("int") for name, value in traits.items()))
    return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"), form.alias("format"), names.alias("gazetteer"), context.alias("context"), features.alias("features"))


Votes = tuple[int, ...]


def estimate_labels(counts: dict[Votes, int], rounds: int = 50) -> dict[Votes, float]:
    """Probability that spans with each combination of votes are real, by expectation-maximisation.

    Starts from labelers that are right four times in five, with one span in two real. This
    opinion weighs as much as all spans: few labelers whose errors go together could
    otherwise agree on anything.
    """
    width, total = len(next(iter(counts), ())), sum(counts.values()) or 1
    hit, alarm, prior = [0.8] * width, [0.2] * width, 0.5
    chances: dict[Votes, float] = {}
    for _ in range(rounds):
        for votes in counts:
            real, not_real = prior, 1 - prior
            for vote, h, a in zip(votes, hit, alarm):
                real *= {1: h, 0: 1 - h, -1: 1.0}[vote]
                not_real *= {1: a, 0: 1 - a, -1: 1.0}[vote]
            chances[votes] = real / (real + not_real)
        for i in range(width):
            cast = [(chances[v], n, v[i]) for v, n in counts.items() if v[i] >= 0]
            hit[i] = (0.8 * total + sum(p * n for p, n, vote in cast if vote)) / (total + sum(p * n for p, n, _ in cast))
            alarm[i] = (0.2 * total + sum((1 - p) * n for p, n, vote in cast if vote)) / (total + sum((1 - p) * n for p, n, _ in cast))
        prior = (0.5 * total + sum(chances[v] * n for v, n in counts.items())) / (2 * total)
    return chances


def train_classifier(spans: DataFrame, prior: float, strength: float = 5.0) -> list[float]:
    """What each feature adds to the log odds that a span is real, by slot.

    ``spans`` holds ``features`` and ``chance``, the probability from the votes. A feature that few
    spans have says little: each counts as if ``strength`` more spans with the chance ``prior`` had it.
    """
    slots = spans.select(F.explode("features").alias("slot"), "chance").groupBy("slot").agg(F.sum("chance").alias("real"), F.count("*").alias("n"))
    weights = [0.0] * FEATURES
    for slot, real, n in slots.collect():  # at most one row for each of FEATURES slots
        weights[slot] = math.log((real + strength * prior) / (n - real + strength * (1 - prior))) - _log_odds(prior)
    return weights


def _log_odds(chance: float) -> float:
    return math.log(chance / (1 - chance))


def scan(docs: DataFrame) -> DataFrame:
    """Personal data in every document: ``doc_id, n_email, n_ip, n_card, n_phone, n_weak, base_sha256, spans``.

    The counts are those of the exact formats, ``n_weak`` of the weaker spans that the
    classifier accepts. ``spans`` lists ``kind:start:end`` of all, by kind and then start, in code
    points with the end exclusive; ``base_sha256`` is the digest of the exact ones.
    A NULL or empty text has no spans. Each input row has its own result row.

    The classifier starts from the log odds of all spans and adds what a span's features say:
    its shape and the words before and after it. Its own votes count half, as the features were
    learnt from votes. So the words around them tell spans with equal votes apart.
    """
    found = staged(find_spans(docs))
    labelers = ("format", "gazetteer", "context")
    weak = found.select(F.explode("weak").alias("w")).select("w.*")
    counts = {tuple(r[x] for x in labelers): r["count"] for r in weak.groupBy(*labelers).count().collect()}  # at most 3 to the power of 3
    chances = {votes: min(max(p, 0.001), 0.999) for votes, p in estimate_labels(counts).items()}

    def by_votes(s, values: dict[Votes, float]) -> Column:
        known = F.lit(0.0)
        for votes, value in values.items():
            known = F.when((s["format"] == votes[0]) & (s["gazetteer"] == votes[1]) & (s["context"] == votes[2]), value).otherwise(known)
        return known

    accepted = lambda s: F.lit(False)
    if counts:
        prior = sum(chances[v] * n for v, n in counts.items()) / sum(counts.values())
        weights = train_classifier(weak.select("features", by_votes(weak, chances).alias("chance")), prior)
        # one text literal, since an array of as many literals takes the planner long
        table = F.split(F.lit(",".join(f"{w:.4f}" for w in weights)), ",").cast("array<double>")
        accepted = lambda s: F.aggregate(s["features"], by_votes(s, {v: (_log_odds(p) + _log_odds(prior)) / 2 for v, p in chances.items()}), lambda total, slot: total + F.get(table, slot)) >= 0

    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    more = F.filter("weak", accepted)
    base = written(F.col("base"))
    spans = F.concat_ws(",", F.when(base != "", base), F.when(F.size(more) > 0, written(more)))
    return found.select("doc_id", *(count(k).alias(f"n_{k}") for k in KINDS), F.size(more).cast("long").alias("n_weak"), F.sha2(base, 256).alias("base_sha256"), spans.alias("spans"))
