"""Secret scans: fixed credential formats, and strings that a primed compressor finds novel."""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import zstandard
from pyspark.sql import DataFrame

from rollcall.llm.common import change_texts, per_text

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
#: Runs of at least 24 hexadecimal digits; a shorter run can't contain a longer one.
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "novel")

#: Words near which an incompressible string is likely a credential.
CONTEXT = ("auth", "bearer", "cert", "credential", "private", "signature", "session", "passphrase", "access_key", "client_id", "webhook", "password", "passwd", "secret", "token", "api_key", "api-key", "apikey")
#: A context word up to 40 characters before the end, on the same line.
NAMED = re.compile("(?:" + "|".join(CONTEXT) + r")[^\n]{0,40}\Z", re.IGNORECASE | re.ASCII)
#: A long run of the characters that credentials have. Lines of 40 and more go on in the next ones, as key files do, also where line breaks are written as \\n.
RUN = re.compile(r"""(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}(?:(?<=[A-Za-z0-9+/]{40})(?:(?:\r?\n[\x20\t]*|(?:\\r)?\\n)[A-Za-z0-9+/=]++(?=[\r\n\\"']|\Z))+)?""", re.ASCII)
#: Names that a run starts with, as in ``key=value``.
NAMES = re.compile(r"(?:[A-Za-z_][A-Za-z0-9_.-]*=)+(?=[^=])")
#: Words joined to a name, as in ``CONNECTION_KEY``.
JOINED = re.compile(r"[A-Za-z]+(?:[_.-]+[A-Za-z]+)+")
#: Places where letters meet digits or a capital follows a small letter: words, names and paths have few.
SWITCH = re.compile("(?<=[a-z])[A-Z0-9]|(?<=[A-Z])[0-9]|(?<=[0-9])[A-Za-z]")

#: Primes the compressor with what code and configuration files usually hold.
IDENTIFIERS = """
import from return function class def public private static void const string int long double bool true false null None
self this new delete try catch except finally raise throw async await yield lambda package module export default
username password passwd secret token api_key apikey access_key client_id client_secret authorization bearer header
http https localhost example.com www config settings environment variable production development staging test
getElementById addEventListener createElement querySelector toString valueOf hasOwnProperty prototype constructor
SELECT FROM WHERE INSERT INTO VALUES UPDATE DELETE CREATE TABLE PRIMARY KEY FOREIGN REFERENCES INDEX
connection_string database_url aws_access_key_id aws_secret_access_key private_key public_key certificate signature
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 AAAAAAAAAAAAAAAAAAAAAAAA xxxxxxxxxxxxxxxxxxxxxxxx
"""

#: A longer string is also judged by overlapping parts of this many characters, so that padding can't hide a secret.
PART = 48

Span = tuple[int, int, str]


class NoveltyMeter:
    """How many bytes a string adds to its compressed surroundings, for each byte of its own."""

    def __init__(self, identifiers: str = IDENTIFIERS):
        primed = zstandard.ZstdCompressionDict(identifiers.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_checksum=False)

    def rate(self, candidate: str, around: str) -> float:
        near, own = around.encode("utf-8", "replace"), candidate.encode("utf-8", "replace")
        return (len(self.compressor.compress(near + own)) - len(self.compressor.compress(near))) / max(1, len(own))


def find_secrets(text: str, meter: NoveltyMeter, novelty: float = 0.6, window: int = 200) -> list[Span]:
    """Spans ``(start, end, kind)`` in order. Novel strings whose end lies in another span are left out.

    A novel string has a context word shortly before it on its line, or looks random and
    has one within ``window`` characters on either side, or follows another novel string.
    """
    spans: list[Span] = []
    folded = text.lower()
    if any(word in folded for word in ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in HEX.finditer(text)]
    if any(word in folded for word in CONTEXT):
        spans += _novel(text, sorted(spans), meter, novelty, window)
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def _novel(text: str, others: list[Span], meter: NoveltyMeter, novelty: float, window: int) -> list[Span]:
    found: list[Span] = []
    starts, reached = [s[0] for s in others], list(accumulate((s[1] for s in others), max))
    for m in RUN.finditer(text):
        names = NAMES.match(text, *m.span())
        start, end = names.end() if names else m.start(), m.start() + len(m[0].rstrip("."))
        earlier = bisect_left(starts, end)
        if end - start < 20 or earlier and reached[earlier - 1] >= end:
            continue
        before, after = text[max(0, start - window) : start], text[end : end + window]
        named = NAMED.search(before[-60:]) and not JOINED.fullmatch(text, start, end)
        if not named:
            near = (before + "\n" + after).lower()
            if not (found and start - found[-1][1] <= 8 or any(word in near for word in CONTEXT)):
                continue
        for part in _parts(text, start, end, window):
            if (named or len(SWITCH.findall(part)) >= min(8, len(part) / 6)) and meter.rate(part, before + after) >= novelty:
                found.append((start, end, "novel"))
                break
    return found


def _parts(text: str, start: int, end: int, window: int) -> Iterator[str]:
    """The beginning of a string, and then overlapping parts of all of it if it is long."""
    yield text[start : min(end, start + window)]
    if end - start > PART:
        yield from (text[at : at + PART] for at in range(start, end - PART, PART // 3))
        yield text[end - PART : end]


def written_out(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets in every document: ``doc_id, n_assign, n_access, n_hex, n_novel, base_sha256, spans``.

    ``spans`` lists ``kind:start:end`` by start, then kind, in code points with the
    end exclusive; ``base_sha256`` is the digest of that list without the novel
    strings. A NULL or empty text has no spans.
    """
    meters: list[NoveltyMeter] = []

    def measure(texts: list[str]):
        if not meters:
            meters.append(NoveltyMeter())
        found = [find_secrets(t, meters[0]) for t in texts]
        counts = [[sum(s[2] == kind for s in spans) for spans in found] for kind in KINDS]
        base = [written_out([s for s in spans if s[2] != "novel"]) for spans in found]
        return *counts, [hashlib.sha256(b.encode()).hexdigest() for b in base], [written_out(s) for s in found]

    return per_text(docs, measure, {"n_assign": "long", "n_access": "long", "n_hex": "long", "n_novel": "long", "base_sha256": "string", "spans": "string"})


def redact(text: str, spans: list[Span], mark: str = "[SECRET]") -> str:
    """``text`` with each stretch that spans cover replaced by ``mark``."""
    parts, at = [], 0
    for start, end, _ in spans:
        if end > at:
            parts += [text[at:start], mark] if start >= at else []
            at = end
    return "".join([*parts, text[at:]])


def redacted(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``. All other rows and columns stay as they are."""
    meters: list[NoveltyMeter] = []

    def change(texts: list[str]) -> list[str]:
        if not meters:
            meters.append(NoveltyMeter())
        return [redact(t, find_secrets(t, meters[0])) for t in texts]

    return change_texts(docs, change)
