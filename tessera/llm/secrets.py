"""Secrets in texts, source code and configuration.

Three patterns give the base findings: values assigned to well-known names, access
key ids, and long hexadecimal strings. Beyond these, assignments are read as
name-literal pairs, in the forms that source code, shell, JSON, YAML and INI files
share; a target can be a subscript or have a type. Values are read by a lexer: strings
with escapes, over several lines in triple quotes, and joined from several pieces by
operators, by standing side by side, or by standing in brackets with comments between.

Names that stand for a literal carry it on, so ``seed = "x8…"`` followed by
``client_secret = seed`` marks the literal. A name is known from its line on, until a line
that is indented less ends its block; in a comment, none is defined. A literal counts as
a secret if its target's name is sensitive and it looks random enough for that name.
Texts may have any length; the time is in proportion to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.spans import Span, scan_spans

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "literal")

_ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# A type between a name and its assignment sign: str | None, Optional[str], &'static str.
_TYPE_PART = r"""[&*]?(?:'\w{1,20}\x20)?[\w.$]{1,60}(?:\[[^\n=]{0,60}\]|<[^\n=]{0,60}>)?\??"""
_TYPE = rf"{_TYPE_PART}(?:\x20?\|\x20?{_TYPE_PART}){{0,3}}"
# A typed target has a quoted value or spaces around its sign; otherwise "name: a=b" has the value "a=b".
_TARGET = re.compile(
    rf"""(?<![\w.$-])(?P<quote>["']?)(?P<name>[A-Za-z_$][\w.$-]*+)(?P=quote)(?:[\x20\t]*\]|\[\d*\])?
        (?:[\x20\t]*:[\x20\t]*(?P<type>{_TYPE})(?:[\x20\t]*=(?=[\x20\t]*[("'])|[\x20\t]+=(?=[\x20\t]))
          |[\x20\t]+(?:string|\[\]byte)[\x20\t]*=(?!=)
          |[\x20\t]*(?::=|=>|=(?!=)|:(?![:/])))[\x20\t]*""",
    re.VERBOSE,
)
_STRING = re.compile(
    r"""(?:[rbfuRBFU]{1,2}(?=["']))?
        (?:\"{3}(?P<long>(?:[^"\\]|\\.|"(?!""))*+)\"{3} | '{3}(?P<long1>(?:[^'\\]|\\.|'(?!''))*+)'{3}
          | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)' | `(?P<back>(?:[^`\\]|\\.)*+)`)""",
    re.VERBOSE | re.DOTALL,
)
_BARE = re.compile(r"""[^\s"',;(){}\[\]]+""")
# What may stand between the pieces of one value: on a line, and within brackets.
_JOINT = re.compile(r"[\x20\t]*(?:(?:\+|\.\.?|&|\|\|)[\x20\t]*(?:\\?\r?\n[\x20\t]*)?|\\\r?\n[\x20\t]*(?:\+[\x20\t]*)?)?")
_GAP = re.compile(r"(?:\s|\+|#[^\n]*|//[^\n]*|/\*(?:[^*]|\*(?!/))*+\*/)*+")
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_COMMENT = re.compile(r"(?<!\S)(?:#|//|--|;)")
_LINE_START = re.compile(r"^([\x20\t]*)(?=[^\s#])", re.MULTILINE)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|\d+")

# How strongly a part of a name says that its value is secret.
NAME_WEIGHTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "credential": 0.9,
    "credentials": 0.9, "token": 0.8, "bearer": 0.8, "apikey": 0.8, "auth": 0.5, "private": 0.4,
    "api": 0.4, "access": 0.4, "signing": 0.4, "encryption": 0.4, "key": 0.4, "pass": 0.4,
}
MIN_SCORE = 0.6
MIN_LENGTH = 6


def name_weight(name: str) -> float:
    """How sensitive a name is, from 0 to 1: the sum over its parts."""
    return min(1.0, sum(NAME_WEIGHTS.get(part.lower(), 0.0) for part in _NAME_PART.findall(name)))


def literal_weight(literal: str) -> float:
    """How random a literal looks, from 0 to 1: its bits by letter counts, against 24, if it has no spaces."""
    if len(literal) < MIN_LENGTH or re.search(r"[\s<>{}]|^\$", literal) or literal.isalpha():
        return 0.0
    counts = Counter(literal)
    bits = -sum(n * math.log2(n / len(literal)) for n in counts.values())
    return min(1.0, bits / 24)


def base_secrets(text: str) -> list[Span]:
    """Matches of the three base patterns."""
    found = [Span("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [Span("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return found


class Scopes:
    """The literals that names stand for, by the blocks of lines that define them."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.read = self.indent = 0
        self.commented = False
        self.blocks: list[tuple[int, dict[str, list[tuple[int, int]]]]] = []

    def move_to(self, place: int) -> None:
        """Read on to ``place`` and leave the blocks that end before it; every line is read once."""
        for line in _LINE_START.finditer(self.text, self.read, place + 1):
            self.indent = len(line[1])
            while self.blocks and self.blocks[-1][0] > self.indent:
                self.blocks.pop()
        newline = self.text.rfind("\n", self.read, place)
        self.commented = bool(_COMMENT.search(self.text, max(self.read, newline + 1), place)) or (self.commented and newline < 0)
        self.read = place

    def define(self, name: str, pieces: list[tuple[int, int]]) -> None:
        if self.commented:
            return
        if not self.blocks or self.blocks[-1][0] < self.indent:
            self.blocks.append((self.indent, {}))
        self.blocks[-1][1][name] = pieces

    def literal(self, name: str) -> list[tuple[int, int]] | None:
        return next((known[name] for _, known in reversed(self.blocks) if name in known), None)


def read_value(text: str, at: int, scopes: Scopes) -> tuple[list[tuple[int, int]], int]:
    """The places of the pieces of the value that begins at ``at``, and where it ends; none if there is no value."""
    within = text[at : at + 1] == "("
    if within:
        at = _GAP.match(text, at + 1).end()
    pieces: list[tuple[int, int]] = []
    end = at
    while True:
        found = _STRING.match(text, at)
        if found:
            pieces.append(found.span(found.lastgroup))
        else:
            found = _BARE.match(text, at) if not within or pieces else None
            known = scopes.literal(found[0]) if found else None
            if known:
                pieces += known
            elif found and not pieces:
                return [found.span()], found.end()
            else:
                return pieces, end
        end = found.end()
        at = (_GAP if within else _JOINT).match(text, end).end()


def assigned_secrets(text: str) -> list[Span]:
    """Literals that reach a sensitive name by assignment, directly or through other names."""
    scopes = Scopes(text)
    found: dict[tuple[int, int], Span] = {}
    target = _TARGET.search(text)
    while target:
        scopes.move_to(target.start())
        pieces, end = read_value(text, target.end(), scopes)
        if pieces:
            scopes.define(target["name"], pieces)
            # In "note: secret = ...", what looks like a type is the name.
            weight = max(name_weight(target["name"]), name_weight(target["type"] or ""))
            if weight and weight * literal_weight(_ESCAPED.sub(r"\1", "".join(text[a:b] for a, b in pieces))) >= MIN_SCORE:
                found.update({place: Span("literal", *place) for place in pieces if place[0] < place[1]})
        target = _TARGET.search(text, max(end, target.end()))
    return list(found.values())


def find_secrets(text: str) -> tuple[list[Span], list[Span]]:
    """Base findings of ``text``, and the literals found by assignment that none of them touches."""
    base = base_secrets(text)
    if "=" not in text and ":" not in text:
        return base, []
    taken = bytearray(len(text)) if base else b""
    for span in base:
        taken[span.start : span.end] = b"\1" * (span.end - span.start)
    return base, [s for s in assigned_secrets(text) if taken.find(1, s.start, s.end) < 0]


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` for every row of ``docs`` (doc_id, text).

    Null and empty texts have no findings; equal rows get equal results.
    """
    return scan_spans(docs, find_secrets, BASE_KINDS, KINDS)


def run_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the ``documents`` table."""
    return scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
