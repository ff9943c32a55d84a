"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Four patterns give the base findings. A skip-chain conditional random field then looks
for further mentions of the same data that no pattern fits, such as a card number
written in another grouping or a mailbox name without its domain. Its nodes are the
tokens with a digit or an at sign, and all places that repeat the mailbox name or the
digits of a base finding, whatever signs stand between them. Neighbouring tokens are linked in a chain, and
distant tokens that repeat the same letters or digits are linked by skip edges.
Loopy message passing carries the labels of the base findings along both kinds of
links, so one text labels one thing consistently. What it adds are tokens that a skip
edge or the chain connects to a base finding; documents without any are left alone.

The potentials are log ratios counted on a bounded sample of documents, with the base
findings as labels. Texts may have any length: every step takes time in proportion to it.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import Span, scan_spans

KINDS = ("email", "ip", "card", "phone")
LABELS = ("other", *KINDS)
# About so many documents, chosen by a hash of their id, are what the potentials are counted on.
SAMPLE_DOCS = 3_000
# Letters or digits that two tokens must share to be linked.
LEAST_CORE = 6
PASSES = 8
MIN_CHANCE = 0.5

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_MAILBOX = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_TOKEN = re.compile(r"(?<!\S)[^\s0-9@]*[0-9@]\S*")
_DIGIT = re.compile(r"[0-9]")
_DIGIT_RUN = re.compile(r"[0-9](?:[^\w\n]{0,3}[0-9])+")
# Mailboxes named for a task, whose names are common words.
ROLES = frozenset(
    "abuse admin careers contact editor feedback helpdesk hostmaster info marketing newsletter noreply office "
    "postmaster press privacy sales security service support webmaster".split()
)
# A phone number may be repeated without its country code, of up to three digits.
COUNTRY_DIGITS = 3
LEAST_PHONE = 7


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """Leftmost addresses, found from their at signs, so long runs of letters are read once."""
    free, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and _MAILBOX.match(text[begin - 1]):
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield Span("email", begin, domain.end())
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def base_findings(text: str) -> list[Span]:
    """Matches of the four base patterns."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            found.append(Span("ip", *match.span()))
    for match in _CARD.finditer(text):
        digits = re.sub(r"[\x20-]", "", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *match.span()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_DIGIT.findall(match[0])) <= 15:
            found.append(Span("phone", *match.span()))
    return found


class Potentials(NamedTuple):
    """Log potentials: of a token's shape for each label, of neighbouring labels, and of equal labels on a skip edge."""

    shapes: dict[str, list[float]]
    unknown: list[float]
    chain: np.ndarray
    skip: float


class _Token(NamedTuple):
    start: int
    end: int
    core: str
    label: int


def _shape(text: str) -> str:
    """A token with letters as ``a``, digits as ``9`` and runs shortened to at most four."""
    return re.sub(r"(.)\1{3,}", r"\1\1\1\1", re.sub(r"[^\W\d_]", "a", re.sub(r"\d", "9", text)))[:24]


def _tokens(text: str, base: list[Span]) -> list[_Token]:
    """Tokens with a digit or an at sign, less closing punctuation, with the labels of the base findings."""
    ordered = sorted(base, key=lambda s: s.start)
    tokens, k = [], 0
    for match in _TOKEN.finditer(text):
        start, end = match.start(), match.start() + len(match[0].rstrip(".,;:!?\"')"))
        while k < len(ordered) and ordered[k].end <= start:
            k += 1
        inside = k < len(ordered) and ordered[k].start < end
        core = re.sub(r"[\W_]", "", match[0].split("@")[0]).lower()
        tokens.append(_Token(start, end, core, LABELS.index(ordered[k].kind) if inside else 0))
    return tokens


def _outside(tokens: list[_Token], spans: list[Span] | list[_Token], size: int) -> list[_Token]:
    """``tokens`` that touch none of ``spans``, in a text of ``size`` letters."""
    taken = bytearray(size)
    for span in spans:
        taken[span.start : span.end] = b"\1" * (span.end - span.start)
    return [t for t in tokens if taken.find(1, t.start, t.end) < 0]


def _mentions(text: str, base: list[Span]) -> list[_Token]:
    """Places outside the base findings that repeat the mailbox name or all digits of one."""
    names, numbers = set(), {}
    for span in base:
        value = text[span.start : span.end]
        if span.kind == "email":
            names.add(value.split("@")[0].lower())
            continue
        digits = "".join(_DIGIT.findall(value))
        for k in range(COUNTRY_DIGITS + 1 if span.kind == "phone" else 1):
            if len(digits) - k >= (LEAST_PHONE if k else LEAST_CORE):
                numbers.setdefault(digits[k:], digits)
    found = []
    lower = text.lower() if names else ""
    # A few capitals have more letters in lower case, which would shift all places.
    lower = lower if len(lower) == len(text) else text
    searched = ahocorasick.Automaton()
    for name in names:
        core = re.sub(r"[\W_]", "", name)
        if len(core) >= LEAST_CORE and core not in ROLES:
            searched.add_word(name, (len(name), core))
    if len(searched):
        searched.make_automaton()
        for last, (size, core) in searched.iter(lower):
            at, end = last + 1 - size, last + 1
            if not (at and (lower[at - 1].isalnum() or lower[at - 1] in "._%+-@")) and not re.match(r"[._%+-]*[\w@]", lower[end : end + 8]):
                found.append(_Token(at, end, core, 0))
    if numbers:
        for run in _DIGIT_RUN.finditer(text):
            places = [run.start() + m.start() for m in _DIGIT.finditer(run[0])]
            digits = "".join(text[k] for k in places)
            # The whole run, less zeros dialled before a number.
            for skip in range(min(3, len(digits))):
                if digits[:skip].strip("0") == "" and digits[skip:] in numbers:
                    found.append(_Token(run.start(), run.end(), numbers[digits[skip:]], 0))
                    break
    return _outside(found, base, len(text)) if found else found


def _with_mentions(text: str, tokens: list[_Token], base: list[Span]) -> list[_Token]:
    """``tokens`` with one for each mention in place of those it covers, and one for each base finding mentioned."""
    mentions = _mentions(text, base)
    if not mentions:
        return tokens
    cores = {m.core for m in mentions}
    whole = []
    for span in base:
        value = text[span.start : span.end]
        core = re.sub(r"[\W_]", "", value.split("@")[0]).lower() if span.kind == "email" else "".join(_DIGIT.findall(value))
        if core in cores:
            whole.append(_Token(span.start, span.end, core, LABELS.index(span.kind)))
    return sorted([*mentions, *whole, *_outside(tokens, mentions + whole, len(text))])


def _near(one: _Token, two: _Token) -> bool:
    return two.start - one.end <= 2


def _skip_edges(tokens: list[_Token]) -> list[tuple[int, int]]:
    """Links of each token to the last one with the same core, so their number grows with the text alone."""
    last: dict[str, int] = {}
    edges = []
    for k, token in enumerate(tokens):
        if len(token.core) >= LEAST_CORE:
            if token.core in last:
                edges.append((last[token.core], k))
            last[token.core] = k
    return edges


def count_labels(texts: Iterator[str]) -> Counter:
    """How often each (shape, label), pair of neighbouring labels and kind of skip edge occurs in ``texts``.

    The labels are the base findings. Keys are ``(what, first, second)``.
    """
    counts: Counter = Counter()
    for text in texts:
        tokens = _tokens(text, base_findings(text))
        counts.update(("shape", _shape(text[t.start : t.end]), str(t.label)) for t in tokens)
        counts.update(("chain", str(a.label), str(b.label)) for a, b in zip(tokens, tokens[1:], strict=False) if _near(a, b))
        counts.update(("skip", str(tokens[a].label == tokens[b].label), "") for a, b in _skip_edges(tokens))
    return counts


def potentials_of(counts: Counter) -> Potentials:
    """Potentials from the counts of :func:`count_labels`."""
    shapes: dict[str, Counter] = {}
    labels: Counter = Counter()
    pairs = np.ones((len(LABELS), len(LABELS)))
    for (what, one, two), n in counts.items():
        if what == "shape":
            shapes.setdefault(one, Counter())[int(two)] += n
            labels[int(two)] += n
        elif what == "chain":
            pairs[int(one), int(two)] += n
    # Before any count, 19 of 20 repeated tokens are taken to mean the same.
    same = 19 + counts["skip", "True", ""]
    links = 20 + counts["skip", "True", ""] + counts["skip", "False", ""]
    total = sum(labels.values())
    prior = [(labels[k] + 1) / (total + len(LABELS)) for k in range(len(LABELS))]
    # Shapes are weak evidence, since the patterns that gave the labels have already refused the token.
    scored = {
        shape: [math.log((n[k] + 5 * prior[k]) / (sum(n.values()) + 5)) / 2 for k in range(len(LABELS))]
        for shape, n in shapes.items()
    }
    chain = np.log(pairs * pairs.sum() / np.outer(pairs.sum(axis=1), pairs.sum(axis=0)))
    odds = same / links
    return Potentials(scored, [math.log(p) / 2 for p in prior], chain, math.log(odds * (len(LABELS) - 1) / (1 - odds)))


def _infer(text: str, tokens: list[_Token], potentials: Potentials) -> np.ndarray:
    """Each token's chances of the labels, by loopy belief propagation."""
    n = len(LABELS)
    own = np.array([potentials.shapes.get(_shape(text[t.start : t.end]), potentials.unknown) for t in tokens])
    for k, token in enumerate(tokens):
        if token.label:
            own[k] = -30.0
            own[k, token.label] = 0.0
    chain = [(k, k + 1) for k in range(len(tokens) - 1) if _near(tokens[k], tokens[k + 1])]
    skips = _skip_edges(tokens)
    edges = np.array(chain + skips, np.int64).reshape(-1, 2)
    if not len(edges):
        return np.exp(own - np.logaddexp.reduce(own, axis=1, keepdims=True))
    tables = np.concatenate(
        (np.tile(potentials.chain, (len(chain), 1, 1)), np.tile(np.eye(n) * potentials.skip, (len(skips), 1, 1)))
    )
    # Every edge carries a message each way.
    source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
    tables = np.concatenate((tables, tables.transpose(0, 2, 1)))
    back = np.roll(np.arange(len(source)), len(edges))
    messages = np.zeros((len(source), n))
    for _ in range(PASSES):
        belief = own.copy()
        np.add.at(belief, target, messages)
        out = np.logaddexp.reduce((belief[source] - messages[back])[:, :, None] + tables, axis=1)
        messages = (messages + out - np.logaddexp.reduce(out, axis=1, keepdims=True)) / 2
    belief = own.copy()
    np.add.at(belief, target, messages)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1, keepdims=True))


def _connected(tokens: list[_Token]) -> set[int]:
    """Tokens that links, over any number of steps, connect to a base finding."""
    links: dict[int, list[int]] = {}
    chain = [(k, k + 1) for k in range(len(tokens) - 1) if _near(tokens[k], tokens[k + 1])]
    skips = _skip_edges(tokens)
    # A chain alone says little: numbers stand side by side for many reasons.
    repeated = {k for edge in skips for k in edge}
    for one, two in skips + [e for e in chain if e[0] in repeated and e[1] in repeated]:
        links.setdefault(one, []).append(two)
        links.setdefault(two, []).append(one)
    reached = {k for k, t in enumerate(tokens) if t.label}
    queue = list(reached)
    while queue:
        for k in links.get(queue.pop(), []):
            if k not in reached:
                reached.add(k)
                queue.append(k)
    return reached


def find_personal_data(text: str, potentials: Potentials) -> tuple[list[Span], list[Span]]:
    """Base findings of ``text``, and the further mentions that the random field labels."""
    base = base_findings(text)
    if not base:
        return base, []
    tokens = _with_mentions(text, _tokens(text, base), base)
    open_ones = [k for k in _connected(tokens) if not tokens[k].label]
    if not open_ones:
        return base, []
    chances = _infer(text, tokens, potentials)
    more = []
    for k in sorted(open_ones):
        label = int(chances[k].argmax())
        if label and chances[k, label] >= MIN_CHANCE:
            more.append(tokens[k]._replace(label=label))
    return base, [Span(LABELS[t.label], t.start, t.end) for t in _outside(more, base, len(text))]


def learn(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Potentials:
    """Potentials counted on about ``sample_docs`` documents of ``docs`` (doc_id, text), all if there are fewer.

    A hash of doc_id chooses them, and one text of each counts. Texts stay in their tasks;
    only the counts of shapes and labels are brought together.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    chosen = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = docs.where(chosen).groupBy("doc_id").agg(F.max(F.col("text").cast("string")).alias("text")).where("text is not null")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            counts += count_labels(text.as_py() for text in batch.column("text"))
        rows = [{"what": what, "one": one, "two": two, "n": n} for (what, one, two), n in counts.items()]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)

    found = sample.select("text").mapInArrow(count, "what string, one string, two string, n long")
    totals = found.groupBy("what", "one", "two").agg(F.sum("n").alias("n")).collect()
    return potentials_of(Counter({(r["what"], r["one"], r["two"]): r["n"] for r in totals}))


def scan_personal_data(docs: DataFrame, potentials: Potentials) -> DataFrame:
    """``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` for every row of ``docs`` (doc_id, text).

    The counts and the digest cover the base findings, ``spans`` also what the random
    field adds. Null and empty texts have no findings; equal rows get equal results.
    """
    shared = docs.sparkSession.sparkContext.broadcast(potentials)
    return scan_spans(docs, lambda text: find_personal_data(text, shared.value), KINDS, KINDS)


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return scan_personal_data(docs, learn(docs))
