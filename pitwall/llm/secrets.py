"""Secret scans: regular expressions behind a trigram index.

Every rule's pattern is turned into a Boolean query over the trigrams that any
match must hold.  Each block of documents gets an inverted index of those
trigrams; the query combines its posting lists, and the pattern itself runs
only over the documents left.  A rule without mandatory trigrams scans all.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, reduce
from re import _constants as op, _parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pitwall.llm.blocks import joined, text_blocks

#: A query is True (no condition), a trigram, or ("and" | "or", queries).
Query = bool | str | tuple

#: Alternatives of a pattern that are spelled out before they are cut to trigrams.
_MOST_STRINGS = 64


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern, and the least length of a match or group."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    any_case: bool = False

    @cached_property
    def find(self) -> Callable[[str], Iterator[re.Match]]:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE * self.any_case).finditer

    @cached_property
    def query(self) -> Query:
        return trigram_query(self.pattern)

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Leftmost matches that do not overlap, without those that are too short."""
        return [m.span() for m in self.find(text) if m.end(self.group) - m.start(self.group) >= self.least]


#: Credentials assigned to a name, access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=12, group=2, any_case=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", least=18),
    SecretRule("hex", r"[0-9a-f]{16,}", least=16),
)

#: A line break, also one written as an escape sequence, and the spaces around it.
_BREAK = r"[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t]*+"
#: A header of a key, such as the cipher it is locked with.
_KEY_HEADER = r"[A-Z][A-Za-z]*-[A-Za-z-]+:[^\r\n\\]*+"
#: A whole line of base64, or a run too long for a word.
_KEY_LINE = r"""(?:[A-Za-z0-9+/=]{40,}+|[A-Za-z0-9+/=]++(?=[\x20\t]*+(?:[\r\n\\"']|\Z)))"""

#: Formats that well-known services give their keys.
SERVICE_RULES = (
    # Up to the last line of the key or, where that is missing, over all lines that look like one.
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
        rf"|(?:{_BREAK}{_KEY_HEADER})*+(?:(?:{_BREAK}){{1,2}}{_KEY_LINE}(?:{_BREAK}{_KEY_LINE})*+)?)",
    ),
    SecretRule("git_token", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    # Takes a whole run even where the rest is missing, so that no run is read twice.
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}+(\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]++)?", group=1),
    SecretRule("pay_key", r"(?:sk|rk)_live_[A-Za-z0-9]{16,}"),
)
ALL_RULES = BASE_RULES + SERVICE_RULES


def trigram_query(pattern: str) -> Query:
    """The condition on lower-case trigrams that every text with a match meets."""
    return _condition(*_sequence(_parser.parse(pattern)))


def _sequence(items: Iterable) -> tuple[set[str] | None, Query]:
    """(all strings that the items in a row can match, or None; else a condition)."""
    run, exact, query = {""}, True, True
    for code, value in items:
        strings, inner = _item(code, value)
        if strings is None or len(run) * len(strings) > _MOST_STRINGS:
            query = _all_of([query, _condition(run, True), _condition(strings, inner)])
            run, exact = {""}, False
        else:
            run = {a + b for a in run for b in strings}
    return (run, True) if exact else (None, _all_of([query, _condition(run, True)]))


def _item(code: int, value: object) -> tuple[set[str] | None, Query]:
    if code is op.LITERAL:
        return {chr(value).lower()}, True
    if code is op.IN and all(kind is op.LITERAL for kind, _ in value):
        return {chr(char).lower() for _, char in value}, True
    if code is op.SUBPATTERN:
        return _sequence(value[-1])
    if code is op.BRANCH:
        parts = [_sequence(branch) for branch in value[1]]
        if all(strings is not None for strings, _ in parts):
            return set().union(*(strings for strings, _ in parts)), True
        return None, _any_of([_condition(*part) for part in parts])
    if code in (op.MAX_REPEAT, op.MIN_REPEAT):
        least, most, inner = value
        strings, query = _sequence(inner)
        if least == 0:
            return (strings | {""}, True) if most == 1 and strings is not None else (None, True)
        return None, _condition(strings, query)
    return None, True


def _condition(strings: set[str] | None, query: Query) -> Query:
    """That one of the strings is in the text, as far as trigrams can tell."""
    if strings is None:
        return query
    return _any_of([_all_of([s[i : i + 3] for i in range(len(s) - 2)]) for s in sorted(strings)])


def _all_of(queries: list[Query]) -> Query:
    needed = [q for q in queries if q is not True]
    return ("and", needed) if needed else True


def _any_of(queries: list[Query]) -> Query:
    return True if True in queries else ("or", queries)


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*map(_trigrams, query[1]))
    return {query} if isinstance(query, str) else set()


_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


class TrigramIndex:
    """Posting lists of chosen trigrams over a block of documents."""

    def __init__(self, trigrams: Iterable[str]):
        self.trigrams = sorted(t for t in trigrams if t.isascii())
        self._number = np.zeros(1 << 24, dtype=np.uint16)
        for i, (a, b, c) in enumerate(map(str.encode, self.trigrams)):
            self._number[a << 16 | b << 8 | c] = i + 1
        self.size, self.postings = 0, {}

    def fill(self, texts: list[bytes]) -> None:
        """Index a new block in place of the last."""
        data, starts, _ = joined(texts, b"\0\0")
        codes = _LOWER[data].astype(np.uint32)
        numbers = self._number[codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]]
        at = np.flatnonzero(numbers)
        self.size = len(texts)
        rows = np.searchsorted(starts, at, side="right") - 1
        pairs = np.unique(numbers[at].astype(np.int64) * self.size + rows)
        cuts = np.searchsorted(pairs, np.arange(1, len(self.trigrams) + 2) * self.size)
        self.postings = {
            t: pairs[cuts[i] : cuts[i + 1]] % self.size for i, t in enumerate(self.trigrams)
        }

    def candidates(self, query: Query) -> np.ndarray:
        """Numbers of the documents that meet a query."""
        if query is True:
            return np.arange(self.size)
        if isinstance(query, str):
            return self.postings.get(query, np.arange(self.size))
        combine = np.intersect1d if query[0] == "and" else np.union1d
        return reduce(combine, map(self.candidates, query[1]))


def _scanned(texts: pa.Array, rules: tuple[SecretRule, ...], index: TrigramIndex) -> Iterator[tuple[str, list]]:
    """Each text with its (start, rule number, end) spans, in that order."""
    for _, block in text_blocks(texts):
        index.fill(block)
        decoded = [t.decode() for t in block]
        found: list[list] = [[] for _ in block]
        for number, rule in enumerate(rules):
            for row in index.candidates(rule.query):
                found[row] += [(start, number, end) for start, end in rule.spans(decoded[row])]
        yield from ((text, sorted(spans)) for text, spans in zip(decoded, found, strict=True))


def _index(rules: tuple[SecretRule, ...]) -> TrigramIndex:
    return TrigramIndex(set().union(*(_trigrams(r.query) for r in rules)))


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """doc_id and ``spans`` (kind, start, end in characters) of every whole text.

    Spans are ordered by start, then by the order of the rules, and may
    overlap between rules.  Null and empty texts have none; repeated rows are
    scanned each; other columns are ignored.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(rules)
        for batch in batches:
            found = [
                [{"kind": rules[n].kind, "start": start, "end": end} for start, n, end in spans]
                for _, spans in _scanned(batch.column(1), rules, index)
            ]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch([batch.column(0), pa.array(found, kind)], names=["doc_id", "spans"])

    schema = "doc_id bigint, spans array<struct<kind string, start int, end int>>"
    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def redact_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets.

    Spans that overlap become one, named after the first.  Null texts stay
    null, and all other columns pass through unchanged.
    """
    place = docs.columns.index("text")

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = _index(rules)
        for batch in batches:
            texts = batch.column(place)
            cleaned = [_without(text, spans, rules) for text, spans in _scanned(texts, rules, index)]
            present = pc.if_else(pc.is_valid(texts), pa.array(cleaned, texts.type), pa.scalar(None, texts.type))
            columns = [present if i == place else c for i, c in enumerate(batch.columns)]
            yield pa.record_batch(columns, schema=batch.schema)

    return docs.mapInArrow(clean, docs.schema)


def _without(text: str, spans: list[tuple[int, int, int]], rules: tuple[SecretRule, ...]) -> str:
    parts, done = [], 0
    for start, number, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{rules[number].kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
