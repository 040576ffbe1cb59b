"""BPE encoding and decoding with a tokenization automaton.

The merges are compiled into a deterministic automaton over tokens that
accepts exactly the sequences byte-pair encoding can produce.  It starts with
one state that allows every symbol after every other.  Each merge ``a b``, in
order of rank, adds a gadget: a copy of the state after ``a`` that lacks the
arc ``b``, and an arc for the merged token wherever ``a`` may stand, leading
where ``b`` led.  A word then has one accepted path, found from left to right
through a table of arcs; its labels are the tokens, and decoding emits them.

The copies differ from what they copy by one missing arc, so the automaton is
held as those missing arcs and not as a table of states times tokens.  Arcs that
texts have used are kept in a table, and a trie of the tokens tells which arcs
the next bytes can take.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

#: Words whose path is remembered by one worker before it starts anew, and the
#: characters of the longest one remembered.
REMEMBERED_WORDS = 300_000
LONGEST_REMEMBERED = 64

#: First and last of the letters and numbers that came after Unicode 16.  The
#: tokenizers library does not know them yet and splits them off as symbols.
NEWEST_LETTERS = (
    (0x558, 0x558), (0x58B, 0x58C), (0x88F, 0x88F), (0xC5C, 0xC5C), (0xCDC, 0xCDC), (0x208F, 0x208F),
    (0x209D, 0x209F), (0xA7CE, 0xA7CF), (0xA7D2, 0xA7D2), (0xA7D4, 0xA7D4), (0xA7DD, 0xA7DD), (0xA7E2, 0xA7E2),
    (0xA7F1, 0xA7F1), (0xAB6C, 0xAB6D), (0x107BB, 0x107BF), (0x10940, 0x10959), (0x10EC5, 0x10EC7),
    (0x10ED9, 0x10EEE), (0x11B0A, 0x11B0A), (0x11DB0, 0x11DDB), (0x11DE0, 0x11DE9), (0x11DF1, 0x11DF1),
    (0x1246F, 0x1246F), (0x12475, 0x1247F), (0x12550, 0x12686), (0x16EA0, 0x16EB8), (0x16EBB, 0x16ED3),
    (0x16FF2, 0x16FF6), (0x187F8, 0x187FF), (0x18CD6, 0x18CDA), (0x18D09, 0x18D20), (0x18D80, 0x18DF2),
    (0x18E00, 0x19191), (0x191A0, 0x191D2), (0x1B123, 0x1B128), (0x1B168, 0x1B168), (0x1D6A6, 0x1D6A6),
    (0x1DF1F, 0x1DF24), (0x1DF2B, 0x1DF81), (0x1DF90, 0x1DF96), (0x1DFCD, 0x1DFFF), (0x1E6C0, 0x1E6DE),
    (0x1E6E0, 0x1E6E2), (0x1E6E4, 0x1E6E5), (0x1E6E7, 0x1E6ED), (0x1E6F0, 0x1E6F4), (0x1E6FE, 0x1E6FF),
    (0x2B73A, 0x2B73F), (0x2B81E, 0x2B81E), (0x2CEA2, 0x2CEAD), (0x323B0, 0x33479), (0x3D000, 0x3FC3F),
)

#: Lower case of the capitals that came with Unicode 16 and later.
NEWEST_LOWER = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5,
    0xA7DA: 0xA7DB, 0xA7DC: 0x019B,
    **{capital: capital + 0x20 for capital in range(0x10D50, 0x10D66)},
    **{capital: capital + 0x1B for capital in range(0x16EA0, 0x16EB9)},
}

_FOREVER = 1 << 60


def _byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_SYMBOLS = _byte_symbols()


def word_finder(pattern: str) -> Callable[[str], list[str]]:
    """Finds words as the pattern says, with the newest letters and numbers as symbols."""
    newest = "".join(f"{chr(first)}-{chr(last)}" for first, last in NEWEST_LETTERS)
    careful = pattern
    for kind in (r"\p{L}", r"\p{N}"):
        careful = careful.replace(kind, f"[{kind}--[{newest}]]")
    usual, careful = regex.compile(pattern), regex.compile(careful, regex.V1)
    has_newest = re.compile(f"[{newest}]").search

    def find(text: str) -> list[str]:
        return (careful if not text.isascii() and has_newest(text) else usual).findall(text)

    return find


class MergeAutomaton:
    """Deterministic automaton of the token sequences that ranked merges produce."""

    def __init__(self, merges: Iterable[tuple[str, str]]):
        self.missing: dict[tuple[str, str], int] = {}
        self.parts: dict[str, tuple[int, str, str]] = {}
        self._spines: dict[tuple[str, int], list[tuple[int, str]]] = {}
        for rank, (left, right) in enumerate(merges):
            if self.follows(left, right):
                token = left + right
                if token in self.parts:
                    raise ValueError(f"two merges make {token!r}")
                self.missing[left, right] = rank
                self.parts[token] = (rank, left, right)

    def follows(self, before: str, token: str) -> bool:
        """Whether the state after ``before`` has the arc ``token``.

        The state after a token descends from the states after its right parts,
        each lacking the arcs removed until the token was made; an arc for a
        token exists where the arc for its left part did when it was made.
        """
        arcs, missing = self._spine(token, 1), self.missing
        for until, state in self._spine(before, 2):
            for made, arc in arcs:
                rank = missing.get((state, arc))
                if rank is not None and rank < until and rank <= made:
                    return False
        return True

    def _spine(self, token: str, side: int) -> list[tuple[int, str]]:
        """A token, its part on one side, that part's part and so on, each with
        the rank of the merge that absorbed it."""
        known = self._spines.get((token, side))
        if known is None:
            known, rank, part = [(_FOREVER, token)], 0, token
            while part in self.parts:
                made = self.parts[part]
                rank, part = made[0], made[side]
                known.append((rank, part))
            if token in self.parts:
                self._spines[token, side] = known
        return known


@dataclass
class WordTokenizer:
    """Encodes and decodes texts as a word-level BPE vocabulary file says.

    ``vocabulary`` maps tokens to ids, ``merges`` are in order of rank,
    ``word_end`` is the suffix of a word's last symbol, ``words`` the pattern
    of a word and ``special`` the strings that are tokens wherever they stand.
    """

    vocabulary: dict[str, int]
    merges: list[tuple[str, str]]
    word_end: str
    words: str
    special: dict[str, int] = field(default_factory=dict)

    @classmethod
    def from_file(cls, path: str) -> WordTokenizer:
        """Read a tokenizer file: lower-casing normaliser, split pattern, byte-level BPE."""
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        normalizers = [n["type"] for n in spec["normalizer"]["normalizers"]]
        split = spec["pre_tokenizer"]["pretokenizers"][0]
        if normalizers != ["NFC", "Replace", "Lowercase"] or not split["invert"] or spec["decoder"]:
            raise ValueError(f"{path} is not a lower-casing word-level BPE tokenizer")
        return cls(
            spec["model"]["vocab"],
            [tuple(m) for m in spec["model"]["merges"]],
            spec["model"]["end_of_word_suffix"],
            split["pattern"]["Regex"],
            {t["content"]: t["id"] for t in spec["added_tokens"]},
        )

    def __post_init__(self) -> None:
        self._prepare()

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if not k.startswith("_")}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self._prepare()

    def _prepare(self) -> None:
        self._automaton: MergeAutomaton | None = None
        self._find_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        self._labels = {i: t for t, i in (self.vocabulary | self.special).items()}
        self._arcs: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._pieces: dict[str, bytes] = {}

    def _compile(self) -> None:
        self._automaton = MergeAutomaton(self.merges)
        self._find_words = word_finder(self.words)
        byte_of = {symbol: byte for byte, symbol in BYTE_SYMBOLS.items()}
        self._trie: dict = {}
        self._sizes: dict[int, int] = {}
        for token, number in self.vocabulary.items():
            symbols = token.removesuffix(self.word_end)
            if token in self._automaton.parts or len(symbols) == 1:
                node = self._trie
                for symbol in symbols:
                    node = node.setdefault(byte_of[symbol], {})
                # Beside its bytes, a node holds the token that ends there, within a word and at its end.
                node[token[len(symbols) :]] = number
                self._sizes[number] = len(symbols)

    def _choices(self, word: bytes, at: int) -> list[tuple[int, int]]:
        """(end, token) of all tokens that the bytes from ``at`` on begin with, shortest first."""
        node, found, last = self._trie, [], len(word) - 1
        for place in range(at, last + 1):
            node = node.get(word[place])
            if node is None:
                break
            token = node.get("" if place < last else self.word_end)
            if token is not None:
                found.append((place + 1, token))
        return found

    def _follows(self, before: int, token: int) -> bool:
        allowed = self._arcs.get((before, token))
        if allowed is None:
            allowed = self._automaton.follows(self._labels[before], self._labels[token])
            self._arcs[before, token] = allowed
        return allowed

    def _path(self, word: bytes) -> bytes:
        """Token ids (little-endian, 32 bits each) on the one accepted path of a word.

        The longest arc is tried first; a place from which no path leads to the
        end is left and not entered again.
        """
        path, at, dead = array("I"), 0, set()
        while at < len(word):
            for end, token in reversed(self._choices(word, at)):
                if end not in dead and (not path or self._follows(path[-1], token)):
                    path.append(token)
                    at = end
                    break
            else:
                dead.add(at)
                at -= self._sizes[path.pop()]
        return path.tobytes()

    def _encode_piece(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = piece.translate(NEWEST_LOWER)
        out = []
        for word in self._find_words(piece):
            path = self._words.get(word)
            if path is None:
                path = self._path(word.encode())
                if len(word) <= LONGEST_REMEMBERED:
                    self._words[word] = path
            out.append(path)
        return b"".join(out)

    def _encode_plain(self, text: str) -> bytes:
        if self._automaton is None:
            self._compile()
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        # No word holds white space, so what lies between spaces is looked up whole.
        pieces, known = text.lower().replace("\n", " ").split(" "), self._pieces
        for remembered in (known, self._words, self._arcs):
            if len(remembered) > REMEMBERED_WORDS:
                remembered.clear()
        new = set(pieces).difference(known)
        known.update((piece, self._encode_piece(piece)) for piece in new)
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a whole text; null and empty texts have none."""
        parts, done, text = [], 0, text or ""
        for match in self._find_special.finditer(text):
            parts.append(self._encode_plain(text[done : match.start()]))
            parts.append(np.array([self.special[match[0]]], dtype="<u4").tobytes())
            done = match.end()
        parts.append(self._encode_plain(text[done:] if done else text))
        return np.frombuffer(b"".join(parts), dtype="<u4")

    def decode(self, ids: Iterable[int]) -> str:
        """The labels of the ids' arcs, special tokens included, a space between."""
        return " ".join(map(self._labels.__getitem__, ids))


def encode_documents(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """doc_id, n_tokens and token ids (``tokens``) of every whole text.

    Null and empty texts give no tokens, repeated rows are encoded each, and
    columns other than doc_id and text are ignored.
    """

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                ids = [tokenizer.encode(t.as_py()) for t in part.column(1)]
                ends = np.cumsum([0, *map(len, ids)])
                flat = np.concatenate(ids).astype(np.int32)
                yield pa.record_batch(
                    [part.column(0), pa.array(np.diff(ends)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat))],
                    names=["doc_id", "n_tokens", "tokens"],
                )

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id bigint, n_tokens bigint, tokens array<int>")


def coding_digests(docs: DataFrame, tokenizer: WordTokenizer) -> DataFrame:
    """doc_id, n_tokens and digests of the ids and of the text decoded from them.

    One pass encodes each whole text and decodes its ids again, so that only
    digests leave the workers; for comparing corpora without storing tokens.
    """

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = tokenizer.encode(text.as_py())
                decoded = tokenizer.decode(ids.tolist()).encode()
                rows.append((len(ids), sha256(ids.tobytes()).hexdigest(), sha256(decoded).hexdigest()))
            yield pa.record_batch(
                [batch.column(0), *map(pa.array, zip(*rows, strict=True))],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)


def _slices(batch: pa.RecordBatch, rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Few rows at a time, so that results do not pile up beside a whole batch."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)
