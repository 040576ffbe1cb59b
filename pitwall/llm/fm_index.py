"""A compressed full-text index over sequences of symbols, searched in batches."""

from __future__ import annotations

import numpy as np


class BitVector:
    """Packed bits with the number of ones before any place."""

    def __init__(self, bits: np.ndarray):
        size = len(bits) // 64 + 1
        padded = np.zeros(size * 64, dtype=np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.zeros(size, dtype=np.int32)
        np.cumsum(np.bitwise_count(self.words[:-1]), out=self.before[1:], dtype=np.int32)
        self.zeros = len(bits) - int(bits.sum())

    def ones(self, places: np.ndarray) -> np.ndarray:
        word = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[word] + np.bitwise_count(self.words[word] & below)


class WaveletTree:
    """Counts a symbol before any place of a sequence, one bit of it at a time."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, BitVector(ones)))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = self._down(np.arange(1 << bits), np.zeros(1 << bits, dtype=np.int64))

    def _down(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for bit, vector in self.levels:
            ones = vector.ones(places)
            places = np.where(symbols >> bit & 1, vector.zeros + ones, places - ones)
        return places

    def count(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._down(symbols, places) - self.first[symbols]


class FMIndex:
    """Backward search over sequences that are closed by the symbol 0.

    ``text`` holds symbols from 0 up.  Its suffixes are ordered by their first
    ``depth`` symbols, which is enough for patterns shorter than that.
    """

    def __init__(self, text: np.ndarray, depth: int):
        self.text = text
        rank, span = text.astype(np.int64), 1
        while span <= depth:
            ahead = np.zeros_like(rank)
            ahead[:-span] = rank[span:] + 1 if span < len(rank) else 0
            _, rank = np.unique(rank * (int(rank.max()) + 2) + ahead, return_inverse=True)
            span *= 2
        order = np.argsort(rank, kind="stable")
        highest = int(text.max())
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=highest + 1))])
        self.tree = WaveletTree(text[order - 1].astype(np.int64), max(1, highest.bit_length()))

    def reach(self, last: np.ndarray, lowest: np.ndarray, least: int = 2) -> np.ndarray:
        """Matching statistics, read leftwards from places of the text.

        For each place in ``last``, where the longest sequence that ends there
        and occurs ``least`` times begins, not looking before ``lowest``.  The
        result is ``last + 1`` where even the one symbol is rarer.
        """
        begins = last + 1
        symbols = self.text[last]
        low, high = self.starts[symbols], self.starts[symbols + 1]
        alive = np.arange(len(last))
        while True:
            often = high - low >= least
            alive, low, high = alive[often], low[often], high[often]
            begins[alive] -= 1
            more = begins[alive] > lowest[alive]
            alive, low, high = alive[more], low[more], high[more]
            if not len(alive):
                return begins
            symbols = self.text[begins[alive] - 1]
            base = self.starts[symbols]
            counts = self.tree.count(np.tile(symbols, 2), np.concatenate([low, high]))
            low, high = base + counts[: len(alive)], base + counts[len(alive) :]
