"""Many texts at once in numpy: one byte buffer, word bounds and rolling hashes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are worked on in blocks of about this many bytes, so that memory does
#: not grow with the size of an Arrow batch.
BLOCK_BYTES = 1 << 20

#: White space that separates words: space, tab, line feed to carriage return.
SPACES = b" \t\n\x0b\x0c\r"

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(index of the first text, UTF-8 texts) per block; null counts as empty."""
    first, block, held = 0, [], 0
    for i, text in enumerate(texts.cast(pa.binary())):
        data = text.as_py() or b""
        if block and held + len(data) > size:
            yield first, block
            first, block, held = i, [], 0
        block.append(data)
        held += len(data)
    if block:
        yield first, block


def joined(texts: Iterable[bytes], gap: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One buffer of all texts, each followed by ``gap``; start and end of each text."""
    texts = list(texts)
    data = np.frombuffer(gap.join([*texts, b""]), dtype=np.uint8)
    sizes = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    starts = np.cumsum(sizes + len(gap)) - sizes - len(gap)
    return data, starts, starts + sizes


def word_bounds(data: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of bytes that ``in_word`` (256 flags) marks."""
    flags = np.zeros(len(data) + 2, dtype=np.int8)
    flags[1:-1] = in_word[data]
    change = np.diff(flags)
    return np.flatnonzero(change == 1), np.flatnonzero(change == -1)


def not_in(separators: bytes) -> np.ndarray:
    flags = np.ones(256, dtype=bool)
    flags[list(separators)] = False
    return flags


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    tables = []
    for base in (_ODD, _INVERSE):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        tables.append(np.cumprod(steps, dtype=np.uint64))
    return tables[0], tables[1]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = values ^ (values >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``values``, the same wherever the span lies."""
    size = 1 << max(16, int(len(values)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum((values.astype(np.uint64) + np.uint64(1)) * powers[: len(values)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64))


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values (fewer results than values)."""
    out, span = values, 1
    while span * 2 <= width:
        out = np.minimum(out[:-span], out[span:])
        span *= 2
    if span < width:
        rest = width - span
        out = np.minimum(out[:-rest], out[rest:])
    return out
