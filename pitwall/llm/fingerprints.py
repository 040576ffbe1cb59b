"""Document fingerprints: digests of improbable features.

Every window of bytes is a feature.  Its rarity comes from its entropy: text
has windows of middling entropy nearly everywhere, so those far from the usual
value are improbable.  A feature is selected if it is the rarest in enough of
the neighbourhoods around it.  Selected features go into a chain of small
Bloom filters, a new one whenever the last is full.  Two texts are compared by
the bits their filters share, beyond what chance gives, and normalised.

Only a text's own bytes count, so equal texts have equal fingerprints and
fingerprints made at different times can be compared.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import DoubleType

from pitwall.llm.blocks import mixed, sliding_min, text_blocks

#: Bytes of a feature, and features of a neighbourhood.
WINDOW = 32
#: Neighbourhoods in which a feature must be the rarest.
LEAST_WINS = 12

#: Bloom filters: bits, features until one is full, and bits set for a feature.
FILTER_BITS = 2048
FILTER_FEATURES = 160
FEATURE_BITS = 5

#: The entropy, in 1/1000 of the most a window can have, that text windows have
#: most often; features are the rarer the further they are from it.
USUAL_ENTROPY = 714

#: Places looked at together, and pairs of filters compared together.
BLOCK_PLACES = 1 << 21
BLOCK_PAIRS = 1 << 16

_FINE = 1 << 20
_NEVER = np.iinfo(np.int64).max
_COUNTS = np.arange(1, WINDOW + 1)
#: What the n-th equal byte adds to the sum of n log n over a window's bytes.
_ADDS = np.round(np.diff(np.append(0, _COUNTS * np.log2(_COUNTS))) * _FINE).astype(np.int64)
_FACTORS = mixed(np.arange(1, WINDOW + 1, dtype=np.uint64)) | np.uint64(1)


def _entropies(data: np.ndarray) -> np.ndarray:
    """Entropy of every window, from 0 to 1000, updated as bytes leave and enter.

    In whole numbers, so that it does not depend on what came before.
    """
    leaving, entering = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for step in range(1, WINDOW):
        equal = (data[:-step] == data[step:]).view(np.uint8)
        leaving[:-step] += equal
        entering[step:] += equal
    first = np.array([np.count_nonzero(data[:i] == data[i]) for i in range(WINDOW)])
    change = _ADDS[entering[WINDOW:]] - _ADDS[leaving[: len(data) - WINDOW]]
    sums = np.cumsum(np.append(_ADDS[first].sum(), change))
    most = WINDOW * np.log2(WINDOW) * _FINE
    return (1000 - sums * 1000 // int(most)).astype(np.int64)


def _selected(data: np.ndarray, sizes: np.ndarray, block: int = BLOCK_PLACES) -> np.ndarray:
    """Where the selected features of texts that lie end to end start.

    Only the features of two neighbourhoods around a place decide on it, so
    long texts are looked at in blocks.
    """
    ends, found = np.cumsum(sizes), []
    for start in range(0, len(data), block):
        low, high = max(0, start - 2 * WINDOW), min(len(data), start + block + 3 * WINDOW)
        near = ends[np.searchsorted(ends, low, side="right") : np.searchsorted(ends, high + WINDOW)]
        if high - low >= WINDOW:
            places = low + _selected_at_once(data[low:high], near - low)
            found.append(places[(places >= start) & (places < start + block)])
    return np.concatenate(found)


def _selected_at_once(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    # A window must not run over the end of its text.  So many places in a row are
    # left out there that no neighbourhood has features of two texts.
    usable = np.ones(len(data), dtype=bool)
    over = (ends[:, None] - np.arange(WINDOW - 1)[None, :] - 1).ravel()
    usable[over[(over >= 0) & (over < len(data))]] = False
    places = np.flatnonzero(usable[: len(data) - WINDOW + 1])
    rarity = np.abs(_entropies(data)[places] - USUAL_ENTROPY)
    keys = np.full(len(data) + WINDOW, _NEVER)
    keys[places + WINDOW - 1] = (1000 - rarity) << 32 | places
    rarest = sliding_min(keys, WINDOW)
    wins = np.bincount(rarest[rarest != _NEVER] & 0xFFFFFFFF)
    return np.flatnonzero(wins >= LEAST_WINS)


def digests(texts: list[bytes]) -> list[str]:
    """Fingerprints of whole texts: base64 of each filter's feature count and bits.

    A text shorter than a window is filled up with zero bytes, so that every
    text has a feature; the rarest one is always selected.
    """
    if not texts:
        return []
    filled = [t.ljust(WINDOW, b"\0") for t in texts]
    sizes = np.fromiter(map(len, filled), np.int64, len(filled))
    data = np.frombuffer(b"".join(filled), np.uint8)
    chosen = _selected(data, sizes)
    hashes = np.concatenate(
        [
            mixed(data[part[:, None] + np.arange(WINDOW)].astype(np.uint64) @ _FACTORS)
            for part in np.array_split(chosen, len(chosen) // 20_000 + 1)
        ]
    )
    owner = np.searchsorted(np.cumsum(sizes), chosen, side="right")
    features = np.bincount(owner, minlength=len(texts))
    order = np.arange(len(chosen)) - np.repeat(np.cumsum(features) - features, features)
    filters = -(-features // FILTER_FEATURES)
    first = np.cumsum(filters) - filters
    chain = first[owner] + order // FILTER_FEATURES
    bits = np.zeros((int(filters.sum()), FILTER_BITS), dtype=bool)
    for number in range(FEATURE_BITS):
        bits[chain, (hashes >> np.uint64(11 * number)).astype(np.int64) & (FILTER_BITS - 1)] = True
    counts = np.bincount(chain, minlength=len(bits)).astype(np.uint8)
    packed = np.concatenate([counts[:, None], np.packbits(bits, axis=1)], axis=1)
    return [base64.b64encode(packed[a : a + n].tobytes()).decode() for a, n in zip(first, filters, strict=True)]


def _filters(fingerprint: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    rows = np.frombuffer(base64.b64decode(fingerprint), np.uint8).reshape(-1, 1 + FILTER_BITS // 8)
    words = np.ascontiguousarray(rows[:, 1:]).view(np.uint64)
    return rows[:, 0], words, np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def likeness(one: str, other: str) -> float:
    """How much two texts share by their fingerprints, from 0 to 1.

    Each filter of the shorter chain is held against the one most like it in
    the other.  Shared bits count from what chance gives (0) to all that the
    emptier filter has (1), and filters weigh by their features.
    """
    if one == other:
        return 1.0
    short, long = sorted((_filters(one), _filters(other)), key=lambda f: len(f[0]))
    rows = max(1, BLOCK_PAIRS // len(long[0]))
    best = np.concatenate(
        [_best(short[1][i : i + rows], short[2][i : i + rows], *long[1:]) for i in range(0, len(short[0]), rows)]
    )
    return float((best * short[0]).sum() / short[0].sum())


def _best(filters: np.ndarray, sizes: np.ndarray, others: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """How much each filter shares with the one of the others that is most like it."""
    shared = np.bitwise_count(filters[:, None, :] & others[None, :, :]).sum(axis=2, dtype=np.int64)
    chance = sizes[:, None] * other_sizes[None, :] / FILTER_BITS
    most = np.minimum(sizes[:, None], other_sizes[None, :])
    return np.clip((shared - chance) / (most - chance), 0, 1).max(axis=1)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """doc_id and ``fingerprint`` of every whole text.

    Null counts as empty; repeated rows have equal fingerprints; other columns
    are ignored.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [d for _, texts in text_blocks(batch.column(1)) for d in digests(texts)]
            yield pa.record_batch([batch.column(0), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id bigint, fingerprint string")


@F.pandas_udf(DoubleType())
def fingerprint_likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """:func:`likeness` of two fingerprint columns; null if either is."""
    pairs = zip(one, other, strict=True)
    return pd.Series([None if a is None or b is None else likeness(a, b) for a, b in pairs], dtype="float64")
