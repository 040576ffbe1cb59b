"""SimHash near-duplicates by Golay-code fuzzy hashing.

A 64-bit fingerprint takes the majority of every bit over the XXH64 hashes of
a text's word shingles.  Fingerprints that differ in few bits are found
without comparing all pairs: three segments of at most 23 bits are decoded
with the binary Golay code, whose balls of radius 3 fill the whole space.  A
segment's keys are the codewords near it, so segments one bit apart share one.
Of three differing bits, either one segment has none and another one at most,
or each has one (pigeonhole); a join key is made for each case.  Fingerprints
under one key are then compared exactly, and the links followed to groups.
"""

from __future__ import annotations


from collections.abc import Iterable, Iterator
from functools import cache, reduce
from itertools import combinations
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pitwall.llm.tables import kept

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42


_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))

#: Lowest bit and width of the segments of a fingerprint.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Generator polynomial of the binary Golay code (23, 12, 7).
_GENERATOR = 0b101011100011


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Majority bits of the shingle hashes; 0 for a text without words."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    # Shingles are slices of the words joined by single spaces.
    line, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    count = max(1, len(found) - words + 1)
    starts = [0, *(ends[: count - 1].tolist())]
    stops = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, stops, strict=True)], dtype="<u8")
    bits = np.zeros(64, dtype=np.int64)
    for first in range(0, count, 4096):
        part = hashes[first : first + 4096].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and fingerprint (``bits``, a signed 64-bit integer) of every whole text."""
    rows = docs.select("text", *keys)

    def prints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), words) for t in batch.column(0)], dtype=np.uint64)
            yield pa.record_batch([*batch.columns[1:], pa.array(bits.view(np.int64))], names=[*keys, "bits"])

    return rows.mapInArrow(prints, StructType([*rows.schema.fields[1:], StructField("bits", LongType())]))


def _remainders() -> list[int]:
    """Remainder of each of 23 single bits by the generator."""
    out = []
    for place in range(23):
        value = 1 << place
        for bit in range(22, 10, -1):
            if value >> bit & 1:
                value ^= _GENERATOR << (bit - 11)
        out.append(value)
    return out


class GolayKeys:
    """Keys of fingerprint segments, such that segments one bit apart share one."""

    def __init__(self) -> None:
        single = _remainders()
        # By syndrome: the errors of 4 bits or fewer that lead to a codeword, nearest
        # first.  There is one, or six if the nearest codeword is 3 bits away.
        self.errors, self.count = np.zeros((2048, 6), np.int64), np.zeros(2048, np.int64)
        for weight in range(5):
            for places in combinations(range(23), weight):
                syndrome = reduce(xor, (single[p] for p in places), 0)
                self.errors[syndrome, self.count[syndrome]] = sum(1 << p for p in places)
                self.count[syndrome] += 1
        value = np.arange(1 << 12)
        self.low, self.high = (
            reduce(xor, (np.where(value >> i & 1, r, 0) for i, r in enumerate(part)))
            for part in (single[:12], single[12:])
        )

    def of(self, segment: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(codeword indices, 6 columns; how many of them count) for 23-bit values.

        Of two values one bit apart, one has an even number of bits and the
        other an odd one.  So the even ones need only the nearest codeword, and
        the odd ones all within 4 bits, among which that codeword must be.
        """
        syndrome = self.low[segment & 0xFFF] ^ self.high[segment >> 12]
        count = np.where(np.bitwise_count(segment) % 2 == 1, self.count[syndrome], 1)
        return (segment[:, None] ^ self.errors[syndrome]) >> 11, count


@cache
def golay_keys() -> GolayKeys:
    return GolayKeys()


def join_keys(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, key) pairs; fingerprints at most 3 bits apart share a key.

    The top 3 bits of a key tell the cases apart: an exact segment and the
    codeword of another; or codewords of the first two segments and one half
    of the third, which is exact if each segment has one error.
    """
    parts = [(bits >> np.uint64(at)).astype(np.int64) & ((1 << width) - 1) for at, width in SEGMENTS]
    words, counts = zip(*map(golay_keys().of, parts), strict=True)
    every, six = np.arange(len(bits)), np.arange(6)
    rows, keys, case = [], [], 0
    for exact in range(3):
        for near in range(3):
            if exact != near:
                row, column = np.nonzero(six < counts[near][:, None])
                rows.append(row)
                keys.append(case << 60 | parts[exact][row] << 12 | words[near][row, column])
                case += 1
    first, second = np.divmod(np.arange(36), 6)
    row, pair = np.nonzero((first < counts[0][every, None]) & (second < counts[1][every, None]))
    both = words[0][row, first[pair]] << 12 | words[1][row, second[pair]]
    for half in range(2):
        rows.append(row)
        keys.append(case << 60 | half << 59 | both << 9 | (parts[2][row] >> 9 * half & 0x1FF))
    return np.concatenate(rows), np.concatenate(keys)


def _forest(bits: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect what a chain of near fingerprints connects, one less than members."""
    links, free = [], np.arange(len(bits))
    while len(free) > 1:
        reached, free = [free[0]], free[1:]
        while reached and len(free):
            at = reached.pop()
            near = np.bitwise_count(bits[free] ^ bits[at]) <= most
            links += [(at, other) for other in free[near]]
            reached += list(free[near])
            free = free[~near]
    return links


def links(prints: DataFrame, most: int = MOST_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints that join all that are linked.

    ``prints`` has distinct ``bits``.  Within a key, linked fingerprints come
    out as a spanning forest and not as all pairs: each has one link to the
    group at least, and the groups are those of all pairs.
    """
    if not 0 <= most <= 3:
        raise ValueError("the keys find fingerprints at most 3 bits apart")

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.asarray(batch.column(0)).view(np.uint64)
            for first in range(0, len(bits), 20_000):
                part = bits[first : first + 20_000]
                rows, keys = join_keys(part)
                yield pa.record_batch([pa.array(keys), pa.array(part[rows].view(np.int64))], names=["key", "bits"])

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, bits in _whole_groups(batches):
            cuts = np.flatnonzero(np.diff(keys)) + 1
            starts, stops = np.append(0, cuts), np.append(cuts, len(keys))
            two = starts[stops - starts == 2]
            near = two[np.bitwise_count(bits[two] ^ bits[two + 1]) <= most]
            found = [np.stack([near, near + 1], axis=1)]
            for start, stop in zip(starts[stops - starts > 2], stops[stops - starts > 2], strict=True):
                if pairs := _forest(bits[start:stop], most):
                    found.append(np.array(pairs) + start)
            a, b = bits[np.concatenate(found)].view(np.int64).T
            yield pa.record_batch([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    keyed = prints.select("bits").mapInArrow(spread, "key bigint, bits bigint")
    grouped = keyed.repartition("key").sortWithinPartitions("key")
    return grouped.mapInArrow(compared, "a bigint, b bigint").distinct()


def _whole_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sorted (keys, bits) in pieces that never cut a key in two."""
    keys, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.concatenate([keys, np.asarray(batch.column(0))])
        bits = np.concatenate([bits, np.asarray(batch.column(1)).view(np.uint64)])
        cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if cut:
            yield keys[:cut], bits[:cut]
            keys, bits = keys[cut:], bits[cut:]
    if len(keys):
        yield keys, bits


def groups(edges: DataFrame) -> DataFrame:
    """(node, least): the least node that each linked node reaches.

    Every round, each node's larger neighbours move to its least neighbour and
    then its smaller ones do, which keeps what is connected and shortens all
    paths; it ends when every node points at the least of its group.  Rounds
    grow with the logarithm of a group's size and are kept in shared storage.
    """
    now = kept(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("least")), "links")
    before = None
    while True:
        both = now.union(now.select("least", "node"))
        large = _stars(both, larger_only=True)
        now = kept(_stars(large, larger_only=False).distinct(), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("node", "least").cast("decimal(38,0)"))).first()
        if state == before:
            return now
        before = state


def _stars(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least among them and the node."""
    least = pairs.groupBy("node").agg(F.min("least").alias("low"))
    low = F.least("low", "node")
    joined = pairs.join(least, "node")
    if larger_only:
        return joined.where(F.col("least") > F.col("node")).select(F.col("least").alias("node"), low.alias("least"))
    moved = joined.select(F.col("least").alias("node"), low.alias("least")).where("node <> least")
    return moved.union(least.select("node", F.col("low").alias("least")))


def _members(prints: DataFrame, member: Column, most: int) -> tuple[DataFrame, DataFrame]:
    """(bits, root) of every different fingerprint, and (root, first) of every group.

    ``root`` is the least fingerprint that links reach, ``first`` the least
    ``member`` of the group's rows.
    """
    distinct = kept(prints.groupBy("bits").agg(F.min(member).alias("first")), "distinct-fingerprints")
    reached = groups(links(distinct, most))
    members = distinct.join(reached.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "root", F.coalesce("least", "bits")
    )
    return members.select("bits", "root"), members.groupBy("root").agg(F.min("first").alias("first"))


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    ``component_id`` is the smallest doc_id that links of at most ``most``
    differing bits reach.  Null and empty texts have fingerprint zero and link
    like any other; rows that repeat a doc_id are returned each; other columns
    are ignored.
    """
    prints = kept(fingerprints(docs, words), "fingerprints")
    members, roots = _members(prints, F.col("doc_id"), most)
    named = members.join(roots, "root").select("bits", F.col("first").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest doc_id.

    A null doc_id comes after all others.  Rows are told apart by doc_id and
    text, so that each group keeps one even where ids are missing or repeated.
    """
    keys = ("missing", "id", "version")
    numbered = docs.select(
        F.struct("*").alias("document"),
        "text",
        F.col("doc_id").isNull().alias("missing"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64("text").alias("version"),
    )
    prints = kept(fingerprints(numbered, words, keys), "fingerprints")
    _, roots = _members(prints, F.struct(*keys), most)
    return numbered.join(roots.select("first.*"), [*keys]).dropDuplicates([*keys]).select("document.*")
