"""Exact top-k search by inner product with vector-approximation files.

All vectors are dealt over slots.  A slot keeps an approximation of each of its
vectors, the cell that every component lies in, and beside it the exact
vectors.  A query first scans the cells, which bound its score with every
vector from below and above.  Then it reads exact vectors, highest bound first,
until no vector left can reach the k-th score.  The best of all slots are
merged.

Queries stream past the slots, so memory depends on the size of a slot only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from pitwall.llm.tables import kept
from pitwall.llm.vectors import is_finite, matrix, whole_numbers

#: Components are multiplied by this and rounded down.
SCALE = 256

#: Scaled components stop at this, so that scores fit 64 bits.
LIMIT = 1 << 26

#: Cells of each dimension; their bounds are the quantiles of the slot.
CELLS = 64

#: Vectors and queries that are compared at once.
VECTOR_BLOCK = 4096
QUERY_BLOCK = 256

#: Most vectors of a slot.
SLOT_VECTORS = 1 << 18


class ApproximationFile:
    """The vectors of one slot with their cells."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        ordered = np.sort(vectors, axis=0)
        self.low = ordered[np.arange(CELLS) * len(vectors) // CELLS]
        self.high = np.concatenate([self.low[1:] - 1, ordered[-1:]])
        self.cells = np.empty(vectors.shape, dtype=np.uint8)
        for d in range(vectors.shape[1]):
            self.cells[:, d] = np.searchsorted(self.low[:, d], vectors[:, d], side="right") - 1
        self.largest = float(np.abs(vectors).max(initial=0))

    def nearest(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, score) of every vector that no ``most`` others of a query beat."""
        query, vector, bound = self._scanned(queries, most)
        order = np.lexsort((-bound, query))
        query, vector, bound = query[order], vector[order], bound[order]
        next_, end = (np.searchsorted(query, np.arange(len(queries)), side) for side in ("left", "right"))
        best = np.full((len(queries), most), np.iinfo(np.int64).min)
        read = []
        while len(open_ := np.flatnonzero(next_ < end)):
            open_ = open_[bound[next_[open_]] >= best[open_, 0]]
            if not len(open_):
                break
            at = next_[open_, None] + np.arange(most)
            inside = at < end[open_, None]
            scores = np.full(at.shape, np.iinfo(np.int64).min)
            scores[inside] = np.einsum("ij,ij->i", queries[query[at[inside]]], self.vectors[vector[at[inside]]])
            read.append((query[at[inside]], vector[at[inside]], scores[inside]))
            best[open_] = np.sort(np.concatenate([best[open_], scores], axis=1), axis=1)[:, -most:]
            # A query whose next vector cannot reach its k-th score is done.
            next_[open_] += most
            done = np.setdiff1d(np.arange(len(queries)), open_)
            next_[done] = end[done]
        query, vector, scores = (np.concatenate(c) for c in zip(*read, strict=True))
        good = scores >= best[query, 0]
        return query[good], vector[good], scores[good]

    def _scanned(self, queries: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, vector, highest possible score) of the vectors that the cells don't rule out."""
        up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        # Sums beyond 2**53 are rounded; this is more than they can be off.
        slack = np.abs(queries).sum(axis=1, dtype=float) * self.largest * (queries.shape[1] + 1) * 2.0**-51
        floor = np.full((len(queries), most), -np.inf)
        found = []
        for start in range(0, len(self.vectors), VECTOR_BLOCK):
            cells = self.cells[start : start + VECTOR_BLOCK]
            low = np.take_along_axis(self.low, cells, axis=0).astype(float).T
            high = np.take_along_axis(self.high, cells, axis=0).astype(float).T
            least = up @ low + down @ high - slack[:, None]
            floor = np.partition(np.concatenate([floor, least], axis=1), -most, axis=1)[:, -most:]
            highest = up @ high + down @ low + slack[:, None]
            query, vector = np.nonzero(highest >= floor[:, :1])
            found.append((query, vector + start, highest[query, vector]))
        query, vector, highest = (np.concatenate(c) for c in zip(*found, strict=True))
        open_ = highest >= floor[query, 0]
        return query[open_], vector[open_], highest[open_]


def _searched(most: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Answers the queries of each slot; its vectors come before its queries."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, file = None, [], None
        for batch in batches:
            keys = np.stack([batch.column(i).cast(pa.int64()).to_numpy() for i in range(3)])
            cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
            for start, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
                if start == end:
                    continue
                size, slot, asks = keys[:, start].tolist()
                if (size, slot) != key:
                    key, held, file = (size, slot), [], None
                part = batch.slice(start, end - start)
                if not asks:
                    held.append((part.column(3), part.column(4), matrix(part.column(5), size)))
                    continue
                if held:
                    rows, ids, vectors = zip(*held, strict=True)
                    rows, ids, held = pa.concat_arrays(rows), pa.concat_arrays(ids), []
                    file = ApproximationFile(np.concatenate(vectors))
                if file is None:
                    continue  # no vector of this length is in this slot
                for at in range(0, part.num_rows, QUERY_BLOCK):
                    some = part.slice(at, QUERY_BLOCK)
                    query, vector, score = file.nearest(matrix(some.column(5), size), most)
                    query, vector = pa.array(query), pa.array(vector)
                    yield pa.record_batch(
                        [some.column(3).take(query), some.column(4).take(query), rows.take(vector), ids.take(vector), pa.array(score)],
                        names=["query", "query_id", "row", "vec_id", "score"],
                    )

    return search


def nearest_vectors(embeddings: DataFrame, every: int, most: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``most`` best partners of each query.

    Queries are the rows whose vec_id is divisible by ``every``; all rows but
    the query's own are searched.  The score is the inner product of the
    components times 256, rounded down; equal scores go by vec_id, null last.
    Vectors that are null, or hold null or non-finite components, take no part.
    Vectors are only compared with those of the same length.  Rows that share a
    vec_id are searched, and asked for, one by one.  Other columns are ignored.
    """
    vectors = kept(
        embeddings.where(is_finite("embedding")).select(
            F.monotonically_increasing_id().alias("row"),
            "vec_id",
            whole_numbers("embedding", SCALE, LIMIT).alias("vector"),
        ),
        "vectors",
    ).withColumn("size", F.size("vector"))
    count = vectors.count()
    # More slots mean smaller ones, but also more copies of every query.
    slots = max(1, int(count**0.5 / 8), -(-count // SLOT_VECTORS))

    # Of equal vectors, only the first ids can be among the best.
    equal = Window.partitionBy("vector").orderBy(F.col("vec_id").asc_nulls_last(), "row")
    searched = (
        vectors.withColumn("place", F.row_number().over(equal))
        .where(F.col("place") <= most + 1)
        .select("size", F.pmod(F.xxhash64("vector"), F.lit(slots)).alias("slot"), F.lit(False).alias("asks"), "row", "vec_id", "vector")
    )
    every_slot = F.sequence(F.lit(0), F.lit(slots - 1)).cast("array<bigint>")
    queries = vectors.where(F.col("vec_id") % every == 0).select(
        "size", F.explode(every_slot).alias("slot"), F.lit(True).alias("asks"), "row", "vec_id", "vector"
    )
    found = (
        searched.unionByName(queries)
        .repartitionById(slots, F.col("slot").cast("int"))
        .sortWithinPartitions("size", "slot", "asks")
        .mapInArrow(_searched(most + 1), "query bigint, query_id bigint, row bigint, vec_id bigint, score bigint")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("vec_id").asc_nulls_last(), "row")
    return (
        found.where("row != query")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .select("query_id", "rank", "vec_id", "score")
    )
