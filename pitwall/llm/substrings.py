"""Substring deduplication with an FM-index per shard.

A window of consecutive words is repeated if the same words start anywhere
else in the corpus.  Windows are dealt to shards by their anchor, the rarest
looking short word sequence in them, so that equal windows always meet.
Neighbouring windows with one anchor travel as one segment.  Segments whose
anchor occurs once are dropped, and equal segments are sent once with their
count.  Each shard builds a compressed FM-index over its segments, streams
them through it by backward search, and reports the intervals of windows that
occur twice or more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.blocks import SPACES, joined, not_in, sliding_min, span_hashes, text_blocks, word_bounds
from pitwall.llm.fm_index import FMIndex
from pitwall.llm.tables import kept

WINDOW_WORDS = 35
ANCHOR_WORDS = 8

#: Words that a shard indexes at once; all segments of an anchor stay together.
INDEX_WORDS = 1_000_000

_PLACE_BITS = np.uint64((1 << 28) - 1)
_IN_WORD = not_in(SPACES)


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of the texts, and the number of the first word of each text."""
    data, starts, _ = joined(texts, b" ")
    begins, ends = word_bounds(data, _IN_WORD)
    return span_hashes(data, begins, ends), np.searchsorted(begins, np.append(starts, len(data)))


def segments_of(texts: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """(text, first word, windows, anchor, content) of every segment of the texts."""
    words, firsts = _word_hashes(texts)
    if len(words) < window:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(5))
    width = min(ANCHOR_WORDS, window)
    places = np.arange(len(words) - width + 1)
    anchors = span_hashes(words, places, places + width)
    lowest = sliding_min(anchors & ~_PLACE_BITS | places.astype(np.uint64), window - width + 1)
    at = (lowest & _PLACE_BITS).astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(firsts))
    whole = owner[: len(at)] == owner[window - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (at[1:] != at[:-1])
    starts = np.flatnonzero(new)
    # A segment ends where the next one starts or where a text ends.
    breaks = np.flatnonzero(np.append(new | ~whole, True))
    stops = breaks[np.searchsorted(breaks, starts, side="right")]
    content = span_hashes(words, starts, stops + window - 1)
    text = owner[starts]
    return text, starts - firsts[text], stops - starts, anchors[at[starts]].view(np.int64), content.view(np.int64)


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that tells rows apart unless id and text are equal."""
    return docs.select(
        F.coalesce("doc_id", F.lit(0)).alias("row"), F.xxhash64("text").alias("version"), "doc_id", "text"
    )


def repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """row, version and ``spans`` (first word, words) covered by repeated windows.

    Only documents with such windows have a row; spans may touch or overlap.
    """
    keyed = _keyed(docs)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(2)):
                text, *found = segments_of(texts, window)
                keys = [batch.column(i).take(pa.array(text + first)) for i in range(2)]
                yield pa.record_batch([*keys, *map(pa.array, found)], names=SEGMENT_COLUMNS)

    segments = kept(keyed.select("row", "version", "text").mapInArrow(cut, SEGMENT_SCHEMA), "segments")
    shared = segments.groupBy("anchor").count().where("count > 1").select("anchor")
    candidates = kept(segments.join(shared, "anchor", "left_semi"), "shared-segments")

    # One occurrence stands for all segments of the same words.
    place = F.struct("row", "version", "start", "windows")
    contents = candidates.groupBy("anchor", "content").agg(F.min(place).alias("at"), F.count("*").alias("copies"))
    wanted = contents.groupBy("at.row", "at.version").agg(
        F.collect_list(F.struct("at.start", "at.windows", "anchor", "content", "copies")).alias("wanted")
    )
    sent = keyed.join(wanted, ["row", "version"], "left").select("text", "wanted").mapInArrow(
        _contents(window), "anchor bigint, content bigint, copies bigint, words binary"
    )
    repeats = (
        sent.repartition("anchor")
        .sortWithinPartitions("anchor", "content")
        .mapInArrow(_searched(window), "anchor bigint, content bigint, first int, length int")
    )
    return (
        candidates.join(repeats, ["anchor", "content"])
        .groupBy("row", "version")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("first")).alias("first"), "length")).alias("spans"))
        # Rows of equal id and text bring the same spans, and each of them gets the result.
        .withColumn("spans", F.array_distinct("spans"))
    )


SEGMENT_COLUMNS = ["row", "version", "start", "windows", "anchor", "content"]
SEGMENT_SCHEMA = ", ".join(f"{c} bigint" for c in SEGMENT_COLUMNS)


def _contents(window: int):
    """Reads the wanted segments' words out of the texts."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.flatnonzero(np.asarray(batch.column(1).is_valid()))
            some = batch.take(pa.array(rows))
            for first, texts in text_blocks(some.column(0)):
                words, firsts = _word_hashes(texts)
                out = []
                for number in range(len(texts)):
                    for one in some.column(1)[first + number].as_py():
                        start = firsts[number] + one["start"]
                        part = words[start : start + one["windows"] + window - 1]
                        out.append((one["anchor"], one["content"], one["copies"], part.tobytes()))
                yield pa.record_batch(
                    [pa.array(c) for c in zip(*out, strict=True)], names=["anchor", "content", "copies", "words"]
                )

    return read


def _searched(window: int):
    """Finds the repeated windows of a shard's segments, whole anchors at a time."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, (None, None)
        for batch in batches:
            for anchor, content, copies, words in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > INDEX_WORDS and anchor != last[0]:
                    yield _repeats(held, window)
                    held, size = [], 0
                if (anchor, content) != last:  # rows of equal id and text send a segment each
                    held.append((anchor, content, copies, np.frombuffer(words, dtype=np.uint64)))
                    size += len(words) // 8
                last = (anchor, content)
        if held:
            yield _repeats(held, window)

    return search


def _repeats(segments: list[tuple[int, int, int, np.ndarray]], window: int) -> pa.RecordBatch:
    anchors, contents, copies, words = zip(*segments, strict=True)
    number, first, last = repeated_runs(words, np.array(copies), window)
    return pa.record_batch(
        [
            pa.array(np.array(anchors)[number]), pa.array(np.array(contents)[number]),
            pa.array(first.astype(np.int32)), pa.array((last - first + window).astype(np.int32)),
        ],
        names=["anchor", "content", "first", "length"],
    )


def repeated_runs(
    segments: Iterable[np.ndarray], copies: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(segment, first window, last window) of all runs of windows that occur twice.

    A segment that stands for several copies is indexed twice.
    """
    sizes = np.fromiter(map(len, segments), dtype=np.int64, count=len(copies))
    _, symbols = np.unique(np.concatenate(list(segments)), return_inverse=True)
    closed = np.zeros(len(symbols) + len(sizes), dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    closed[np.arange(len(symbols)) + np.repeat(np.arange(len(sizes)), sizes)] = symbols + 1
    again = np.repeat(copies > 1, sizes + 1)
    index = FMIndex(np.concatenate([closed, closed[again]]), int(sizes.max()) + 1)

    found, live, top = [], np.arange(len(sizes)), sizes - window
    while len(live):
        low, high = starts[live], top[live]
        end = low + high + window - 1
        begin = index.reach(end, low)
        hit = begin - low <= high
        found.append((live[hit], (begin - low)[hit], high[hit]))
        rest = begin > low
        live, low, begin, end = live[rest], low[rest], begin[rest], end[rest]
        # The words from begin - 1 to end occur once.  Find the first end for which
        # that holds: no window that spans both places is repeated.
        before, shortest, longest = begin - 1, begin - 1, end
        while len(open_ := np.flatnonzero(shortest < longest)):
            middle = (shortest[open_] + longest[open_]) // 2
            once = index.reach(middle, before[open_]) > before[open_]
            longest[open_[once]] = middle[once]
            shortest[open_[~once]] = middle[~once] + 1
        top[live] = np.minimum(before, shortest - window) - low
        live = live[top[live] >= 0]
    return tuple(np.concatenate(c) for c in zip(*found, strict=True))


def with_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, text and ``spans``: (first word, words) covered by repeated windows.

    Words are runs of anything but space, tab and line breaks.  A window of
    ``window`` words is repeated if the same words start anywhere else, in
    another document or the same; windows are judged on the input.  Texts with
    no such window, null, empty and short ones have null spans; rows that
    repeat a document repeat each other; other columns are ignored.
    """
    found = repeated_windows(docs, window)
    return _keyed(docs).join(found, ["row", "version"], "left").select("doc_id", "text", "spans")


def _kept_words(text: str | None, spans: list[dict] | None) -> tuple[int, list[bytes]]:
    words = (text or "").encode().split()
    if not spans:
        return len(words), words
    keep = np.ones(len(words), dtype=bool)
    for span in spans:
        keep[span["first"] : span["first"] + span["length"]] = False
    return len(words), [words[i] for i in np.flatnonzero(keep)]


def without_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """doc_id, n_words, n_removed and the kept words of every document, a space between."""

    def drop(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = []
                for text, spans in zip(part.column(1), part.column(2), strict=True):
                    count, words = _kept_words(text.as_py(), spans.as_py())
                    rows.append((count, count - len(words), b" ".join(words).decode()))
                yield pa.record_batch(
                    [part.column(0), *map(pa.array, zip(*rows, strict=True))],
                    names=["doc_id", "n_words", "n_removed", "text"],
                )

    schema = "doc_id bigint, n_words bigint, n_removed bigint, text string"
    return with_repeats(docs, window).mapInArrow(drop, schema)
