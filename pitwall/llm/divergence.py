"""How differently the sources of a language use its words.

Every source of a language gives each word of that language a probability in
billionths, which depends only on how often the source uses the word: the
word's level there.  What two sources differ by is therefore settled by their
joint table, the number of words at level a in one source and at level b in
the other.

Those tables come from matrix products.  Each level of each source is an
indicator column over the words, one where the word has that level; the
columns' matrix, transposed and multiplied by itself, holds the joint tables of
all sources.  Words are dealt over slices and, within a slice, multiplied in
blocks of words with similar levels.  All numbers are whole, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.blocks import text_blocks
from pitwall.llm.tables import kept

#: The same result in SQL, to compare with.
SOURCE_DIVERGENCE_SQL = (Path(__file__).parent / "source_divergence.sql").read_text()

#: A word counts for a language if this many of its documents have it.
LEAST_DOCUMENTS = 30

#: Added to every count, so that no word has probability zero.
PRIOR = 5

#: Most words reported for each source.
MOST_TERMS = 50

#: Words are counted in about this many bytes of text at once.
COUNTED_BYTES = 16 << 20

#: Word counts of a slice, and sources and words of one matrix product.
SLICE_COUNTS = 1 << 17
BLOCK_SOURCES = 32
BLOCK_TERMS = 64

#: A to Z in lower case; other ASCII that is no letter becomes a space.
_LETTERS = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 97 <= byte <= 122 or byte >= 128 else 32 for byte in range(256)
)


def word_counts(lang: pa.Array, source: pa.Array, texts: list[bytes]) -> pa.RecordBatch:
    """Occurrences and documents of each word, per language and source."""
    groups = pc.binary_join_element_wise(lang, source, "\0").dictionary_encode()
    words = pc.ascii_split_whitespace(pa.array([t.translate(_LETTERS) for t in texts], pa.binary()).cast(pa.string()))
    coded = pc.list_flatten(words).dictionary_encode()
    terms = max(1, len(coded.dictionary))
    # First the words of each document, then the documents of each group.
    word, occurrences = np.unique(
        pc.list_parent_indices(words).to_numpy().astype(np.int64) * terms + coded.indices.to_numpy(), return_counts=True
    )
    document, term = np.divmod(word, terms)
    combined = groups.indices.to_numpy().astype(np.int64)[document] * terms + term
    order = np.argsort(combined, kind="stable")
    found, first, documents = np.unique(combined[order], return_index=True, return_counts=True)
    example = pa.array(document[order][first])
    return pa.record_batch(
        [
            lang.take(example),
            source.take(example),
            coded.dictionary.take(pa.array(found % terms)),
            pa.array(np.add.reduceat(occurrences[order], first) if len(first) else first),
            pa.array(documents),
        ],
        names=["lang", "source", "term", "count", "documents"],
    ).filter(pc.field("term") != "")


def _counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in text_blocks(batch.column(2), COUNTED_BYTES):
            yield word_counts(*(batch.column(i).slice(first, len(texts)) for i in range(2)), texts)


def _billionths(count: Column, total: Column, terms: Column) -> Column:
    """Probability of a word, 1 + floor(10**9 * (count + 5) / (total + 5 * terms))."""
    wide = lambda c: c.cast("decimal(28,0)")
    return 1 + F.call_function("div", wide(count + PRIOR) * 1_000_000_000, wide(total + PRIOR * terms))


def _differences(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """Summed difference of each two sources over the words of one slice.

    ``groups`` has source and its probability of a word it never uses; ``counts``
    has the words' numbers, source and probability.
    """
    sources = groups.column("source").combine_chunks()
    size = len(sources)
    sums = np.zeros((size, size), dtype=np.int64)
    if len(counts):
        term = np.unique(counts.column("term").to_numpy(), return_inverse=True)[1]
        place = pc.index_in(counts.column("source").combine_chunks(), sources).to_numpy()
        price = np.tile(groups.column("unused").to_numpy(), (term.max() + 1, 1))
        price[term, place] = counts.column("price").to_numpy()
        # Words with like levels side by side make for few columns in a block.
        price = price[np.argsort(price.sum(axis=1), kind="stable")]
        for first in range(0, len(price), BLOCK_TERMS):
            block = price[first : first + BLOCK_TERMS]
            columns = [indicators(block[:, at : at + BLOCK_SOURCES]) for at in range(0, size, BLOCK_SOURCES)]
            for i, one in enumerate(columns):
                for j, other in enumerate(columns):
                    rows = slice(i * BLOCK_SOURCES, i * BLOCK_SOURCES + len(one[2]))
                    places = slice(j * BLOCK_SOURCES, j * BLOCK_SOURCES + len(other[2]))
                    sums[rows, places] += priced(one, other)
    lang = pa.array([key[0].as_py()] * size * size, pa.string())
    one, other = np.divmod(np.arange(size * size), max(size, 1))
    differ = pa.array(one != other)
    return pa.table(
        {"lang": lang, "source": sources.take(pa.array(one)), "item": sources.take(pa.array(other)), "value": sums.ravel()}
    ).filter(differ)


def indicators(prices: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(indicator columns, price of each, first column of each source) of a block of words.

    ``prices`` has a row per word and a column per source.
    """
    found = [np.unique(column, return_inverse=True) for column in prices.T]
    sizes = np.array([len(levels) for levels, _ in found])
    starts = np.cumsum(sizes) - sizes
    columns = np.zeros((len(prices), sizes.sum()), dtype=np.float32)
    for start, (_, level) in zip(starts, found, strict=True):
        columns[np.arange(len(prices)), start + level] = 1
    return columns, np.concatenate([levels for levels, _ in found]), starts


def priced(one: tuple, other: tuple) -> np.ndarray:
    """Difference of each source of ``one`` and each of ``other``: joint tables times prices."""
    joint = (one[0].T @ other[0]).astype(np.int64)
    joint *= np.abs(one[1][:, None] - other[1])
    return np.add.reduceat(np.add.reduceat(joint, one[2], axis=0), other[2], axis=1)


def source_divergence(docs: DataFrame) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source apart.

    Words are runs of letters, A to Z in lower case, every character beyond
    ASCII being a letter.  A language keeps the words of at least 30 of its
    documents.  Part ``pair`` holds the summed difference in probability, in
    billionths, to each other source of the language; part ``term`` the 50 words
    at most that the source uses most above its language.  Equal values go by
    item.  Null text, lang and source count as empty, repeated rows each count,
    sources without words are compared too, and other columns are ignored.
    """
    texts = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = kept(
        texts.mapInArrow(_counted, "lang string, source string, term string, count bigint, documents bigint")
        .groupBy("lang", "source", "term")
        .agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")),
        "word-counts",
    )
    terms = kept(
        found.groupBy("lang", "term")
        .agg(F.sum("count").alias("all"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= LEAST_DOCUMENTS)
        .drop("documents"),
        "terms",
    )
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("all").alias("lang_total"))
    counts = found.select("lang", "source", "term", "count").join(terms, ["lang", "term"])
    groups = kept(
        texts.select("lang", "source")
        .distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .na.fill(0),
        "sources",
    )
    priced_counts = kept(
        counts.join(groups, ["lang", "source"]).select(
            "lang",
            "source",
            "term",
            _billionths(F.col("count"), F.col("total"), F.col("terms")).alias("price"),
            _billionths(F.col("all"), F.col("lang_total"), F.col("terms")).alias("lang_price"),
        ),
        "prices",
    )
    return _ranked(_pairs(priced_counts, groups), "pair").unionByName(
        _ranked(
            priced_counts.where("price > lang_price").select(
                "lang", "source", F.col("term").alias("item"), (F.col("price") - F.col("lang_price")).alias("value")
            ),
            "term",
        ).where(F.col("rank") <= MOST_TERMS)
    )


def _pairs(counts: DataFrame, groups: DataFrame) -> DataFrame:
    """Difference of each source to each other source of its language."""
    slices = 1 + counts.count() // SLICE_COUNTS
    words = counts.select(
        "lang", F.pmod(F.xxhash64("term"), F.lit(slices)).alias("slice"), F.xxhash64("term").alias("term"), "source", "price"
    )
    unused = F.when(F.col("terms") > 0, _billionths(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0)
    every_slice = F.sequence(F.lit(0), F.lit(slices - 1)).cast("array<bigint>")
    sources = groups.select(
        "lang", F.explode(every_slice).alias("slice"), "source", unused.alias("unused")
    )
    return (
        words.groupBy("lang", "slice")
        .cogroup(sources.groupBy("lang", "slice"))
        .applyInArrow(_differences, "lang string, source string, item string, value bigint")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def _ranked(values: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return values.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank")
    )
