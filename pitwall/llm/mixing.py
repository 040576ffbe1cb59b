"""Mixing sources to target weights by hash thresholds.

Each source gets a budget of words.  Documents are ordered by a hash of their
id and text, and a source takes those below a threshold.  The threshold is found from
histograms: words are summed by source and leading hash bits, the bucket in
which the budget runs out is split by further bits, and so on.  Documents are
then filtered by comparing hashes; nothing is sorted, and a larger budget
always takes a superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.tables import kept

#: Words are runs of anything but space, tab and line breaks.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Hash bits per level of the histogram, and levels.  48 bits tell 10^7
#: documents apart nearly always; those that tie are taken together.
LEVEL_BITS = 12
LEVELS = 4

#: Most times that a document may be repeated.
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target: words that the mix should take of each source.

    ``sizes`` has source and source_size, ``weights`` source and weight (above
    0).  The targets add up to all sizes and follow the weights, but stop at
    ``most_copies`` times a source's size; what is above goes to the other
    sources by weight, until none is above.  With one row per source this is
    small work.
    """
    weighted = (
        sizes.alias("s")
        .join(weights.alias("w"), F.col("s.source").eqNullSafe(F.col("w.source")))
        .select("s.source", "source_size", "weight", (F.lit(most_copies) * F.col("source_size")).alias("most"))
    )
    # Sources fill up in order of most / weight.  ``level`` is what a unit of weight
    # gets once those before are full; the first source it cannot fill fixes it.
    ratio = F.col("most") / F.col("weight")
    filling = Window.orderBy(ratio, F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    after = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    levels = weighted.withColumns(
        {"place": F.row_number().over(filling), "level": rest / F.sum("weight").over(after)}
    )
    level = F.min(F.when(ratio > F.col("level"), F.struct("place", "level"))).over(everything)["level"]
    target = F.least(F.col("most"), level * F.col("weight"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def cyclic_weights(sizes: DataFrame, cycle: int = 3) -> DataFrame:
    """source and weight: 1 to ``cycle``, repeating, in order of the name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sizes.select("source", ((place - 1) % cycle + 1).alias("weight"))


def _hash(doc_id: str, text: str) -> Column:
    """A document's place in the order in which its source is taken."""
    return F.xxhash64(doc_id, text).bitwiseAND(F.lit((1 << LEVEL_BITS * LEVELS) - 1))


def _thresholds(sized: DataFrame, weights: DataFrame | None, most_copies: int) -> DataFrame:
    """source, source_size, target, and what decides on copies: ``whole`` and ``prefix``.

    ``sized`` has source, size and hash of every document.  Each is taken
    ``whole`` times, and once more if its hash is below ``prefix``.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights or cyclic_weights(sizes), most_copies).withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    )
    bounds = kept(
        targets.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("prefix", F.lit(0).cast("long")),
        "mix-targets",
    )
    for level in range(1, LEVELS + 1):
        bounds = kept(_refined(sized, bounds, level), "mix-bounds")
    return bounds


def _copies(place: Column, most: int) -> Column:
    """Copies of a document; without the limit, empty texts before the first words would get one too many."""
    return F.least(F.col("b.whole") + (place < F.col("b.prefix")).cast("int"), F.lit(most)).cast("int")


def mix_plan(docs: DataFrame, weights: DataFrame | None = None, most_copies: int = MOST_COPIES) -> DataFrame:
    """How often the mix takes each document.

    Returns doc_id, size (words), source, source_size, target and copies.  A
    source whose target is n times its size or more takes all its documents n
    times, and those below its threshold once more, which brings its words as
    near to the target as whole documents allow.  Without ``weights``, sources
    weigh 1, 2 and 3 in turn.  Null texts have size 0, a null source is a
    source of its own, rows of a source that repeat both doc_id and text share
    their fate, and a source without words is taken once if its target allows.
    """
    size = word_count(F.col("text")).alias("size")
    sized = kept(docs.select("doc_id", "source", size, _hash("doc_id", "text").alias("hash")), "mix-sizes")
    bounds = _thresholds(sized, weights, most_copies)
    return (
        sized.alias("d")
        .join(bounds.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
        .select("doc_id", "size", "d.source", "source_size", "target", _copies(F.col("d.hash"), most_copies).alias("copies"))
    )


def _refined(sized: DataFrame, bounds: DataFrame, level: int) -> DataFrame:
    """``bounds`` with thresholds known to one more level of hash bits.

    ``prefix`` holds the leading bits of the bucket in which the budget runs
    out, and ``left`` the words still free where that bucket starts.  The last
    level turns the prefix into the threshold itself.
    """
    leading = F.shiftright("hash", LEVEL_BITS * (LEVELS - level))
    histogram = (
        sized.alias("d")
        .join(
            bounds.alias("b"),
            F.col("d.source").eqNullSafe(F.col("b.source"))
            & (F.shiftright(leading, LEVEL_BITS) == F.col("b.prefix")),
        )
        .groupBy("d.source", leading.alias("bucket"))
        .agg(F.sum("size").alias("words"))
    )
    # A source has 2^LEVEL_BITS buckets at most.
    upward = Window.partitionBy("source").orderBy("bucket")
    ahead = histogram.withColumn("ahead", F.sum("words").over(upward) - F.col("words"))
    boundary = ahead.join(
        bounds.select(F.col("source").alias("of"), "left"), F.col("source").eqNullSafe(F.col("of"))
    ).where(F.col("ahead") <= F.col("left"))
    last = boundary.groupBy("source").agg(F.max_by(F.struct("bucket", "ahead", "words"), "bucket").alias("last"))
    bucket, room = F.col("last.bucket"), F.col("left") - F.col("last.ahead")
    if level == LEVELS:
        bucket = bucket + (2 * room >= F.col("last.words")).cast("int")
    return (
        bounds.alias("b")
        .join(last.alias("l"), F.col("b.source").eqNullSafe(F.col("l.source")), "left")
        .select(
            "b.source", "source_size", "target", "whole",
            F.coalesce(room, F.col("left")).alias("left"),
            F.coalesce(bucket, F.shiftleft("prefix", LEVEL_BITS)).alias("prefix"),
        )
    )


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, most_copies: int = MOST_COPIES) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as the plan takes it."""
    size = word_count(F.col("text")).alias("size")
    sized = kept(docs.select("source", size, _hash("doc_id", "text").alias("hash")), "mix-sizes")
    bounds = _thresholds(sized, weights, most_copies)
    mixed = docs.alias("d").join(bounds.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
    copies = _copies(_hash("d.doc_id", "d.text"), most_copies)
    return mixed.select(F.explode(F.array_repeat(F.struct("d.*"), copies)).alias("document")).select("document.*")
