"""Quality rules with risk-controlled thresholds.

Rules measure a document: its share of symbols, capitals, repeated lines and
phrases, and its word length.  Cutoffs are not set by hand.  Documents labelled
as good serve as a holdout: a cutoff may be used only if an exact binomial test
rejects, for its language, that it turns away more than a set share of good
documents.  The confidence is divided over all languages and rules, and the
risk over the rules.  Of the cutoffs that pass, the one that best separates
good from bad documents is used.

Everything here is DataFrame expressions; no Python runs on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from pitwall.llm.tables import kept

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
PHRASE_WORDS = 5

#: Share of good documents that all rules together may turn away, and the
#: probability that this fails for any language.
MOST_FALSE_REJECTIONS = 0.05
FAILURE = 0.05

#: How much more a lost good document weighs than a bad one kept, by share.
GOOD_WEIGHT = 10

#: Fewest words, and most percent of words in repeated phrases, of any document.
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

#: Steps into which a rule's scores from 0 to 1 are divided.
STEPS = 1000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _share(part: str, whole: str | Column) -> Column:
    return F.coalesce(F.try_divide(F.col(part), F.col(whole) if isinstance(whole, str) else whole), F.lit(0.0))


#: Score of each rule from 0 to 1; higher is worse.
RULES = {
    "symbols": lambda: _share("n_symbols", "word_chars"),
    "capitals": lambda: _share("n_capitals", "word_chars"),
    "lines": lambda: _share("n_dup_lines", "n_lines"),
    "phrases": lambda: _share("n_repeat_words", "n_words"),
    "long_words": lambda: _share("word_chars", F.col("n_words") * 40),
    "short_words": lambda: F.when(F.col("word_chars") > 0, _share("n_words", "word_chars")).otherwise(0.0),
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with the measures of every whole text, base rules and rule scores.

    Adds the columns in ``MEASURES``, ``base_failed`` and ``scores``, which must
    not be there before.  A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    size = F.size("_words")
    windows = F.arrays_zip(*(F.slice("_words", i + 1, size - (PHRASE_WORDS - 1)) for i in range(PHRASE_WORDS)))
    phrases = F.when(size >= PHRASE_WORDS, F.transform(windows, lambda w: F.xxhash64(w))).otherwise(
        F.array().cast("array<bigint>")
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return (
        docs.withColumns({
            "_words": F.filter(F.split(text, SPACE), lambda word: word != ""),
            "_lines": lines,
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)).cast("long"),
            "n_capitals": F.regexp_count(text, F.lit("[A-Z]")).cast("long"),
        })
        .withColumns({"_phrases": phrases, "_n": F.size("_words")})
        .withColumns({
            "n_words": F.col("_n").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            # Only a text with a repeated phrase needs its phrases sorted.
            "_sorted": F.when(
                F.size(F.array_distinct("_phrases")) < F.size("_phrases"),
                F.array_sort(F.transform("_phrases", lambda hash_, at: F.struct(hash_.alias("hash"), at.alias("at")))),
            ),
        })
        .withColumn("n_repeat_words", _covered_words())
        .drop("_words", "_lines", "_phrases", "_sorted", "_n")
        .withColumns({
            "base_failed": (F.col("n_words") < LEAST_WORDS)
            | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")),
            "scores": F.struct(
                *(F.least(F.lit(STEPS), F.floor(score() * STEPS)).cast("int").alias(name) for name, score in RULES.items())
            ),
        })
        .drop("n_capitals", "n_lines")
    )


def _covered_words() -> Column:
    """Words that lie in phrases found twice, from (hash, place) pairs in order."""
    same = lambda one, at: F.coalesce(F.get("_sorted", at)["hash"] == one["hash"], F.lit(False))
    twice = F.filter("_sorted", lambda one, at: same(one, at - 1) | same(one, at + 1))
    places = F.array_sort(F.transform(twice, lambda one: one["at"]))
    start = F.struct(F.lit(-PHRASE_WORDS).alias("last"), F.lit(0).alias("words"))
    covered = F.aggregate(
        places,
        start,
        lambda done, at: F.struct(
            at.alias("last"), (done["words"] + F.least(at - done["last"], F.lit(PHRASE_WORDS))).alias("words")
        ),
    )["words"]
    return F.coalesce(covered, F.lit(0)).cast("long")


def _most_rejections(good: Column, risk: float, failure: Column) -> Column:
    """Most rejections among ``good`` documents at which the true share is still at
    most ``risk``, by the exact binomial test; -1 if even none proves nothing."""
    odds = F.log(F.lit(risk / (1 - risk)))
    none = good * F.log(F.lit(1 - risk))
    start = F.struct(
        none.alias("point"), none.alias("below"), F.when(none <= F.log(failure), 0).otherwise(-1).alias("most")
    )

    def add(done: Column, k: Column) -> Column:
        point = done["point"] + F.log((good - k + 1) / k) + odds
        high, low = F.greatest(done["below"], point), F.least(done["below"], point)
        below = high + F.log1p(F.exp(low - high))
        most = F.when(below <= F.log(failure), k.cast("int")).otherwise(done["most"])
        return F.struct(point.alias("point"), below.alias("below"), most.alias("most"))

    tried = F.sequence(F.lit(1), F.greatest(F.lit(1), F.ceil(good * risk).cast("int")))
    return F.aggregate(tried, start, add)["most"]


def rule_cutoffs(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """stratum (language) and the highest score that each rule lets pass.

    ``scored`` has doc_id, lang, base_failed and ``scores``; ``labels`` doc_id and quality
    (1 good, 0 bad, null ignored).  Null is a language of its own, and what the
    base rules turn away is left out.  A rule has no cutoff (null) where the
    holdout is too small to prove anything or does not separate good from bad.
    """
    judged = labels.where("quality in (0, 1)").select("doc_id", "quality")
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.col(f"scores.{r}").alias("score")) for r in RULES)))
    counts = (
        scored.where(~F.col("base_failed"))
        .select("doc_id", F.col("lang").alias("stratum"), "scores")
        .join(judged, "doc_id")
        .select("stratum", "quality", rules.alias("one"))
        .groupBy("stratum", "one.rule", "one.score")
        .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad"))
    )
    # A rule has STEPS + 1 scores at most, so these windows are small.
    stratum = Window.partitionBy("stratum", "rule")
    above = stratum.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    totals = counts.withColumns({
        "all_good": F.sum("good").over(stratum),
        "all_bad": F.sum("bad").over(stratum),
        "good_out": F.coalesce(F.sum("good").over(above), F.lit(0)),
        "bad_out": F.coalesce(F.sum("bad").over(above), F.lit(0)),
    })
    sizes = totals.groupBy("stratum").agg(F.max("all_good").alias("size"))
    tests = sizes.agg(F.greatest(F.count("*"), F.lit(1)).alias("strata"))
    limits = sizes.join(tests).select(
        F.col("stratum").alias("of"),
        _most_rejections(
            F.col("size"), MOST_FALSE_REJECTIONS / len(RULES), FAILURE / (F.col("strata") * len(RULES))
        ).alias("most"),
    )
    lost = GOOD_WEIGHT * F.try_divide("good_out", "all_good")
    gain = F.coalesce(F.try_divide("bad_out", "all_bad") - lost, F.lit(0.0))
    best = (
        totals.join(limits, F.col("stratum").eqNullSafe(F.col("of")))
        .where((F.col("good_out") <= F.col("most")) & (gain > 0))
        .groupBy("stratum", "rule")
        .agg(F.max_by("score", F.struct(gain, "score")).alias("cutoff"))
    )
    return best.groupBy("stratum").agg(*(F.max(F.when(F.col("rule") == r, F.col("cutoff"))).alias(r) for r in RULES))


def judged(scored: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``scored`` with ``kept``: false if the base rules or a rule's cutoff fail it."""
    passes = F.lit(True)
    for rule in RULES:
        passes &= F.coalesce(F.col(f"scores.{rule}") <= F.col(f"_cutoffs.{rule}"), F.lit(True))
    limits = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_cutoffs"))
    return (
        scored.join(limits, F.col("lang").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("kept", ~F.col("base_failed") & passes)
        .drop("_stratum", "_cutoffs")
    )


def quality_verdicts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, the measures, base_failed and kept of every document.

    Repeated rows are judged each, null and empty texts fail the base rules,
    and columns other than doc_id, text and lang are ignored.
    """
    scored = kept(measured(docs.select("doc_id", "lang", "text")).drop("text"), "quality-scores")
    cutoffs = kept(rule_cutoffs(scored, labels), "quality-cutoffs")
    return judged(scored, cutoffs).select("doc_id", *MEASURES, "base_failed", "kept")


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, all columns unchanged.

    Documents are stored beside their scores, so that texts are measured once
    and the filter meets finished columns.
    """
    whole = docs.select("doc_id", "lang", "text", F.struct("*").alias("_document"))
    scored = kept(measured(whole).drop("text"), "scored-documents")
    cutoffs = kept(rule_cutoffs(scored, labels), "quality-cutoffs")
    return judged(scored, cutoffs).where("kept").select("_document.*")
