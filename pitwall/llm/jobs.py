"""The operators applied to a folder of tables, with production settings.

Every function takes (spark, source_dir) and works on all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from pitwall.llm import (
    bpe,
    divergence,
    language,
    mixing,
    nearest,
    quality,
    secrets,
    simhash,
    substrings,
    toxicity,
    whitening,
)
from pitwall.llm.tables import documents, labels
from pitwall.llm.vectors import embeddings

#: A document is called toxic from this score on.
TOXIC_SCORE = 0.3

#: Neighbours are searched for one embedding in this many.
SEARCH_EVERY = 50


def _remainder(parts: int) -> Column:
    """Which part of a hash split a document belongs to."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % parts


def word_tokenizer() -> bpe.WordTokenizer:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return bpe.WordTokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def tokenized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return bpe.coding_digests(documents(spark, source_dir), word_tokenizer())


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    plan = mixing.mix_plan(documents(spark, source_dir))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of them is held out of training."""
    docs = documents(spark, source_dir)
    held_out = _remainder(4) == 2
    model = toxicity.fit_toxicity(docs.where(~held_out), labels(spark, source_dir))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words removed from every document because they repeat, and a digest of the rest."""
    return substrings.without_repeats(documents(spark, source_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(documents(spark, source_dir), labels(spark, source_dir))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a fifth of them is held out of training."""
    docs = documents(spark, source_dir)
    held_out = _remainder(5) == 0
    tagger = language.fit_languages(docs.where(~held_out))
    return language.languages(docs, tagger).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group it belongs to."""
    return simhash.near_duplicates(documents(spark, source_dir))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of secrets in every document, as text, and counts of the base kinds."""
    found = secrets.find_secrets(documents(spark, source_dir))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, base),
        F.sha2(places(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        places(F.col("spans")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest of all embeddings for each fiftieth one, by inner product."""
    return nearest.nearest_vectors(embeddings(spark, source_dir), SEARCH_EVERY)


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding in its eight leading principal components, whitened."""
    return whitening.whitened_vectors(embeddings(spark, source_dir))


def sources_compared(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which."""
    return divergence.source_divergence(documents(spark, source_dir))
