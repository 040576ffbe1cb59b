"""From raw documents to training tokens, in five stages.

Low-quality documents go, one of each group of near-duplicates stays, secrets
are masked, sources are mixed to target weights, and the rest is tokenised.
Each stage is a function of (spark, docs, source_dir); its result is written
as Parquet and read again before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.llm import bpe, jobs, mixing, quality, secrets, simhash
from pitwall.llm.tables import documents, kept, labels


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return quality.good_documents(docs, labels(spark, source_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return secrets.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return mixing.mix_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    return bpe.encode_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("quality rules", keep_good_documents),
    ("SimHash near-dedup", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", tokenize),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The token ids of every document that the stages keep, as often as the mix takes it."""
    docs = documents(spark, source_dir)
    for _, stage in STAGES[:-1]:
        docs = kept(stage(spark, docs, source_dir), "corpus")
    return kept(STAGES[-1][1](spark, docs, source_dir), "tokens")
