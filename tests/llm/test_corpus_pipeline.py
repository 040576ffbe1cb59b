"""The stages from raw documents to tokens, on made-up documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from pitwall.llm import mixing, quality, toxicity

from .conftest import ODD

COLUMNS = "doc_id bigint, text string, lang string, source string, _id bigint, _text string, _missing string, _copy int, document string"


@pytest.fixture
def folder(spark, tmp_path):
    """Forty different texts, one of them twice, one with a made-up password, and odd ones."""
    made = random.Random(1)
    texts = [" ".join("".join(made.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(40)]
    texts[3] += " password = 'Zk8sQ0vN3xW7pL5t'"
    texts = [*texts, texts[7], *ODD[:7]]
    rows = [(i, t, "en", "a", 100 + i, f"t{i}", None, i, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id bigint, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_stages_keep_all_columns_of_the_documents(spark, folder):
    given = spark.read.parquet(f"{folder}/documents.parquet")
    want, docs = {r.doc_id: r for r in given.collect()}, given
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == given.columns
        rows = docs.collect()
        assert len({r.doc_id for r in rows}) >= 38
        for row in rows:
            assert row[2:] == want[row.doc_id][2:]
            assert row.text == want[row.doc_id].text or row.doc_id == 3


def test_run_returns_tokens_of_what_the_stages_keep(spark, folder):
    ids = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    # Texts below ten words go, and so does the second copy.
    assert set(ids) <= set(range(40)) and len(set(ids)) >= 38
    assert max(map(ids.count, ids)) <= mixing.MOST_COPIES


def test_words_are_those_between_spaces_whatever_ends_the_text(documents):
    texts = ["a b " + end for end in ("\x85", "\u2028", "\u2029", "\n", "\r\n", "")] + [" #a $b\t*%&|<> ", " " * 1_000_000 + "a"]
    rows = quality.measured(documents(texts)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [len((t or "").encode().split()) for t in texts]
    assert [r.n_symbols for r in rows] == [sum(t.count(s) for s in "#*$%&|<>") for t in texts]


def test_empty_texts_are_taken_as_often_as_any(documents):
    docs = documents([(i, "" if i % 2 else "a b c", "en", f"s{i % 3}") for i in range(600)])
    assert max(r.copies for r in mixing.mix_plan(docs).collect()) <= mixing.MOST_COPIES


def test_toxicity_is_learnt_from_confirmed_examples_alone(documents, spark):
    made = random.Random(2)
    common = ["".join(made.choices("abcdefgh", k=5)) for _ in range(300)]
    # "vile" and "foul" stand for toxic words.
    texts = [" ".join(made.sample(common, 20) + (["vile", "foul"] if i % 10 == 0 else [])) for i in range(600)]
    labels = spark.createDataFrame([(i, 1) for i in range(0, 300, 10)], "doc_id bigint, toxic int")
    docs = documents(texts)
    for prior in None, 0.1:
        scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.fit_toxicity(docs, labels, prior=prior)).collect()}
        assert min(scores[i] for i in range(300, 600, 10)) > max(s for i, s in scores.items() if i % 10)
    with pytest.raises(ValueError):
        toxicity.fit_toxicity(docs, labels, prior=1.0)


def test_words_in_quotes_of_any_kind_are_the_same_words():
    texts = ["vile words", "\u201cVile\u201d \u2018words\u2019\u2026", "\u300cvile\u300d\u3001words\u3002", "vil\u00e9 words", ""]
    rows, hashes = toxicity.word_set([t.encode() for t in texts])
    found = [set(hashes[rows == i].tolist()) for i in range(5)]
    assert found[0] == found[1] == found[2] and len(found[0] & found[3]) == 1 and not found[4]
    assert toxicity.word_set([b""])[0].size == 0
