"""Mixing, repeated passages, quality, near-duplicates and the two classifiers."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitwall.llm import language, mixing, quality, simhash, substrings, toxicity
from pitwall.llm.tables import training_ids

from .conftest import ODD


def words(count, seed, letters="abcdefgh"):
    made = random.Random(seed)
    return ["".join(made.choices(letters, k=made.randrange(2, 7))) for _ in range(count)]


def test_targets_follow_weights_and_stop_at_three_times_the_size(spark):
    sizes = spark.createDataFrame([("a", 900), ("b", 30), ("c", 60), (None, 10)], "source string, source_size bigint")
    rows = mixing.source_targets(sizes, mixing.cyclic_weights(sizes)).collect()
    assert {r.source: round(r.target) for r in rows} == {"a": 700, "b": 90, "c": 180, None: 30}


def test_mix_takes_near_the_target_and_repeats_itself(documents):
    rows = [(i, " ".join(words(5 + i % 7, i)), "en", "big" if i % 3 else "small") for i in range(600)]
    docs = documents([*rows, (900, None, None, None), (901, "", "en", None)])
    plan = mixing.mix_plan(docs).collect()
    assert sorted(plan) == sorted(mixing.mix_plan(docs.repartition(5)).collect())
    for source in ("big", "small"):
        taken = sum(r["size"] * r.copies for r in plan if r.source == source)
        target = next(r.target for r in plan if r.source == source)
        assert abs(taken - target) <= 12
    copies = Counter(r.doc_id for r in mixing.mix_documents(docs).collect())
    assert copies == Counter({r.doc_id: r.copies for r in plan if r.copies})
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_mix_meets_its_target_if_ids_are_missing_or_repeated(documents):
    rows = [(None if i % 4 else 5, " ".join(words(8, i)), "en", "big" if i % 5 else "small") for i in range(500)]
    docs = documents(rows)
    plan = mixing.mix_plan(docs).collect()
    taken = Counter()
    for row in mixing.mix_documents(docs).collect():
        taken[row.source] += len(row.text.split())
    for source in ("big", "small"):
        assert taken[source] == sum(r["size"] * r.copies for r in plan if r.source == source)
        assert abs(taken[source] - next(r.target for r in plan if r.source == source)) <= 8


def test_repeated_words_are_those_of_a_count_of_all_windows(documents):
    window, shared = 6, words(40, 1)
    texts = [words(30, s) for s in range(4)] + [words(9, 8) + shared + words(5, 9), shared[3:25] + words(7, 4), shared[:8] * 2]
    texts = [*ODD[:7], *(" ".join(t) for t in texts), "x " * 50]
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(t[i : i + window]) for t in split for i in range(len(t) - window + 1))
    want = {}
    for number, text in enumerate(split):
        out = {j for i in range(len(text) - window + 1) if seen[tuple(text[i : i + window])] > 1 for j in range(i, i + window)}
        want[number] = (len(text), len(out), b" ".join(w for j, w in enumerate(text) if j not in out).decode())
    rows = substrings.without_repeats(documents(texts), window).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in rows} == want
    assert substrings.without_repeats(documents(texts).limit(0), window).count() == 0


def test_equal_rows_hold_the_spans_of_one(documents):
    text = " ".join(words(60, 3))
    few, many = (substrings.repeated_windows(documents([(7, text, "en", "a")] * n), 6).collect() for n in (2, 40))
    assert len(few) == len(many) == 1
    assert len(few[0].spans) == len(many[0].spans)


def test_backward_search_finds_all_repeated_runs():
    made = np.random.default_rng(0)
    for _ in range(100):
        window = int(made.integers(2, 6))
        segments = [made.integers(0, 3, int(made.integers(window, 20))).astype(np.uint64) for _ in range(6)]
        copies = made.integers(1, 3, 6)
        seen = Counter()
        for segment, count in zip(segments, copies, strict=True):
            for i in range(len(segment) - window + 1):
                seen[tuple(segment[i : i + window])] += int(count)
        want = {(n, i) for n, s in enumerate(segments) for i in range(len(s) - window + 1) if seen[tuple(s[i : i + window])] > 1}
        runs = zip(*substrings.repeated_runs(segments, copies, window), strict=True)
        assert {(int(n), i) for n, first, last in runs for i in range(first, last + 1)} == want


def test_measures_of_odd_and_repetitive_texts(documents):
    texts = [*ODD[:7], "a b c d e a b c d e f\na#\n\na#\n \n", "p q r s t " * 4]
    rows = quality.measured(documents(texts)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        split, lines = (text or "").encode().split(), [x for x in (text or "").split("\n") if x.encode().split()]
        grams = Counter(tuple(split[i : i + 5]) for i in range(len(split) - 4))
        again = {j for i in range(len(split) - 4) if grams[tuple(split[i : i + 5])] > 1 for j in range(i, i + 5)}
        assert (row.n_words, row.n_repeat_words) == (len(split), len(again))
        assert row.word_chars == sum(len(w.decode()) for w in split)
        assert row.n_dup_lines == len(lines) - len(set(lines))


def test_rules_reject_bad_documents_and_respect_the_bound(documents, spark):
    texts = [" ".join(words(40, i)) for i in range(2000)]
    texts = [t.replace(" ", " # ") if i % 5 == 0 else t for i, t in enumerate(texts)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0)) for i in range(2000)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in quality.good_documents(documents(texts), labels).select("doc_id").collect()}
    assert not any(i % 5 == 0 for i in kept)
    assert len(kept) >= 0.95 * 1600
    # Twenty good documents prove nothing, so no cutoff may be used.
    few = quality.quality_verdicts(documents(texts), labels.where("doc_id < 25"))
    assert few.where("kept = base_failed").isEmpty()


@pytest.mark.parametrize("size", [50, 400, 1500])
def test_binomial_bound_is_exact(spark, size):
    from math import comb

    risk, failure = 0.02, 0.01
    below = [sum(comb(size, i) * risk**i * (1 - risk) ** (size - i) for i in range(k + 1)) for k in range(40)]
    want = max((k for k, p in enumerate(below) if p <= failure), default=-1)
    one = spark.range(1).select(quality._most_rejections(quality.F.lit(size), risk, quality.F.lit(failure)))
    assert one.first()[0] == want


def test_keys_meet_for_up_to_three_bits():
    made, flips = np.random.default_rng(5), random.Random(5)
    bits = made.integers(0, 1 << 63, 500, dtype=np.uint64)
    for count in range(4):
        other = bits ^ np.array([sum(1 << b for b in flips.sample(range(64), count)) for _ in bits], np.uint64)
        keys = [set(zip(*(c.tolist() for c in simhash.join_keys(b)), strict=True)) for b in (bits, other)]
        assert {row for row, _ in keys[0] & keys[1]} == set(range(500))


def test_groups_are_those_of_all_pairs(documents, spark):
    texts = [*ODD, *(" ".join(words(200, i // 6)[: 200 - i % 6]) for i in range(120))]
    docs = documents(texts).union(documents([(3, "one", "en", "a")]))
    rows = simhash.near_duplicates(docs).collect()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in rows}
    assert bits == {i: simhash.fingerprint(t) for i, t in enumerate(texts)}
    component = {i: i for i in bits}
    for _ in bits:
        component = {i: min(component[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= 3) for i in bits}
    assert {r.doc_id: r.component_id for r in rows} == component
    left = simhash.without_near_duplicates(docs)
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(component.values()))
    assert left.columns == docs.columns
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_each_group_keeps_one_text_if_ids_are_missing_or_repeated(documents):
    one, two, three, four = (" ".join(words(50, seed)) for seed in range(4))
    rows = [(None, one), (None, two), (None, two), (7, one), (8, three), (8, four), (9, three), (None, None)]
    left = simhash.without_near_duplicates(documents([(*row, "en", "a") for row in rows])).collect()
    want = [(None, two), (7, one), (8, three), (8, four), (None, None)]
    assert Counter((r.doc_id, r.text) for r in left) == Counter(want)


def test_fingerprint_is_the_majority_of_shingle_hashes(spark):
    text = "The quick  brown\nfox jumps over The lazy dog"
    found = text.lower().split()
    shingles = spark.createDataFrame([(" ".join(found[i : i + 3]),) for i in range(len(found) - 2)], "s string")
    hashes = [r[0] % (1 << 64) for r in shingles.selectExpr("xxhash64(s)").collect()]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want


def test_toxic_documents_are_found_without_clean_labels(documents, spark):
    # Made-up stand-ins for abusive words.
    texts = [" ".join(words(60, i) + ["grobnik", "flumph"] * (i % 10 == 0)) for i in range(1500)]
    docs = documents([*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(1000)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs.where("doc_id < 1000"), labels)
    rows = toxicity.toxicity_scores(docs, model).collect()
    assert len(rows) == 1502 and all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id for r in rows if r.score >= 0.3} == set(range(0, 1500, 10))
    empty = toxicity.fit_toxicity(docs, labels.limit(0))
    assert max(r.score for r in toxicity.toxicity_scores(docs, empty).collect()) < 0.01


def test_slopes_are_those_of_small_steps():
    tagger = language.ByteTagger(["a", "b"], hidden=3)
    tagger.weights = {k: w.astype(np.float64) for k, w in tagger.weights.items()}
    runs, truth = np.frombuffer(b"abcaabbc", np.uint8).reshape(2, 4), np.array([0, 1])
    labelled = np.array([[True, True, True, False], [False, True, True, True]])
    _, slopes = tagger.slopes(runs, labelled, truth)
    for name, at in (("out", (0, 1)), ("ahead_state", (4, 2)), ("back_state", (8, 0)), ("ahead_byte", (97, 1)), ("back_byte", (98, 7))):
        losses = []
        for step in (1e-3, -1e-3):
            tagger.weights[name][at] += step
            losses.append(tagger.slopes(runs, labelled, truth)[0])
            tagger.weights[name][at] -= step
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name][at], rel=0.02, abs=1e-4)


@pytest.mark.parametrize("text", ["a", "ab é", "é日本語𝄞 " * 200, "日" * 500, "x" * 1000])
def test_runs_label_every_byte_once_and_cut_no_character(text):
    for size in (language.RUN_BYTES, language.TRAINING_RUN_BYTES):
        runs, labelled = language.runs_of(text.encode(), size)
        assert "".join(bytes(run[some]).decode() for run, some in zip(runs, labelled)) == text
        for run, some in zip(runs, labelled):
            assert bytes(run[run != language.NOTHING]).decode() in text
            assert some.sum() < len(run) or len(runs) == 1


def test_documents_pool_the_labels_of_their_bytes():
    tagger = language.ByteTagger(["a", "b", "c"])
    texts = ["short", "é long text " * 20_000, "", "!?"]
    found = tagger.read([t.encode() for t in texts])
    for text, (lang, score) in zip(texts[:2], found):
        sums = tagger.probabilities(*language.runs_of(text.encode())).sum(axis=0, dtype=float)
        assert lang == tagger.labels[sums.argmax()]
        assert score == pytest.approx(sums.max() / len(text.encode()), rel=1e-4)
    assert found[2:] == [("und", 0.0)] * 2


def test_languages_of_an_empty_table(documents):
    none = documents(["a"]).limit(0)
    assert language.languages(none, language.fit_languages(none)).count() == 0


def test_held_out_documents_are_read_in_their_language(documents):
    rows = [(i, " ".join(words(30, i, "abcd é" if i % 2 else "wxyz")), "one" if i % 2 else "two", "s") for i in range(300)]
    docs = documents([*rows, (900, None, "one", "s"), (901, "12 !", None, None), (902, "w" * 5000, None, None)])
    tagger = language.fit_languages(docs.where("doc_id < 200"))
    found = {r.doc_id: r for r in language.languages(docs, tagger).collect()}
    assert all(found[i].lang_pred == rows[i][2] and 0.5 < found[i].score <= 1 for i in range(200, 300))
    assert [found[i].lang_pred for i in (900, 901, 902)] == ["und", "und", "two"]


def test_training_ids_are_those_with_the_lowest_hashes(spark):
    kind = F.when(F.col("id") % 100 == 0, "rare").otherwise("often")
    rows = spark.range(30_000).select(F.col("id").alias("doc_id"), kind.alias("kind"))
    hashed = rows.withColumn("hash", F.xxhash64("doc_id")).collect()
    want = set()
    for kind in ("rare", "often"):
        want |= {r.doc_id for r in sorted((r for r in hashed if r.kind == kind), key=lambda r: r.hash)[:400]}
    assert {r.doc_id for r in training_ids(rows, 400, F.col("kind")).collect()} == want
    assert training_ids(rows.limit(0), 400, F.col("kind")).count() == 0
