"""Toxicity scores by non-negative positive-unlabelled learning.

Confirmed toxic documents are known, clean ones are not: what nobody flagged
is only unlabelled.  A linear classifier over words is trained on toxic
examples against unlabelled text.  Its risk estimator takes the toxic share of
the unlabelled text (the class prior) out of the negative part of the loss,
and keeps that part from going below zero, where it would only overfit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.blocks import joined, span_hashes, text_blocks, word_bounds
from pitwall.llm.tables import low_hash

#: Documents of each kind that training uses at most, chosen by hash.
TRAINING_DOCUMENTS = 6_000
#: Words that the classifier knows at most, and toxic documents each must be in.
VOCABULARY = 1_000
LEAST_DOCUMENTS = 5
#: Standard deviations by which a word must be more common in toxic documents,
#: enough that chance yields none among all words of a language.
LEAST_EXCESS = 5.0

#: Toxic share of the texts where neither the caller nor clean labels tell it.
USUAL_PRIOR = 0.05

#: Letters and digits of any script; capitals count as small letters.
_IN_WORD = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])
_FOLDED = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


#: First two bytes of the blocks of punctuation beyond ASCII (U+2000 to U+207F,
#: U+3000 to U+303F), whose characters take three bytes.
_PUNCTUATION = ((0xE2, 0x80), (0xE2, 0x81), (0xE3, 0x80))


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start of each text, and start and hash of each word, in one row of all texts."""
    data, starts, _ = joined(texts, b" ")
    in_word = data.copy()
    for first, second in _PUNCTUATION:
        at = np.flatnonzero((data[:-2] == first) & (data[1:-1] == second))
        for place in range(3):
            in_word[at + place] = 32
    begins, ends = word_bounds(in_word, _IN_WORD)
    return starts, begins, span_hashes(_FOLDED[data], begins, ends)


def word_set(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """(text, word hash) of the different words of each text."""
    starts, begins, hashes = _words(texts)
    rows = np.searchsorted(starts, begins, side="right") - 1
    order = np.lexsort((hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), dtype=bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


@dataclass(frozen=True)
class ToxicityModel:
    """Known words (sorted hashes) with their weights."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Probability that each text is toxic."""
        totals = np.full(len(texts), self.bias)
        if len(self.words):
            starts, begins, hashes = _words(texts)
            place = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            known = np.flatnonzero(self.words[place] == hashes)
            rows = np.searchsorted(starts, begins[known], side="right") - 1
            pairs = np.unique(rows * len(self.words) + place[known])
            rows, words = np.divmod(pairs, len(self.words))
            totals += np.bincount(rows, self.weights[words], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(totals, -30, 30)))


def train(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400) -> ToxicityModel:
    """Fit the classifier to the word sets of toxic and of unlabelled documents.

    ``prior`` is the toxic share of the unlabelled documents.  Without toxic
    documents, or with a prior of 0, every score is 0.
    """
    if not toxic or not unlabelled or prior <= 0:
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -30.0)
    words, counts = np.unique(np.concatenate(toxic), return_counts=True)
    words, counts = words[counts >= LEAST_DOCUMENTS], counts[counts >= LEAST_DOCUMENTS]
    common, others = np.unique(np.concatenate(unlabelled), return_counts=True)
    among = dict(zip(common.tolist(), others.tolist(), strict=True))
    rate = np.array([among.get(w, 0) for w in words.tolist()]) / len(unlabelled)
    # Words whose share among toxic documents stands out, in standard deviations.
    spread = np.sqrt((rate + 1 / len(unlabelled)) / len(toxic))
    excess = (counts / len(toxic) - rate) / spread
    best = np.argsort(-excess, kind="stable")[:VOCABULARY]
    words = np.sort(words[best[excess[best] >= LEAST_EXCESS]])

    def table(documents: list[np.ndarray]) -> np.ndarray:
        rows = np.zeros((len(documents), len(words)), dtype=np.float32)
        for row, document in zip(rows, documents, strict=True):
            row[np.isin(words, document)] = 1
        return rows

    positive, mixed = table(toxic), table(unlabelled)
    weights, bias = np.zeros(len(words)), np.log(prior / (1 - prior))
    moment, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-(positive @ weights + bias)))
        u = 1 / (1 + np.exp(-(mixed @ weights + bias)))
        loss_u, loss_p = -np.log1p(-np.minimum(u, 1 - 1e-9)).mean(), -np.log1p(-np.minimum(p, 1 - 1e-9)).mean()
        # Slopes of the losses by each document's logit.
        as_positive, negative_p, negative_u = prior * (p - 1) / len(p), -prior * p / len(p), u / len(u)
        if loss_u - prior * loss_p >= 0:
            slope_p, slope_u = as_positive + negative_p, negative_u
        else:
            slope_p, slope_u = -negative_p, -negative_u
        slope = np.append(positive.T @ slope_p + mixed.T @ slope_u + 1e-4 * weights, slope_p.sum() + slope_u.sum())
        moment = 0.9 * moment + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        change = 0.05 * (moment / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        weights, bias = weights - change[:-1], bias - change[-1]
    return ToxicityModel(words, weights, float(bias))


def _word_sets(docs: DataFrame) -> list[np.ndarray]:
    """The word sets of a bounded number of documents, on the driver."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_blocks(batch.column(0)):
                rows, hashes = word_set(texts)
                cuts = np.searchsorted(rows, np.arange(1, len(texts)))
                parts = [part.tobytes() for part in np.split(hashes, cuts)]
                yield pa.record_batch([pa.array(parts, pa.binary())], names=["words"])

    found = docs.select("text").mapInArrow(sets, "words binary").toArrow()
    return [np.frombuffer(w.as_py(), dtype=np.uint64) for w in found.column(0)]


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS, prior: float | None = None
) -> ToxicityModel:
    """Train on ``documents`` toxic and as many unlabelled rows of ``docs`` at most.

    ``labels`` has doc_id and toxic (1 confirmed, 0 clean, null ignored).
    ``prior`` is the toxic share of ``docs``, above 0 and below 1.  If it is not
    given, clean labels tell it; without any it is ``USUAL_PRIOR``.  Clean labels
    have no other use.  Only the texts are features.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError("the class prior lies between 0 and 1")
    known = labels.where("toxic in (0, 1)").join(docs.select("doc_id"), "doc_id", "left_semi")
    labelled, toxic = known.agg(F.avg("toxic"), F.sum("toxic")).first()
    if prior is None:
        prior = USUAL_PRIOR if labelled == 1 else labelled

    def some(ids: DataFrame, rows: int) -> DataFrame:
        low = ids.select("doc_id").where(low_hash(F.lit(rows), documents))
        chosen = low.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)
        return docs.join(F.broadcast(chosen), "doc_id", "left_semi").orderBy(F.xxhash64("doc_id"), F.xxhash64("text"))

    flagged = some(known.where("toxic = 1"), toxic or 0)
    return train(_word_sets(flagged), _word_sets(some(docs, docs.count())), prior or 0.0)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1, higher is more toxic) of every whole text.

    Null and empty texts get the score of a text without known words; repeated
    rows are scored each; other columns are ignored.
    """

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.scores(texts) for _, texts in text_blocks(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(np.concatenate(found))], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double")
