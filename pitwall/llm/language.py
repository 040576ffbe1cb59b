"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads running text, white space included, in both directions and
gives every byte a probability for each language; a document's probabilities
are the mean over all its bytes.  Texts are read in runs that overlap, so that
every byte is seen with its surroundings, and runs never cut a character.
Training is backpropagation through time in numpy, on a bounded sample of
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from pitwall.llm.blocks import text_blocks
from pitwall.llm.tables import training_ids

#: Labelled documents of each language used for training at most, chosen by hash.
TRAINING_DOCUMENTS = 300
#: Bytes that a run labels, and bytes read before and after them.
RUN_BYTES = 176
CONTEXT_BYTES = 8
#: Bytes that a run labels in training, where shorter runs learn faster.
TRAINING_RUN_BYTES = 32
#: Runs read at a time.
RUNS_AT_ONCE = 600
#: Stands where a run has no text; UTF-8 has no such byte.
NOTHING = 0xFF
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """In place: gates are computed for every byte of the corpus."""
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def _whole_characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places, each moved back to where its UTF-8 character starts."""
    for _ in range(3):
        inside = (places < len(data)) & (places > 0)
        inside[inside] = data[places[inside]] & 0xC0 == 0x80
        places = places - inside
    return places


def runs_of(text: bytes, size: int = RUN_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """(runs, labelled) of a whole text: bytes of overlapping runs, and which ones to label.

    Every byte of the text is labelled in exactly one run.
    """
    data = np.frombuffer(text, np.uint8)
    cuts = _whole_characters(data, np.append(np.arange(0, len(data), size), len(data)))
    begins = _whole_characters(data, np.maximum(cuts[:-1] - CONTEXT_BYTES, 0))
    ends = _whole_characters(data, np.minimum(cuts[1:] + CONTEXT_BYTES, len(data)))
    # Moved cuts can make a run up to three bytes longer at either side.
    places = begins[:, None] + np.arange(size + 2 * CONTEXT_BYTES + 6)
    runs = np.where(places < ends[:, None], data[np.minimum(places, len(data) - 1)], np.uint8(NOTHING))
    return runs, (places >= cuts[:-1, None]) & (places < cuts[1:, None])


class ByteTagger:
    """Bidirectional GRU that labels every byte of equally long runs."""

    def __init__(self, labels: list[str], hidden: int = 8, seed: int = 7):
        random = np.random.default_rng(seed)
        self.labels, self.hidden = labels, hidden

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.3).astype(np.float32)

        self.weights = {"out": start(len(labels), 2 * hidden), "bias": np.zeros(len(labels), np.float32)}
        for way in ("ahead", "back"):
            self.weights |= {f"{way}_byte": start(256, 3 * hidden), f"{way}_state": start(3 * hidden, hidden)}

    def _read(self, data: np.ndarray, way: str, steps: list[tuple] | None = None) -> np.ndarray:
        """States (place, unit, run) after each byte of ``data`` (place, run).

        ``steps`` gets what training needs.
        """
        size, byte, state = self.hidden, self.weights[f"{way}_byte"], self.weights[f"{way}_state"]
        now = np.zeros((size, data.shape[1]), state.dtype)
        states = np.empty((len(data), *now.shape), state.dtype)
        for place, read in enumerate(data):
            from_byte, from_state = byte.take(read, axis=0).T, state @ now
            gates = _sigmoid(from_state[: 2 * size] + from_byte[: 2 * size])
            keep, reset, candidate = gates[:size], gates[size:], from_state[2 * size :]
            new = np.tanh(from_byte[2 * size :] + reset * candidate)
            if steps is not None:
                steps.append((now, keep, reset, new, candidate))
            now = np.add(new, keep * (now - new), out=states[place])
        return states

    def _both(
        self, data: np.ndarray, ahead: list[tuple] | None = None, back: list[tuple] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities (place, label, run) and states of both directions."""
        states = np.concatenate(
            [self._read(data, "ahead", ahead), self._read(data[::-1], "back", back)[::-1]], axis=1
        )
        scores = np.exp(self.weights["out"] @ states + self.weights["bias"][:, None])
        return scores / scores.sum(axis=1, keepdims=True), states

    def probabilities(self, runs: np.ndarray, labelled: np.ndarray) -> np.ndarray:
        """Sum over each run's labelled bytes of their label probabilities."""
        found, _ = self._both(np.ascontiguousarray(runs.T))
        found *= labelled.T[:, None, :]
        return found.sum(axis=0).T

    def slopes(self, runs: np.ndarray, labelled: np.ndarray, truth: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over all labelled bytes, and its slope by every weight."""
        data, counts = np.ascontiguousarray(runs.T), labelled.T / labelled.sum()
        ahead, back = [], []
        found, states = self._both(data, ahead, back)
        rows = np.arange(len(runs))
        loss = -(np.log(found[:, truth, rows] + 1e-9) * counts).sum()
        error = found.copy()
        error[:, truth, rows] -= 1
        error *= counts[:, None, :].astype(error.dtype)
        out = {"out": np.tensordot(error, states, axes=([0, 2], [0, 2])), "bias": error.sum(axis=(0, 2))}
        into = self.weights["out"].T @ error
        out |= self._unread(data, "ahead", ahead, into[:, : self.hidden])
        out |= self._unread(data[::-1], "back", back, into[::-1, self.hidden :])
        return float(loss), out

    def _unread(self, data: np.ndarray, way: str, steps: list[tuple], into: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of one direction."""
        state = self.weights[f"{way}_state"]
        by_byte, by_state = np.zeros_like(self.weights[f"{way}_byte"]), np.zeros_like(state)
        flow = np.zeros_like(into[0])
        for place in range(len(steps) - 1, -1, -1):
            before, keep, reset, new, candidate = steps[place]
            flow = flow + into[place]
            new_in = flow * (1 - keep) * (1 - new**2)
            keep_in = flow * (before - new) * keep * (1 - keep)
            reset_in = new_in * candidate * reset * (1 - reset)
            np.add.at(by_byte, data[place], np.concatenate([keep_in, reset_in, new_in]).T)
            gates = np.concatenate([keep_in, reset_in, new_in * reset])
            by_state += gates @ before.T
            flow = flow * keep + state.T @ gates
        return {f"{way}_byte": by_byte, f"{way}_state": by_state}

    def train(self, runs: np.ndarray, labelled: np.ndarray, truth: np.ndarray, steps: int = 300, batch: int = 128) -> None:
        """Adam over batches of runs."""
        random = np.random.default_rng(11)
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(runs), batch)
            _, slopes = self.slopes(runs[chosen], labelled[chosen], truth[chosen])
            rate = 0.02 * (1 - step / (steps + 1)) + 0.001
            for name, slope in slopes.items():
                first, second = moments[name]
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                change = first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
                self.weights[name] -= (rate * change).astype(np.float32)

    def read(self, texts: list[bytes]) -> list[tuple[str, float]]:
        """(language, probability) of each whole text; undetermined without a letter."""
        pooled = np.zeros((len(texts), len(self.labels)))
        letters = [bool(self.labels) and any(map(str.isalpha, text.decode())) for text in texts]
        for owner, runs, labelled in _batches(texts, letters):
            np.add.at(pooled, owner, self.probabilities(runs, labelled))
        return [
            (self.labels[int(sums.argmax())], float(min(1.0, sums.max() / sums.sum()))) if some else (UNDETERMINED, 0.0)
            for some, sums in zip(letters, pooled, strict=True)
        ]


def _batches(texts: list[bytes], wanted: list[bool]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(text, run, labelled) of the wanted texts' runs, a bounded number at a time."""
    held, count = [], 0
    for number, text in enumerate(texts):
        if wanted[number]:
            runs, labelled = runs_of(text)
            for start in range(0, len(runs), RUNS_AT_ONCE):
                part = slice(start, start + RUNS_AT_ONCE)
                held.append((np.full(len(runs[part]), number), runs[part], labelled[part]))
                count += len(runs[part])
                if count >= RUNS_AT_ONCE:
                    yield tuple(map(np.concatenate, zip(*held, strict=True)))
                    held, count = [], 0
    if held:
        yield tuple(map(np.concatenate, zip(*held, strict=True)))


def fit_languages(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, runs: int = 20_000) -> ByteTagger:
    """Train on at most ``documents`` rows of each non-null ``lang`` with a text.

    Rows are chosen by hash, and ``runs`` of their runs at random, as many of
    each language.  Without labelled texts the tagger has no labels.
    """
    chosen = training_ids(docs.where("lang is not null and text is not null"), documents, F.col("lang"))
    # ``documents`` ids of each language at most, so the texts need no shuffle.
    labelled = docs.where("lang is not null").join(F.broadcast(chosen), "doc_id", "left_semi")
    rows = labelled.select("lang", "text").toArrow()
    by_language: dict[str, list[bytes]] = {}
    for lang, text in sorted(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist(), strict=True), key=_order):
        if text:
            by_language.setdefault(lang, []).append(text.encode())
    tagger = ByteTagger(list(by_language))
    random, found = np.random.default_rng(3), []
    for number, texts in enumerate(by_language.values()):
        all_runs, all_labelled = map(np.concatenate, zip(*(runs_of(t, TRAINING_RUN_BYTES) for t in texts), strict=True))
        some = random.integers(0, len(all_runs), runs // len(by_language))
        found.append((all_runs[some], all_labelled[some], np.full(len(some), number)))
    if found:
        tagger.train(*map(np.concatenate, zip(*found, strict=True)))
    return tagger


def _order(row: tuple[str, str | None]) -> tuple[str, str]:
    return row[0], row[1] or ""


def languages(docs: DataFrame, tagger: ByteTagger) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every whole text.

    ``und`` with score 0 where the text is null or has no letter.  Repeated
    rows are read each; only doc_id and text are used.
    """

    def label(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in text_blocks(batch.column(1)):
                found = tagger.read(texts)
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(texts)), *map(pa.array, zip(*found, strict=True))],
                    names=["doc_id", "lang_pred", "score"],
                )

    return docs.select("doc_id", "text").mapInArrow(label, "doc_id bigint, lang_pred string, score double")
