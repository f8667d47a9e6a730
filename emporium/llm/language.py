"""Language identification by a bidirectional gated recurrent network over bytes.

Two small recurrent networks with reset and update gates read a text's bytes forwards and
backwards. Their states label every byte, and a document's label is the one with the highest
mean probability over all its bytes. The network is trained here in numpy by backpropagation
through time, on a bounded sample of labelled texts.

Texts are read whole, in stretches of ``STRETCH`` bytes that are computed side by side.

Defined cases: a null text and a text without a letter are ``und`` with score 0; with no
labelled text at all, every text is; repeated rows are labelled alike; an empty table gives an
empty result; the result has fixed columns, so other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.common import exact_ids, with_id_type

# Labelled texts of each language that training reads, and the characters taken from each.
SAMPLE_ROWS = 400
SAMPLE_CHARS = 200
HIDDEN = 6
STRETCH = 64
LANES = 8192


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * x))


class ByteTagger:
    """Weights of both directions. ``inputs[d][:, byte]`` are the gates' inputs for a byte.

    States are columns: row ``i`` of a state holds unit ``i`` of all stretches.
    """

    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.weights = {}
        for way in "fb":
            self.weights["inputs", way] = rng.normal(0, 0.3, (3 * HIDDEN, 256)).astype(np.float32)
            self.weights["states", way] = rng.normal(0, 0.3, (3 * HIDDEN, HIDDEN)).astype(np.float32)
            self.weights["output", way] = rng.normal(0, 0.3, (len(labels), HIDDEN)).astype(np.float32)
        self.weights["bias", ""] = np.zeros((len(labels), 1), dtype=np.float32)

    def _run(self, data: np.ndarray, way: str, keep: list | None = None) -> Iterator[tuple[int, np.ndarray]]:
        """Yields each position with the state after it; ``data`` has a row for each position."""
        inputs, states = self.weights["inputs", way], self.weights["states", way]
        h = np.zeros((HIDDEN, data.shape[1]), dtype=np.float32)
        for t in range(len(data)) if way == "f" else reversed(range(len(data))):
            x, u = np.take(inputs, data[t], axis=1), states @ h
            gates = _sigmoid(x[:2 * HIDDEN] + u[:2 * HIDDEN])
            reset, update = gates[:HIDDEN], gates[HIDDEN:]
            new = np.tanh(x[2 * HIDDEN:] + reset * u[2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, reset, update, new, u[2 * HIDDEN:]))
            h = new + update * (h - new)
            yield t, h

    def probabilities(self, data: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """(positions, labels, stretches) label probabilities."""
        scores = np.empty((len(data), len(self.labels), data.shape[1]), dtype=np.float32)
        scores[:] = self.weights["bias", ""]
        for way in "fb":
            steps = None if keep is None else keep.setdefault(way, [])
            for t, h in self._run(data, way, steps):
                scores[t] += self.weights["output", way] @ h
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores

    def gradients(self, data: np.ndarray, wanted: np.ndarray) -> dict:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        keep: dict = {}
        error = self.probabilities(data, keep)
        error[:, wanted, np.arange(data.shape[1])] -= 1.0
        error /= data.size
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        grads["bias", ""] += error.sum(axis=(0, 2))[:, None]
        for way in "fb":
            states, output = self.weights["states", way], self.weights["output", way]
            back = np.zeros((HIDDEN, data.shape[1]), dtype=np.float32)
            for t, h, reset, update, new, inner in reversed(keep[way]):
                after = new + update * (h - new)
                grads["output", way] += error[t] @ after.T
                back = back + output.T @ error[t]
                d_new = back * (1 - update) * (1 - new ** 2)
                d_update = back * (h - new) * update * (1 - update)
                d_reset = d_new * inner * reset * (1 - reset)
                d_input = np.concatenate([d_reset, d_update, d_new])
                d_state = np.concatenate([d_reset, d_update, d_new * reset])
                for row, values in zip(grads["inputs", way], d_input, strict=True):
                    row += np.bincount(data[t], weights=values, minlength=256).astype(np.float32)
                grads["states", way] += d_state @ h.T
                back = back * update + states.T @ d_state
        return grads

    def fit(self, texts: list[bytes], wanted: list[int], steps: int = 200, lanes: int = 128, length: int = 32,
            rate: float = 0.03, seed: int = 7) -> ByteTagger:
        """Adam on random stretches of the texts, every label equally often."""
        rng = np.random.default_rng(seed)
        by_label = [[t for t, w in zip(texts, wanted, strict=True) if w == label] for label in range(len(self.labels))]
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            labels = rng.integers(len(self.labels), size=lanes)
            data = np.full((length, lanes), 32, dtype=np.uint8)
            for lane, label in enumerate(labels):
                text = by_label[label][rng.integers(len(by_label[label]))]
                start = rng.integers(max(1, len(text) - length + 1))
                piece = np.frombuffer(text[start:start + length], dtype=np.uint8)
                data[:len(piece), lane] = piece
            for name, grad in self.gradients(data, labels).items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad ** 2 - square[name])
                scale = rate * np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
                self.weights[name] -= scale * mean[name] / (np.sqrt(square[name]) + 1e-8)
        return self

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """The label of each whole text and its mean probability over the text's bytes."""
        result: list[tuple[str, float]] = [("und", 0.0)] * len(texts)
        if not self.labels:
            return result
        totals = np.zeros((len(texts), len(self.labels)))
        sizes = np.zeros(len(texts), dtype=np.int64)
        rows, waiting, lanes = [], [], 0
        for row, text in enumerate(texts):
            if text is None or not any(map(str.isalpha, text)):
                continue
            body = text.encode("utf-8")
            sizes[row] = len(body)
            for at in range(0, len(body), STRETCH * LANES):
                part = np.frombuffer(body, dtype=np.uint8)[at:at + STRETCH * LANES]
                padded = np.full(-(-len(part) // STRETCH) * STRETCH, 32, dtype=np.uint8)
                padded[:len(part)] = part
                waiting.append(padded.reshape(-1, STRETCH))
                rows.append((row, len(waiting[-1]), len(part)))
                lanes += len(waiting[-1])
                if lanes >= LANES:
                    self._pool(waiting, rows, totals)
                    rows, waiting, lanes = [], [], 0
        if waiting:
            self._pool(waiting, rows, totals)
        for row in np.flatnonzero(sizes):
            best = int(totals[row].argmax())
            result[row] = self.labels[best], float(min(1.0, totals[row, best] / sizes[row]))
        return result

    def _pool(self, stretches: list[np.ndarray], rows: list[tuple[int, int, int]], totals: np.ndarray) -> None:
        data = np.ascontiguousarray(np.concatenate(stretches).T)
        chances = self.probabilities(data)
        summed = chances.sum(axis=0).T
        end = 0
        for row, lanes, length in rows:
            end += lanes
            padding = lanes * STRETCH - length
            totals[row] += summed[end - lanes:end].sum(axis=0)
            if padding:
                totals[row] -= chances[STRETCH - padding:, :, end - 1].sum(axis=0)


def train(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "lang") -> ByteTagger:
    """A tagger for the labels in ``labelled``.

    From each label up to ``SAMPLE_ROWS`` texts are taken, by a hash of their ids, and from
    each text ``SAMPLE_CHARS`` characters at a place that the hash picks too.
    """
    order = F.xxhash64(id_column)
    place = F.pmod(order, F.greatest(F.length(text_column) - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    rows = (labelled.filter(F.col(label_column).isNotNull() & (F.length(text_column) > 0))
            .select(F.col(label_column).alias("label"), order.alias("order"),
                    F.substring(F.col(text_column), place, F.lit(SAMPLE_CHARS)).alias("text"))
            .withColumn("n", F.row_number().over(Window.partitionBy("label").orderBy("order", "text")))
            .filter(F.col("n") <= SAMPLE_ROWS).orderBy("label", "n").collect())
    labels = sorted({r["label"] for r in rows})
    tagger = ByteTagger(labels)
    return tagger.fit([r["text"].encode() for r in rows], [labels.index(r["label"]) for r in rows]) if labels else tagger


def predict(docs: DataFrame, tagger: ByteTagger, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per text: id, ``lang_pred`` and ``score``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame(tagger.label(batch["text"].tolist()), columns=["lang_pred", "score"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    found = exact_ids(docs, id_column, text_column).mapInPandas(run, "id string, lang_pred string, score double")
    return with_id_type(found, docs, id_column)
