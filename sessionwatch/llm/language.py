"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in both directions, gives every byte a probability
for each language, and a text's probabilities are the mean over its bytes.  It
is trained in NumPy by backpropagation through time on a bounded sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .byte_hash import text_runs
from .common import prepare_python, unit_hash

WINDOW = 256
TOGETHER = 1024


def _sigmoid(x: np.ndarray) -> np.ndarray:
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def gru_step(gates: np.ndarray, h: np.ndarray, recurrent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Next state from the input's gate values (rows, 3 H) and the last state (rows, H)."""
    size = h.shape[1]
    inner = h @ recurrent
    both = _sigmoid(gates[:, :2 * size] + inner[:, :2 * size])
    keep, reset = both[:, :size], both[:, size:]
    new = np.tanh(gates[:, 2 * size:] + reset * inner[:, 2 * size:])
    return new + keep * (h - new), keep, reset, new, inner[:, 2 * size:]


@dataclass
class LanguageModel:
    """``inputs`` holds the gate values of every byte, for each direction."""

    languages: list[str]
    inputs: np.ndarray      # 2, 256, 3 H
    recurrent: np.ndarray   # 2, H, 3 H
    output: np.ndarray      # 2 H, languages
    bias: np.ndarray

    def window_sums(self, data: np.ndarray, alive: np.ndarray) -> np.ndarray:
        """Sum of the byte probabilities of each window.

        ``data`` and ``alive`` are (length, windows); ``alive`` is false past
        a window's end.  The same steps as ``gru_step``, with one array for
        each gate, and 0.5 + 0.5 tanh(x / 2) for the sigmoid.
        """
        (length, rows), size = data.shape, self.recurrent.shape[1]
        half = np.repeat(np.array([0.5, 0.5, 1], np.float32), size)
        whole = alive.all(axis=1)
        found = np.empty((length, rows, len(self.languages)), np.float32)
        for side in (0, 1):
            inputs = [np.ascontiguousarray(x) for x in np.split(self.inputs[side] * half, 3, axis=1)]
            recurrent = [np.ascontiguousarray(x) for x in np.split(self.recurrent[side] * half, 3, axis=1)]
            output = self.output[side * size:(side + 1) * size]
            h = np.zeros((rows, size), np.float32)
            for t in range(length) if side == 0 else range(length - 1, -1, -1):
                keep, reset = (np.tanh(w.take(data[t], axis=0) + h @ u) for w, u in zip(inputs[:2], recurrent))
                reset += 1
                reset *= 0.5
                reset *= h @ recurrent[2]
                reset += inputs[2].take(data[t], axis=0)
                new = np.tanh(reset, out=reset)
                h -= new
                keep += 1
                keep *= 0.5
                h *= keep
                h += new
                if side == 0:
                    np.matmul(h, output, out=found[t])
                else:
                    if not whole[t]:
                        h *= alive[t, :, None]
                    found[t] += h @ output
        found += self.bias
        np.exp(np.clip(found, -40, 40, out=found), out=found)
        found *= (alive / (found @ np.ones(len(self.languages), np.float32)))[:, :, None]
        return found.sum(axis=0)


def _gradients(model: LanguageModel, data: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean cross-entropy over all bytes, by backpropagation through time."""
    (rows, length), size = data.shape, model.recurrent.shape[1]
    steps: list[list] = [[None] * length, [None] * length]
    states = np.zeros((length, rows, 2 * size), np.float32)
    orders = (range(length), range(length - 1, -1, -1))
    for side, order in enumerate(orders):
        h = np.zeros((rows, size), np.float32)
        for t in order:
            before = h
            h, *parts = gru_step(model.inputs[side][data[:, t]], h, model.recurrent[side])
            steps[side][t] = (before, *parts)
            states[t, :, side * size:(side + 1) * size] = h
    error = _softmax(states @ model.output + model.bias)
    error[:, np.arange(rows), labels] -= 1
    error /= rows * length
    d_output = np.einsum("trh,trl->hl", states, error)
    d_states = error @ model.output.T
    d_inputs, d_recurrent = np.zeros_like(model.inputs), np.zeros_like(model.recurrent)
    for side, order in enumerate(orders):
        later = np.zeros((rows, size), np.float32)
        for t in reversed(order):
            before, keep, reset, new, inner = steps[side][t]
            d = d_states[t, :, side * size:(side + 1) * size] + later
            d_new = d * (1 - keep) * (1 - new * new)
            d_gates = np.concatenate([d * (before - new) * keep * (1 - keep),
                                      d_new * inner * reset * (1 - reset), d_new], axis=1)
            d_inner = d_gates.copy()
            d_inner[:, 2 * size:] *= reset
            np.add.at(d_inputs[side], data[:, t], d_gates)
            d_recurrent[side] += before.T @ d_inner
            later = d * keep + d_inner @ model.recurrent[side].T
    return [d_inputs, d_recurrent, d_output, error.sum(axis=(0, 1))]


def fit(texts: list[bytes], labels: list[str], size: int = 8, length: int = 64, steps: int = 300, batch: int = 96,
        rate: float = 0.02, seed: int = 1) -> LanguageModel:
    """Train on windows of ``length`` bytes at random places, each language equally often (Adam)."""
    rng, languages = np.random.default_rng(seed), sorted(set(labels))
    scale = lambda *shape: (rng.standard_normal(shape) * 0.2).astype(np.float32)
    model = LanguageModel(languages, scale(2, 256, 3 * size), scale(2, size, 3 * size), scale(2 * size, len(languages)),
                          np.zeros(len(languages), np.float32))
    of = [[t for t, x in zip(texts, labels) if x == name and t] for name in languages]
    weights = [model.inputs, model.recurrent, model.output, model.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        picked = rng.integers(len(languages), size=batch)
        data = np.full((batch, length), 32, np.uint8)
        for row, name in enumerate(picked):
            text = of[name][rng.integers(len(of[name]))]
            at = rng.integers(max(1, len(text) - length + 1))
            piece = np.frombuffer(text[at:at + length], np.uint8)
            data[row, :len(piece)] = piece
        for w, g, m, s in zip(weights, _gradients(model, data, picked), mean, square):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w -= (rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step))
                  / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return model


def train(labelled: DataFrame, most_texts: int = 300, pieces: int = 4, piece_chars: int = 200) -> LanguageModel | None:
    """Fit on ``labelled`` (doc_id, text, lang): at most ``most_texts`` texts of each language, chosen by a hash of the id.

    Of each text, ``pieces`` passages from anywhere in it are read, so the
    sample has a fixed largest size.  They are cut before the choice, so no
    whole text is shuffled.  Rows without language or letters are left out.
    Repeated texts count as often as they occur.  Without any row there is no
    model (None).
    """
    order = Window.partitionBy("lang").orderBy("_u", "pieces")
    place = lambda i: (unit_hash("doc_id", F.lit(i)) * F.greatest(F.length("text") - piece_chars + 1, F.lit(1)) + 1).cast("int")
    rows = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
                    .select("lang", F.xxhash64("doc_id").alias("_u"), F.array(
                        *(F.substring("text", place(i), F.lit(piece_chars)) for i in range(pieces))).alias("pieces"))
                    .withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= most_texts)
                    .select("lang", F.explode("pieces").alias("piece")).orderBy("lang", "piece").collect())
    return fit([r["piece"].encode() for r in rows], [r["lang"] for r in rows]) if rows else None


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = np.arange(WINDOW)
        for batch in batches:
            for row, end, data, borders in text_runs(batch):
                sizes = np.diff(borders)
                counts = -(-sizes // WINDOW)
                owner = np.repeat(np.arange(len(sizes)), counts)
                starts = borders[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)) * WINDOW
                total = np.zeros((len(sizes), len(model.languages)))
                # Full windows first: they need no masks.
                order = np.argsort(starts + WINDOW > borders[owner + 1], kind="stable")
                for part in (order[i:i + TOGETHER] for i in range(0, len(order), TOGETHER)):
                    at = steps[:, None] + starts[part]
                    alive = at < borders[owner[part] + 1]
                    sums = model.window_sums(data[np.minimum(at, len(data) - 1)], alive)
                    np.add.at(total, owner[part], sums)
                total /= np.maximum(sizes, 1)[:, None]
                best = total.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, end - row), pa.array([model.languages[i] for i in best], pa.string()),
                     pa.array(np.minimum(total.max(axis=1), 1.0)), batch.column("letters").slice(row, end - row)],
                    names=["doc_id", "lang_pred", "score", "letters"])

    return run


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """doc_id, lang_pred and score of every whole text.

    Texts are read in windows of 256 bytes, each from a fresh state, so any
    length takes bounded memory.  Null texts and texts without a letter are
    ``und`` with score 0, as are all texts when there is no model.
    """
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.select("doc_id", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"))
    prepare_python(docs.sparkSession)
    found = docs.select("doc_id", "text", letters.alias("letters")).mapInArrow(
        _predict(model), "doc_id long, lang_pred string, score double, letters boolean")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise("und").alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))
