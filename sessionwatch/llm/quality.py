"""Text quality by a linear classifier on n-gram indicators scaled by class log-count ratios.

Each n-gram's indicator is scaled by how much likelier good texts have it than
bad ones (the naive Bayes part), then a hinge-loss linear model is fitted by
dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .byte_hash import is_space, prefix_sums, spans, text_runs
from .common import prepare_python

FEATURES = 1 << 16
LENGTHS = (2, 3, 4)


def text_features(data: np.ndarray, borders: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct features of each text of a run.

    They are its byte n-grams and its pairs of neighbouring words that are
    equal, hashed to ``FEATURES`` values.
    """
    places = np.zeros(FEATURES, np.int64)
    wide = data.astype(np.uint32)
    grams = [np.zeros(0, np.uint32)] * len(LENGTHS)
    code = wide
    for length in range(2, max(LENGTHS) + 1):
        code = (code[:-1] << np.uint32(8)) | wide[length - 1:] if len(code) > 1 else code[:0]
        if length in LENGTHS:
            hashed = (code * np.uint32(2654435761) + np.uint32(length)) * np.uint32(2246822519)
            grams[LENGTHS.index(length)] = hashed >> np.uint32(16)
    twins = _repeated_words(data, borders)
    for text, (start, end) in enumerate(zip(borders[:-1], borders[1:])):
        found = np.concatenate([g[start:max(start, end - n + 1)] for n, g in zip(LENGTHS, grams)]).astype(np.int64)
        order = np.arange(len(found))
        places[found] = order
        found = found[places[found] == order]
        yield np.append(found[found != 0], 0) if twins[text] else found[found != 0]


def _repeated_words(data: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Whether more than half of a text's words equal the word before."""
    ink = np.concatenate([[False], ~is_space(data), [False]])
    starts, ends = np.flatnonzero(ink[1:] & ~ink[:-1]), np.flatnonzero(ink[:-1] & ~ink[1:])
    words = spans(prefix_sums(data), starts, ends[:len(starts)]) if len(starts) else np.zeros(0, np.uint64)
    same = np.concatenate([[0], np.cumsum(np.append(False, words[1:] == words[:-1]))]) if len(words) else np.zeros(1)
    cuts = np.searchsorted(starts, borders)
    return (same[cuts[1:]] - same[cuts[:-1]]) * 2 > np.diff(cuts)


@dataclass
class QualityModel:
    """``weights`` per feature, then the line that turns a margin into log-odds."""

    weights: np.ndarray
    constant: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        return float(self.weights[found].sum()) / np.sqrt(len(found) + 1) + self.constant

    def score(self, found: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(found) + self.offset, -30, 30))))


def descend(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0, rounds: int = 12,
            seed: int = 3) -> tuple[np.ndarray, float]:
    """Hinge-loss weights by dual coordinate descent: one dual value for each text, solved in turn."""
    rng = np.random.default_rng(seed)
    weights, constant = np.zeros(len(ratios)), 0.0
    values = [ratios[x] / np.sqrt(len(x) + 1) for x in rows]
    squares = np.array([v @ v + 1 for v in values])
    # Both classes weigh the same in total.
    limits = cost * np.where(signs > 0, len(signs) / (2 * max(1, (signs > 0).sum())),
                             len(signs) / (2 * max(1, (signs < 0).sum())))
    duals = np.zeros(len(rows))
    for _ in range(rounds):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + constant) - 1
            new = min(max(duals[i] - slack / squares[i], 0.0), limits[i])
            if new != duals[i]:
                change = (new - duals[i]) * signs[i]
                weights[rows[i]] += change * values[i]
                constant += change
                duals[i] = new
    return weights * ratios, constant


def _log_odds_line(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit (Newton steps; targets kept off 0 and 1)."""
    n = good.sum()
    target = np.where(good, (n + 1) / (n + 2), 1 / (len(good) - n + 2))
    x, line = np.stack([margins, np.ones(len(margins))]), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2), x @ (p - target) + 1e-3 * (line - [1, 0]))
    return float(line[0]), float(line[1])


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many good and bad texts of a partition have each feature."""
    counts = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        good = batch.column("good").to_numpy(zero_copy_only=False).astype(int)
        for row, _, data, borders in text_runs(batch):
            for i, found in enumerate(text_features(data, borders)):
                counts[good[row + i], found] += 1
    some = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_pydict({"feature": some, "bad": counts[0, some], "good": counts[1, some]})


def _feature_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's features as a bitmap of 8 KB, whatever its length."""
    for batch in batches:
        bits = []
        for _, _, data, borders in text_runs(batch):
            for found in text_features(data, borders):
                held = np.zeros(FEATURES, bool)
                held[found] = True
                bits.append(np.packbits(held).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(bits, pa.binary())], names=["good", "features"])


def train(labelled: DataFrame, most_texts: int = 4000) -> QualityModel | None:
    """Fit on ``labelled`` (doc_id, text, good as boolean).

    The log-count ratios count every row.  The linear model is fitted on the
    texts of at most ``most_texts`` ids chosen by hash, of which every fourth
    sets the scale of the scores instead.  Only counts and bitmaps of features
    leave the tasks.  Rows without an id or a label are left out; without rows
    of both classes there is no model (None).  Repeated rows count each time.
    """
    prepare_python(labelled.sparkSession)
    rows = labelled.select("doc_id", "text", "good").where("doc_id is not null and good is not null")
    counts = (rows.select("text", "good").mapInArrow(_class_counts, "feature long, bad long, good long").groupBy("feature")
                  .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas())
    chosen = rows.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_texts)
    sample = (rows.join(F.broadcast(chosen), "doc_id").select("text", "good")
                  .mapInArrow(_feature_sets, "good boolean, features binary").toPandas()
                  .sort_values(["good", "features"]).sample(frac=1, random_state=5).to_dict("records"))
    good = np.array([r["good"] for r in sample], bool)
    if good.all() or not good.any():
        return None
    each = np.ones((2, FEATURES))
    each[:, counts["feature"]] += counts[["bad", "good"]].to_numpy().T
    shares = each / each.sum(axis=1, keepdims=True)
    ratios = np.log(shares[1] / shares[0])
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(r["features"], np.uint8))) for r in sample]
    scale = np.arange(len(found)) % 4 == 3
    if len(set(good[~scale])) < 2:
        scale[:] = False
    fitted = np.flatnonzero(~scale)
    weights, constant = descend([found[i] for i in fitted], np.where(good[fitted], 1.0, -1.0), ratios)
    model = QualityModel(weights.astype(np.float32), constant, 1.0, 0.0)
    checked = np.flatnonzero(scale) if scale.any() else fitted
    model.slope, model.offset = _log_odds_line(np.array([model.margin(found[i]) for i in checked]), good[checked])
    return model


def score(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """doc_id and the chance that each whole text is good; null counts as empty.

    Empty texts get the score of a text without features.  Without a model
    every score is 0.5.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.5).alias("score"))
    prepare_python(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(found) for _, _, data, borders in text_runs(batch)
                      for found in text_features(data, borders)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())],
                                             names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double")
