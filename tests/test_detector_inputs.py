"""Input importance, live against offline verdicts, and exported training sets; all rows are made up."""

import glob
import math
import os
import random

import numpy as np
import pytest

from helpers import telemetry
from sessionwatch.operators import importance, training_sets
from sessionwatch.operators.detection import Detector
from sessionwatch.operators.network import Layer
from sessionwatch.operators.scaling import Profile
from sessionwatch.session import work_root


def auc(values, labels):
    pairs = [(a > b) + (a == b) / 2 for a, p in zip(values, labels) if p for b, n in zip(values, labels) if not n]
    return sum(pairs) / len(pairs) if pairs else None


def test_input_importance_counts_every_pair(spark):
    rng = random.Random(1)
    zero = Layer(np.zeros((3, 3)), np.zeros(3), "linear")  # expects 0, so an input's error is its square
    profile = Profile(5, ["x", "y", "distance"], [False, True, False], [None, 1.0, None], [None, 2.0, None])
    detectors = {5: Detector(5, 2, profile, [zero], 1.0), 6: Detector(6, 1, profile, [zero], 1.0)}
    rows = [dict(seq=i, sessionID=f"s{i % 7}", x=float(rng.randrange(4)), y=float(rng.randrange(5)),
                 distance=rng.choice([0.0, 1e9, None])) for i in range(80)]
    sessions = [("s0", 1), ("s0", 0), ("s1", 1), ("s2", 0), ("s2", 0), ("s3", 1), ("s4", 0), ("gone", 1)]
    labels = spark.createDataFrame(sessions, "sessionID string, true_anomaly int")
    got = {(r.model, r.position): r for r in importance.input_importance(spark, telemetry(spark, rows), labels, detectors).collect()}
    joined = [([r["x"] ** 2, ((r["y"] - 1) / 2) ** 2, r["distance"] ** 2], label) for r in rows if r["distance"] is not None
              for s, label in sessions if s == r["sessionID"]]
    errors, truth = zip(*joined)
    for i, name in enumerate(profile.names):
        r = got[5, i]
        assert r.name == name and r.auc_alone == pytest.approx(auc([e[i] for e in errors], truth))
        assert r.auc_without == pytest.approx(auc([sum(e[:i] + e[i + 1:]) for e in errors], truth))
        assert tuple(got[6, i])[3:] == (None, None, None)
    assert got[5, 0].auc_without != got[5, 2].auc_without


def test_auc_over_many_ranges_of_values(spark, monkeypatch):
    rng = random.Random(2)
    monkeypatch.setattr(importance, "VALUES_PER_TASK", 100)
    zero = Layer(np.zeros((2, 2)), np.zeros(2), "linear")
    detectors = {5: Detector(5, 2, Profile(5, ["x", "y"], [False, False], [None] * 2, [None] * 2), [zero], 1.0)}
    rows = [dict(seq=i, sessionID=f"s{i % 5}", x=rng.random(), y=float(rng.randrange(3))) for i in range(400)]
    labels = spark.createDataFrame([(f"s{i}", i % 2) for i in range(5)], "sessionID string, true_anomaly int")
    tables = os.path.join(work_root(spark).removeprefix("file:"), "tables")
    before = set(glob.glob(f"{tables}/*/*"))
    got = {r.position: r for r in importance.input_importance(spark, telemetry(spark, rows), labels, detectors).collect()}
    truth = [i % 5 % 2 for i in range(400)]
    assert got[0].auc_alone == pytest.approx(auc([r["x"] ** 2 for r in rows], truth))
    assert got[1].auc_alone == pytest.approx(auc([r["y"] ** 2 for r in rows], truth))
    assert got[0].auc_all == pytest.approx(auc([r["x"] ** 2 + r["y"] ** 2 for r in rows], truth))
    # What is stored has a row for each event, not for each of its values.
    stored = set(glob.glob(f"{tables}/*/*")) - before
    assert [spark.read.parquet(x).count() for x in stored] == [400]


def test_exported_vectors_are_scaled_on_train_rows_alone(spark):
    rows = [(m, i, f"s{i % 23}", [0.1, i * i / 7, float(i)]) for m in (1, 2) for i in range(300) if m == 1 or i % 23 < 2]
    vectors = spark.createDataFrame(rows, "model int, seq long, sessionID string, vector array<double>")
    benign = spark.createDataFrame([(f"s{i}",) for i in range(1, 23)], "sessionID string")
    splits = {(r.model, r.sessionID): r.split for r in training_sets.split_by_model(vectors, benign).collect()}
    for m, n in ((1, 22), (2, 1)):
        mine = [s for (model, _), s in splits.items() if model == m]
        test = math.ceil(n / 5)
        assert len(mine) == n and mine.count("test") == test and mine.count("validation") == math.ceil((n - test) / 10)
    train = vectors.join(spark.createDataFrame([(*k, v) for k, v in splits.items()], "model int, sessionID string, split string"),
                         ["model", "sessionID"]).where("split = 'train'")
    profiles = {m: Profile(m, ["a", "b", "c"], [True, True, False]) for m in (1, 2)}
    scalers = training_sets.fitted_scalers(train, profiles)
    out = np.array([r.vector for r in training_sets.scaled_vectors(spark, train, scalers).collect()])
    assert (out[:, 0] == 0).all() and out[:, 1].mean() == pytest.approx(0, abs=1e-9) and out[:, 1].std() == pytest.approx(1)
    none = training_sets.scaled_vectors(spark, vectors.where("model = 2 and seq = 24"), scalers).collect()
    assert none[0].vector == [None, None, 24.0]
