"""Hand-worked cases of verdict explanations, input drift, votes and the feature store."""

import datetime as dt

import numpy as np
import pytest

from helpers import telemetry
from sessionwatch.operators import explain as X
from sessionwatch.operators.detection import Detector
from sessionwatch.operators.features import point_features
from sessionwatch.operators.network import Layer, NetworkError, check_network
from sessionwatch.operators.scaling import Profile


def constant_detector(threshold):
    """Expects y = 7 and a scaled x of 1, whatever comes in; x is scaled by (x - 10) / 2."""
    layer = Layer(np.zeros((2, 2)), np.array([7.0, 1.0]), "linear")
    return {5: Detector(5, 2, Profile(5, ["y", "x"], [False, True], [None, 10.0], [None, 2.0]), [layer], threshold)}


def test_flags_name_the_input_with_the_largest_error(spark):
    rows = telemetry(spark, [
        dict(seq=1, sessionID="s", x=18.0, y=8.0),   # errors 1 and (4 - 1)^2
        dict(seq=2, sessionID="s", x=16.0, y=9.0),   # errors 4 and 4: the first input counts
        dict(seq=3, sessionID="s", x=12.0, y=7.0),   # no error
        dict(seq=4, sessionID="s", x=None, y=99.0)])  # no score
    got = {r["seq"]: r for r in X.explained_flags(spark, rows, constant_detector(2.0)).collect()}
    assert set(got) == {1, 2}
    pick = lambda r: (r["top_input"], r["actual"], r["expected"], r["share"], r["anomalyScore"])
    assert pick(got[1]) == ("x", 18.0, 12.0, pytest.approx(0.9), 5.0)
    assert pick(got[2]) == ("y", 9.0, 7.0, 0.5, 4.0)


def test_input_drift_by_week(spark):
    monday, sunday, later = "CLI-20260504-000000", "CLI-20260510-235959", "CLI-20260511-000000"
    rows = telemetry(spark, [
        dict(seq=1, sessionID=monday, x=12.0), dict(seq=2, sessionID=sunday, x=16.0),
        dict(seq=3, sessionID=sunday, x=None), dict(seq=4, sessionID=later, x=None), dict(seq=5, sessionID="other")])
    got = {r["week"]: tuple(r)[4:] for r in X.input_drift(rows, constant_detector(1.0)).collect()}
    assert got == {dt.date(2026, 5, 4): (3, 1, 2.0, 1.0), dt.date(2026, 5, 11): (1, 1, None, None)}


def test_votes_count_models_not_events(spark):
    verdicts = spark.createDataFrame(
        [(1, "bad", 2, 1), (1, "bad", 2, 1), (2, "bad", 2, 1), (1, "bad", 3, 0), (1, "good", 2, 1), (2, "gone", 2, 1)],
        "model int, sessionID string, command_id int, isAnomaly int")
    labels = spark.createDataFrame([("bad", 1), ("bad", 1), ("good", 0)], "sessionID string, true_anomaly int")
    got = X.voting_metrics(X.move_votes(verdicts, [1, 2]), labels, 2).orderBy("votes_needed").collect()
    assert [tuple(r)[:6] for r in got] == [(1, 5, 0, 1, 2, 2), (2, 5, 1, 0, 2, 2)]
    assert got[1]["precision"] == 1.0 and got[1]["recall"] == 0.5


def test_siblings_over_chunk_borders(spark):
    rows = [dict(seq=i, sessionID="s", parent_id=p) for i, p in enumerate([1, 1, 2, 1, 3, None, 1, 2])]
    for span in (1, 2, 3, 100):
        got = {r["seq"]: r["sibling_count"] for r in point_features(telemetry(spark, rows), 2, chunk_span=span).collect()}
        assert got == {0: 3, 1: 3, 2: 1, 3: 3, 4: 0, 5: 0, 6: 3, 7: 1}, span


def test_networks_without_layers_are_refused():
    with pytest.raises(NetworkError):
        check_network(1, [], 4)
