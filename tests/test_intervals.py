"""Resampled metric intervals against the exact resampling distribution; all rows are made up."""

from collections import defaultdict
from itertools import product

import pytest

from sessionwatch.operators.intervals import metric_intervals

# tp, fp, fn of each session.
SESSIONS = {1: [(3, 1, 0), (0, 2, 1), (5, 0, 4), (0, 0, 6), (3, 1, 0)], 2: [(1, 2, 3)], 3: [(0, 0, 0), (0, 0, 2)]}


def metrics(tp, fp, fn):
    ratio = lambda a, b: a / b if b else 0.0
    return {"precision": ratio(tp, tp + fp), "recall": ratio(tp, tp + fn), "f1": ratio(2 * tp, 2 * tp + fp + fn)}


@pytest.mark.parametrize("block_kinds", [20_000, 2])
def test_intervals_hold_the_middle_of_all_resamples(spark, block_kinds):
    rows = [(m, f"s{i}", 1, truth, flagged) for m, sessions in SESSIONS.items() for i, (tp, fp, fn) in enumerate(sessions)
            for n, truth, flagged in ((tp, 1, 1), (fp, 0, 1), (fn, 1, None), (1, 0, 0)) for _ in range(n)]
    labelled = spark.createDataFrame(rows, "model int, sessionID string, command_id int, true_anomaly int, isAnomaly int")
    got = metric_intervals(labelled, block_kinds=block_kinds).collect()
    assert sorted(got) == sorted(metric_intervals(labelled.repartition(3), block_kinds=block_kinds).collect())
    assert len(got) == 9
    exact = defaultdict(list)
    for m, sessions in SESSIONS.items():
        for draw in product(sessions, repeat=len(sessions)):
            for name, value in metrics(*map(sum, zip(*draw))).items():
                exact[m, name].append(value)
    for r in got:
        values = exact[r.model, r.metric]
        share = lambda test: sum(map(test, values)) / len(values)
        assert r.sessions == len(SESSIONS[r.model])
        assert r.value == metrics(*map(sum, zip(*SESSIONS[r.model])))[r.metric]
        assert r.low <= r.high
        assert share(lambda v: v < r.low) <= 0.045 and share(lambda v: v <= r.low) >= 0.01
        assert share(lambda v: v > r.high) <= 0.045 and share(lambda v: v >= r.high) >= 0.01
        if r.sessions == 1:
            assert r.low == r.value == r.high
