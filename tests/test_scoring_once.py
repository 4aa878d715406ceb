"""Plans run each network once, and the extremes are those of all scores."""

import pytest

from sessionwatch.operators import detection as D
from sessionwatch.plans import detection
from sessionwatch.sources import read_detector


def network_calls(df):
    return df._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython")


@pytest.mark.parametrize("job, calls", [(detection.extreme_features, 1), (detection.explain_flags, 2)])
def test_each_network_runs_once(spark, small_dir, job, calls):
    # Explanations also need the values that the network expected.
    assert network_calls(job(spark, small_dir)) == calls


def test_extremes_equal_the_ends_of_all_scores(spark, small_dir):
    detectors, rows = detection._detector_rows(spark, small_dir, True, True)
    scores = {}
    for r in D.score_rows(spark, rows, detectors).where("score is not null").collect():
        scores.setdefault(r.model, []).append((r.score, r.sessionID, r.seq))
    want = {(m, "worst"): min(s, key=lambda x: (-x[0], *x[1:]))[2] for m, s in scores.items()}
    want |= {(m, "best"): min(s)[2] for m, s in scores.items()}
    got = detection.extreme_features(spark, small_dir).collect()
    assert {(r.model, r.which): r.seq for r in got} == want and len(got) == len(want)
