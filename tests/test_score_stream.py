"""The current evaluation summary against the batch one, with made-up scores."""

import pytest

from compare import mismatches, spark_rows
from sessionwatch import schemas
from sessionwatch.operators import evaluation as ev
from sessionwatch.streaming import scores as stream


def score(session, command, value, flag=0, model=1):
    row = {"model": model, "sessionID": session, "command_id": command, "distance": 1.0, "direction": 0.5,
           "anomalyScore": value, "isAnomaly": flag}
    return tuple(row[f.name] for f in schemas.SCORES.fields)


def test_summary_stays_current_over_replays_and_a_broken_run(spark, tmp_path, monkeypatch):
    landing, store = str(tmp_path / "landing"), str(tmp_path / "store")
    first, second, odd = "CLI-20260504-000000", "CLI-20260505-000000", "CLI-99999999-x"
    # The first session has two map rows, and the last one none.
    maps = [(first, "benign_load/a.txt"), (first, "replay/b.txt"), (second, "benign_load/c.txt"), (odd, "replay/d.txt")]
    session_map = spark.createDataFrame([(*m, None) for m in maps], schemas.SESSION_MAP)
    deliveries = [[score(first, i, 1e6 + i, i % 2) for i in range(5)] + [score(odd, 1, float("nan"), 1)],
                  [score(first, 4, 1e6 + 4), score(first, 9, 1e6 + 9), score(second, 1, float("inf"), None)] * 2,
                  [score(odd, 1, float("nan"), 1), score(odd, 2, 0.5, model=2), score("CLI-20260506-000000", 1, 1.0)]]

    def deliver(rows):
        spark.createDataFrame(rows, schemas.SCORES).write.mode("append").parquet(landing)
        stream.keep_current(stream.read_score_stream(spark, landing), session_map, store)

    def rows(df):
        return spark_rows(df, ["model", "scenarioType", "commands", "mean_score", "std_score", "anomaly_rate"])

    def expected(arrived):
        every = spark.createDataFrame(arrived, schemas.SCORES).dropDuplicates(stream.KEY)
        return rows(ev.scenario_summary(ev.labelled_scores(every, ev.session_labels(session_map))))

    assert stream.current_summary(spark, store).count() == 0
    deliver(deliveries[0])
    before = stream.current_summary(spark, store)
    assert mismatches(rows(before), expected(deliveries[0])) == []
    # The second run breaks off when its scores are stored; readers keep the first summary.
    with monkeypatch.context() as broken:
        broken.setattr(stream.ev, "merged_moments", None)
        with pytest.raises(Exception):
            deliver(deliveries[1])
    assert mismatches(rows(stream.current_summary(spark, store)), expected(deliveries[0])) == []
    deliver(deliveries[2])
    assert mismatches(rows(stream.current_summary(spark, store)), expected(sum(deliveries, []))) == []
    assert mismatches(rows(before), expected(deliveries[0])) == []
