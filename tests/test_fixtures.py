"""Hand-worked cases: expected values were worked out by hand from the rules."""

import math

import pytest
from pyspark.sql import functions as F

from helpers import telemetry
from sessionwatch import schemas
from sessionwatch.functions.columns import flag
from sessionwatch.operators import commands as K
from sessionwatch.operators import evaluation as ev
from sessionwatch.operators import splits as S
from sessionwatch.operators.features import point_features
from sessionwatch.operators.ordered import exact_quantiles
from sessionwatch.operators.scaling import scaler_frame


def test_point2_features_by_hand(spark):
    # One session at point 2; only the listed values vary.
    rows = [
        dict(seq=10, sessionID="s", current_id=2, x=3.0, y=4.0, distance=5.0, distance_moved=5.0,
             stack_pointer=1000, rax=7, outcome="success"),
        dict(seq=11, sessionID="s", current_id=3, x=6.0, y=8.0, distance=10.0, distance_moved=5.0,
             stack_pointer=984, rax=7, outcome="obstructed"),
        dict(seq=12, sessionID="s", current_id=5, x=6.0, y=8.0, distance=0.0, distance_moved=0.0,
             stack_pointer=1000, rax=9, outcome="success"),
        dict(seq=13, sessionID="s", current_id=6, x=101.0, y=4.0, distance=-2.0, distance_moved=0.0,
             stack_pointer=1000, rax=4, outcome="success"),
    ]
    for span in (1 << 20, 2):  # one chunk, and chunks of two seqs each
        got = {r["current_id"]: r for r in point_features(telemetry(spark, rows), 2, chunk_span=span).collect()}
        expected = {
            2: (3, 5, 0, 0, 0, 0, 0, 3, 0, 1, 0, 1),
            3: (3, 0, 0, -16, 16, 3, 5, 6, -5, 0.5, 1, 1),
            5: (3, 1, 2, 16, 0, 0, 5, 6, 0, 0, 0, 1),
            6: (3, 1, -5, 0, 0, 95, 98, 1, 2, 0, 0, 0),
        }
        cols = ["sibling_count", "registers_changed", "rax_delta", "SP_delta", "stack_depth", "delta_x",
                "distance_from_session_start", "distance_from_x_boundary", "distance_error",
                "distance_error_ratio", "obstructed", "in_boundary"]
        for cid, exp in expected.items():
            assert tuple(got[cid][c] + 0.0 for c in cols) == pytest.approx(exp), (span, cid)


def test_first_row_counts_as_changed_and_unsigned_wrap(spark):
    rows = [dict(seq=1, sessionID="w", rax=18446744073709551615),
            dict(seq=2, sessionID="w", rax=18446744073709551614)]
    got = sorted(point_features(telemetry(spark, rows), 2).collect(), key=lambda r: r["seq"])
    assert [r["rax_changed"] for r in got] == [1, 1]
    assert got[0]["registers_changed"] == 5
    assert got[1]["rax_delta"] == -1.0


def test_replayed_rows_count_once(spark):
    rows = [dict(seq=1, sessionID="r"), dict(seq=1, sessionID="r"), dict(seq=2, sessionID="r", x=4.0)]
    got = point_features(telemetry(spark, rows), 2).collect()
    assert sorted(r["seq"] for r in got) == [1, 2]
    assert {r["sibling_count"] for r in got} == {1}


def _labels_and_scores(spark):
    # Made-up map and scores: session a has two map rows, c has none, d no scores.
    smap = spark.createDataFrame(
        [("a", "benign_load/p.txt", None), ("a", "benign_load/c.txt", None), ("b", "mixed_anomaly\\s.txt", None),
         ("d", "benign_regular/s.txt", None)], schemas.SESSION_MAP)
    scores = spark.createDataFrame(
        [("a", 1, 0.0, 0.0, 1.0, 0, 1), ("a", 2, 0.0, 0.0, 3.0, 1, 1), ("b", 1, 0.0, 0.0, 5.0, 1, 1),
         ("b", 2, 0.0, 0.0, 1.0, 0, 1), ("c", 1, 0.0, 0.0, 9.0, 1, 1)], schemas.SCORES)
    return smap, scores


def test_evaluation_fan_out(spark):
    smap, scores = _labels_and_scores(spark)
    labelled = ev.labelled_scores(scores, ev.session_labels(smap))
    assert labelled.count() == 6
    m = ev.metrics_from_counts(ev.confusion_counts(labelled)).collect()[0]
    assert (m["tn"], m["fp"], m["fn"], m["tp"]) == (2, 2, 1, 1)
    assert m["precision"] == pytest.approx(1 / 3) and m["recall"] == 0.5 and m["f1"] == pytest.approx(0.4)
    summary = {r["scenarioType"]: r for r in ev.scenario_summary(labelled).collect()}
    assert summary["benign_load"]["commands"] == 4
    assert summary["benign_load"]["mean_score"] == 2 and summary["benign_load"]["anomaly_rate"] == 50
    assert summary["benign_load"]["std_score"] == pytest.approx(1.154701, rel=1e-6)
    assert summary["mixed_anomaly"]["std_score"] == pytest.approx(2.828427, rel=1e-6)


def test_labels_without_slash_and_single_row_std(spark):
    smap = spark.createDataFrame([("x", "excessive_distance_01.txt", None), ("y", None, None)], schemas.SESSION_MAP)
    got = {r["sessionID"]: r for r in ev.session_labels(smap).collect()}
    assert got["x"]["file"] is None and got["x"]["true_anomaly"] == 1
    assert got["y"]["scenarioType"] is None and got["y"]["true_anomaly"] == 1
    scores = spark.createDataFrame([("x", 1, 0.0, 0.0, 2.0, 1, 1)], schemas.SCORES)
    row = ev.scenario_summary(ev.labelled_scores(scores, ev.session_labels(smap))).collect()[0]
    assert row["std_score"] is None and row["mean_score"] == 2.0


def test_flag_edges(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,), (float("inf"),), (1.5,)], "s double")
    got = [r[0] for r in df.select(flag("s", 1.0)).collect()]
    assert got == [0, 0, 0, 1, 1]


def test_scaler_and_threshold_edges(spark):
    df = spark.createDataFrame([(1.0, 7.0), (2.0, 7.0), (3.0, 7.0), (10.0, 7.0)], "v double, c double") \
        .withColumn("g", F.lit(1))
    st = scaler_frame(df, ["v", "c"], "g").collect()[0]
    assert st["v__mean"] == 4 and st["v__scale"] == pytest.approx(3.535534, rel=1e-6)
    assert st["c__scale"] == 1.0
    q = exact_quantiles(df, ["g"], "v", {"t": 0.95}).collect()[0]
    assert q["t"] == pytest.approx(8.95)


def test_stratified_quotas(spark):
    rows = [(f"s{i:03d}", "long" if i < 50 else "short") for i in range(100)]
    sessions = spark.createDataFrame(rows, "sessionID string, scenario_type string")
    out = S.split_sessions(sessions, seed=42)
    counts = {(r["scenario_type"], r["split"]): r["count"] for r in out.groupBy("scenario_type", "split").count().collect()}
    for stratum in ("long", "short"):
        assert (counts[(stratum, "train")], counts[(stratum, "validation")], counts[(stratum, "test")]) == (36, 4, 10)
    assert out.select("sessionID").distinct().count() == 100
    again = S.split_sessions(sessions, seed=42)
    assert sorted(out.collect()) == sorted(again.collect())


def test_largest_remainder_ties_prefer_long():
    assert S.largest_remainder(3, {"long": 5, "short": 5}, ["long", "short"]) == {"long": 2, "short": 1}


def test_nested_load_lineage_and_call_counter(spark):
    # A made-up corpus: p.txt loads c.txt; c.txt holds a current and a blank line.
    scripts = spark.createDataFrame(
        [("/s/benign_load/p.txt", 1, "move 1 0"), ("/s/benign_load/p.txt", 2, "move nan 0"),
         ("/s/benign_load/p.txt", 3, "load /s/benign_load/c.txt"), ("/s/benign_load/p.txt", 4, "move -2 1.5 extra"),
         ("/s/benign_load/c.txt", 1, "current"), ("/s/benign_load/c.txt", 2, "")], schemas.SCRIPTS)
    console = spark.createDataFrame([("t", 1, "load /s/benign_load/p.txt")], schemas.CONSOLE_INPUT)
    lineage = K.command_lineage(spark, console, scripts)
    got = [(r["command_id"], r["parent_id"], r["status"]) for r in lineage.orderBy("command_id").collect()]
    assert got == [(1, 0, "ok"), (2, 1, "ok"), (3, 1, "invalid"), (4, 1, "ok"), (5, 4, "ok"), (6, 4, "blank"),
                   (7, 1, "ok")]
    depths = [r["call_depth"] for r in K.call_counter(lineage).orderBy("command_id").collect()]
    assert depths == [3, 6, 7, 9, 11, 12, 15]
    maps = sorted(r["filename"] for r in K.session_map_from_commands(lineage).collect())
    assert maps == ["benign_load/c.txt", "benign_load/p.txt"]


def test_missing_self_and_cyclic_loads(spark):
    # Made-up scripts: a loads itself, b and c load each other, d loads a missing file.
    scripts = spark.createDataFrame(
        [("/s/x/a.txt", 1, "load /s/x/a.txt"), ("/s/x/b.txt", 1, "load /s/x/c.txt"),
         ("/s/x/c.txt", 1, "load /s/x/b.txt"), ("/s/x/d.txt", 1, "load /s/x/none.txt"),
         ("/s/x/d.txt", 2, "move 1 1")], schemas.SCRIPTS)
    issues = {(r["path"], r["issue"]) for r in K.load_issues(K.classify_lines(scripts)).collect()}
    assert issues == {("/s/x/a.txt", "self"), ("/s/x/b.txt", "cycle"), ("/s/x/c.txt", "cycle"),
                      ("/s/x/d.txt", "missing")}
    console = spark.createDataFrame([("t", 1, "load /s/x/b.txt"), ("t", 2, "q"), ("t", 3, "move 1 1")],
                                    schemas.CONSOLE_INPUT)
    lineage = K.command_lineage(spark, console, scripts).orderBy("command_id").collect()
    assert [(r["depth"], r["status"]) for r in lineage] == [(0, "ok"), (1, "ok"), (2, "cycle"), (0, "ok")]
    assert lineage[-1]["verb"] == "q"


def test_load_cycles_equal_a_search_from_every_file(spark):
    # Made-up scripts: random loads among 40 files, a chain of 12 into them, and one out of them.
    import random
    draw = random.Random(5)
    edges = [(draw.randrange(40), draw.randrange(40)) for _ in range(48)]
    edges += [(i, i + 1) for i in range(100, 112)] + [(112, 3), (7, 200), (200, 201)]
    edges += edges[:5]
    name = "/s/x/{}.txt".format
    files = {x for e in edges for x in e}
    lines = [(name(a), i, f"load {name(b)}") for i, (a, b) in enumerate(edges)] + [(name(f), 900, "move 1 1") for f in files]

    def reaches(start, goal):
        seen, todo = set(), [start]
        while todo:
            at = todo.pop()
            if at not in seen:
                seen.add(at)
                todo += [b for a, b in edges if a == at]
        return goal in seen

    want = {(name(a), i, "self" if a == b else "cycle") for i, (a, b) in enumerate(edges) if reaches(b, a)}
    got = K.load_issues(K.classify_lines(spark.createDataFrame(lines, schemas.SCRIPTS))).collect()
    assert len(want) > 5 and {(r["path"], r["line_no"], r["issue"]) for r in got} == want and len(got) == len(want)


def test_classify_numbers(spark):
    lines = ["move 1e999 0", "move 1d 0", "move 0x10 0", "move +.5 -2.", "MOVE 1 1", "load", "\t  ", "jump 1",
             "move 3 1\r", "move １ 1"]
    df = spark.createDataFrame([(f"/s/k/f.txt", i, t) for i, t in enumerate(lines)], schemas.SCRIPTS)
    got = [r["status"] for r in K.classify_lines(df).orderBy("line_no").collect()]
    assert got == ["invalid", "invalid", "invalid", "ok", "ignored", "invalid", "blank", "ignored", "ok", "invalid"]
    assert math.isclose(K.classify_lines(df).where("line_no = 3").first()["distance"], 0.5)
