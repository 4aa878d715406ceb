"""Client and server views of moves, and sessions that shared a server; all rows are made up."""

import datetime as dt
import random
from collections import Counter

from helpers import telemetry
from sessionwatch.operators.concurrency import concurrent_sessions, matched_moves

NAN, INF = float("nan"), float("inf")


def test_moves_that_changed_on_the_way(spark):
    client = [dict(seq=1, sessionID="s", current_id=1, distance=100000.0, x=NAN, y=INF),
              dict(seq=2, sessionID="s", current_id=2, distance=1.0, x=None, y=INF, parent_id=4),
              dict(seq=2, sessionID="s", current_id=2, distance=1.0, x=None, y=INF, parent_id=4),
              dict(seq=3, sessionID="s", current_id=3), dict(seq=4, sessionID="t", current_id=1, x=0.0, y=-0.0)]
    server = [dict(seq=11, sessionID="s", current_id=1, distance=100001.0, x=NAN, y=INF),
              dict(seq=12, sessionID="s", current_id=2, distance=1.0001, x=NAN, y=-INF, parent_id=5),
              dict(seq=13, sessionID="t", current_id=1, x=-0.0, y=1e-30), dict(seq=14, sessionID="t", current_id=1, x=0.0, y=0.0)]
    got = matched_moves(telemetry(spark, client, 1).union(telemetry(spark, server, 3))).collect()
    assert {(r.client_seq, r.server_seq): r.changed for r in got} == {
        (1, 11): [], (2, 12): ["parent_id", "distance", "x", "y"], (4, 13): ["y"], (4, 14): []}
    assert len(got) == 4


def test_sessions_at_one_server_at_the_same_time(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 5, 4)
    rows = []
    for i in range(60):
        session, log = f"s{i % 25:02}", f"log{i % 2}"
        first = rng.randrange(4000)
        for _ in range(rng.randrange(1, 5)):
            at = start + dt.timedelta(seconds=first + rng.choice([0, 1, 7, 300]))
            rows.append(dict(seq=len(rows), sessionID=session, log_file=log, timestamp=at.strftime("%Y%m%d-%H%M%S")))
    rows.append(dict(seq=900, sessionID="old", log_file="log0", timestamp="00010101-000000"))
    rows.append(dict(seq=901, sessionID="old", log_file="log0", timestamp="20260504-002000"))
    rows.append(dict(seq=902, sessionID="bad", log_file="log0", timestamp="20261304-002000"))

    seconds = Counter((r["log_file"], r["sessionID"], r["timestamp"]) for r in rows if r["sessionID"] != "bad")
    active = {}
    for log, session, at in seconds:
        low, high = active.get((log, session), (at, at))
        active[log, session] = min(low, at), max(high, at)
    want = {}
    for (log, a), (a0, a1) in active.items():
        for (other, b), (b0, b1) in active.items():
            low, high = max(a0, b0), min(a1, b1)
            if log == other and a < b and low <= high:
                count = lambda s: sum(n for (l, t, at), n in seconds.items() if (l, t) == (log, s) and low <= at <= high)
                want[log, a, b] = (low, high, count(a), count(b))
    events = telemetry(spark, rows + rows[:9], 3)
    text = concurrent_sessions(events).selectExpr(
        "log_file", "session_a", "session_b", "date_format(overlap_start, 'yyyyMMdd-HHmmss')",
        "date_format(overlap_end, 'yyyyMMdd-HHmmss')", "events_a", "events_b").collect()
    got = {tuple(r)[:3]: tuple(r)[3:] for r in text}
    assert len(text) == len(want) > 50 and got == want
