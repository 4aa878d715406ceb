"""Session-level splits: whole sessions go to train, validation or test.

Rows of one session never straddle splits, so a detector is always tested
on sessions it has not seen.  Strata (long/short) mark the most recently
started sessions, and quotas are shared among strata by largest remainder.
Membership is fixed by a seed: sessions are ordered by md5("<seed>:<id>"),
a hash both Spark and SQL engines compute identically.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionwatch.functions.columns import at_point
from sessionwatch.operators.ordered import ordered_index


def last_sessions(telemetry: DataFrame, point: int = 2, n: int = 1000) -> DataFrame:
    """The n sessions with the latest first appearance (smallest seq) at a point.

    ``orderBy(...).limit(n)`` runs as a distributed top-n: each task keeps
    its n best sessions, so only n rows per task meet at the end.
    """
    firsts = at_point(telemetry, point).groupBy("sessionID").agg(F.min("seq").alias("first_seq"))
    top = firsts.orderBy(F.col("first_seq").desc(), F.col("sessionID").asc()).limit(n)
    return ordered_index(top, [], [F.col("first_seq").desc(), F.col("sessionID").asc()], name="recency") \
        .select("sessionID", "first_seq", F.col("recency").cast("int"))


def session_strata(telemetry: DataFrame, point: int = 2, n: int = 1000) -> DataFrame:
    """Every session at a point tagged 'long' (among the last n) or 'short'."""
    sessions = at_point(telemetry, point).select("sessionID").distinct()
    recent = last_sessions(telemetry, point, n).select("sessionID", F.lit("long").alias("_tag"))
    return (sessions.join(recent, "sessionID", "left")
            .select("sessionID", F.coalesce("_tag", F.lit("short")).alias("scenario_type")))


def largest_remainder(total: int, sizes: dict[str, int], order: list[str]) -> dict[str, int]:
    """Share ``total`` among strata in proportion to ``sizes``.

    Each stratum gets the floor of its quota, then one more for the largest
    remainders until the total is met; ties go by ``order``.
    """
    n = sum(sizes.values())
    if n == 0:
        return {k: 0 for k in sizes}
    quotas = {k: total * v / n for k, v in sizes.items()}
    out = {k: min(sizes[k], math.floor(q)) for k, q in quotas.items()}
    left = total - sum(out.values())
    ranked = sorted(sizes, key=lambda k: (-(quotas[k] - math.floor(quotas[k])),
                                          order.index(k) if k in order else len(order), k))
    for k in ranked:
        if left <= 0:
            break
        if out[k] < sizes[k]:
            out[k] += 1
            left -= 1
    return out


def split_sessions(sessions: DataFrame, test: float = 0.2, val: float = 0.1, seed: int = 42,
                   stratum: str | None = "scenario_type", tie_order=("long", "short")) -> DataFrame:
    """Assign each session to 'train', 'validation' or 'test'.

    With N sessions, test gets ceil(test N) and validation ceil(val R) of the
    R = N - test that remain; each total is shared among strata by largest
    remainder (validation in proportion to what remains of each stratum).
    Inside a stratum sessions are ranked by md5("<seed>:<id>"): the first
    ones go to test, the next to validation, the rest to train.  Only the
    per-stratum counts (one row per stratum) reach the driver.
    """
    if stratum is None:
        sessions = sessions.withColumn("_stratum", F.lit("all"))
        key = "_stratum"
    else:
        key = stratum
    sizes = {r[key]: r["n"] for r in sessions.groupBy(key).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(sizes.values())
    n_test = math.ceil(test * n)
    test_q = largest_remainder(n_test, sizes, list(tie_order))
    rest = {k: sizes[k] - test_q[k] for k in sizes}
    n_val = math.ceil(val * (n - n_test))
    val_q = largest_remainder(n_val, rest, list(tie_order))
    quota = F.create_map(*[x for k in sizes for x in (F.lit(k), F.array(F.lit(test_q[k]), F.lit(val_q[k])))]) \
        if sizes else F.create_map()
    hashed = sessions.withColumn("_h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("sessionID"))))
    ranked = ordered_index(hashed, [key], [F.col("_h"), F.col("sessionID")], name="_rank")
    q = F.try_element_at(quota, F.col(key))
    split = (F.when(F.col("_rank") <= q[0], F.lit("test"))
             .when(F.col("_rank") <= q[0] + q[1], F.lit("validation"))
             .otherwise(F.lit("train")))
    out = ranked.withColumn("split", split).drop("_h", "_rank")
    return out.drop("_stratum") if stratum is None else out


def split_sessions_hashed(sessions: DataFrame, test: float = 0.2, val: float = 0.1, seed: int = 42) -> DataFrame:
    """Split by a per-session hash alone: no ranking, no shuffle beyond distinct.

    u = xxhash64(seed, id) mapped to [0, 1); test when u < test, validation
    when u < test + (1 - test) val, else train.  A session's split depends
    only on its id and the seed.
    """
    h = F.xxhash64(F.lit(seed), F.col("sessionID"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    cut_val = test + (1.0 - test) * val
    split = F.when(u < test, F.lit("test")).when(u < cut_val, F.lit("validation")).otherwise(F.lit("train"))
    return sessions.select("sessionID").distinct().withColumn("split", split)


def split_balance(splits: DataFrame, point_rows: DataFrame) -> DataFrame:
    """Sessions and event rows per (split, stratum)."""
    events = point_rows.dropDuplicates(["seq"]).groupBy("sessionID").agg(F.count(F.lit(1)).alias("_rows"))
    j = splits.join(events, "sessionID", "left")
    return j.groupBy("split", "scenario_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"))
