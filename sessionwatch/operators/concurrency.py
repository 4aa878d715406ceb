"""What client and server saw of the same moves, and which sessions shared a server."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionwatch.functions.columns import at_point, event_time, is_finite
from sessionwatch.operators.ordered import ordered_total

# The logs keep six significant digits and requests travel in single precision.
RELATIVE_TOLERANCE = 0.00001
COMPARED = ["parent_id", "distance", "direction", "x", "y"]
# Widths of 1, 2, 4, ... seconds; the widest holds any two times of four-digit years.
LEVELS = 40


def _agree(name: str) -> Column:
    a, b = F.col(f"client_{name}"), F.col(f"server_{name}")
    same = a.eqNullSafe(b)  # also for NaN and infinities
    if name == "parent_id":
        return same
    near = F.abs(a - b) <= RELATIVE_TOLERANCE * F.greatest(F.abs(a), F.abs(b))
    return same | F.coalesce(is_finite(a) & is_finite(b) & near, F.lit(False))


def matched_moves(telemetry: DataFrame) -> DataFrame:
    """Every client request with the server's receipt of it, by session and command id.

    ``changed`` names the values that differ between the two.  Copies of an
    event (equal ``seq``) count once; events without a partner are left out.
    """
    def side(point: int, name: str) -> DataFrame:
        return at_point(telemetry, point).dropDuplicates(["seq"]).select(
            "sessionID", "current_id", *[F.col(c).alias(f"{name}_{c}") for c in ["seq", *COMPARED]])

    pairs = side(1, "client").join(side(3, "server"), ["sessionID", "current_id"])
    changed = F.array_compact(F.array(*[F.when(~_agree(c), F.lit(c)) for c in COMPARED]))
    both = [f"{side}_{c}" for c in COMPARED for side in ("client", "server")]
    return pairs.select("client_seq", "server_seq", "sessionID", "current_id", changed.alias("changed"), *both)


def concurrent_sessions(telemetry: DataFrame) -> DataFrame:
    """Pairs of sessions that were active on one server (log file) in a common second.

    A session is active from its first to its last server event, quiet times
    included.  Of two overlapping sessions the later one starts while the
    other is active, so starts are looked up in active times: each active time
    lies in at most two slots of the first width (a power of two) that is as
    long as itself, and each start in one slot of every width.  A long session
    thus costs no more than a short one, and no pairs are formed that can't meet.
    The events in a common time are the difference of two running totals.
    """
    server = at_point(telemetry, 3).withColumn("_at", F.unix_timestamp(event_time("timestamp")))
    seconds = (server.where(F.col("_at").isNotNull()).select("seq", "log_file", "sessionID", "_at").dropDuplicates(["seq"])
                     .groupBy("log_file", "sessionID", "_at").agg(F.count(F.lit(1)).alias("_n")))
    active = seconds.groupBy("log_file", "sessionID").agg(F.min("_at").alias("_start"), F.max("_at").alias("_end"))

    # The number of binary digits of (end - start) gives a width above it.
    level = F.when(F.col("_start") == F.col("_end"), 0).otherwise(F.length(F.bin(F.col("_end") - F.col("_start"))))
    slot = lambda at: F.expr(f"shiftright({at}, _level)")
    spans = active.withColumn("_level", level).select(
        "log_file", "_level", F.explode(F.array_distinct(F.array(slot("_start"), slot("_end")))).alias("_slot"),
        F.col("sessionID").alias("_host"), F.col("_start").alias("_from"), F.col("_end").alias("_to"))
    starts = active.withColumn("_level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn("_slot", slot("_start"))
    later = (F.col("_start") > F.col("_from")) | (F.col("sessionID") > F.col("_host"))
    pairs = (starts.join(spans, ["log_file", "_level", "_slot"])
                   .where(F.col("_start").between(F.col("_from"), F.col("_to")) & later & (F.col("sessionID") != F.col("_host")))
                   .select("log_file", F.least("sessionID", "_host").alias("session_a"),
                           F.greatest("sessionID", "_host").alias("session_b"),
                           F.col("_start").alias("_from"), F.least("_end", "_to").alias("_to")))

    # In the order of a session's seconds, a total is asked for before the common time and after it.
    key = ["log_file", "session_a", "session_b"]
    asked = F.array(*[F.struct(F.col(s).alias("sessionID"), F.col(at).alias("_at"), F.lit(turn).alias("_turn"))
                      for s in ("session_a", "session_b") for at, turn in (("_from", -1), ("_to", 1))])
    questions = pairs.select(*key, "_from", "_to", F.inline(asked)).withColumn("_n", F.lit(0).cast("long"))
    rows = seconds.withColumn("_turn", F.lit(0)).unionByName(questions, allowMissingColumns=True)
    totals = ordered_total(rows, ["log_file", "sessionID"], [F.col("_at"), F.col("_turn")], "_n", "_total")
    inside = lambda s: F.sum(F.when(F.col("sessionID") == F.col(s), F.col("_turn") * F.col("_total")))
    return (totals.where(F.col("_turn") != 0).groupBy(*key, "_from", "_to")
                  .agg(inside("session_a").alias("events_a"), inside("session_b").alias("events_b"))
                  .select(*key, F.timestamp_seconds("_from").alias("overlap_start"),
                          F.timestamp_seconds("_to").alias("overlap_end"), "events_a", "events_b"))
