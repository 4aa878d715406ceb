"""Column expressions shared by the jobs.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation.  ANSI mode is assumed on: parsing uses the
``try_`` functions and explicit patterns rather than relying on casts to
return null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionwatch.schemas import ARENA_HI, ARENA_LO, BENIGN_CLASSES, POINT_TAGS

INF = float("inf")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def point_of(current_function="current_function") -> Column:
    """Monitoring point number (1, 2, 3) from its logged tag; null if unknown."""
    c = col(current_function)
    expr = None
    for point, tag in POINT_TAGS.items():
        expr = (F.when(c == tag, F.lit(point)) if expr is None
                else expr.when(c == tag, F.lit(point)))
    return expr.cast("int")


def at_point(df, point: int):
    """Rows of one monitoring point; the tag comparison reaches the Parquet scan."""
    return df.where(F.col("current_function") == POINT_TAGS[point])


def is_finite(c) -> Column:
    """True for a non-null value that is neither NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    """The value when finite, else null (NaN and infinities become null)."""
    c = col(c)
    return F.when(is_finite(c), c)


def nan_to_null(c) -> Column:
    c = col(c)
    return F.when(~F.isnan(c), c)


# A latency field is '<digits>ns' and nothing else ('\z' ends the input, so a
# trailing newline does not slip through).
LATENCY_PATTERN = r"^[0-9]+ns\z"


def latency_ns(c="response_time") -> Column:
    """Latency in nanoseconds from '<digits>ns'; null when it does not parse
    or does not fit a signed 64-bit integer."""
    c = col(c)
    digits = F.regexp_extract(c, r"^([0-9]+)ns\z", 1)
    return F.when(c.rlike(LATENCY_PATTERN), digits.try_cast("long"))


def latency_log(c="response_time") -> Column:
    """ln(1 + latency_ns)."""
    return F.log1p(latency_ns(c).cast("double"))


EVENT_TIME_FORMAT = "yyyyMMdd-HHmmss"


def event_time(c="timestamp") -> Column:
    """Local wall-clock event time from 'yyyyMMdd-HHmmss'; null if malformed."""
    c = col(c)
    return F.when(c.rlike(r"^[0-9]{8}-[0-9]{6}\z"),
                  F.try_to_timestamp(c, F.lit(EVENT_TIME_FORMAT)))


def session_start(c="sessionID") -> Column:
    """Session start from an id 'CLI-yyyyMMdd-HHmmss'; null if it does not match."""
    c = col(c)
    stamp = F.regexp_extract(c, r"^CLI-([0-9]{8}-[0-9]{6})\z", 1)
    return F.when(c.rlike(r"^CLI-[0-9]{8}-[0-9]{6}\z"),
                  F.try_to_timestamp(stamp, F.lit(EVENT_TIME_FORMAT)))


def scenario_parts(filename="filename") -> tuple[Column, Column]:
    """(scenarioType, file) from a session-map file name.

    Backslashes become slashes; the class is the text before the first slash
    and the file the rest.  Without a slash the class is the whole name and
    the file is null.  No trimming or case folding.
    """
    parts = F.split(F.replace(col(filename), F.lit("\\"), F.lit("/")), "/", 2)
    return F.get(parts, 0), F.get(parts, 1)


def true_anomaly(scenario_type="scenarioType", benign=BENIGN_CLASSES) -> Column:
    """0 for benign classes, 1 for anything else, unknown and null included."""
    return F.when(col(scenario_type).isin(list(benign)), F.lit(0)).otherwise(F.lit(1))


def flag(score, threshold) -> Column:
    """1 when the score is strictly above the threshold; NaN and null give 0."""
    s = col(score)
    t = threshold if isinstance(threshold, Column) else F.lit(threshold)
    return F.when(s.isNotNull() & ~F.isnan(s) & (s > t), F.lit(1)).otherwise(F.lit(0))


def in_arena(x="x", y="y", lo=ARENA_LO, hi=ARENA_HI) -> Column:
    """1 when x and y both lie in the closed range [lo, hi], else 0."""
    inside = col(x).between(lo, hi) & col(y).between(lo, hi)
    return F.coalesce(inside, F.lit(False)).cast("int")


def boundary_distance(c, hi=ARENA_HI) -> Column:
    """min(|v|, |hi - v|): distance to the nearer wall along one axis."""
    c = col(c)
    return F.least(F.abs(c), F.abs(F.lit(hi) - c))


def expected_outcome(distance="distance", moved="distance_moved") -> Column:
    """'obstructed' when less than requested was moved, else 'success'.

    A negative request therefore succeeds.  Null when either input is null,
    NaN or infinite.
    """
    d, m = col(distance), col(moved)
    return F.when(is_finite(d) & is_finite(m),
                  F.when(m < d, F.lit("obstructed")).otherwise(F.lit("success")))


def outcome_code(outcome="outcome") -> Column:
    """success -> 0, obstructed -> 1, anything else -> null."""
    o = col(outcome)
    return F.when(o == "success", F.lit(0)).when(o == "obstructed", F.lit(1))


def ratio_or_zero(num, den) -> Column:
    """num / den as double; 0 when the denominator is 0, null when either is null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))
