"""Per-session telemetry features: lags, deltas, geometry and latency.

Semantics (per monitoring point, per session, rows in ``seq`` order):

* the previous row is the prior row of the same session at the same point;
* change flags are 1 when a value differs from the previous row, and 1 on a
  session's first row;
* the eight register and pointer deltas are exact signed differences,
  computed in decimal so uint64 values never pass through a float, and 0 on
  the first row;
* ``stack_depth`` is the session's first stack pointer minus the current one;
* ``prev_x``/``prev_y`` fall back to the row's own value, so ``delta_x`` is 0
  on the first row and after a row without a position;
* ``distance_from_session_start`` measures from the first logged position;
* ``sibling_count`` counts the other rows of the session with the same
  parent command (it looks ahead, so it is a batch-only feature).

Skew.  One soak session may hold a large share of all rows, and a window
partitioned by session would send it to a single task.  Rows are therefore
grouped by (point, session, chunk) with chunk = seq div ``chunk_span``; the
window runs inside each chunk, and the values that cross a chunk border (the
previous chunk's last row, the session's first values, counts of parents
that cross a border) come from a small per-chunk summary that is joined back on the same key.  The
rows are shuffled once by (point, session, chunk).  The summary is aggregated
while the rows are read again, before anything is shuffled; only the parents'
counts need a shuffle of their own, of five short columns.

Memory.  Rows go to as many tasks as their number needs, ``ROWS_PER_TASK`` each.
A chunk holds no more rows than a few tasks' shares, so neither a larger table
nor a soak session makes a task large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionwatch.functions import columns as C
from sessionwatch.schemas import CHANGE_FLAGS, DELTA_NAMES, POINT_TAGS, REGISTERS

DEFAULT_CHUNK_SPAN = 1 << 16
ROWS_PER_TASK = 50_000
KEY = ["point", "sessionID", "chunk"]
_REGS = list(DELTA_NAMES)  # the eight captured values, pointers first

# Feature columns each point outputs, in order.
COMMON_HEAD = ["seq", "sessionID", "current_id", "call_depth", "sibling_count", *CHANGE_FLAGS,
               "registers_changed"]
GEOMETRY = ["prev_x", "prev_y", "delta_x", "delta_y", "distance_from_session_start",
            "distance_from_origin", "distance_from_x_boundary", "distance_from_y_boundary",
            "direction_cos", "direction_sin"]
DELTAS = ["IP_delta", "SP_delta", "FP_delta", "stack_depth", "rax_delta", "rbx_delta", "rcx_delta",
          "rdx_delta", "rsi_delta"]
POINT_COLUMNS = {
    1: COMMON_HEAD + ["x", "y", "distance", "direction"] + DELTAS + GEOMETRY + ["response_time_log"],
    2: COMMON_HEAD + ["obstructed", "in_boundary", "x", "y", "distance", "direction", "distance_moved"]
       + DELTAS + GEOMETRY + ["response_time_log", "distance_error", "distance_error_absolute",
                              "distance_error_ratio"],
    3: COMMON_HEAD + ["x", "y", "distance", "direction"] + DELTAS + GEOMETRY,
}
FEATURE_TABLE_COLUMNS = list(dict.fromkeys(POINT_COLUMNS[2] + POINT_COLUMNS[1] + POINT_COLUMNS[3]))
INTEGER_FEATURES = {"current_id", "call_depth", "sibling_count", *CHANGE_FLAGS, "registers_changed",
                    "obstructed", "in_boundary"}
FEATURE_TYPES = {c: ("bigint" if c in ("seq", "call_depth") else "int" if c in INTEGER_FEATURES
                     else "string" if c == "sessionID" else "double") for c in FEATURE_TABLE_COLUMNS}


def telemetry_rows(telemetry: DataFrame, points=(1, 2, 3), finite_distance: bool = True) -> DataFrame:
    """The columns the features need, for the chosen points, with ``point``.

    The point filter compares the logged tag, so it reaches the Parquet scan.
    Non-finite distances become null unless ``finite_distance`` is False.
    """
    tags = [POINT_TAGS[p] for p in points]
    df = telemetry.where(F.col("current_function").isin(tags))
    distance = C.finite_or_null("distance") if finite_distance else F.col("distance")
    return df.select(
        C.point_of().alias("point"), "seq", "sessionID", "parent_id", "current_id", "call_depth",
        "x", "y", distance.alias("distance"), "direction", "distance_moved", *_REGS, "outcome",
        "response_time")


def _prev(name: str) -> str:
    return f"_p_{name}"


def with_previous(rows: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Deduplicated rows with their session's previous row and first values.

    Adds ``has_prev``, ``prev_<c>`` for x, y and the eight registers and
    pointers (exact decimals), ``start_x``/``start_y`` (first logged
    position), ``first_sp`` and the sibling count ``siblings`` (rows of the
    session with the same parent, the row included).
    """
    lagged = ["x", "y", *_REGS]
    chunked = rows.withColumn("chunk", F.floor(F.col("seq") / F.lit(chunk_span)).cast("long"))
    tasks = rows.count() // ROWS_PER_TASK + 1
    df = chunked.repartition(tasks, *KEY).dropDuplicates([*KEY, "seq"])

    # Inside each chunk: the previous row, the row's position, and how many
    # rows share its parent.
    w = Window.partitionBy(*KEY).orderBy("seq")
    inner = df.select("*", F.count(F.lit(1)).over(Window.partitionBy(*KEY, "parent_id")).alias("_here"))
    inner = inner.select("*", F.row_number().over(w).alias("_rn"),
                         *[F.lag(c).over(w).alias(_prev(c)) for c in lagged])

    # The chunk's last row, first logged position and first stack pointer.
    # Each value is picked on its own: plain values are aggregated by hash,
    # structs only after a sort of all rows.
    xy_seq = F.when(F.col("x").isNotNull() & F.col("y").isNotNull(), F.col("seq"))
    ends = chunked.groupBy(*KEY).agg(
        *[F.max_by(c, "seq").alias(c) for c in lagged],
        F.min_by("x", xy_seq).alias("_x"), F.min_by("y", xy_seq).alias("_y"), F.min(xy_seq).alias("_xy_seq"),
        F.min_by("stack_pointer", "seq").alias("_first_sp"))
    ends = ends.select(*KEY, F.struct(*lagged).alias("_last"), "_first_sp",
                       F.when(F.col("_xy_seq").isNotNull(), F.struct(F.col("_x").alias("x"), F.col("_y").alias("y")))
                       .alias("_first_xy"))
    # A parent's rows in the session's other chunks.  Only parents that cross
    # a chunk border have any, so only those travel with a chunk's summary.
    per_parent = (chunked.where(F.col("parent_id").isNotNull()).select(*KEY, "parent_id", "seq")
                         .repartition(tasks, *KEY).distinct()
                         .groupBy(*KEY, "parent_id").agg(F.count(F.lit(1)).alias("_n")))
    elsewhere = F.sum("_n").over(Window.partitionBy("point", "sessionID", "parent_id")) - F.col("_n")
    crossing = (per_parent.withColumn("_elsewhere", elsewhere).where(F.col("_elsewhere") > 0).groupBy(*KEY)
                          .agg(F.map_from_entries(F.collect_list(F.struct("parent_id", "_elsewhere"))).alias("_parents")))
    summary = ends.join(crossing, KEY, "left")
    wc = Window.partitionBy("point", "sessionID").orderBy("chunk")
    whole = wc.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    carry = summary.select(
        *KEY,
        F.lag("_last").over(wc).alias("_carry"),
        F.first("_first_xy", ignorenulls=True).over(whole).alias("_start"),
        F.first("_first_sp").over(whole).alias("first_sp"),
        "_parents")

    j = inner.join(carry, KEY)
    first_in_chunk = F.col("_rn") == 1
    prevs = [F.when(first_in_chunk, F.col(f"_carry.{c}")).otherwise(F.col(_prev(c))).alias(f"prev_{c}")
             for c in lagged]
    return j.select(
        *[c for c in rows.columns], "chunk",
        (~first_in_chunk | F.col("_carry").isNotNull()).alias("has_prev"),
        *prevs,
        F.col("_start.x").alias("start_x"), F.col("_start.y").alias("start_y"), "first_sp",
        (F.col("_here") + F.coalesce(F.try_element_at("_parents", "parent_id"), F.lit(0))).alias("siblings"))


def session_features(rows: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """All feature columns for every deduplicated row of ``rows``.

    ``rows`` comes from :func:`telemetry_rows`.  Rows sharing ``seq`` are
    copies of one event and count once.  Output: one row per (point, seq)
    with ``point`` and every column any point reports.
    """
    return features_from_previous(with_previous(rows, chunk_span))


def features_from_previous(j: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The feature projection over rows that carry their previous-row values.

    Shared by the batch engine (:func:`with_previous`) and the streaming
    state function, so both compute every feature with the same expressions.
    """
    has_prev = F.col("has_prev")

    def prev(c: str) -> Column:
        return F.col(f"prev_{c}")

    out = [F.col("point"), F.col("seq"), F.col("sessionID"), F.col("current_id"), F.col("call_depth")]
    out.append(F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.col("siblings") - 1)
               .cast("int").alias("sibling_count"))
    flags = {}
    for reg, flag_name in zip(["instruction_pointer", *REGISTERS], CHANGE_FLAGS):
        flags[flag_name] = F.when(has_prev & prev(reg).eqNullSafe(F.col(reg)), F.lit(0)).otherwise(F.lit(1))
        out.append(flags[flag_name].alias(flag_name))
    out.append(sum(flags[f"{r}_changed"] for r in REGISTERS).cast("int").alias("registers_changed"))
    out.append(C.outcome_code().cast("int").alias("obstructed"))
    out.append(C.in_arena().alias("in_boundary"))
    out += [F.col(c) for c in ("x", "y", "distance", "direction", "distance_moved")]
    for reg in _REGS:
        delta = F.when(has_prev, (F.col(reg) - prev(reg)).cast("double")).otherwise(F.lit(0.0))
        out.append(delta.alias(DELTA_NAMES[reg]))
    out.append((F.col("first_sp") - F.col("stack_pointer")).cast("double").alias("stack_depth"))
    prev_x = F.coalesce(prev("x"), F.col("x"))
    prev_y = F.coalesce(prev("y"), F.col("y"))
    out += [prev_x.alias("prev_x"), prev_y.alias("prev_y"),
            (F.col("x") - prev_x).alias("delta_x"), (F.col("y") - prev_y).alias("delta_y")]
    dx = F.col("x") - F.col("start_x")
    dy = F.col("y") - F.col("start_y")
    out.append(F.sqrt(dx * dx + dy * dy).alias("distance_from_session_start"))
    out.append(F.sqrt(F.col("x") * F.col("x") + F.col("y") * F.col("y")).alias("distance_from_origin"))
    out.append(C.boundary_distance("x").alias("distance_from_x_boundary"))
    out.append(C.boundary_distance("y").alias("distance_from_y_boundary"))
    out.append(F.cos("direction").alias("direction_cos"))
    out.append(F.sin("direction").alias("direction_sin"))
    out.append(F.when(F.col("point") != 3, C.latency_log("response_time")).alias("response_time_log"))
    err = F.col("distance_moved") - F.col("distance")
    out += [err.alias("distance_error"), F.abs(err).alias("distance_error_absolute"),
            C.ratio_or_zero("distance_moved", "distance").alias("distance_error_ratio")]
    return j.select(*out, *extra)


def point_features(telemetry: DataFrame, point: int, chunk_span: int = DEFAULT_CHUNK_SPAN,
                   finite_distance: bool = True) -> DataFrame:
    """The feature table of one monitoring point, with that point's columns."""
    feats = session_features(telemetry_rows(telemetry, (point,), finite_distance), chunk_span)
    return feats.select(*POINT_COLUMNS[point])


def all_point_features(telemetry: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Features of all three points in one pass, with a ``point`` column."""
    return session_features(telemetry_rows(telemetry), chunk_span)


def training_features(features: DataFrame) -> DataFrame:
    """Add the columns detector training derives: ``absolute_delta_IP``."""
    return features.withColumn("absolute_delta_IP", F.abs("IP_delta"))
