"""Data-quality audits over landed telemetry.

Telemetry is replayed by the log shippers, so rows sharing ``seq`` are
copies of one event; every audit counts an event once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionwatch.functions import columns as C
from sessionwatch.operators.features import (
    DEFAULT_CHUNK_SPAN, INTEGER_FEATURES, POINT_COLUMNS, _REGS, session_features, telemetry_rows,
    with_previous,
)
from sessionwatch.operators.ordered import exact_quantiles
from sessionwatch.schemas import POINT_TAGS

INT64_MIN = -(2 ** 63)
INT64_MAX = 2 ** 63 - 1


def dedup(telemetry: DataFrame) -> DataFrame:
    """One row per seq (replayed copies are identical)."""
    return telemetry.dropDuplicates(["seq"])


def with_point(df: DataFrame) -> DataFrame:
    return df.withColumn("point", C.point_of())


def replay_report(telemetry: DataFrame) -> DataFrame:
    """Per log file: stored rows, distinct events, replayed copies, line range."""
    per_event = telemetry.groupBy("log_file", "seq").agg(
        F.count(F.lit(1)).alias("_copies"), F.min("line_no").alias("_line"))
    return per_event.groupBy("log_file").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        (F.sum("_copies") - F.count(F.lit(1))).cast("long").alias("replayed"),
        F.min("_line").alias("first_line"),
        F.max("_line").alias("last_line"))


def outcome_counts(telemetry: DataFrame) -> DataFrame:
    ev = with_point(dedup(telemetry.select("seq", "current_function", "outcome")))
    per = ev.groupBy("point", "outcome").agg(F.count(F.lit(1)).alias("events"))
    totals = ev.groupBy("point").agg(F.count(F.lit(1)).alias("point_events"))
    return (per.join(totals, "point")
            .select("point", "outcome", C.outcome_code().cast("int").alias("obstructed_code"),
                    "events", "point_events"))


def move_outcome_audit(telemetry: DataFrame) -> DataFrame:
    ev = dedup(C.at_point(telemetry, 2).select("seq", "sessionID", "current_id", "distance",
                                             "distance_moved", "outcome"))
    expected = C.expected_outcome()
    return (ev.withColumn("expected", expected)
            .where(~F.col("outcome").eqNullSafe(F.col("expected")))
            .select("seq", "sessionID", "current_id", "distance", "distance_moved", "outcome", "expected"))


def boundary_violations(telemetry: DataFrame, lo: float = 0.0, hi: float = 100.0) -> DataFrame:
    ev = dedup(C.at_point(telemetry, 2).select("seq", "sessionID", "x", "y"))
    x, y = F.col("x"), F.col("y")
    known = x.isNotNull() & y.isNotNull()
    outside = known & ~(x.between(lo, hi) & y.between(lo, hi))
    excess = F.greatest(F.lit(0.0), F.lit(lo) - x, x - F.lit(hi), F.lit(lo) - y, y - F.lit(hi))
    per = ev.groupBy("sessionID").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(outside).alias("outside"),
        F.max(F.when(known, excess)).alias("max_excess"))
    return per.where(F.col("outside") > 0)


def session_timeline(telemetry: DataFrame) -> DataFrame:
    ev = with_point(dedup(telemetry.select("seq", "sessionID", "timestamp", "current_function")))
    ev = ev.withColumn("_t", C.event_time("timestamp"))
    per = ev.groupBy("sessionID").agg(
        F.min("_t").alias("first_event"), F.max("_t").alias("last_event"),
        F.count_if(F.col("point") == 1).alias("point1_events"),
        F.count_if(F.col("point") == 2).alias("point2_events"),
        F.count_if(F.col("point") == 3).alias("point3_events"))
    start = C.session_start("sessionID")
    return per.select(
        "sessionID", start.alias("session_start"), "first_event", "last_event",
        (F.unix_timestamp("last_event") - F.unix_timestamp("first_event")).cast("long").alias("duration_s"),
        (F.unix_timestamp("first_event") - F.unix_timestamp(start)).cast("long").alias("start_lag_s"),
        "point1_events", "point2_events", "point3_events")


def move_point_completeness(telemetry: DataFrame) -> DataFrame:
    ev = with_point(dedup(telemetry.select("seq", "sessionID", "current_id", "current_function")))
    per = ev.groupBy("sessionID", "current_id").agg(
        *[F.count_if(F.col("point") == p).alias(f"point{p}_rows") for p in (1, 2, 3)])
    missing = F.array_compact(F.array(*[F.when(F.col(f"point{p}_rows") == 0, F.lit(p)) for p in (1, 2, 3)]))
    return (per.where(~((F.col("point1_rows") == 1) & (F.col("point2_rows") == 1) & (F.col("point3_rows") == 1)))
            .withColumn("missing", missing))


def command_id_gaps(telemetry: DataFrame) -> DataFrame:
    ids = C.at_point(telemetry, 2).select("sessionID", "current_id").distinct()
    per = ids.groupBy("sessionID").agg(
        F.count("current_id").alias("moves"), F.min("current_id").alias("min_id"),
        F.max("current_id").alias("max_id"))
    span = F.col("max_id").cast("long") - F.col("min_id") + 1
    return per.select("sessionID", "moves", "min_id", "max_id", (span - F.col("moves")).alias("skipped"),
                      ((span - F.col("moves")) / span).alias("skip_share"))


def latency_events(telemetry: DataFrame) -> DataFrame:
    """Deduplicated client events (points 1 and 2) with parsed latency."""
    client = telemetry.where(F.col("current_function").isin(POINT_TAGS[1], POINT_TAGS[2]))
    ev = with_point(dedup(client.select("seq", "log_file", "timestamp", "current_function", "response_time")))
    return ev.withColumn("latency_ns", C.latency_ns("response_time"))


def latency_parse_audit(telemetry: DataFrame) -> DataFrame:
    ev = latency_events(telemetry)
    bad = F.col("latency_ns").isNull()
    return ev.groupBy("point", "log_file").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bad).alias("unparsed"),
        F.min(F.when(bad, F.col("response_time"))).alias("example"))


def _daily_latency(telemetry: DataFrame) -> DataFrame:
    ev = latency_events(telemetry).withColumn("day", C.event_time("timestamp").cast("date"))
    return ev.where(F.col("latency_ns").isNotNull() & F.col("day").isNotNull())


def latency_percentiles(telemetry: DataFrame) -> DataFrame:
    ev = _daily_latency(telemetry)
    q = exact_quantiles(ev, ["point", "day"], "latency_ns", {"p50": 0.5, "p95": 0.95, "p99": 0.99},
                        count_name="events")
    return q.select("point", "day", "events", "p50", "p95", "p99")


def approx_latency_percentiles(telemetry: DataFrame, accuracy: int = 10000) -> DataFrame:
    ev = _daily_latency(telemetry)
    pct = F.percentile_approx(F.col("latency_ns").cast("double"), [0.5, 0.95, 0.99], accuracy)
    return (ev.groupBy("point", "day").agg(F.count(F.lit(1)).alias("events"), pct.alias("_p"))
            .select("point", "day", "events", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                    F.col("_p")[2].alias("p99")))


def approx_daily_sessions(telemetry: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct sessions per (point, day) from mergeable HLL sketches.

    Sketches of 2^lg_k buckets stay within 16 KB however many sessions there are,
    and can be merged across days or points later; small cardinalities are
    held as exact coupon lists, so small counts come out exact.
    """
    ev = with_point(dedup(telemetry.select("seq", "sessionID", "timestamp", "current_function")))
    ev = ev.withColumn("day", C.event_time("timestamp").cast("date")).where(F.col("day").isNotNull())
    return ev.groupBy("point", "day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sessionID", lg_k)).alias("sessions"),
        F.count(F.lit(1)).alias("events"))


def session_size_distribution(telemetry: DataFrame) -> DataFrame:
    ev = with_point(dedup(telemetry.select("seq", "sessionID", "current_function")))
    sizes = ev.groupBy("point", "sessionID").agg(F.count(F.lit(1)).alias("events"))
    per = sizes.groupBy("point").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("events").cast("long").alias("events"),
        F.max("events").alias("max_events"),
        F.min_by("sessionID", F.struct(-F.col("events"), F.col("sessionID"))).alias("largest_session"))
    q = exact_quantiles(sizes, ["point"], "events", {"median_events": 0.5, "p99_events": 0.99})
    return (per.join(q, "point")
            .select("point", "sessions", "events", "median_events", "p99_events", "max_events",
                    "largest_session", (F.col("max_events") / F.col("events")).alias("largest_share")))


def sibling_estimate(telemetry: DataFrame) -> DataFrame:
    """Row-local sibling estimate next to the exact look-ahead count.

    The exact count is a grouped count (combined map-side) joined back on
    (point, session, parent); adaptive execution splits a hot session on the
    large side of that join.
    """
    ev = with_point(dedup(telemetry.select("seq", "sessionID", "current_function", "current_id", "parent_id")))
    counts = ev.groupBy("point", "sessionID", "parent_id").agg(F.count(F.lit(1)).alias("_n"))
    est = (F.col("current_id").cast("long") - F.col("parent_id") - 1)
    out = ev.join(counts, ["point", "sessionID", "parent_id"], "left")
    exact = F.when(F.col("parent_id").isNull(), F.lit(0)).otherwise(F.col("_n") - 1).cast("long")
    return out.select("seq", "point", "sessionID", "current_id", "parent_id", est.alias("sibling_estimate"),
                      exact.alias("sibling_count"), (exact - est).alias("gap"))


def register_delta_overflow(telemetry: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Register and pointer changes outside the signed 64-bit range."""
    rows = with_previous(telemetry_rows(telemetry), chunk_span)
    entries = []
    for reg in _REGS:
        delta = (F.col(reg) - F.col(f"prev_{reg}")).cast("decimal(21,0)")
        entries.append(F.struct(F.lit(reg).alias("register"), F.col(f"prev_{reg}").alias("previous"),
                                F.col(reg).alias("current"), delta.alias("delta")))
    exploded = rows.where(F.col("has_prev")).select(
        "seq", "sessionID", "point", F.explode(F.array(*entries)).alias("_e")).select(
        "seq", "_e.register", "sessionID", "point", "_e.previous", "_e.current", "_e.delta")
    lo = F.lit(INT64_MIN).cast("decimal(21,0)")
    hi = F.lit(INT64_MAX).cast("decimal(21,0)")
    return exploded.where((F.col("delta") < lo) | (F.col("delta") > hi))


def nonfinite_feature_audit(telemetry: DataFrame, chunk_span: int = DEFAULT_CHUNK_SPAN) -> DataFrame:
    """Missing, NaN and infinite counts of every feature column per point.

    Raw distances are kept (NaN and infinity are not nulled) for this audit.
    All three points share one feature pass and one grouped aggregate.
    """
    feats = session_features(telemetry_rows(telemetry, (1, 2, 3), finite_distance=False), chunk_span)
    all_cols = []
    for point in (1, 2, 3):
        for c in POINT_COLUMNS[point]:
            if c not in ("seq", "sessionID", "current_id") and c not in all_cols:
                all_cols.append(c)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for c in all_cols:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__n"))
        if c in INTEGER_FEATURES:
            aggs += [F.lit(0).cast("long").alias(f"{c}__nan"), F.lit(0).cast("long").alias(f"{c}__inf")]
        else:
            aggs += [F.count_if(F.isnan(c)).alias(f"{c}__nan"),
                     F.count_if(F.abs(F.col(c)) == F.lit(float("inf"))).alias(f"{c}__inf")]
    per_point = feats.groupBy("point").agg(*aggs)
    entries = [F.struct(F.lit(c).alias("feature"), F.col(f"{c}__n").alias("nulls"),
                        F.col(f"{c}__nan").alias("nans"), F.col(f"{c}__inf").alias("infinities"))
               for c in all_cols]
    long = per_point.select("point", F.col("_rows").alias("rows"), F.explode(F.array(*entries)).alias("_e"))
    owned = F.lit(False)
    for point in (1, 2, 3):
        names = [c for c in POINT_COLUMNS[point] if c not in ("seq", "sessionID", "current_id")]
        owned = owned | ((F.col("point") == point) & F.col("_e.feature").isin(names))
    return long.where(owned).select("point", "_e.feature", "rows", "_e.nulls", "_e.nans", "_e.infinities")


def scenario_feature_profile(point2_features: DataFrame, labels: DataFrame) -> DataFrame:
    classes = labels.select("sessionID", "scenarioType").distinct()
    j = point2_features.join(classes, "sessionID", "inner")
    return j.groupBy("scenarioType").agg(
        F.count(F.lit(1)).alias("events"),
        F.avg(F.col("obstructed").cast("double")).alias("obstructed_share"),
        F.avg("distance_error_absolute").alias("mean_error_abs"),
        F.avg((F.col("in_boundary") == 0).cast("double")).alias("outside_share"),
        F.avg(F.col("registers_changed").cast("double")).alias("mean_registers_changed"),
        F.avg("response_time_log").alias("mean_latency_log"))
