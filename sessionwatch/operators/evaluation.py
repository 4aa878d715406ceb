"""Detection-quality evaluation: labels, joins, confusion counts and metrics.

Labels are per session (from the scenario script a session loaded) while
metrics are per command, so a normal move inside a hostile session counts as
a positive.  A session that loaded two scripts has two map rows and its
scores are counted once per row, exactly as an inner join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionwatch.functions.columns import (
    event_time, flag, is_finite, ratio_or_zero, scenario_parts, session_start, true_anomaly,
)
from sessionwatch.operators.commands import running_total
from sessionwatch.operators.ordered import exact_quantiles, null_safe_join, ordered_index, ordered_total
from sessionwatch.schemas import BENIGN_CLASSES

SCORE_COLUMNS = ["model", "sessionID", "command_id", "distance", "direction", "anomalyScore", "isAnomaly"]


def session_labels(session_map: DataFrame, benign=BENIGN_CLASSES) -> DataFrame:
    """One row per map row: sessionID, scenarioType, file, true_anomaly."""
    scenario, file = scenario_parts("filename")
    return (session_map
            .select("sessionID", scenario.alias("scenarioType"), file.alias("file"))
            .withColumn("true_anomaly", true_anomaly("scenarioType", benign)))


def distinct_scores(scores: DataFrame) -> DataFrame:
    """Score rows identical in every column count once."""
    return scores.select(*SCORE_COLUMNS).distinct()


def labelled_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Pair each distinct score row with every label row of its session.

    Inner join on sessionID: unmapped sessions and unscored map rows drop
    out, and a session with k map rows yields k rows per score.  The join is
    left to adaptive execution: it becomes a broadcast once the label side is
    measured small, and a hot session is split by the skew-join rule.
    """
    return (distinct_scores(scores)
            .join(labels.select("sessionID", "scenarioType", "file", "true_anomaly"), "sessionID", "inner")
            .select(*SCORE_COLUMNS, "scenarioType", "file", "true_anomaly"))


def _finite_score() -> Column:
    return F.when(is_finite("anomalyScore"), F.col("anomalyScore"))


def _flagged() -> Column:
    return F.coalesce((F.col("isAnomaly") == 1).cast("int"), F.lit(0))


def scenario_summary(labelled: DataFrame, group_cols=("model", "scenarioType")) -> DataFrame:
    """Commands, mean and sample deviation of finite scores, percent flagged."""
    return labelled.groupBy(*group_cols).agg(
        F.count("command_id").alias("commands"),
        F.avg(_finite_score()).alias("mean_score"),
        F.stddev_samp(_finite_score()).alias("std_score"),
        (F.avg(_flagged().cast("double")) * 100.0).alias("anomaly_rate"))


MOMENTS_SCHEMA = ("model int, scenarioType string, commands long, rows long, flagged long, "
                  "finite long, mean double, squares double")


def scenario_moments(labelled: DataFrame) -> DataFrame:
    """What ``scenario_summary`` needs of a part of the scores, so that parts can be merged."""
    score = _finite_score()
    return labelled.groupBy("model", "scenarioType").agg(
        F.count("command_id").alias("commands"), F.count(F.lit(1)).alias("rows"),
        F.sum(_flagged().cast("long")).alias("flagged"), F.count(score).alias("finite"),
        F.avg(score).alias("mean"), (F.var_pop(score) * F.count(score)).alias("squares"))


def merged_moments(parts: DataFrame) -> DataFrame:
    """One row of moments for each model and class; squares are taken around the common mean."""
    group = Window.partitionBy("model", "scenarioType")
    common = F.sum(F.col("finite") * F.col("mean")).over(group) / F.nullif(F.sum("finite").over(group), F.lit(0))
    away = F.col("mean") - F.col("_common")
    return parts.withColumn("_common", common).groupBy("model", "scenarioType").agg(
        *[F.sum(c).alias(c) for c in ("commands", "rows", "flagged", "finite")], F.max("_common").alias("mean"),
        F.sum(F.col("squares") + F.col("finite") * away * away).alias("squares"))


def summary_of_moments(moments: DataFrame) -> DataFrame:
    """The columns of ``scenario_summary``."""
    deviation = F.when(F.col("finite") > 1, F.sqrt(F.col("squares") / (F.col("finite") - 1)))
    return moments.select("model", "scenarioType", "commands", F.col("mean").alias("mean_score"),
                          deviation.alias("std_score"), (F.col("flagged") / F.col("rows") * 100.0).alias("anomaly_rate"))


def confusion_counts(labelled: DataFrame, group_cols=("model",)) -> DataFrame:
    """tn, fp, fn, tp per group; a null verdict predicts 0."""
    truth, pred = F.col("true_anomaly"), _flagged()
    return labelled.groupBy(*group_cols).agg(
        F.count_if((truth == 0) & (pred == 0)).alias("tn"),
        F.count_if((truth == 0) & (pred == 1)).alias("fp"),
        F.count_if((truth == 1) & (pred == 0)).alias("fn"),
        F.count_if((truth == 1) & (pred == 1)).alias("tp"))


def metrics_from_counts(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1; each 0 on a zero denominator."""
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    return (counts
            .withColumn("precision", ratio_or_zero(tp, tp + fp))
            .withColumn("recall", ratio_or_zero(tp, tp + fn))
            .withColumn("f1", ratio_or_zero(2 * tp, 2 * tp + fp + fn)))


def recall_by_scenario(labelled: DataFrame) -> DataFrame:
    positives = F.count_if(F.col("true_anomaly") == 1)
    detected = F.count_if((F.col("true_anomaly") == 1) & (_flagged() == 1))
    return (labelled.groupBy("model", "scenarioType")
            .agg(positives.alias("positives"), detected.alias("detected"))
            .withColumn("recall", ratio_or_zero("detected", "positives")))


def evaluation_report(labelled: DataFrame) -> DataFrame:
    """Per (model, class) summary and recall, with the model's overall metrics."""
    truth, pred = F.col("true_anomaly"), _flagged()
    per_class = labelled.groupBy("model", "scenarioType").agg(
        F.count(F.lit(1)).alias("commands"),
        F.avg(_finite_score()).alias("mean_score"),
        F.stddev_samp(_finite_score()).alias("std_score"),
        (F.avg(pred.cast("double")) * 100.0).alias("anomaly_rate"),
        F.count_if((truth == 0) & (pred == 0)).alias("tn"),
        F.count_if((truth == 0) & (pred == 1)).alias("fp"),
        F.count_if((truth == 1) & (pred == 0)).alias("fn"),
        F.count_if((truth == 1) & (pred == 1)).alias("tp"))
    per_class = per_class.withColumn("class_recall", ratio_or_zero("tp", F.col("tp") + F.col("fn")))
    # Model totals are sums of the class rows: a window over a handful of
    # rows per model, not a second pass over the scores.
    by_model = Window.partitionBy("model")
    totals = per_class.select(
        "model", "scenarioType", "commands", "mean_score", "std_score", "anomaly_rate", "class_recall",
        *[F.sum(c).over(by_model).alias(c) for c in ("tn", "fp", "fn", "tp")])
    return metrics_from_counts(totals)


def score_summary(scores: DataFrame) -> DataFrame:
    s = distinct_scores(scores)
    return s.groupBy("model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~is_finite("anomalyScore") & F.col("anomalyScore").isNotNull()).alias("nonfinite"),
        F.min(_finite_score()).alias("min_score"),
        F.max(_finite_score()).alias("max_score"),
        F.avg(_finite_score()).alias("mean_score"),
        (F.avg(_flagged().cast("double")) * 100.0).alias("flagged_pct"))


def ranked_scores(scores: DataFrame, k: int = 20, worst: bool = True) -> DataFrame:
    """The k highest (worst=True) or lowest scoring distinct rows per model.

    Highest first puts +infinity above every finite score and NaN below all;
    lowest first puts NaN after everything.  Ties: sessionID, command_id.
    ``row_number() <= k`` lets Spark keep k rows per model in every map task
    before the shuffle, so a model with a third of all rows costs no more.
    """
    s = distinct_scores(scores)
    score = F.col("anomalyScore")
    if worst:
        order = [F.isnan(score).asc(), score.desc(), F.col("sessionID").asc(), F.col("command_id").asc()]
    else:
        order = [score.asc(), F.col("sessionID").asc(), F.col("command_id").asc()]
    w = Window.partitionBy("model").orderBy(*order)
    return (s.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("model", F.col("rank").cast("int"), "sessionID", "command_id", "distance",
                    "direction", "anomalyScore", "isAnomaly"))


def reflag_scores(scores: DataFrame, meta: DataFrame) -> DataFrame:
    """Re-flag distinct scores with each model's stored threshold."""
    s = distinct_scores(scores).join(meta.select("model", "threshold"), "model", "inner")
    new_flag = flag("anomalyScore", F.col("threshold"))
    return (s.withColumn("new_flag", new_flag)
            .withColumn("changed", (F.col("new_flag") != F.coalesce(F.col("isAnomaly"), F.lit(0))).cast("int"))
            .select("model", "sessionID", "command_id", "anomalyScore", "threshold", "isAnomaly",
                    "new_flag", "changed"))


def roc_auc(labelled: DataFrame) -> DataFrame:
    """Per model ROC AUC by the rank-sum identity, ties counting one half.

    AUC = (sum of positive ranks - P (P + 1) / 2) / (P N), with tied scores
    sharing their average rank.  Ranks come from the distributed ordering,
    so no pair of rows is ever formed.
    """
    rows = labelled.where(~F.isnan("anomalyScore") & F.col("anomalyScore").isNotNull()).select(
        "model", "anomalyScore", "true_anomaly")
    ties = rows.groupBy("model", "anomalyScore").agg(
        F.count(F.lit(1)).alias("_c"), F.count_if(F.col("true_anomaly") == 1).alias("_p"))
    return rank_auc(ties, ["model"], "anomalyScore")


def rank_auc(ties: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Per group positives, negatives and AUC, from the rows (``_c``) and positive rows (``_p``) at each value."""
    ties = ordered_total(ties, group_cols, [F.col(value)], "_c", "_end")
    avg_rank = F.col("_end") - (F.col("_c") - 1) / 2.0
    per_group = ties.groupBy(*group_cols).agg(
        F.sum(F.col("_p") * avg_rank).alias("_rank_sum"),
        F.sum("_p").alias("positives"),
        (F.sum("_c") - F.sum("_p")).alias("negatives"))
    p, n = F.col("positives").cast("double"), F.col("negatives").cast("double")
    auc = F.when((p > 0) & (n > 0), (F.col("_rank_sum") - p * (p + 1) / 2.0) / (p * n))
    return per_group.select(*group_cols, p.cast("long").alias("positives"), n.cast("long").alias("negatives"),
                            auc.alias("auc"))


def benign_score_threshold(labelled: DataFrame, q: float = 0.95) -> DataFrame:
    """Per model, the exact q-quantile of finite scores of benign sessions.

    A score row joined to several benign map rows counts once.
    """
    benign = (labelled.where((F.col("true_anomaly") == 0) & is_finite("anomalyScore"))
              .select(*SCORE_COLUMNS).distinct())
    models = labelled.select("model").distinct()
    qs = exact_quantiles(benign, ["model"], "anomalyScore", {"threshold": q}, count_name="rows")
    rated = (benign.join(qs.select("model", "threshold"), "model")
             .groupBy("model").agg(
                 (F.avg((F.col("anomalyScore") > F.col("threshold")).cast("double")) * 100.0).alias("flagged_pct")))
    out = models.join(qs, "model", "left").join(rated, "model", "left")
    return out.select("model", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
                      "threshold", "flagged_pct")


def approx_score_quantiles(labelled: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based percentiles per (model, class); mergeable, bounded memory."""
    s = labelled.where(is_finite("anomalyScore"))
    pct = F.percentile_approx("anomalyScore", [0.5, 0.9, 0.95, 0.99], accuracy)
    return (s.groupBy("model", "scenarioType")
            .agg(F.count(F.lit(1)).alias("rows"), pct.alias("_p"))
            .select("model", "scenarioType", "rows",
                    *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p90", "p95", "p99"])]))


def session_risk(scores: DataFrame) -> DataFrame:
    """Per (model, session): commands, flagged, share, max score, and rank."""
    s = distinct_scores(scores)
    per = s.groupBy("model", "sessionID").agg(
        F.count(F.lit(1)).alias("commands"),
        F.sum(_flagged()).cast("long").alias("flagged"),
        F.max(F.when(~F.isnan("anomalyScore"), F.col("anomalyScore"))).alias("max_score"))
    per = per.withColumn("flagged_share", F.col("flagged") / F.col("commands"))
    ranked = ordered_index(per, ["model"], [F.col("flagged_share").desc(), F.col("max_score").desc_nulls_last(),
                                            F.col("sessionID").asc()], name="rank")
    return ranked.select("model", "sessionID", "commands", "flagged", "flagged_share", "max_score",
                         F.col("rank").cast("int"))


def daily_flag_rate(scores: DataFrame) -> DataFrame:
    """Per model and day of session start: sessions, commands, percent flagged, mean score."""
    day = F.try_to_timestamp(F.regexp_extract("sessionID", r"^CLI-([0-9]{8})-[0-9]{6}\z", 1),
                             F.lit("yyyyMMdd")).cast("date")
    s = (distinct_scores(scores).where(F.col("sessionID").rlike(r"^CLI-[0-9]{8}-[0-9]{6}\z"))
         .withColumn("day", day).where(F.col("day").isNotNull()))
    return s.groupBy("model", "day").agg(
        F.count_distinct("sessionID").alias("sessions"),
        F.count(F.lit(1)).alias("commands"),
        (F.avg(_flagged().cast("double")) * 100.0).alias("flagged_pct"),
        F.avg(_finite_score()).alias("mean_score"))


def map_fanout_sessions(session_map: DataFrame, scores: DataFrame) -> DataFrame:
    """Sessions with two or more map rows, and how many extra joined rows they add."""
    per = (session_map.withColumn("scenarioType", scenario_parts("filename")[0])
           .groupBy("sessionID").agg(
               F.count(F.lit(1)).alias("map_rows"),
               F.array_sort(F.collect_set("filename")).alias("files"),
               F.array_sort(F.collect_set("scenarioType")).alias("classes"))
           .where(F.col("map_rows") >= 2))
    scored = distinct_scores(scores).groupBy("sessionID").agg(F.count(F.lit(1)).alias("scored_rows"))
    out = per.join(scored, "sessionID", "left").withColumn(
        "scored_rows", F.coalesce("scored_rows", F.lit(0)).cast("long"))
    return out.select("sessionID", "map_rows", "files", "classes", "scored_rows",
                      (F.col("scored_rows") * (F.col("map_rows") - 1)).alias("extra_joined"))


def unlabelled_sessions(telemetry: DataFrame, scores: DataFrame, session_map: DataFrame) -> DataFrame:
    tel = telemetry.select("sessionID").distinct().withColumn("in_telemetry", F.lit(True))
    sc = scores.select("sessionID").distinct().withColumn("in_scores", F.lit(True))
    mp = session_map.groupBy("sessionID").agg(
        F.count(F.lit(1)).alias("map_rows"),
        F.count("filename").alias("_named"))
    allids = (tel.join(sc, "sessionID", "full").join(mp, "sessionID", "full")
              .select("sessionID",
                      F.coalesce("in_telemetry", F.lit(False)).alias("in_telemetry"),
                      F.coalesce("in_scores", F.lit(False)).alias("in_scores"),
                      F.coalesce("map_rows", F.lit(0)).cast("long").alias("map_rows"),
                      F.coalesce("_named", F.lit(0)).alias("_named")))
    logged = F.col("in_telemetry") | F.col("in_scores")
    problem = (F.when(logged & (F.col("map_rows") == 0), F.lit("no_map_row"))
               .when(logged & (F.col("map_rows") > 0) & (F.col("_named") == 0), F.lit("null_filename"))
               .when(~logged & (F.col("map_rows") > 0), F.lit("never_logged")))
    return (allids.withColumn("problem", problem).where(F.col("problem").isNotNull())
            .select("sessionID", "problem", "in_telemetry", "in_scores", "map_rows"))


def score_coverage(scores: DataFrame, point2_moves: DataFrame) -> DataFrame:
    """Scored vs. logged after-call moves per (model, session).

    ``point2_moves`` holds distinct (sessionID, current_id) of point-2 rows.
    """
    scored = scores.select("model", "sessionID", "command_id").distinct()
    moves = point2_moves.select("sessionID", F.col("current_id").alias("command_id")).distinct()
    session_moves = moves.groupBy("sessionID").agg(F.count(F.lit(1)).alias("moves"))
    matched = (scored.join(moves.withColumn("_m", F.lit(1)), ["sessionID", "command_id"], "left")
               .groupBy("model", "sessionID").agg(
                   F.count(F.lit(1)).alias("scored"),
                   F.count("_m").alias("matched")))
    out = matched.join(session_moves, "sessionID", "left").withColumn(
        "moves", F.coalesce("moves", F.lit(0)).cast("long"))
    return out.select("model", "sessionID", "scored", "moves", "matched",
                      (F.col("moves") - F.col("matched")).alias("unscored"),
                      (F.col("scored") - F.col("matched")).alias("orphan_scores"))


def apply_thresholds(meta: DataFrame, thresholds: DataFrame, q: float = 0.95) -> DataFrame:
    """Merge per-model thresholds into detector meta rows (non-null ones only)."""
    t = thresholds.where(F.col("threshold").isNotNull()).select("model", F.col("threshold").alias("_new"))
    out = meta.join(t, "model", "left")
    new_threshold = F.coalesce("_new", "threshold")
    return out.select(
        "model", "point", new_threshold.alias("threshold"),
        F.when(F.col("_new").isNotNull(), F.lit(float(q))).otherwise(F.col("quantile")).alias("quantile"),
        "seed", "best_epoch",
        F.coalesce(~new_threshold.eqNullSafe(F.col("threshold")), F.lit(False)).alias("changed"))


def threshold_sweep(labelled: DataFrame) -> DataFrame:
    """Precision and recall per model if each distinct finite score were the threshold.

    A row is flagged when its score is strictly above the threshold.  Distinct
    scores are ranked from the top with the distributed ordering, and the
    positives and negatives above each threshold are chunked running totals,
    so a model holding a third of all rows is still spread over many tasks.
    """
    rows = labelled.where(is_finite("anomalyScore"))
    per_score = rows.groupBy("model", F.col("anomalyScore").alias("threshold")).agg(
        F.count_if(F.col("true_anomaly") == 1).alias("_p"),
        F.count_if(F.col("true_anomaly") == 0).alias("_n"))
    ranked = ordered_index(per_score, ["model"], [F.col("threshold").desc()], name="_pos")
    ranked = ranked.withColumn("_g", F.col("model").cast("string"))
    cum = running_total(running_total(ranked, "_g", "_pos", "_p", "_cp"), "_g", "_pos", "_n", "_cn")
    totals = per_score.groupBy("model").agg(F.sum("_p").alias("_tp_all"))
    out = cum.join(totals, "model").select(
        "model", "threshold",
        (F.col("_cp") - F.col("_p")).cast("long").alias("tp"),
        (F.col("_cn") - F.col("_n")).cast("long").alias("fp"),
        F.col("_tp_all").cast("long").alias("positives"))
    return (out.withColumn("flagged", F.col("tp") + F.col("fp"))
            .withColumn("precision", ratio_or_zero("tp", "flagged"))
            .withColumn("recall", ratio_or_zero("tp", "positives"))
            .select("model", "threshold", "flagged", "tp", "fp", "precision", "recall"))


def detector_drift(labelled: DataFrame, meta: DataFrame) -> DataFrame:
    """Per model and week of session start, benign score levels against the threshold.

    A detector is calibrated so that about 5% of benign commands score above
    its threshold.  Per (model, week) this reports benign sessions and
    commands, the mean finite score, the stored threshold, the mean as a
    multiple of the threshold and the percent of benign commands above it;
    a rise in either is drift.  A score row joined to several benign map rows
    counts once; sessions whose id carries no start time are left out.  Two
    aggregations over the scores and a join with one meta row per model.
    """
    week = F.date_trunc("week", session_start("sessionID")).cast("date")
    benign = (labelled.where(F.col("true_anomaly") == 0).select(*SCORE_COLUMNS).distinct()
              .withColumn("week", week).where(F.col("week").isNotNull()))
    thresholds = meta.groupBy("model").agg(F.max("threshold").alias("threshold"))
    rows = benign.join(thresholds, "model", "left")
    above = flag("anomalyScore", F.col("threshold")).cast("double")
    per = rows.groupBy("model", "week").agg(
        F.count_distinct("sessionID").alias("sessions"),
        F.count(F.lit(1)).alias("commands"),
        F.avg(_finite_score()).alias("mean_score"),
        F.max("threshold").alias("threshold"),
        (F.avg(F.when(F.col("threshold").isNotNull(), above)) * 100.0).alias("above_threshold_pct"))
    ratio = F.when(F.col("threshold") > 0, F.col("mean_score") / F.col("threshold"))
    return per.select("model", "week", "sessions", "commands", "mean_score", "threshold",
                      ratio.alias("mean_to_threshold"), "above_threshold_pct")


__all__ = [
    "session_labels", "distinct_scores", "labelled_scores", "scenario_summary", "confusion_counts",
    "metrics_from_counts", "recall_by_scenario", "evaluation_report", "score_summary", "ranked_scores",
    "reflag_scores", "roc_auc", "benign_score_threshold", "approx_score_quantiles", "session_risk",
    "daily_flag_rate", "map_fanout_sessions", "unlabelled_sessions", "score_coverage", "apply_thresholds",
    "null_safe_join", "threshold_sweep", "detector_drift", "rank_auc",
]


def time_to_first_flag(scores: DataFrame, labels: DataFrame, moves: DataFrame) -> DataFrame:
    """Per model and hostile session, its first flagged command and how long that took.

    ``moves`` has sessionID, current_id and timestamp of after-call events.
    Commands are counted once however often they were scored.  Sessions that
    were never flagged stay in, with nulls.
    """
    keys = ["model", "sessionID"]
    hostile = labels.where(F.col("true_anomaly") == 1).select("sessionID").distinct()
    commands = (scores.join(hostile, "sessionID", "left_semi")
                .groupBy(*keys, "command_id").agg(F.max(_flagged()).alias("_flag")))
    first = commands.groupBy(*keys).agg(F.min(F.when(F.col("_flag") == 1, F.col("command_id"))).alias("first_flag_id"))
    earlier = (commands.join(first.where(F.col("first_flag_id").isNotNull()), keys)
               .groupBy(*keys).agg(F.count_if(F.col("command_id") < F.col("first_flag_id")).alias("commands_before")))
    flagged = first.select("sessionID", F.col("first_flag_id").alias("current_id")).distinct()
    times = (moves.join(flagged, ["sessionID", "current_id"], "left_semi")
             .groupBy("sessionID", F.col("current_id").alias("first_flag_id")).agg(F.min(event_time("timestamp")).alias("_at")))
    seconds = F.unix_timestamp("_at") - F.unix_timestamp(session_start("sessionID"))
    return (first.join(earlier, keys, "left").join(times, ["sessionID", "first_flag_id"], "left")
            .select("model", "sessionID", "first_flag_id", "commands_before", seconds.alias("seconds")))
