"""Integrity check of stored detectors, run before they are used for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionwatch.functions.columns import is_finite
from sessionwatch.operators.network import ACTIVATIONS

# Checks in the order they are reported; the first failure names the problem.
CHECKS = (
    "positions",        # positions are 0..d-1, once each
    "scaler",           # scaled rows have a mean and a non-zero finite scale
    "order",            # scaled rows precede unscaled ones
    "names",            # trimmed names are distinct
    "layers",           # layers are 1..6, once each
    "input_width",      # layer 1 takes d inputs
    "chain",            # each layer takes the previous layer's outputs
    "output_width",     # layer 6 outputs d values
    "shapes",           # weight rows of equal length, bias as long as the outputs
    "activation",       # linear or leaky_relu only
    "meta",             # exactly one meta row, with a finite threshold
)


def integrity(features: DataFrame, layers: DataFrame, meta: DataFrame, n_layers: int = 6) -> DataFrame:
    f = features.groupBy("model").agg(
        F.count(F.lit(1)).alias("d"),
        F.count_if(F.col("scaled")).alias("n_scaled"),
        F.min("position").alias("_pmin"), F.max("position").alias("_pmax"),
        F.count_distinct("position").alias("_pdistinct"),
        F.count_if(F.col("scaled") & (F.col("mean").isNull() | ~is_finite("scale") | (F.col("scale") == 0)))
        .alias("_bad_scaler"),
        F.max(F.when(F.col("scaled"), F.col("position"))).alias("_last_scaled"),
        F.min(F.when(~F.col("scaled"), F.col("position"))).alias("_first_unscaled"),
        F.count_distinct(F.trim(F.col("name"))).alias("_names"))
    w = Window.partitionBy("model").orderBy("layer")
    shaped = layers.select(
        "model", "layer", "activation",
        F.size("weights").alias("_out"),
        F.size(F.get(F.col("weights"), 0)).alias("_in"),
        F.forall("weights", lambda r: F.size(r) == F.size(F.get(F.col("weights"), 0))).alias("_rows_equal"),
        (F.size("bias") == F.size("weights")).alias("_bias_ok"))
    shaped = shaped.withColumn("_prev_out", F.lag("_out").over(w))
    lay = shaped.groupBy("model").agg(
        F.count(F.lit(1)).alias("layers"),
        F.count_distinct("layer").alias("_ldistinct"), F.min("layer").alias("_lmin"), F.max("layer").alias("_lmax"),
        F.max(F.when(F.col("layer") == 1, F.col("_in"))).alias("_in1"),
        F.count_if((F.col("layer") > 1) & ~F.col("_in").eqNullSafe(F.col("_prev_out"))).alias("_bad_chain"),
        F.max(F.when(F.col("layer") == n_layers, F.col("_out"))).alias("_out_last"),
        F.count_if(~F.col("_rows_equal") | ~F.col("_bias_ok")).alias("_bad_shapes"),
        F.count_if(~F.col("activation").isin(*ACTIVATIONS)).alias("_bad_act"))
    met = meta.groupBy("model").agg(F.count(F.lit(1)).alias("_meta_rows"),
                                    F.count_if(is_finite("threshold")).alias("_meta_finite"))
    models = (features.select("model").union(layers.select("model")).union(meta.select("model")).distinct())
    j = models.join(f, "model", "left").join(lay, "model", "left").join(met, "model", "left")
    d = F.coalesce(F.col("d"), F.lit(0))
    failed = {
        "positions": ~((d > 0) & (F.col("_pmin") == 0) & (F.col("_pmax") == d - 1) & (F.col("_pdistinct") == d)),
        "scaler": F.coalesce(F.col("_bad_scaler"), F.lit(0)) > 0,
        "order": F.coalesce(F.col("_last_scaled") > F.col("_first_unscaled"), F.lit(False)),
        "names": F.coalesce(F.col("_names"), F.lit(0)) != d,
        "layers": ~F.coalesce((F.col("layers") == n_layers) & (F.col("_ldistinct") == n_layers)
                              & (F.col("_lmin") == 1) & (F.col("_lmax") == n_layers), F.lit(False)),
        "input_width": ~F.coalesce(F.col("_in1") == d, F.lit(False)),
        "chain": F.coalesce(F.col("_bad_chain"), F.lit(0)) > 0,
        "output_width": ~F.coalesce(F.col("_out_last") == d, F.lit(False)),
        "shapes": F.coalesce(F.col("_bad_shapes"), F.lit(0)) > 0,
        "activation": F.coalesce(F.col("_bad_act"), F.lit(0)) > 0,
        "meta": ~F.coalesce((F.col("_meta_rows") == 1) & (F.col("_meta_finite") == 1), F.lit(False)),
    }
    problem = None
    for name in CHECKS:
        problem = (F.when(failed[name], F.lit(name)) if problem is None
                   else problem.when(failed[name], F.lit(name)))
    return j.select("model", d.cast("int").alias("d"),
                    F.coalesce(F.col("n_scaled"), F.lit(0)).cast("int").alias("n_scaled"),
                    F.coalesce(F.col("layers"), F.lit(0)).cast("int").alias("layers"),
                    problem.isNull().alias("ok"), problem.alias("problem"))
