"""The dense autoencoder: loading, checking and scoring with it.

A detector network is six dense layers, out = f(W in + b), with f the
identity ('linear') or leaky ReLU with slope 0.01.  The weights are
model-sized, so they are read once, broadcast, and applied with NumPy in an
Arrow-batched pandas UDF: thousands of rows per matrix product instead of
one row per call.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sessionwatch.session import ship_package

LEAKY_SLOPE = 0.01
ACTIVATIONS = ("linear", "leaky_relu")


@dataclass
class Layer:
    weights: np.ndarray  # (out, in)
    bias: np.ndarray     # (out,)
    activation: str


class NetworkError(ValueError):
    """A stored network is incomplete or its layers do not chain."""


def load_networks(detector_layers: DataFrame) -> dict[int, list[Layer]]:
    """Read the layer tables (model-sized) into NumPy layers, by model."""
    rows = detector_layers.orderBy("model", "layer").collect()
    out: dict[int, list[Layer]] = {}
    for r in rows:
        if r["layer"] != len(out.get(r["model"], ())) + 1:
            raise NetworkError(f"model {r['model']}: layer {len(out.get(r['model'], ())) + 1} is missing or repeated")
        out.setdefault(r["model"], []).append(
            Layer(np.asarray(r["weights"], dtype=np.float64), np.asarray(r["bias"], dtype=np.float64),
                  r["activation"]))
    return out


def check_network(model: int, layers: list[Layer], d: int) -> None:
    """Fail unless the layers chain from d inputs back to d outputs."""
    if not layers:
        raise NetworkError(f"model {model}: no network layers")
    width = d
    for i, layer in enumerate(layers, start=1):
        if layer.weights.ndim != 2 or layer.weights.shape[1] != width:
            raise NetworkError(f"model {model}: layer {i} takes {layer.weights.shape[-1]} inputs, expected {width}")
        if layer.bias.shape[0] != layer.weights.shape[0]:
            raise NetworkError(f"model {model}: layer {i} bias length does not match its outputs")
        if layer.activation not in ACTIVATIONS:
            raise NetworkError(f"model {model}: layer {i} has activation {layer.activation!r}")
        width = layer.weights.shape[0]
    if width != d:
        raise NetworkError(f"model {model}: network outputs {width} values for {d} inputs")


def forward(layers: list[Layer], x: np.ndarray) -> np.ndarray:
    """Apply the network to a batch (rows x inputs)."""
    h = x
    for layer in layers:
        h = h @ layer.weights.T + layer.bias
        if layer.activation == "leaky_relu":
            h = np.where(h >= 0, h, LEAKY_SLOPE * h)
    return h


def reconstruction_error(layers: list[Layer], x: np.ndarray) -> np.ndarray:
    """Mean squared reconstruction error per row."""
    return np.mean((x - forward(layers, x)) ** 2, axis=1)


def output_column(spark: SparkSession, networks: dict[int, list[Layer]], model_col: Column,
                  vector_col: Column) -> Column:
    """What each row's network makes of its (finite) vector: the values it expected."""
    ship_package(spark)
    bc = spark.sparkContext.broadcast({m: [(l.weights, l.bias, l.activation) for l in ls] for m, ls in networks.items()})

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def _output(models: pd.Series, vectors: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(models), dtype=object)
        for m in models.unique():
            at = np.flatnonzero(models == m)
            x = np.vstack(vectors.iloc[at].to_numpy()).astype(np.float64)
            for i, row in zip(at, forward([Layer(*l) for l in bc.value[m]], x)):
                out[i] = row
        return out

    return _output.asNondeterministic()(model_col, vector_col)


def score_column(spark: SparkSession, networks: dict[int, list[Layer]], model_col: Column,
                 vector_col: Column) -> Column:
    """Reconstruction error of each row's vector under its model's network.

    Rows whose vector has a null or non-finite entry get null.  Weights
    travel once per executor as a broadcast variable.
    """
    ship_package(spark)
    payload = {m: [(l.weights, l.bias, l.activation) for l in ls] for m, ls in networks.items()}
    bc = spark.sparkContext.broadcast(payload)

    @F.pandas_udf(T.DoubleType())
    def _score(models: pd.Series, vectors: pd.Series) -> pd.Series:
        nets = {m: [Layer(w, b, a) for w, b, a in ls] for m, ls in bc.value.items()}
        out = np.full(len(models), np.nan)
        valid = np.zeros(len(models), dtype=bool)
        model_ids = models.to_numpy()
        present = ~vectors.isna().to_numpy()
        vals = vectors.to_numpy()
        for m in pd.unique(model_ids):
            if m not in nets:
                continue
            d = nets[m][0].weights.shape[1]
            idx = np.flatnonzero((model_ids == m) & present)
            # Arrow hands over each vector as a float array with NaN for a
            # null entry, so one finiteness test covers null and non-finite.
            idx = idx[np.fromiter((len(vals[i]) == d for i in idx), dtype=bool, count=len(idx))]
            if len(idx) == 0:
                continue
            x = np.vstack(vals[idx]).astype(np.float64)
            finite = np.isfinite(x).all(axis=1)
            if finite.any():
                out[idx[finite]] = reconstruction_error(nets[m], x[finite])
                valid[idx[finite]] = True
        res = pd.Series(out)
        res[~valid] = None
        return res

    # Spark copies deterministic columns into filters on them, and would run the network again.
    return _score.asNondeterministic()(model_col, vector_col)
