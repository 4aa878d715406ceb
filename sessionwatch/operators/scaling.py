"""Detector input vectors and their standardisation.

A detector profile is an ordered list of (feature column, scaled) pairs
with, for scaled inputs, a mean and a scale.  Profiles are model-sized (a
few dozen rows), so they are read to the driver once and turned into
column expressions: assembling, scaling and checking a vector is then a
plain projection that whole-stage code generation compiles.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionwatch.functions.columns import is_finite


@dataclass
class Profile:
    """One detector's ordered inputs."""
    model: int
    names: list[str]
    scaled: list[bool]
    mean: list[float | None] = field(default_factory=list)
    scale: list[float | None] = field(default_factory=list)

    @property
    def d(self) -> int:
        return len(self.names)


class ProfileError(ValueError):
    """A detector profile does not fit the feature table."""


def load_profiles(detector_features: DataFrame) -> dict[int, Profile]:
    """Read the detector feature tables (model-sized) into profiles, by model."""
    rows = detector_features.select("model", "position", "name", "scaled", "mean", "scale") \
        .orderBy("model", "position").collect()
    out: dict[int, Profile] = {}
    for r in rows:
        p = out.setdefault(r["model"], Profile(r["model"], [], [], [], []))
        p.names.append(r["name"].strip())
        p.scaled.append(bool(r["scaled"]))
        p.mean.append(r["mean"])
        p.scale.append(r["scale"])
    return out


def check_profile(profile: Profile, columns: list[str]) -> None:
    missing = [n for n in profile.names if n not in columns]
    if missing:
        raise ProfileError(f"model {profile.model}: no feature column for {missing}")


def vector_expr(profile: Profile) -> Column:
    """The unscaled input vector, as doubles, in profile order."""
    return F.array(*[F.col(n).cast("double") for n in profile.names])


def scaled_expr(profile: Profile) -> Column:
    """The standardised input vector: (v - mean) / scale on scaled inputs, null where either is unknown."""
    parts = []
    for n, s, m, sc in zip(profile.names, profile.scaled, profile.mean, profile.scale):
        v = F.col(n).cast("double")
        parts.append((v - F.lit(m).cast("double")) / F.lit(sc).cast("double") if s else v)
    return F.array(*parts)


def all_finite(vec: Column) -> Column:
    """True when every entry of the vector is non-null and finite."""
    return F.forall(vec, lambda v: is_finite(v))


def fit_scaler(train_features: DataFrame, names: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population standard deviation of each column on finite values.

    One aggregate pass; a constant column gets scale 1.  Returns
    {name: (mean, scale)} (model-sized).
    """
    aggs = []
    for i, n in enumerate(names):
        v = F.when(is_finite(n), F.col(n).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
    row = train_features.agg(*aggs).collect()[0]
    out = {}
    for i, n in enumerate(names):
        s = row[f"s{i}"]
        out[n] = (row[f"m{i}"], None if s is None else (1.0 if s == 0 else s))
    return out


def scaler_frame(features: DataFrame, names: list[str], group: str) -> DataFrame:
    """Per-group mean and population deviation (1 when 0) of each column, finite values only."""
    aggs = []
    for n in names:
        v = F.when(is_finite(n), F.col(n).cast("double"))
        aggs += [F.avg(v).alias(f"{n}__mean"), F.stddev_pop(v).alias(f"{n}__sd")]
    stats = features.groupBy(group).agg(*aggs)
    return stats.select(group, *[F.col(f"{n}__mean") for n in names],
                        *[F.when(F.col(f"{n}__sd") == 0, F.lit(1.0)).otherwise(F.col(f"{n}__sd"))
                          .alias(f"{n}__scale") for n in names])


def standardize_within(features: DataFrame, names: list[str], group: str = "split") -> DataFrame:
    """Scale each column by its own group's statistics (one row per group, joined back).

    The statistics table has one row per group value (three splits), so the
    join back is a broadcast of a table whose size is fixed by the groups.
    """
    stats = scaler_frame(features, names, group)
    j = features.join(F.broadcast(stats), group)
    return j.select(*[c for c in features.columns if c not in names],
                    *[((F.col(n).cast("double") - F.col(f"{n}__mean")) / F.col(f"{n}__scale")).alias(n)
                      for n in names])
