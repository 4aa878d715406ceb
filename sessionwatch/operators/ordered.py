"""Order statistics without funnelling a group through one task.

A window ``partitionBy(group).orderBy(v)`` sends every row of a group to a
single task; when one model or one day holds a third of all rows that task
becomes the job.  Here rows are range-partitioned on (group, order), which
splits a hot group across many partitions, and stored together with their
partition's number.  A row's position is its position inside its partition
plus the rows of the earlier partitions of the same group.  Both parts read
the stored numbers, so they always speak of the same partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionwatch.session import output_path
from sessionwatch.sources.sinks import write_and_reload


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating null keys as equal; keeps one copy of each key."""
    r = right
    renamed = {}
    for k in keys:
        renamed[k] = f"__r_{k}"
        r = r.withColumnRenamed(k, renamed[k])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[renamed[k]]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*renamed.values())


def _ranged(df: DataFrame, group_cols: list[str], order: list[Column]) -> DataFrame:
    """Rows in order over partitions, stored with partition number and place."""
    keys = [F.col(c) for c in group_cols] + list(order)
    ranged = (df.repartitionByRange(*keys)
                .sortWithinPartitions(*keys)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    spark = df.sparkSession
    return write_and_reload(spark, ranged, output_path(spark, "ordered"))


def _with_earlier(ranged: DataFrame, group_cols: list[str], weight: Column) -> DataFrame:
    """Add ``_before``, the weight in earlier partitions of a row's group, and the group's first place in its own."""
    runs = ranged.groupBy("_pid", *group_cols).agg(F.min("_mid").alias("_first"), F.sum(weight).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    return null_safe_join(ranged, runs, ["_pid", *group_cols])


def ordered_index(df: DataFrame, group_cols: list[str], order: list[Column],
                  name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group under ``order``.

    ``order`` should make the order total (add tie-breaking columns) when
    positions must be repeatable.
    """
    out = _with_earlier(_ranged(df, group_cols, order), group_cols, F.lit(1))
    return (out.withColumn(name, (F.col("_mid") - F.col("_first") + F.col("_before") + 1).cast("long"))
               .drop("_pid", "_mid", "_first", "_before"))


def ordered_total(df: DataFrame, group_cols: list[str], order: list[Column], weight: str, name: str) -> DataFrame:
    """Add the running total of ``weight`` within each group under ``order``, the row itself included."""
    out = _with_earlier(_ranged(df, group_cols, order), group_cols, F.col(weight))
    here = Window.partitionBy("_pid", *group_cols).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    return (out.withColumn(name, (F.sum(weight).over(here) + F.col("_before")).cast("long"))
               .drop("_pid", "_mid", "_first", "_before"))


def exact_quantiles(df: DataFrame, group_cols: list[str], value: str,
                    quantiles: dict[str, float], count_name: str | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For sorted values v0..v(n-1) and quantile q: h = q (n - 1), result
    v(floor h) + (h - floor h) (v(floor h + 1) - v(floor h)); the same rule
    as NumPy's default percentile.  Null values are ignored; groups with no
    value are absent.  Equal values are counted before they are ordered, so a
    value that fills much of a group is one row.  Returns the group columns,
    an optional count and one column per quantile name.
    """
    values = (df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
                .groupBy(*group_cols, "_v").agg(F.count(F.lit(1)).alias("_c")))
    placed = ordered_total(values, group_cols, [F.col("_v")], "_c", "_end")
    counts = placed.groupBy(*group_cols).agg(F.sum("_c").alias("_cnt"))
    joined = null_safe_join(placed, counts, group_cols) if group_cols else placed.crossJoin(counts)
    first, last = F.col("_end") - F.col("_c"), F.col("_end")
    aggs = [F.max("_cnt").alias(count_name)] if count_name else []
    for name, q in quantiles.items():
        h = F.lit(float(q)) * (F.col("_cnt") - 1)
        low = F.floor(h)
        at = lambda place: F.max(F.when((first <= place) & (place < last), F.col("_v")))
        below, above = at(low), at(F.least(low + 1, F.col("_cnt") - 1))
        aggs.append((below + F.max(h - low) * (above - below)).alias(name))
    return joined.groupBy(*group_cols).agg(*aggs)
