"""Helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package, work_root

BLOCK_BITS = 32768


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def prepare_python(spark: SparkSession) -> None:
    """Make the package known to Python workers, and hand them texts in batches of 8 MB.

    Batches are otherwise cut by rows alone up to 64 MB, and Spark and the
    worker hold several copies of each.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage with a replicated copy, so a lost executor costs a
    re-read instead of a recomputation, and later steps see the same rows.
    """
    spark = df.sparkSession
    path = os.path.join(work_root(spark), "corpus", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def unit_hash(*parts) -> Column:
    """A repeatable pseudo-random number in [0, 1) from the given columns."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _marks(ids: DataFrame, key: str, slots: int) -> DataFrame:
    """``ids`` as a bitmap over hashed keys: ``slots`` bits in blocks of 4 KB."""
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots))
    return (ids.select(slot.alias("_slot"))
               .groupBy(F.floor(F.col("_slot") / BLOCK_BITS).alias("_block"))
               .agg(F.bitmap_construct_agg(F.col("_slot") % BLOCK_BITS).alias("_bits")))


def _marked(df: DataFrame, marks: DataFrame, key: str, slots: int, how: str) -> DataFrame:
    slot = F.pmod(F.xxhash64(df[key]), F.lit(slots))
    at = slot % BLOCK_BITS
    byte = F.conv(F.hex(F.substring(marks["_bits"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10)
    hit = F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1
    return df.join(F.broadcast(marks), (F.floor(slot / BLOCK_BITS) == marks["_block"]) & hit, how)


def rows_near(df: DataFrame, ids: DataFrame, key: str = "doc_id", slots: int = 1 << 24) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in ``ids``, and a few others.

    The ids travel as a bitmap of fixed size (``slots`` bits, 2 MB by
    default), whatever their number, so wide rows that are not wanted never
    enter a shuffle.  Callers join exactly afterwards.  A fuller bitmap lets
    more unwanted rows through and never loses one.
    """
    return _marked(df, _marks(ids, key, slots), key, slots, "left_semi")


def rows_without(df: DataFrame, ids: DataFrame, key: str = "doc_id", slots: int = 1 << 24) -> DataFrame:
    """Rows of ``df`` whose ``key`` is not in ``ids``; only rows near an id are shuffled."""
    ids = saved(ids.select(key).distinct(), "dropped")
    marks = _marks(ids, key, slots)
    clear = _marked(df, marks, key, slots, "left_anti")
    near = _marked(df, marks, key, slots, "left_semi").join(ids, key, "left_anti")
    return clear.unionByName(near.select(df.columns))
