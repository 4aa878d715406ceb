"""Writers.  Output tables are Parquet; the caller names the location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", dynamic: bool = True) -> None:
    """Write ``df`` as Parquet, replacing an earlier run unless mode says otherwise.

    With ``partition_by`` and overwrite mode only the partitions present in
    ``df`` are replaced (dynamic partition overwrite), so independent writers
    of different points do not erase each other.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", dynamic and "dynamic" or "static")
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None, columns: list[str] | None = None) -> DataFrame:
    """Write a result table, then return it read back from storage.

    Reading back cuts the lineage: callers get a plain scan of the stored
    table instead of recomputing the job.
    """
    write_table(df, path, partition_by)
    out = spark.read.parquet(path)
    return out.select(*(columns or df.columns))
