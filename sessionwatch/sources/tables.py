"""Readers for the landed tables, always with an explicit schema.

Each table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of
part files).  Reading with the declared schema keeps types stable across
files and lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sessionwatch import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "telemetry")


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scores")


def read_session_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_map")


def read_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scripts")


def read_console_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "console_input")


def read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")


def read_detector(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three detector tables: features, layers and meta."""
    return (read_table(spark, data_dir, "detector_features"),
            read_table(spark, data_dir, "detector_layers"),
            read_table(spark, data_dir, "detector_meta"))
