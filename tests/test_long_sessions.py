"""One session with a large share of all rows stays in small parts."""

from pyspark.sql import functions as F

from helpers import telemetry
from sessionwatch.operators import features
from sessionwatch.operators.features import KEY, telemetry_rows, with_previous


def test_no_part_of_a_soak_session_grows_with_it(spark):
    # A made-up soak session: one event, 200,000 times.
    one = telemetry_rows(telemetry(spark, [{"seq": 0, "sessionID": "soak"}]))
    rows = one.drop("seq").crossJoin(spark.range(200_000).withColumnRenamed("id", "seq")).select(one.columns)
    found = with_previous(rows)
    sizes = [r["count"] for r in found.groupBy(*KEY).count().collect()]
    assert sum(sizes) == 200_000 and max(sizes) <= 1 << 16
    assert found.where(~F.col("has_prev")).count() == 1 and found.where("siblings != 200000").isEmpty()


def test_more_rows_go_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(features, "ROWS_PER_TASK", 500)
    # Made-up sessions of ten events each.
    one = telemetry_rows(telemetry(spark, [{"seq": 0, "sessionID": "s"}]))
    ids = spark.range(20_000).select(F.col("id").alias("seq"), F.concat(F.lit("s"), F.expr("id div 10")).alias("sessionID"))
    found = with_previous(one.drop("seq", "sessionID").crossJoin(ids).select(one.columns))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a table that is too large for it
    try:
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 20_000 and max(sizes) < 1000
