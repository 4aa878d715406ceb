"""Log ingestion edge cases, and results that must not depend on partitioning."""

from pyspark.sql import functions as F

from compare import mismatches, spark_rows
from helpers import telemetry
from sessionwatch.operators.features import POINT_COLUMNS, point_features
from sessionwatch.operators.splits import split_sessions

# A made-up client log line with all 24 fields.
GOOD = ("20260504-000023,client,CLI-20260504-000007,move_robot()BEFORE_SERVICE_CALL,move, ,1,3,72.3608,10.3769,"
        "1.22145,2.99626,0,94859492151716,140725671706144,140725671706224,0,94561900331520,9,4,140725677195520,"
        "n/a,6,87ns")


def _with(field: int, value: str) -> str:
    parts = GOOD.split(",")
    parts[field] = value
    return ",".join(parts)


def test_features_do_not_depend_on_partitioning_or_row_order(spark):
    rows = []
    for s in range(6):
        for k in range(12):
            rows.append(dict(seq=s * 100 + k, sessionID=f"s{s}", current_id=k + 2, x=float(k), y=float(s + k % 3),
                             rax=k % 4, stack_pointer=1000 - 16 * (k % 3), parent_id=1 + k // 5))
    base = telemetry(spark, rows)
    cols = POINT_COLUMNS[2]
    want = spark_rows(point_features(base, 2), cols)
    shuffled = base.repartition(7).orderBy(F.rand(3))
    assert mismatches(spark_rows(point_features(shuffled, 2, chunk_span=16), cols), want) == []


def test_split_does_not_depend_on_partitioning(spark):
    sessions = spark.createDataFrame([(f"s{i}", "long" if i % 3 else "short") for i in range(60)],
                                     "sessionID string, scenario_type string")
    a = sorted(split_sessions(sessions, seed=7).collect())
    b = sorted(split_sessions(sessions.repartition(5).orderBy(F.rand(1)), seed=7).collect())
    assert a == b
