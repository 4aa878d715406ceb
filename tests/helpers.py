"""Small input builders for tests: every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from sessionwatch import schemas

DEFAULTS = {
    "log_file": "logs/test.csv", "timestamp": "20260504-000000", "source": "client",
    "current_command": "move", "filename": " ", "parent_id": 1, "direction": 0.5, "distance_moved": 0.0,
    "instruction_pointer": Decimal(94000000000000), "stack_pointer": Decimal(1000),
    "frame_pointer": Decimal(1064), "rax": Decimal(0), "rbx": Decimal(1), "rcx": Decimal(2), "rdx": Decimal(3),
    "rsi": Decimal(4), "outcome": "success", "call_depth": 5, "response_time": "4200000ns",
    "arrival_ts": dt.datetime(2026, 5, 4, 0, 0, 1),
}


def telemetry(spark, rows: list[dict], point: int = 2):
    """Telemetry rows of one point from partial dicts (seq and sessionID required)."""
    out = []
    for i, r in enumerate(rows):
        full = dict(DEFAULTS)
        full.update(current_function=schemas.POINT_TAGS[point], line_no=i + 2, current_id=i + 2,
                    x=1.0, y=1.0, distance=1.0)
        full.update(r)
        for k in ("instruction_pointer", "stack_pointer", "frame_pointer", "rax", "rbx", "rcx", "rdx", "rsi"):
            full[k] = Decimal(full[k])
        out.append(tuple(full.get(f.name) for f in schemas.TELEMETRY.fields))
    return spark.createDataFrame(out, schemas.TELEMETRY)
