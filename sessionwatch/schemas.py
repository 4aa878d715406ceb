"""Table schemas and the domain constants every job shares."""

from __future__ import annotations

from pyspark.sql import types as T

# Monitoring-point tags as the client and server log them, by point number:
# 1 = client before the service call, 2 = client after it, 3 = server on receipt.
POINT_TAGS = {
    1: "move_robot()BEFORE_SERVICE_CALL",
    2: "move_robot()AFTER_SERVICE_CALL",
    3: "handle_request()RECEIVED_MOVE",
}

# Scenario classes whose sessions are benign; every other class is hostile.
BENIGN_CLASSES = ("benign_load", "benign_regular", "boundary_stress")

# Side length of the square arena the robot moves in.
ARENA_LO = 0.0
ARENA_HI = 100.0

# The five general-purpose registers and three pointers captured per event.
REGISTERS = ("rax", "rbx", "rcx", "rdx", "rsi")
POINTERS = ("instruction_pointer", "stack_pointer", "frame_pointer")
# Delta column name for each captured register or pointer.
DELTA_NAMES = {
    "instruction_pointer": "IP_delta",
    "stack_pointer": "SP_delta",
    "frame_pointer": "FP_delta",
    "rax": "rax_delta", "rbx": "rbx_delta", "rcx": "rcx_delta",
    "rdx": "rdx_delta", "rsi": "rsi_delta",
}
CHANGE_FLAGS = ("IP_changed", "rax_changed", "rbx_changed", "rcx_changed",
                "rdx_changed", "rsi_changed")

U64 = T.DecimalType(20, 0)

TELEMETRY = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("sessionID", T.StringType()),
    T.StructField("current_function", T.StringType()),
    T.StructField("current_command", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("parent_id", T.IntegerType()),
    T.StructField("current_id", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("direction", T.DoubleType()),
    T.StructField("distance_moved", T.DoubleType()),
    T.StructField("instruction_pointer", U64),
    T.StructField("stack_pointer", U64),
    T.StructField("frame_pointer", U64),
    T.StructField("rax", U64),
    T.StructField("rbx", U64),
    T.StructField("rcx", U64),
    T.StructField("rdx", U64),
    T.StructField("rsi", U64),
    T.StructField("outcome", T.StringType()),
    T.StructField("call_depth", T.LongType()),
    T.StructField("response_time", T.StringType()),
    T.StructField("arrival_ts", T.TimestampType()),
])

# The 24 logged fields, by position, as both log writers emit them.
LOG_FIELDS = (
    "timestamp", "source", "sessionID", "current_function", "current_command",
    "filename", "parent_id", "current_id", "x", "y", "distance", "direction",
    "distance_moved", "instruction_pointer", "stack_pointer", "frame_pointer",
    "rax", "rbx", "rcx", "rdx", "rsi", "outcome", "call_depth", "response_time",
)

LOG_LINES = T.StructType([
    T.StructField("log_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

SESSION_MAP = T.StructType([
    T.StructField("sessionID", T.StringType()),
    T.StructField("filename", T.StringType()),
    T.StructField("anomalous", T.StringType()),
])

SCORES = T.StructType([
    T.StructField("sessionID", T.StringType()),
    T.StructField("command_id", T.IntegerType()),
    T.StructField("distance", T.DoubleType()),
    T.StructField("direction", T.DoubleType()),
    T.StructField("anomalyScore", T.DoubleType()),
    T.StructField("isAnomaly", T.IntegerType()),
    T.StructField("model", T.IntegerType()),
])

SCRIPTS = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CONSOLE_INPUT = T.StructType([
    T.StructField("sessionID", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DETECTOR_FEATURES = T.StructType([
    T.StructField("model", T.IntegerType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("scaled", T.BooleanType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])

DETECTOR_LAYERS = T.StructType([
    T.StructField("model", T.IntegerType()),
    T.StructField("layer", T.IntegerType()),
    T.StructField("weights", T.ArrayType(T.ArrayType(T.DoubleType()))),
    T.StructField("bias", T.ArrayType(T.DoubleType())),
    T.StructField("activation", T.StringType()),
])

DETECTOR_META = T.StructType([
    T.StructField("model", T.IntegerType()),
    T.StructField("point", T.IntegerType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("quantile", T.DoubleType()),
    T.StructField("seed", T.LongType()),
    T.StructField("best_epoch", T.IntegerType()),
])

TABLE_SCHEMAS = {
    "telemetry": TELEMETRY,
    "log_lines": LOG_LINES,
    "session_map": SESSION_MAP,
    "scores": SCORES,
    "scripts": SCRIPTS,
    "console_input": CONSOLE_INPUT,
    "detector_features": DETECTOR_FEATURES,
    "detector_layers": DETECTOR_LAYERS,
    "detector_meta": DETECTOR_META,
}

# Detector input profiles: ordered (feature column, scaled) pairs.  Scaled
# inputs are standardised with the training scaler; the rest pass through.
_MOVE = ["distance", "direction_cos", "direction_sin", "delta_x", "delta_y"]
_FLAGS = list(CHANGE_FLAGS)

PROFILES = {
    1: [(c, True) for c in _MOVE + ["response_time_log", "call_depth", "registers_changed"]]
       + [(c, False) for c in _FLAGS],
    2: [(c, True) for c in _MOVE + ["distance_moved", "distance_error", "distance_error_absolute",
                                   "distance_error_ratio", "response_time_log", "call_depth",
                                   "registers_changed"]]
       + [(c, False) for c in ["in_boundary", "obstructed"] + _FLAGS],
    3: [(c, True) for c in _MOVE + ["call_depth", "distance_from_x_boundary",
                                   "distance_from_y_boundary", "registers_changed"]]
       + [(c, False) for c in _FLAGS],
}

# The wide point-1 profile (25 inputs), whose splits are each standardised
# with their own statistics.
WIDE_PROFILE = [
    ("distance", False), ("direction", False), ("call_depth", True), ("sibling_count", False),
    ("response_time_log", True), ("IP_changed", False), ("SP_delta", True),
    ("stack_depth", True), ("FP_delta", True),
    ("rax_changed", False), ("rbx_changed", False), ("rcx_changed", False),
    ("rdx_changed", False), ("rsi_changed", False), ("registers_changed", False),
    ("rax_delta", True), ("rbx_delta", True), ("rcx_delta", True), ("rdx_delta", True),
    ("rsi_delta", True), ("distance_from_x_boundary", True), ("distance_from_y_boundary", True),
    ("delta_x", True), ("delta_y", True), ("absolute_delta_IP", True),
]

# Training seeds per profile, and the network's hidden widths.
PROFILE_SEEDS = {1: 32, 2: 42, 3: 32, "wide": 64}
HIDDEN_WIDTHS = (64, 32, 16, 32, 64)
