"""Sources and sinks: explicit-schema readers, log ingestion and writers."""

from sessionwatch.sources.tables import (
    read_console_input, read_detector, read_log_lines, read_scores, read_scripts,
    read_session_map, read_table, read_telemetry, table_path,
)

__all__ = [
    "read_console_input", "read_detector", "read_log_lines", "read_scores", "read_scripts",
    "read_session_map", "read_table", "read_telemetry", "table_path",
]
