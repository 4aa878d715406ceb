"""Streaming jobs: per-session state over landed telemetry, live verdicts,
the streaming evaluation summary and incremental feature upserts."""
