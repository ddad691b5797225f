"""Streaming: incremental maintenance of telemetry picks, the note table and the report."""
