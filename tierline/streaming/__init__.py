"""Structured Streaming jobs: file pipes, streaming history, run-log alerts and state."""
