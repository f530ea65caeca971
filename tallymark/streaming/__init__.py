"""Structured Streaming jobs. Each runs unchanged on a live source or on a replay."""
