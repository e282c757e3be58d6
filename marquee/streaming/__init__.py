"""Structured Streaming jobs and exactly-once per-batch table outputs."""
