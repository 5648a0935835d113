"""Structured Streaming pieces: stateful operators and exactly-once
micro-batch sinks."""
