"""Structured Streaming jobs: file-stream sources, watermarks, checkpoints, exact sinks."""
