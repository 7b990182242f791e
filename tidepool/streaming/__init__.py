"""Structured Streaming: stream sources over arriving files, table sinks with
checkpoints, and the stream forms of the jobs."""
