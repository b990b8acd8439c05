"""Continuous ingestion with Structured Streaming: each new file is processed exactly once, across restarts."""
