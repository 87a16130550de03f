"""Incremental versions of the bookkeeping jobs, with Structured Streaming."""
