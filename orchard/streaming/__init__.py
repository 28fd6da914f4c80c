"""Structured Streaming helpers: table-backed stream sources, exactly-once
micro-batch runs, and versioned keyed result tables for upserts."""
