"""Incremental ledger aggregation with Structured Streaming."""
