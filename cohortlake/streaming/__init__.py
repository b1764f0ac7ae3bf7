"""Incremental ingestion of export drops with Structured Streaming."""
