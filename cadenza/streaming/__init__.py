"""Streaming ingestion and scoring with Structured Streaming."""
