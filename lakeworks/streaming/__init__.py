"""Structured Streaming jobs over landed files: exactly-once ingestion,
refinement of new rows, and stream joins."""
