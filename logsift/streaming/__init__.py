"""Checkpointed Structured Streaming jobs over the record table."""
