"""Structured Streaming forms of the warehouse jobs (checkpointed, restartable)."""
