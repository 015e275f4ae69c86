"""Structured Streaming jobs (checkpointed, exactly-once) and one-shot runners."""
