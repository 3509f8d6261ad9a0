"""Structured Streaming jobs that keep the lake up to date and resume from their checkpoints."""
