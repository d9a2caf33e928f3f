"""Structured Streaming jobs. All jobs retain late data and resume from their checkpoints."""
