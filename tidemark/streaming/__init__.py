"""Structured Streaming jobs over tracking messages and app logs, sharing the batch expressions."""
