"""Structured Streaming versions of order cleaning and per-order revenue."""
