"""Structured Streaming jobs over the payment export stream."""
