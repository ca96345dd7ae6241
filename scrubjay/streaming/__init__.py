"""Structured Streaming versions of the order-feed checks."""
