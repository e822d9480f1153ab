"""Streaming versions of the sales and review jobs."""
