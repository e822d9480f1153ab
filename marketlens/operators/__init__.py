"""Relational building blocks Spark lacks as a single call: keep-first
deduplication, exact distributed quantile tiles and skew-safe top-k."""
