"""Operators that prepare training data for language models: extraction,
filtering, deduplication, decontamination, search and packing of documents."""
