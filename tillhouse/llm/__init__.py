"""Web crawl preprocessing for LLM training: extraction, filtering, deduplication and packing.

Nothing else in the library depends on this package. See README.md in this directory for usage.
"""
