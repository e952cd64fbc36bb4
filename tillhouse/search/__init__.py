"""Vector search as a distributed join between a table of queries and an index."""
