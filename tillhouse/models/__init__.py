"""Pluggable models: text embedders and answer generators."""
