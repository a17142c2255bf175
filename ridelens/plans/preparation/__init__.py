"""Pipelines that transform raw exports into the enriched analysis table."""
