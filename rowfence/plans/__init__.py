"""Publish planning: view definitions, metastore dry runs and privileges."""
