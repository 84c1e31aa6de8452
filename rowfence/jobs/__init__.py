"""Batch jobs that write tables and views: setup, refresh, publish, extracts and statements."""
