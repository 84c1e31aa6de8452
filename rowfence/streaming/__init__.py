"""Structured Streaming jobs whose results do not depend on arrival order or batch boundaries.

Late data must never be dropped, so watermarks cannot be used to evict from Spark's state store.
The jobs keep their state in tables instead. Tables that grow with event volume are append-only,
and each micro-batch reads only the days it affects.
"""
