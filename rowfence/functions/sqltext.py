"""SQL quoting for statements that cannot be parameterized, such as view definitions."""

from __future__ import annotations

from datetime import datetime


def quote_name(*parts: str) -> str:
    """Return a backtick-quoted multipart identifier. Parts may contain any character."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def quote_string(text: str) -> str:
    """Return a SQL string literal, also escaping `$` to prevent Spark's `${name}` substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def quote_timestamp(timestamp: datetime) -> str:
    """Return a timestamp literal that is independent of the session time zone."""
    return f"TIMESTAMP_NTZ '{timestamp.isoformat()}'"
