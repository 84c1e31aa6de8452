"""Type conversions for workspace ids, which are numeric in some tables and strings in others.

Ids are always cast on the mapping side, to the type of the source's join key. The source column is
never cast, which preserves predicate pushdown and avoids cast failures on source ids. Conversions
are SQL strings so that stored views and DataFrames can share them.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DecimalType, IntegralType, StringType

WORKSPACE_KEY = "workspace_id"

# An optional sign followed by ASCII digits, with optional surrounding ASCII whitespace.
_INTEGER_PATTERN = r"\A\s*([+-]?[0-9]+)\s*\z"


def bigint_sql(expr: str) -> str:
    """Return SQL that parses `expr` as a bigint: 7 for ' 007', null for '7.0' or on overflow."""
    return f"try_cast(regexp_extract({expr}, r'{_INTEGER_PATTERN}', 1) AS BIGINT)"


def is_key_type(data_type: DataType) -> bool:
    """Return whether a column of this type can be compared exactly with workspace ids."""
    return isinstance(data_type, (StringType, IntegralType, DecimalType))


def key_from_number_sql(key_type: DataType) -> str:
    """Return SQL that makes a bigint `workspace_id` comparable with a key of `key_type`."""
    return (
        f"CAST({WORKSPACE_KEY} AS STRING)"
        if _compares_as_text(key_type)
        else WORKSPACE_KEY
    )


def key_from_text_sql(key_type: DataType) -> str:
    """Return SQL that makes a string `workspace_id` comparable with a key of `key_type`."""
    return WORKSPACE_KEY if _compares_as_text(key_type) else bigint_sql(WORKSPACE_KEY)


def _compares_as_text(key_type: DataType) -> bool:
    if not is_key_type(key_type):
        raise TypeError(f"A workspace key cannot be of type {key_type.simpleString()}.")
    return isinstance(key_type, StringType)
