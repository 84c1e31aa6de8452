"""ASCII-only trimming and case folding, so that non-ASCII names stay distinct."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, translate


def ascii_trim(text: Column | str) -> Column:
    return btrim(text, lit(whitespace))


def ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
