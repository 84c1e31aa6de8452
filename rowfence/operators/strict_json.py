"""Strict parsing of text that must contain exactly one JSON object.

By default, `from_json` accepts single quotes and NaN, ignores content after the first value and
returns partial results for malformed objects. Here the text is parsed as the first element of an
array that ends in a sentinel, which is the second element only if the text was one complete value.
`from_json` would also round decimals to doubles, so they are parsed as strings wrapped in markers.
The sentinel and markers are randomly generated so that input cannot spoof them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat,
    explode,
    expr,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from rowfence.operators.materialize import checkpointed
from rowfence.schemas import TEXT, extend_schema, make_schema

_MARKER, _OPENING, _CLOSING = (f"m{uuid.uuid4().hex}" for _ in range(3))
_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Matches a JSON string (key or value) and captures everything after the opening quote.
_STRING_TOKEN = r'"((?:[^"\\]++|\\.)*+"?)'

# Captures the text since the previous match, then the next number with a fraction or exponent.
_NEXT_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE])|[^"\d-]++)*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)

# Infers a value's JSON type from its first character. Strings must already be prefixed with `s`.
_JSON_TYPE = """
    CASE coalesce(initial, 'n')
        WHEN 's' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
    END
"""


def with_json_object(
    df: DataFrame, name: str, text: Column, schema: StructType | MapType
) -> DataFrame:
    """Parse `text` into the struct or map column `name`, or null unless it is one JSON object."""
    is_struct = isinstance(schema, StructType)
    item_schema = extend_schema(schema, **{_MARKER: TEXT}) if is_struct else schema
    if is_struct:
        text = regexp_replace(text, _NEXT_FRACTION, f'$1"{_OPENING}$2{_CLOSING}"')
    wrapped = concat(lit('{"items":['), text, lit(f',{{"{_MARKER}":""}}]}}'))
    parsed = from_json(
        wrapped, make_schema(items=ArrayType(item_schema), broken=TEXT), _OPTIONS
    )

    def extract_if_valid(wrapper: Column) -> Column:
        items = wrapper["items"]
        ends_in_sentinel = (size(items) == 2) & get(items, 1)[_MARKER].isNotNull()
        return when(wrapper["broken"].isNull() & ends_in_sentinel, get(items, 0))

    # The generator blocks pushdown, so later filters and projections do not reparse the text.
    result = df.withColumn(name, explode(transform(array(parsed), extract_if_valid)))
    return (
        result.withColumn(name, _strip_type_markers(col(name), schema))
        if is_struct
        else result
    )


def _strip_type_markers(parsed: Column, schema: StructType) -> Column:
    def strip_markers(text: Column) -> Column:
        stripped = regexp_replace(text, f'"?{_OPENING}|{_CLOSING}"?', "")
        return when(text.contains(_OPENING), stripped).otherwise(text)

    values = [
        (strip_markers(parsed[f.name]) if f.dataType == TEXT else parsed[f.name]).alias(
            f.name
        )
        for f in schema
    ]
    return when(parsed.isNotNull(), struct(*values))


def count_field_types(df: DataFrame, json_col: str, keys: Sequence[str]) -> DataFrame:
    """Return `line_count` by `keys`, top-level `field_name` and `json_type` in `json_col`.

    A duplicate JSON key is counted once, with the type of its last value. Text that is not a JSON
    object is counted as 'unreadable' with an empty field name. Lines with the same structure are
    pre-aggregated.
    """
    prefixed_json = regexp_replace(json_col, _STRING_TOKEN, '"s$1')
    signatures, _ = checkpointed(
        with_json_object(df, "fields", prefixed_json, MapType(TEXT, TEXT))
        .groupBy(
            *keys,
            expr("reverse(map_keys(fields)) AS names"),
            expr(
                "reverse(transform(map_values(fields), value -> left(value, 1))) AS initials"
            ),
        )
        .count()
    )
    fields = (
        signatures.withColumn("name", explode(array_distinct("names")))
        .withColumn("initial", expr("initials[array_position(names, name) - 1]"))
        .selectExpr(
            *keys,
            "substr(name, 2) AS field_name",
            f"{_JSON_TYPE} AS json_type",
            "count",
        )
    )
    unreadable = signatures.filter("names IS NULL").selectExpr(
        *keys, "''", "'unreadable'", "count"
    )
    grouped = fields.union(unreadable).groupBy(*keys, "field_name", "json_type")
    return grouped.agg(expr("sum(count) AS line_count"))
