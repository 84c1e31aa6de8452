"""Parse raw workspace records from the account service, one JSON payload per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when
from pyspark.sql.types import StructType, VariantType

from rowfence import schemas
from rowfence.operators.ranking import latest_per_key_keep_null_keys
from rowfence.operators.strict_json import count_field_types, with_json_object

LINE_ORDER = ("polled_at", "line_id")

# Keys that must be 64-bit JSON integers, null or missing; all other keys are read as strings.
INTEGER_KEYS = ("workspace_id", "creation_time")


def parse_listings(
    listings: DataFrame, schema: StructType, require_id: bool = False
) -> DataFrame:
    """Parse each payload into the columns of `schema` and add `problem`, null for valid lines.

    Missing keys become null and undeclared keys are dropped. Duplicate keys use the last value,
    and non-string values in a string column are kept as JSON text. Only invalid lines retain
    their `payload`.
    """
    column_types = {field.name: field.dataType for field in schema}
    parse_schema = schemas.make_schema(
        **column_types | dict.fromkeys(INTEGER_KEYS, VariantType())
    )
    column_exprs = {name: f"fields.{name}" for name in column_types}
    column_exprs |= {key: f"try_cast(fields.{key} AS BIGINT)" for key in INTEGER_KEYS}

    checks = {"not a JSON object": "fields IS NULL"}
    for key in INTEGER_KEYS:
        json_type = f"schema_of_variant(fields.{key})"
        checks[f"{key} is not an integer"] = f"{json_type} NOT IN ('BIGINT', 'VOID')"
    if require_id:
        checks["no workspace_id"] = f"{column_exprs['workspace_id']} IS NULL"
    when_clauses = " ".join(
        f"WHEN {condition} THEN '{error}'" for error, condition in checks.items()
    )

    parsed = with_json_object(
        listings, "fields", col("payload"), parse_schema
    ).selectExpr(
        *listings.columns,
        f"CASE {when_clauses} END AS problem",
        *(f"{column_exprs[name]} AS {name}" for name in column_types),
    )
    return parsed.withColumn("payload", expr("nvl2(problem, payload, NULL)"))


def parse_identified_lines(listings: DataFrame, *columns: str) -> DataFrame:
    """Return `workspace_id`, `columns` and the ordering columns of valid lines that have an ID."""
    schema = schemas.subset_schema(schemas.AWS_REGISTRY, "workspace_id", *columns)
    parsed = parse_listings(listings, schema, require_id=True)
    return parsed.filter("problem IS NULL").select(*schema.names, *LINE_ORDER)


def get_latest_records(parsed_lines: DataFrame, schema: StructType) -> DataFrame:
    """Return the latest valid record per workspace, plus all valid records with a null ID."""
    valid = parsed_lines.filter("problem IS NULL").select(*schema.names, *LINE_ORDER)
    return latest_per_key_keep_null_keys(valid, ["workspace_id"], LINE_ORDER).drop(
        *LINE_ORDER
    )


def detect_schema_drift(listings: DataFrame) -> DataFrame:
    """Count the lines per poll, cloud, top-level key and JSON type, and flag undeclared keys.

    A payload that is not a JSON object is counted as 'unreadable' under an empty key.
    """
    counts = count_field_types(listings, "payload", ["polled_at", "cloud"])
    name = col("field_name")
    is_declared = when(col("cloud") == "azure", name.isin(schemas.AZURE_REGISTRY.names))
    return counts.withColumn(
        "declared", is_declared.otherwise(name.isin(schemas.AWS_REGISTRY.names))
    )
