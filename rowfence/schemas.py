"""Declared schemas of the tables that the jobs read and write."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
BIGINT = LongType()
DATE = DateType()
TIME = TimestampNTZType()


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def subset_schema(schema: StructType, *columns: str) -> StructType:
    """Return a schema with only the named columns of `schema`, in the order given."""
    return StructType([schema[name] for name in columns])


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return a copy of `schema` with the given nullable columns appended."""
    return StructType([*schema, *make_schema(**columns)])


# Workspace record schemas for each cloud, using the account service's field names.
AWS_REGISTRY = make_schema(
    account_id=TEXT,
    aws_region=TEXT,
    creation_time=BIGINT,
    credentials_id=TEXT,
    deployment_name=TEXT,
    managed_services_customer_managed_key_id=TEXT,
    network_id=TEXT,
    pricing_tier=TEXT,
    private_access_settings_id=TEXT,
    storage_configuration_id=TEXT,
    storage_customer_managed_key_id=TEXT,
    workspace_id=BIGINT,
    workspace_name=TEXT,
    workspace_status=TEXT,
    workspace_status_message=TEXT,
)
AZURE_REGISTRY = make_schema(
    account_id=TEXT,
    azure_workspace_info=TEXT,
    creation_time=BIGINT,
    deployment_name=TEXT,
    location=TEXT,
    pricing_tier=TEXT,
    workspace_id=BIGINT,
    workspace_name=TEXT,
    workspace_status=TEXT,
    workspace_status_message=TEXT,
)
REGISTRY_BY_CLOUD = {"aws": AWS_REGISTRY, "azure": AZURE_REGISTRY, "gcp": AWS_REGISTRY}

ACCOUNT_MAPPING = make_schema(
    workspace_id=BIGINT,
    workspace_name=TEXT,
    identity_name=TEXT,
    identity_type=TEXT,
    permissions=TEXT_ARRAY,
    display_name=TEXT,
)
CUSTOM_MAPPING = make_schema(workspace_id=TEXT, identity_name=TEXT)
GROUP_MEMBERS = make_schema(group_name=TEXT, member_name=TEXT)
MAPPING_EDITS = make_schema(
    edit_id=BIGINT,
    edited_at=TIME,
    edit_kind=TEXT,
    workspace_id=TEXT,
    identity_name=TEXT,
)

WORKSPACE_LISTINGS = make_schema(
    line_id=BIGINT, polled_at=TIME, cloud=TEXT, payload=TEXT
)
REJECTED_LISTINGS = make_schema(
    line_id=BIGINT, polled_at=TIME, cloud=TEXT, payload=TEXT, problem=TEXT
)
PRINCIPAL = make_schema(
    user_name=TEXT, service_principal_name=TEXT, group_name=TEXT, display_name=TEXT
)
ASSIGNMENT_RESPONSES = make_schema(
    response_id=BIGINT,
    polled_at=TIME,
    workspace_id=BIGINT,
    workspace_name=TEXT,
    error_message=TEXT,
    assignments=ArrayType(make_schema(permissions=TEXT_ARRAY, principal=PRINCIPAL)),
)
POLLED_ASSIGNMENTS = extend_schema(ACCOUNT_MAPPING, polled_at=TIME)
SKIPPED_WORKSPACES = make_schema(
    polled_at=TIME, workspace_id=BIGINT, workspace_name=TEXT
)
REFRESH_RUNS = make_schema(
    polled_at=TIME,
    status=TEXT,
    rejected_lines=BIGINT,
    skipped_workspaces=BIGINT,
    registry_rows=BIGINT,
    mapping_rows=BIGINT,
)

CATALOG_TABLES = make_schema(
    table_catalog=TEXT,
    table_schema=TEXT,
    table_name=TEXT,
    table_type=TEXT,
    column_names=TEXT_ARRAY,
)

AUDIT_LOG = make_schema(
    event_id=BIGINT,
    workspace_id=BIGINT,
    event_time=TIME,
    ingested_at=TIME,
    actor_name=TEXT,
    source_ip=TEXT,
    service_name=TEXT,
    action_name=TEXT,
    status_code=IntegerType(),
    duration_ms=BIGINT,
    request_params=TEXT,
)
BILLING_USAGE = make_schema(
    record_id=BIGINT,
    workspace_id=TEXT,
    sku_name=TEXT,
    usage_start_time=TIME,
    usage_end_time=TIME,
    usage_quantity=DecimalType(18, 4),
    record_type=TEXT,
    run_as=TEXT,
    usage_metadata=make_schema(cluster_name=TEXT, job_name=TEXT),
    ingestion_date=DATE,
)
TABLE_LINEAGE = make_schema(
    lineage_id=BIGINT,
    workspace_id=BIGINT,
    workspace_name=TEXT,
    event_time=TIME,
    source_table=TEXT,
    target_table=TEXT,
    entity_type=TEXT,
    created_by=TEXT,
)
LIST_PRICES = make_schema(
    sku_name=TEXT,
    price_start_time=TIME,
    price_end_time=TIME,
    usage_unit=TEXT,
    unit_price=DecimalType(10, 4),
)

# Values of audit_log.status_code.
STATUS_SUCCEEDED = 200
STATUS_LOGIN_FAILED = 401
STATUS_DENIED = 403


class SchemaMismatch(ValueError):
    """Raised when incoming rows do not match the target table's declared schema."""

    def __init__(self, expected: StructType, actual: StructType):
        super().__init__(
            f"Expected schema ({expected.toDDL()}) but got ({actual.toDDL()})."
        )
        self.expected = expected
        self.actual = actual


def check_schema(actual: StructType, expected: StructType) -> None:
    """Raise `SchemaMismatch` unless column names, order, types and nullability all match."""

    def get_field_specs(schema: StructType) -> list[tuple]:
        return [(field.name, field.dataType, field.nullable) for field in schema]

    if get_field_specs(actual) != get_field_specs(expected):
        raise SchemaMismatch(expected, actual)


def registry_schema(cloud: str) -> StructType:
    """Return the registry's declared schema for an account in `cloud`."""
    if cloud not in REGISTRY_BY_CLOUD:
        raise ValueError(
            f"Unknown cloud {cloud!r}; choose one of {sorted(REGISTRY_BY_CLOUD)}."
        )
    return REGISTRY_BY_CLOUD[cloud]
