"""Flatten and classify workspace assignment responses from the account service.

A *poll* is all responses with the same `polled_at`. It is *usable* if it has no errors other than
`TOLERATED_ERROR`. Otherwise it is incomplete, and loading it would accidentally revoke access.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rowfence import schemas
from rowfence.functions.sqltext import quote_string, quote_timestamp
from rowfence.operators.joins import join_lookup, join_skewed
from rowfence.operators.materialize import written
from rowfence.operators.ranking import latest_per_key_keep_null_keys

# The error the service returns for a workspace that has no account-level assignments.
TOLERATED_ERROR = "Permission assignment APIs are not available for this workspace."

IS_SKIPPED = f"error_message <=> {quote_string(TOLERATED_ERROR)}"
IS_FATAL = f"error_message IS NOT NULL AND NOT {IS_SKIPPED}"
IS_ADMIN = "array_contains(permissions, 'ADMIN') IS TRUE"

# Identity types in order of precedence; each has a `<type>_name` field on the principal.
IDENTITY_TYPES = ("user", "service_principal", "group")

GRANT_KEYS = ("workspace_id", "identity_name")


def filter_by_poll(df: DataFrame, polled_at: datetime) -> DataFrame:
    return df.filter(f"polled_at = {quote_timestamp(polled_at)}")


def flatten_entries(responses: DataFrame) -> DataFrame:
    """Explode each successful response into one flat row per entry, numbered from 1."""
    source_columns = ["polled_at", "workspace_id", "workspace_name"]
    return (
        responses.filter("error_message IS NULL")
        .selectExpr(
            "response_id", *source_columns, "posexplode(assignments) AS (place, entry)"
        )
        .selectExpr(
            "response_id",
            "place + 1 AS entry_number",
            *source_columns,
            "entry.permissions",
            "entry.principal.*",
        )
    )


def entries(responses: DataFrame) -> DataFrame:
    """Flatten the responses and resolve each principal to an `identity_name` and `identity_type`."""
    name_columns = [f"{identity_type}_name" for identity_type in IDENTITY_TYPES]
    type_exprs = [
        f"nvl2({identity_type}_name, '{identity_type}', NULL)"
        for identity_type in IDENTITY_TYPES
    ]
    with_identity = flatten_entries(responses).selectExpr(
        "*",
        f"coalesce({', '.join(name_columns)}) AS identity_name",
        f"coalesce({', '.join(type_exprs)}) AS identity_type",
    )
    return with_identity.drop(*name_columns)


def mapping_rows(responses: DataFrame) -> DataFrame:
    """Return the deduplicated account mapping rows in `responses`."""
    return entries(responses).select(*schemas.ACCOUNT_MAPPING.names).distinct()


def latest_assignments(responses: DataFrame) -> DataFrame:
    """Return the latest entry per workspace and identity across polls, plus all null-key entries."""
    order_columns = ("polled_at", "response_id", "entry_number")
    assignments = entries(responses).select(
        *schemas.ACCOUNT_MAPPING.names, *order_columns
    )
    return latest_per_key_keep_null_keys(assignments, GRANT_KEYS, order_columns).drop(
        *order_columns
    )


def poll_outcomes(responses: DataFrame) -> DataFrame:
    """Return one row per poll with its minimum `fatal_message`, or null if the poll is usable."""
    fatal_message = expr(
        f"min(error_message) FILTER (WHERE {IS_FATAL}) AS fatal_message"
    )
    return responses.groupBy("polled_at").agg(fatal_message)


def usable_polls(responses: DataFrame) -> DataFrame:
    """Return each usable poll with the time of the next usable poll as `next_polled_at`.

    The polls are collected into one array, which grows with the poll count, not the account size.
    """
    usable = poll_outcomes(responses).filter("fatal_message IS NULL")
    return (
        usable.selectExpr("array_sort(collect_list(polled_at)) AS polls")
        .selectExpr("inline(arrays_zip(polls, slice(polls, 2, size(polls))))")
        .toDF("polled_at", "next_polled_at")
    )


def newest_usable_poll(responses: DataFrame) -> datetime | None:
    usable = poll_outcomes(responses).filter("fatal_message IS NULL")
    return usable.selectExpr("max(polled_at)").first()[0]


def listed_assignments(workspaces: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the outcome and assignments of each listed (polled_at, workspace_id, workspace_name).

    `outcome` is as in `classify_responses`, or 'unanswered'. A loaded workspace has one row per
    distinct assignment; any other has one row with null assignment columns. `poll_usable` is false
    if any workspace in the poll is fatal or unanswered. Unlisted workspaces are ignored.
    """
    join_keys = ["polled_at", "workspace_id"]
    joined = workspaces.distinct().join(
        _workspace_outcomes(responses)[*join_keys, "outcome"], join_keys, "left"
    )
    outcomes, _ = written(joined.fillna("unanswered", "outcome"))
    polls = outcomes.groupBy("polled_at").agg(
        expr("every(outcome NOT IN ('fatal', 'unanswered')) AS poll_usable")
    )
    entry_columns = ["identity_name", "identity_type", "permissions", "display_name"]
    loaded = (
        entries(responses)
        .selectExpr(*join_keys, "'loaded' AS outcome", *entry_columns)
        .distinct()
    )
    with_poll_status = join_lookup(outcomes, polls, "polled_at")
    result = join_skewed(loaded, with_poll_status, [*join_keys, "outcome"]).unionByName(
        with_poll_status.filter("outcome <> 'loaded'"), allowMissingColumns=True
    )
    return result.select(
        *join_keys, "workspace_name", "outcome", *entry_columns, "poll_usable"
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Classify each workspace in each poll as 'loaded', 'empty', 'skipped' or 'fatal'."""
    polls = poll_outcomes(responses).selectExpr(
        "polled_at", "fatal_message IS NULL AS poll_usable"
    )
    return join_lookup(_workspace_outcomes(responses), polls, "polled_at")


def _workspace_outcomes(responses: DataFrame) -> DataFrame:
    entry_count_expr = (
        "IF(error_message IS NULL, coalesce(array_size(assignments), 0), 0)"
    )
    workspace_stats = responses.groupBy("polled_at", "workspace_id").agg(
        expr("count(1) AS responses"),
        expr(f"sum({entry_count_expr}) AS entries"),
        expr(f"min(error_message) FILTER (WHERE {IS_FATAL}) AS fatal_message"),
        expr(f"bool_or({IS_SKIPPED}) AS skipped"),
    )
    return workspace_stats.selectExpr(
        "polled_at",
        "workspace_id",
        """CASE WHEN fatal_message IS NOT NULL THEN 'fatal' WHEN skipped THEN 'skipped'
                WHEN entries = 0 THEN 'empty' ELSE 'loaded' END AS outcome""",
        "responses",
        "entries",
        "fatal_message",
    )
