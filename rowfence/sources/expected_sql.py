"""DuckDB SQL that computes the expected results of this package's queries for the tests."""

from rowfence.expected_sql import (
    ASSIGNMENT_ENTRIES,
    JSON_OBJECT_LINES,
    PAYLOAD_FIELDS,
    TOLERATED_ERROR_SQL,
    USABLE_POLLS,
)
from rowfence.schemas import AWS_REGISTRY, AZURE_REGISTRY

GATHER_ASSIGNMENT_FILES = f"""
    SELECT response_id, entry_number, polled_at, workspace_id, workspace_name, permissions,
           user_name, service_principal_name, group_name, display_name
    FROM {ASSIGNMENT_ENTRIES}"""

TRIAGE_ASSIGNMENT_ERRORS = f"""
    SELECT polled_at, workspace_id,
           CASE WHEN fatal_message IS NOT NULL THEN 'fatal' WHEN skipped THEN 'skipped'
                WHEN entries = 0 THEN 'empty' ELSE 'loaded' END AS outcome,
           responses, entries, fatal_message, polled_at IN {USABLE_POLLS} AS poll_usable
    FROM (SELECT polled_at, workspace_id, count(*) AS responses,
                 coalesce(sum(len(assignments)) FILTER (error_message IS NULL), 0)::BIGINT
                     AS entries,
                 min(error_message) FILTER (error_message <> {TOLERATED_ERROR_SQL}) AS fatal_message,
                 bool_or(error_message = {TOLERATED_ERROR_SQL}) AS skipped
          FROM assignment_responses GROUP BY ALL)"""

LISTING_SCHEMA_DRIFT = f"""
    WITH found AS (
        SELECT line_id, key AS field_name,
               CASE WHEN type = 'VARCHAR' THEN 'string'
                    WHEN type IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(type)
                    ELSE 'number' END AS json_type
        FROM {PAYLOAD_FIELDS}
        UNION ALL
        SELECT line_id, '', 'unreadable'
        FROM workspace_listings ANTI JOIN {JSON_OBJECT_LINES} USING (line_id))
    SELECT polled_at, cloud, field_name, json_type, count(*) AS line_count,
           list_contains(IF(cloud = 'azure', {AZURE_REGISTRY.names}, {AWS_REGISTRY.names}),
                         field_name) AS declared
    FROM found JOIN workspace_listings USING (line_id) GROUP BY ALL"""
