"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

from rowfence.expected_sql import (
    EDITED_CUSTOM_MAPPING,
    ASSIGNMENT_ENTRIES,
    GRANTS,
    GROUP_TEXT_GRANTS,
    MAPPING_COLUMNS,
    WORKSPACE_NAMES,
    POLLED_MAPPING,
    REFRESHED_MAPPING,
    VISIBLE_AUDIT,
    VISIBLE_LINEAGE,
    VISIBLE_USAGE,
    TEXT_GRANTS,
    TEXT_WORKSPACE_NAMES,
    TOLERATED_ERROR_SQL,
    USABLE_POLLS,
    USAGE_MONTH,
    grants,
    latest_lines_sql,
    restricted,
    valid_lines_sql,
    visible,
)
from rowfence.schemas import AWS_REGISTRY, AZURE_REGISTRY, TEXT

_WITH_ADDED_GRANTS = """(
    FROM custom_mapping
    UNION ALL SELECT workspace_id, identity_name FROM mapping_edits WHERE edit_kind = 'add')"""

_AWS_COLUMNS = ", ".join(AWS_REGISTRY.names)
_AZURE_COLUMNS = ", ".join(AZURE_REGISTRY.names)
_AWS_LINES = valid_lines_sql(
    *(field.name for field in AWS_REGISTRY if field.dataType == TEXT)
)
_AZURE_LINES = valid_lines_sql(
    *(field.name for field in AZURE_REGISTRY if field.dataType == TEXT)
)

SETUP_CUSTOM_MAPPING = f"""
    SELECT workspace_id, list_sort(list_distinct(list(identity_name))) AS identity_name
    FROM {_WITH_ADDED_GRANTS} GROUP BY workspace_id"""

APPLY_MAPPING_EDITS = f"SELECT * FROM {EDITED_CUSTOM_MAPPING}"

REFRESH_WORKSPACE_REGISTRY = f"""
    WITH lines AS {_AWS_LINES}, newest AS (SELECT {_AWS_COLUMNS} FROM {latest_lines_sql("lines")})
    SELECT * FROM workspaces_detail ANTI JOIN newest USING (workspace_id)
    UNION ALL SELECT newest.* FROM newest LEFT JOIN workspaces_detail USING (workspace_id)
    UNION ALL SELECT {_AWS_COLUMNS} FROM lines WHERE workspace_id IS NULL"""

LOAD_AZURE_REGISTRY = f"""
    WITH lines AS (FROM {_AZURE_LINES} WHERE cloud = 'azure')
    SELECT {_AZURE_COLUMNS} FROM {latest_lines_sql("lines")}
    UNION ALL SELECT {_AZURE_COLUMNS} FROM lines WHERE workspace_id IS NULL"""

REFRESH_IDENTITY_MAPPING = f"SELECT * FROM {REFRESHED_MAPPING}"

UPSERT_MAPPING_COMPOSITE_KEY = f"""
    WITH newest AS (
        SELECT {MAPPING_COLUMNS} FROM {ASSIGNMENT_ENTRIES} WHERE identity_name IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY workspace_id, identity_name
            ORDER BY polled_at DESC, response_id DESC, entry_number DESC) = 1)
    SELECT * FROM identity_mapping ANTI JOIN newest USING (workspace_id, identity_name)
    UNION ALL
    SELECT newest.* FROM newest LEFT JOIN identity_mapping USING (workspace_id, identity_name)
    UNION ALL SELECT {MAPPING_COLUMNS} FROM {ASSIGNMENT_ENTRIES} WHERE identity_name IS NULL"""

RUN_ACCOUNT_REFRESH = f"""
    WITH lines AS {valid_lines_sql()},
    sizes AS (
        SELECT polled_at, count(workspace_id) AS stored
        FROM {USABLE_POLLS}
        LEFT JOIN (SELECT DISTINCT polled_at, {MAPPING_COLUMNS} FROM {ASSIGNMENT_ENTRIES}) USING (polled_at)
        GROUP BY polled_at),
    runs (at_time) AS (
        SELECT polled_at FROM workspace_listings UNION SELECT polled_at FROM assignment_responses)
    SELECT at_time AS polled_at,
           IF(at_time IN {USABLE_POLLS}, 'ok', 'failed') AS status,
           (SELECT count(*) FROM workspace_listings WHERE polled_at = at_time)
               - (SELECT count(*) FROM lines WHERE polled_at = at_time) AS rejected_lines,
           (SELECT count(DISTINCT workspace_id) FROM assignment_responses
            WHERE polled_at = at_time AND error_message = {TOLERATED_ERROR_SQL}) AS skipped_workspaces,
           (SELECT count(*) FROM workspaces_detail)
               + (SELECT count(DISTINCT workspace_id) + count(*) FILTER (workspace_id IS NULL)
                  FROM lines ANTI JOIN workspaces_detail USING (workspace_id)
                  WHERE polled_at <= at_time) AS registry_rows,
           coalesce((SELECT arg_max(stored, polled_at) FROM sizes WHERE polled_at <= at_time),
                    (SELECT count(*) FROM identity_mapping)) AS mapping_rows
    FROM runs"""

PUBLISH_RESTRICTED_CATALOG = f"""
    SELECT 'access' AS table_schema, 'v_audit_log' AS view_name, 'restricted' AS view_kind,
           count(*) AS visible_rows, count(n.workspace_name) AS named_rows
    FROM {VISIBLE_AUDIT} LEFT JOIN {WORKSPACE_NAMES} n USING (workspace_id)
    UNION ALL
    SELECT 'billing', 'v_billing_usage', 'restricted', count(*), count(n.workspace_name)
    FROM {VISIBLE_USAGE} LEFT JOIN {TEXT_WORKSPACE_NAMES} n USING (workspace_id)
    UNION ALL
    SELECT 'billing', 'v_list_prices', 'passthrough', count(*), 0 FROM list_prices
    UNION ALL
    SELECT 'lineage', 'v_table_lineage', 'restricted', count(*), count(n.workspace_name)
    FROM {VISIBLE_LINEAGE} LEFT JOIN {WORKSPACE_NAMES} n USING (workspace_id)"""

REPUBLISH_AFTER_STOP = f"""
    SELECT 'access' AS table_schema, 'v_audit_log' AS view_name, 'replaced' AS outcome,
           count(*) AS visible_rows
    FROM {restricted("audit_log", GRANTS, "group.only@corp.example")}
    UNION ALL
    SELECT 'billing', 'v_billing_usage', 'replaced', count(*)
    FROM {restricted("billing_usage", TEXT_GRANTS, "group.only@corp.example")}
    UNION ALL SELECT 'billing', 'v_list_prices', 'denied', NULL
    UNION ALL SELECT 'lineage', 'v_table_lineage', 'excluded', NULL"""

REFRESH_AND_PUBLISH_END_TO_END = f"""
    SELECT workspace_id, workspace_name, count(*) AS event_rows
    FROM {restricted("audit_log", grants(POLLED_MAPPING, _WITH_ADDED_GRANTS))}
    LEFT JOIN {latest_lines_sql(valid_lines_sql("workspace_name"))} USING (workspace_id) GROUP BY ALL"""

EXPORT_GROUP_STATEMENTS = f"""
    SELECT group_name, workspace_id, workspace_name, {USAGE_MONTH}, sku_name, count(*) AS records,
           sum(usage_quantity)::DECIMAL(28, 4) AS quantity
    FROM billing_usage JOIN {GROUP_TEXT_GRANTS} USING (workspace_id)
    LEFT JOIN {TEXT_WORKSPACE_NAMES} USING (workspace_id) GROUP BY ALL"""

INCREMENTAL_EXTRACT_REFRESH = f"""
    SELECT DISTINCT event_id, workspace_id,
           CASE WHEN stored THEN 'delete' WHEN is_old THEN 'backfill' ELSE 'append' END
               AS change_kind
    FROM (SELECT event_id, workspace_id, ingested_at < TIMESTAMP '2025-03-01' AS is_old,
                 is_old AND workspace_id IN {visible()} AS stored,
                 workspace_id IN {visible(grants(custom=EDITED_CUSTOM_MAPPING))} AS wanted
          FROM audit_log WHERE workspace_id IS NOT NULL)
    WHERE stored <> wanted"""

FETCH_ACCOUNT_ASSIGNMENTS = f"""
    WITH outcomes AS (
        SELECT polled_at, workspace_id, listed.workspace_name,
               CASE WHEN bool_or(error_message <> {TOLERATED_ERROR_SQL}) THEN 'fatal'
                    WHEN bool_or(error_message = {TOLERATED_ERROR_SQL}) THEN 'skipped'
                    WHEN count(response_id) = 0 THEN 'unanswered'
                    WHEN sum(len(assignments)) > 0 THEN 'loaded' ELSE 'empty' END AS outcome
        FROM {valid_lines_sql("workspace_name")} listed
        LEFT JOIN assignment_responses USING (polled_at, workspace_id)
        WHERE workspace_id IS NOT NULL GROUP BY ALL)
    SELECT DISTINCT o.*, identity_name, identity_type, permissions, display_name,
           o.polled_at NOT IN (SELECT polled_at FROM outcomes
                               WHERE outcome IN ('fatal', 'unanswered')) AS poll_usable
    FROM outcomes o LEFT JOIN {ASSIGNMENT_ENTRIES} e
        ON (e.polled_at, e.workspace_id, 'loaded') = (o.polled_at, o.workspace_id, o.outcome)"""

RUN_JOBS_SEPARATELY = f"""
    SELECT 1 AS run_number, 'refused' AS status, 0::BIGINT AS skipped_workspaces,
           NULL::BIGINT AS visible_rows
    UNION ALL SELECT 2, 'ok', 0, NULL
    UNION ALL SELECT 3, 'ok', 0, count(*) FROM {VISIBLE_AUDIT}
    UNION ALL
    SELECT 4, 'ok',
           (SELECT count(DISTINCT workspace_id) FROM assignment_responses
            WHERE error_message = {TOLERATED_ERROR_SQL}
              AND polled_at = (SELECT max(polled_at) FROM {USABLE_POLLS})),
           count(*)
    FROM {restricted("audit_log", grants(REFRESHED_MAPPING))}"""
