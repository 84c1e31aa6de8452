"""DuckDB subqueries shared by each package's `expected_sql` module.

Those modules define a reference implementation of each query, written for clarity rather than
scale. They are used only by the tests, which compare their results with the Spark output.
"""

from __future__ import annotations

TOLERATED_ERROR_SQL = (
    "'Permission assignment APIs are not available for this workspace.'"
)
ASCII_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def number(expr: str) -> str:
    """Return SQL that parses `expr` as a bigint, or yields null if it is invalid."""
    trimmed = f"trim({expr}, {ASCII_SPACE})"
    is_integer = f"regexp_full_match({trimmed}, '[+-]?[0-9]+')"
    return f"CASE WHEN {is_integer} THEN try_cast({trimmed} AS BIGINT) END"


def ascii_lower(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def grants(account: str = "identity_mapping", custom: str = "custom_mapping") -> str:
    """Return SQL for the distinct non-null grants in both mappings, with numeric workspace ids."""
    return f"""(
        SELECT * FROM (
            SELECT workspace_id, identity_name FROM {account}
            UNION SELECT {number("workspace_id")}, identity_name FROM {custom})
        WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL)"""


GRANTS = grants()
ACCOUNT_GRANTS = grants(custom="(FROM custom_mapping WHERE false)")
CUSTOM_GRANTS = grants(account="(FROM identity_mapping WHERE false)")
TEXT_GRANTS = """(
    SELECT * FROM (
        SELECT workspace_id::VARCHAR AS workspace_id, identity_name FROM identity_mapping
        UNION SELECT workspace_id, identity_name FROM custom_mapping)
    WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL)"""
GROUPS = "(SELECT group_name FROM group_members)"
GROUP_TEXT_GRANTS = f"""(
    SELECT workspace_id, identity_name AS group_name FROM {TEXT_GRANTS}
    WHERE identity_name IN {GROUPS})"""


def grant_paths_sql(grants_sql: str = GRANTS) -> str:
    """Return SQL that expands each grant to the grantee and its direct members, as `name`."""
    return f"""(
        SELECT identity_name AS name, workspace_id, identity_name FROM {grants_sql}
        UNION
        SELECT member_name, workspace_id, identity_name
        FROM {grants_sql} JOIN group_members ON identity_name = group_name)"""


def matrix(grants_sql: str = GRANTS) -> str:
    """Return SQL for the distinct (reader_name, workspace_id) pairs, excluding groups."""
    return f"""(
        SELECT DISTINCT name AS reader_name, workspace_id FROM {grant_paths_sql(grants_sql)}
        WHERE name NOT IN {GROUPS})"""


def visible(grants_sql: str = GRANTS, reader: str = "reader@corp.example") -> str:
    return f"(SELECT workspace_id FROM {grant_paths_sql(grants_sql)} WHERE name = '{reader}')"


def restricted(
    table: str, grants_sql: str = GRANTS, reader: str = "reader@corp.example"
) -> str:
    return (
        f"(SELECT * FROM {table} WHERE workspace_id IN {visible(grants_sql, reader)})"
    )


VISIBLE_AUDIT = restricted("audit_log")
VISIBLE_USAGE = restricted("billing_usage", TEXT_GRANTS)
VISIBLE_LINEAGE = restricted("table_lineage")

UNENTITLED_EVENTS = f"""(
    SELECT DISTINCT * FROM audit_log a
    WHERE workspace_id IS NOT NULL AND actor_name IS NOT NULL AND NOT EXISTS (
        FROM {grant_paths_sql()} r WHERE r.name = a.actor_name AND r.workspace_id = a.workspace_id))"""

WORKSPACE_NAMES = """(
    SELECT workspace_id, workspace_name FROM workspaces_detail WHERE workspace_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id
        ORDER BY creation_time DESC NULLS LAST, workspace_name DESC NULLS LAST) = 1)"""
TEXT_WORKSPACE_NAMES = f"(SELECT workspace_id::VARCHAR AS workspace_id, workspace_name FROM {WORKSPACE_NAMES})"

EDITED_CUSTOM_MAPPING = """(
    SELECT workspace_id, identity_name
    FROM (SELECT *, NULL AS edited_at, NULL AS edit_id FROM custom_mapping
          UNION ALL
          SELECT DISTINCT workspace_id, identity_name, edited_at, edit_id FROM mapping_edits
          WHERE edit_kind = 'add') kept
    WHERE NOT EXISTS (
        FROM mapping_edits e
        WHERE e.edit_kind = 'remove'
          AND e.workspace_id IS NOT DISTINCT FROM kept.workspace_id
          AND e.identity_name IS NOT DISTINCT FROM kept.identity_name
          AND (kept.edit_id IS NULL
               OR (e.edited_at, e.edit_id) > (kept.edited_at, kept.edit_id))))"""

ASSIGNMENT_ENTRIES = """(
    SELECT * EXCLUDE (entry), entry.permissions, unnest(entry.principal),
           coalesce(entry.principal.user_name, entry.principal.service_principal_name,
                    entry.principal.group_name) AS identity_name,
           CASE WHEN entry.principal.user_name IS NOT NULL THEN 'user'
                WHEN entry.principal.service_principal_name IS NOT NULL THEN 'service_principal'
                WHEN entry.principal.group_name IS NOT NULL THEN 'group' END AS identity_type
    FROM (SELECT response_id, polled_at, workspace_id, workspace_name, unnest(assignments) AS entry,
                 generate_subscripts(assignments, 1)::INT AS entry_number
          FROM assignment_responses WHERE error_message IS NULL))"""
USABLE_POLLS = f"""(
    SELECT polled_at FROM assignment_responses GROUP BY polled_at
    HAVING bool_and(error_message IS NULL OR error_message = {TOLERATED_ERROR_SQL}))"""
MAPPING_COLUMNS = "workspace_id, workspace_name, identity_name, identity_type, permissions, display_name"
POLLED_MAPPING = f"""(
    SELECT DISTINCT {MAPPING_COLUMNS} FROM {ASSIGNMENT_ENTRIES}
    WHERE polled_at = (SELECT max(polled_at) FROM {USABLE_POLLS}))"""
REFRESHED_MAPPING = f"""(
    FROM {POLLED_MAPPING} UNION ALL FROM identity_mapping WHERE NOT EXISTS {USABLE_POLLS})"""

# DuckDB also accepts trailing commas, NaN and Infinity, which are not valid JSON.
JSON_OBJECT_LINES = r"""(
    SELECT * FROM workspace_listings
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
      AND NOT regexp_matches(regexp_replace(payload, '"([^"\\]|\\.)*"', '0', 'g'),
                             ',\s*[\]}]|nan|inf', 'i'))"""
PAYLOAD_FIELDS = f"""(
    SELECT line_id, field.key, field.type, field.value ->> '$' AS text
    FROM {JSON_OBJECT_LINES}, json_each(CASE WHEN json_valid(payload) THEN payload END) field
    QUALIFY row_number() OVER (PARTITION BY line_id, field.key ORDER BY field.id DESC) = 1)"""


def valid_lines_sql(*text_columns: str) -> str:
    """Return SQL for valid listing lines with `workspace_id`, `creation_time` and `text_columns`."""
    text_columns_sql = "".join(
        f", max(text) FILTER (key = '{name}') AS {name}" for name in text_columns
    )
    return f"""(
        SELECT line_id, polled_at, cloud,
               try_cast(max(text) FILTER (key = 'workspace_id') AS BIGINT) AS workspace_id,
               try_cast(max(text) FILTER (key = 'creation_time') AS BIGINT) AS creation_time {text_columns_sql}
        FROM {JSON_OBJECT_LINES} LEFT JOIN {PAYLOAD_FIELDS} USING (line_id)
        GROUP BY line_id, polled_at, cloud
        HAVING count(*) FILTER (key IN ('workspace_id', 'creation_time') AND type <> 'NULL'
            AND (type NOT IN ('BIGINT', 'UBIGINT') OR try_cast(text AS BIGINT) IS NULL)) = 0)"""


def latest_lines_sql(lines_sql: str) -> str:
    return f"""(
        SELECT * FROM {lines_sql} WHERE workspace_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY workspace_id ORDER BY polled_at DESC, line_id DESC) = 1)"""


def priced(usage_sql: str) -> str:
    """Return SQL that adds `cost` to usage records; it is null when no price applies."""
    return f"""(
        SELECT u.*, CASE WHEN p.price_end_time IS NULL OR p.price_end_time > u.usage_start_time
                         THEN u.usage_quantity::DECIMAL(28, 4) * p.unit_price END AS cost
        FROM {usage_sql} u ASOF LEFT JOIN list_prices p
            ON u.sku_name = p.sku_name AND u.usage_start_time >= p.price_start_time)"""


USAGE_MONTH = "date_trunc('month', usage_start_time)::DATE AS usage_month"
