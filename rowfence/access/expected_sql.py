"""DuckDB reference SQL that tests use to compute the expected results of this package's queries."""

from rowfence.expected_sql import (
    ACCOUNT_GRANTS,
    CUSTOM_GRANTS,
    EDITED_CUSTOM_MAPPING,
    ASSIGNMENT_ENTRIES,
    WORKSPACE_NAMES,
    VISIBLE_AUDIT,
    VISIBLE_LINEAGE,
    VISIBLE_USAGE,
    TEXT_WORKSPACE_NAMES,
    USABLE_POLLS,
    grants,
    number,
    grant_paths_sql,
    visible,
)

LATEST_WORKSPACE_NAME = f"""
    SELECT workspace_id, n.workspace_name, max(creation_time) AS creation_time,
           count(*) AS registry_rows
    FROM workspaces_detail JOIN {WORKSPACE_NAMES} n USING (workspace_id) GROUP BY ALL"""

COMBINED_ENTITLEMENTS = f"""
    SELECT 'account' AS origin, m.workspace_id::VARCHAR AS workspace_id,
           m.workspace_id AS workspace_number, identity_name
    FROM identity_mapping m
    UNION ALL
    SELECT 'custom', workspace_id, {number("workspace_id")}, identity_name FROM custom_mapping"""

VISIBLE_WORKSPACES = f"""
    SELECT workspace_id, workspace_name, list_sort(list(identity_name)) AS via_identities,
           bool_or(workspace_id IN {visible(ACCOUNT_GRANTS)}) AS by_account,
           bool_or(workspace_id IN {visible(CUSTOM_GRANTS)}) AS by_custom
    FROM {grant_paths_sql()} LEFT JOIN {WORKSPACE_NAMES} USING (workspace_id)
    WHERE name = 'reader@corp.example' GROUP BY workspace_id, workspace_name"""

RESTRICTED_AUDIT_VIEW = f"""
    SELECT workspace_name, a.* FROM {VISIBLE_AUDIT} a LEFT JOIN {WORKSPACE_NAMES} USING (workspace_id)"""

RESTRICTED_BILLING_VIEW = f"""
    SELECT workspace_name, u.* FROM {VISIBLE_USAGE} u LEFT JOIN {TEXT_WORKSPACE_NAMES} USING (workspace_id)"""

RESTRICTED_LINEAGE_VIEW = f"""
    SELECT n.workspace_name AS tenant_workspace_name, l.*
    FROM {VISIBLE_LINEAGE} l LEFT JOIN {WORKSPACE_NAMES} n USING (workspace_id)"""

PASSTHROUGH_PRICES_VIEW = "SELECT * FROM list_prices"

ONE_VIEW_MANY_READERS = f"""
    SELECT name AS reader_name, count(event_id) AS visible_rows,
           count(DISTINCT a.workspace_id) AS workspaces, max(event_time) AS last_event_time
    FROM (VALUES ('reader@corp.example'), ('group.only@corp.example'), ('direct.only@corp.example'),
                 ('chief.admin@corp.example'), ('nobody@corp.example')) readers (name)
    LEFT JOIN (SELECT DISTINCT name, workspace_id FROM {grant_paths_sql()}) seen USING (name)
    LEFT JOIN audit_log a ON a.workspace_id = seen.workspace_id
    GROUP BY name"""

VIEW_FOLLOWS_MAPPING_EDITS = f"""
    SELECT workspace_id, count(*) FILTER (was_seen) AS rows_before,
           count(*) FILTER (is_seen) AS rows_after
    FROM (SELECT workspace_id, workspace_id IN {visible()} AS was_seen,
                 workspace_id IN {visible(grants(custom=EDITED_CUSTOM_MAPPING))} AS is_seen
          FROM audit_log)
    WHERE was_seen OR is_seen GROUP BY workspace_id"""

ADMIN_BYPASS_VIEW = f"""
    WITH mapped AS (
        SELECT workspace_id FROM identity_mapping
        UNION SELECT {number("workspace_id")} FROM custom_mapping),
    seen AS (
        SELECT name, workspace_id, bool_and(bypass) AS by_bypass
        FROM (SELECT name, workspace_id, false AS bypass FROM {grant_paths_sql()}
              UNION ALL
              SELECT member_name, workspace_id, true FROM group_members, mapped
              WHERE group_name = 'admins')
        WHERE name IN ('chief.admin@corp.example', 'reader@corp.example') GROUP BY ALL)
    SELECT name AS reader_name, workspace_id, count(*) AS event_rows, by_bypass
    FROM seen JOIN audit_log USING (workspace_id) GROUP BY ALL"""

ADMIN_PERMISSION_ACCESS = """
    WITH admins AS (
        FROM identity_mapping
        WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL
          AND list_contains(permissions, 'ADMIN')),
    admitted AS (
        SELECT identity_name AS reader_name, workspace_id, true AS direct FROM admins
        WHERE identity_type IN ('user', 'service_principal')
        UNION ALL
        SELECT member_name, workspace_id, false
        FROM admins JOIN group_members ON identity_name = group_name WHERE identity_type = 'group')
    SELECT reader_name, workspace_id, bool_or(direct) AS direct,
           (SELECT count(*) FROM audit_log a WHERE a.workspace_id = admitted.workspace_id)
               AS visible_rows
    FROM admitted GROUP BY reader_name, workspace_id"""

POINT_IN_TIME_AUDIT_VIEW = f"""
    WITH held AS (
        FROM (SELECT workspace_id, identity_name, polled_at FROM {ASSIGNMENT_ENTRIES}
              UNION SELECT workspace_id, identity_name, NULL FROM identity_mapping)
        WHERE identity_name = 'reader@corp.example' OR identity_name IN (
            SELECT group_name FROM group_members WHERE member_name = 'reader@corp.example')),
    dated AS (
        SELECT event_id, workspace_id, event_time, max(polled_at) AS grants_polled_at
        FROM audit_log LEFT JOIN {USABLE_POLLS} ON polled_at <= event_time GROUP BY ALL)
    SELECT * FROM dated WHERE EXISTS (
        FROM held WHERE held.workspace_id = dated.workspace_id
                    AND polled_at IS NOT DISTINCT FROM grants_polled_at)"""
