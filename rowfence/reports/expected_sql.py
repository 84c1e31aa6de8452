"""DuckDB reference SQL that defines the expected results of this package's queries in tests."""

from rowfence.expected_sql import (
    ACCOUNT_GRANTS,
    ASCII_SPACE,
    CUSTOM_GRANTS,
    EDITED_CUSTOM_MAPPING,
    ASSIGNMENT_ENTRIES,
    GRANTS,
    GROUP_TEXT_GRANTS,
    GROUPS,
    WORKSPACE_NAMES,
    REFRESHED_MAPPING,
    VISIBLE_AUDIT,
    VISIBLE_LINEAGE,
    VISIBLE_USAGE,
    TEXT_GRANTS,
    TEXT_WORKSPACE_NAMES,
    UNENTITLED_EVENTS,
    USABLE_POLLS,
    USAGE_MONTH,
    ascii_lower,
    grants,
    matrix,
    number,
    priced,
    grant_paths_sql,
    valid_lines_sql,
    visible,
)

EFFECTIVE_ACCESS_MATRIX = f"""
    SELECT name AS reader_name, workspace_id, bool_or(identity_name = name) AS direct,
           coalesce(list_sort(list(identity_name) FILTER (identity_name <> name)), []) AS via_groups
    FROM {grant_paths_sql()} WHERE name NOT IN {GROUPS} GROUP BY name, workspace_id"""

WORKSPACE_ACCESS_REVIEW = f"""
    WITH granted AS (
        SELECT workspace_id, count(*) AS identities,
               count(*) FILTER (identity_name IN {GROUPS}) AS of_groups
        FROM {GRANTS} GROUP BY workspace_id),
    seen AS (SELECT workspace_id, count(*) AS by_any FROM {matrix()} GROUP BY ALL),
    seen_anyway AS (
        SELECT workspace_id, count(*) AS by_account FROM {matrix(ACCOUNT_GRANTS)} GROUP BY ALL)
    SELECT workspace_id, workspace_name, coalesce(identities, 0) AS granted_identities,
           coalesce(of_groups, 0) AS granted_groups, coalesce(by_any, 0) AS readers,
           readers - coalesce(by_account, 0) AS custom_only_readers
    FROM (FROM granted LEFT JOIN seen USING (workspace_id)
          LEFT JOIN seen_anyway USING (workspace_id))
    FULL JOIN {WORKSPACE_NAMES} USING (workspace_id)"""


def _rows_per_reader(table: str, grants_sql: str) -> str:
    return f"""(
        SELECT reader_name, sum(n)::BIGINT AS n FROM {matrix(grants_sql)}
        JOIN (SELECT workspace_id, count(*) AS n FROM {table} GROUP BY ALL) USING (workspace_id)
        GROUP BY ALL)"""


READER_ROW_EXPOSURE = f"""
    SELECT reader_name, coalesce(a.n, 0) AS audit_rows, coalesce(b.n, 0) AS billing_rows,
           coalesce(l.n, 0) AS lineage_rows
    FROM (SELECT identity_name AS reader_name FROM identity_mapping
          UNION SELECT identity_name FROM custom_mapping
          UNION SELECT member_name FROM group_members)
    LEFT JOIN {_rows_per_reader("audit_log", GRANTS)} a USING (reader_name)
    LEFT JOIN {_rows_per_reader("billing_usage", TEXT_GRANTS)} b USING (reader_name)
    LEFT JOIN {_rows_per_reader("table_lineage", GRANTS)} l USING (reader_name)
    WHERE reader_name IS NOT NULL AND reader_name NOT IN {GROUPS}"""

GROUP_REMOVAL_IMPACT = f"""
    WITH sole AS (
        SELECT name, min(identity_name) AS via FROM {grant_paths_sql()} WHERE name NOT IN {GROUPS}
        GROUP BY name, workspace_id HAVING count(*) = 1)
    SELECT group_name, count(DISTINCT member_name) FILTER (member_name NOT IN {GROUPS}) AS members,
           (SELECT count(*) FROM {GRANTS} WHERE identity_name = g.group_name) AS workspaces,
           (SELECT count(*) FROM sole WHERE via = g.group_name) AS lost_pairs,
           (SELECT count(DISTINCT name) FROM sole WHERE via = g.group_name) AS affected_readers
    FROM group_members g GROUP BY group_name"""

READER_ACCESS_CLASSES = f"""
    SELECT reader_name, min(reader_name) OVER alike AS class_name,
           count(*) OVER alike AS class_size, len(seen) AS workspaces
    FROM (SELECT reader_name, list_sort(list(workspace_id)) AS seen FROM {matrix()} GROUP BY ALL)
    WINDOW alike AS (PARTITION BY seen)"""

REDUNDANT_CUSTOM_GRANTS = f"""
    SELECT *, 'in_account_mapping' AS reason, NULL::VARCHAR AS covering_group
    FROM ({CUSTOM_GRANTS} INTERSECT {ACCOUNT_GRANTS})
    UNION ALL
    SELECT own.workspace_id, own.identity_name, 'via_group', min(r.identity_name)
    FROM ({CUSTOM_GRANTS} EXCEPT {ACCOUNT_GRANTS}) own
    JOIN {grant_paths_sql()} r ON r.name = own.identity_name AND r.workspace_id = own.workspace_id
    WHERE r.identity_name <> r.name AND r.name NOT IN {GROUPS} GROUP BY ALL"""


def _unreachable_rows_sql(table: str, grants_sql: str, workspace_names_sql: str) -> str:
    return f"""
        SELECT '{table}' AS source_name, s.workspace_id::VARCHAR AS workspace_id,
               count(*) AS row_count, n.workspace_id IS NOT NULL AS registered
        FROM {table} s ANTI JOIN {grants_sql} USING (workspace_id)
        LEFT JOIN {workspace_names_sql} n ON n.workspace_id = s.workspace_id GROUP BY ALL"""


UNREACHABLE_ROWS = f"""
    {_unreachable_rows_sql("audit_log", GRANTS, WORKSPACE_NAMES)}
    UNION ALL {_unreachable_rows_sql("billing_usage", TEXT_GRANTS, TEXT_WORKSPACE_NAMES)}
    UNION ALL {_unreachable_rows_sql("table_lineage", GRANTS, WORKSPACE_NAMES)}"""

UNENTITLED_ACTIVITY = f"""
    SELECT workspace_id, actor_name, count(*) AS events,
           count(*) FILTER (status_code = 200) AS succeeded,
           min(event_time) AS first_event_time, max(event_time) AS last_event_time
    FROM {UNENTITLED_EVENTS} GROUP BY ALL"""

DORMANT_GRANTS = f"""
    SELECT r.workspace_id, identity_name, max(event_time) AS last_used_at
    FROM {grant_paths_sql()} r LEFT JOIN audit_log a ON a.workspace_id = r.workspace_id AND actor_name = name
    GROUP BY r.workspace_id, identity_name
    HAVING last_used_at IS NULL
        OR last_used_at < (SELECT max(event_time) FROM audit_log) - INTERVAL 30 DAY"""

LINT_CUSTOM_MAPPING = f"""
    WITH known (name) AS (
        SELECT identity_name FROM identity_mapping
        UNION SELECT unnest([group_name, member_name]) FROM group_members),
    typed AS (
        SELECT workspace_id, identity_name, count(*) AS copies, {number("workspace_id")} AS id,
               trim(identity_name, {ASCII_SPACE}) AS trimmed
        FROM custom_mapping GROUP BY workspace_id, identity_name)
    SELECT workspace_id, identity_name, copies,
           CASE WHEN coalesce(trim(workspace_id, {ASCII_SPACE}), '') = '' THEN 'missing'
                WHEN id IS NULL THEN 'malformed'
                WHEN id NOT IN (SELECT workspace_id FROM {WORKSPACE_NAMES}) THEN 'unregistered'
                WHEN workspace_id <> id::VARCHAR THEN 'not_plain' ELSE 'ok' END AS id_status,
           CASE WHEN coalesce(trimmed, '') = '' THEN 'missing'
                WHEN identity_name IN (FROM known) THEN 'ok'
                WHEN {ascii_lower("trimmed")} IN (
                    SELECT {ascii_lower(f"trim(name, {ASCII_SPACE})")} FROM known) THEN 'near_miss'
                ELSE 'unknown' END AS identity_status
    FROM typed"""

IDENTITY_NAME_COLLISIONS = f"""
    WITH mentions (name, kind) AS (
        SELECT identity_name, identity_type FROM identity_mapping
        UNION SELECT identity_name, NULL FROM custom_mapping
        UNION SELECT group_name, 'group' FROM group_members
        UNION SELECT member_name, NULL FROM group_members)
    SELECT {ascii_lower("trim(name, ' ')")} AS folded_name,
           list_sort(list_distinct(list(name))) AS spellings,
           list_sort(list_distinct(list(kind))) AS kinds,
           bool_or(kind <> 'group' AND name IN (SELECT name FROM mentions WHERE kind = 'group'))
               IS TRUE AS shares_access
    FROM mentions WHERE name IS NOT NULL GROUP BY folded_name
    HAVING count(DISTINCT name) > 1 OR count(DISTINCT kind) > 1"""

VANISHED_WORKSPACES = f"""
    SELECT workspace_id, max(polled_at) AS last_listed_at,
           (SELECT count(*) FROM {GRANTS} g WHERE g.workspace_id = known.workspace_id)
               AS open_grants
    FROM (SELECT workspace_id, polled_at FROM {valid_lines_sql()}
          UNION SELECT workspace_id, NULL FROM workspaces_detail) known
    WHERE workspace_id IS NOT NULL GROUP BY workspace_id
    HAVING (last_listed_at = (SELECT max(polled_at) FROM workspace_listings)) IS NOT TRUE"""


def _permission_sets(mapping_sql: str, name: str) -> str:
    return f"""(
        SELECT workspace_id, identity_name,
               list_sort(list_distinct(flatten(list(coalesce(permissions, []))))) AS {name}
        FROM {mapping_sql} WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL GROUP BY ALL)"""


MAPPING_REFRESH_DIFF = f"""
    SELECT workspace_id, identity_name,
           CASE WHEN old_permissions IS NULL THEN 'added'
                WHEN new_permissions IS NULL THEN 'removed' ELSE 'changed' END AS change_kind,
           old_permissions, new_permissions
    FROM {_permission_sets("identity_mapping", "old_permissions")}
    FULL JOIN {_permission_sets(REFRESHED_MAPPING, "new_permissions")}
        USING (workspace_id, identity_name)
    WHERE old_permissions IS DISTINCT FROM new_permissions"""

REFRESH_ACCESS_IMPACT = f"""
    WITH earlier AS {matrix()}, later AS {matrix(grants(account=REFRESHED_MAPPING))}
    SELECT *, 'gained' AS change_kind FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'lost' FROM (FROM earlier EXCEPT FROM later)"""

UNANSWERED_WORKSPACE_LOSSES = f"""
    WITH poll AS (
        FROM assignment_responses WHERE polled_at = (SELECT max(polled_at) FROM {USABLE_POLLS}))
    SELECT workspace_id,
           IF(workspace_id IN (SELECT workspace_id FROM poll), 'skipped', 'not_asked') AS cause,
           count(*) AS lost_identities
    FROM {ACCOUNT_GRANTS}
    WHERE EXISTS (FROM poll)
      AND workspace_id NOT IN (SELECT workspace_id FROM poll WHERE error_message IS NULL)
    GROUP BY ALL"""

INEFFECTIVE_REVOCATIONS = f"""
    WITH revoked (workspace_id, name) AS (
        SELECT DISTINCT {number("workspace_id")}, identity_name
        FROM (SELECT workspace_id, identity_name FROM mapping_edits WHERE edit_kind = 'remove'
              EXCEPT FROM {EDITED_CUSTOM_MAPPING}))
    SELECT workspace_id, name AS identity_name, bool_or(r.identity_name = name) AS still_own,
           min(r.identity_name) FILTER (r.identity_name <> name) AS covering_group
    FROM revoked JOIN {grant_paths_sql(grants(custom=EDITED_CUSTOM_MAPPING))} r USING (workspace_id, name)
    GROUP BY workspace_id, name"""

THINLY_ADMINISTERED_WORKSPACES = f"""
    WITH admins AS (
        SELECT workspace_id,
               CASE WHEN identity_type IN ('user', 'service_principal') THEN identity_name
                    WHEN identity_type = 'group' THEN member_name END AS person
        FROM identity_mapping LEFT JOIN group_members ON identity_name = group_name
        WHERE list_contains(permissions, 'ADMIN'))
    SELECT workspace_id, workspace_name, min(person) AS sole_admin
    FROM {WORKSPACE_NAMES} LEFT JOIN admins USING (workspace_id)
    GROUP BY ALL HAVING count(DISTINCT person) <= 1"""

ASSIGNMENT_HISTORY = f"""
    WITH polls AS (SELECT *, row_number() OVER (ORDER BY polled_at) AS n FROM {USABLE_POLLS}),
    present AS (
        SELECT workspace_id, identity_name, n, polled_at,
               bool_or(list_contains(permissions, 'ADMIN')) IS TRUE AS is_admin
        FROM {ASSIGNMENT_ENTRIES} JOIN polls USING (polled_at) WHERE identity_name IS NOT NULL GROUP BY ALL),
    runs AS (
        SELECT workspace_id, identity_name, is_admin, run, min(polled_at) AS valid_from,
               max(n) + 1 AS n
        FROM (SELECT *, n - row_number() OVER (
                  PARTITION BY workspace_id, identity_name, is_admin ORDER BY n) AS run
              FROM present)
        GROUP BY ALL)
    SELECT workspace_id, identity_name, valid_from, polled_at AS valid_to, is_admin
    FROM runs LEFT JOIN polls USING (n)"""

WORKSPACE_CHANGE_HISTORY = f"""
    WITH kept AS (
        FROM {valid_lines_sql("workspace_name", "workspace_status", "pricing_tier")}
        WHERE workspace_id IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY workspace_id, polled_at ORDER BY line_id DESC) = 1)
    SELECT workspace_id, polled_at, field_name, lag(new_value) OVER in_order AS old_value, new_value
    FROM (SELECT workspace_id, polled_at,
                 unnest(['workspace_name', 'workspace_status', 'pricing_tier']) AS field_name,
                 unnest([workspace_name, workspace_status, pricing_tier]) AS new_value
          FROM kept)
    WINDOW in_order AS (PARTITION BY workspace_id, field_name ORDER BY polled_at)
    QUALIFY row_number() OVER in_order > 1 AND old_value IS DISTINCT FROM new_value"""

RESTRICTED_COST_REPORT = f"""
    SELECT workspace_id, workspace_name, {USAGE_MONTH}, sku_name,
           sum(usage_quantity)::DECIMAL(28, 4) AS quantity,
           coalesce(sum(u.cost), 0)::DECIMAL(38, 8) AS cost,
           count(*) - count(u.cost) AS unpriced_records
    FROM {priced(VISIBLE_USAGE)} u LEFT JOIN {TEXT_WORKSPACE_NAMES} USING (workspace_id) GROUP BY ALL"""

GROUP_COST_CHARGEBACK = f"""
    WITH monthly AS (
        SELECT workspace_id, {USAGE_MONTH}, sum(cost) AS total FROM {priced("billing_usage")}
        WHERE cost IS NOT NULL GROUP BY ALL)
    SELECT group_name, usage_month, sum(part) AS cost
    FROM (SELECT *, total::DOUBLE / count(*) OVER (PARTITION BY workspace_id, usage_month) AS part
          FROM monthly LEFT JOIN {GROUP_TEXT_GRANTS} USING (workspace_id))
    GROUP BY ALL"""

RESTRICTED_TOP_CONSUMERS = f"""
    SELECT workspace_id, sku_name,
           row_number() OVER (PARTITION BY workspace_id, sku_name
                              ORDER BY sum(usage_quantity) DESC, run_as)::INT AS place,
           run_as, sum(usage_quantity)::DECIMAL(28, 4) AS quantity
    FROM {VISIBLE_USAGE} WHERE run_as IS NOT NULL GROUP BY workspace_id, sku_name, run_as
    QUALIFY place <= 3"""

RESTRICTED_ACTIVITY_AND_USAGE = f"""
    SELECT workspace_id, activity_date, count(DISTINCT event_id) AS events,
           count(DISTINCT actor_name) AS actors, count(sku_name) AS usage_records,
           count(DISTINCT sku_name) AS products
    FROM (SELECT workspace_id::VARCHAR AS workspace_id, event_time::DATE AS activity_date,
                 event_id, actor_name, NULL AS sku_name
          FROM {VISIBLE_AUDIT}
          UNION ALL
          SELECT workspace_id, usage_start_time::DATE, NULL, NULL, sku_name FROM {VISIBLE_USAGE})
    GROUP BY ALL"""

RESTRICTED_LOGIN_FAILURE_BURSTS = f"""
    SELECT event_id, workspace_id, actor_name, event_time,
           count(*) OVER (PARTITION BY actor_name ORDER BY event_time
               RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND CURRENT ROW) AS recent_failures
    FROM (SELECT DISTINCT * FROM {VISIBLE_AUDIT})
    WHERE action_name = 'login' AND status_code = 401 AND actor_name IS NOT NULL
    QUALIFY recent_failures >= 5"""

HIDDEN_LINEAGE_CONSUMERS = f"""
    SELECT source_table AS table_name, count(*) FILTER (hidden) AS hidden_reads,
           count(*) FILTER (NOT hidden) AS visible_reads,
           count(DISTINCT workspace_id) FILTER (hidden) AS hidden_workspaces,
           max(event_time) FILTER (hidden) AS last_hidden_read
    FROM (SELECT *, (workspace_id IN {visible()}) IS NOT TRUE AS hidden FROM table_lineage)
    WHERE source_table IN (SELECT target_table FROM {VISIBLE_LINEAGE})
    GROUP BY source_table HAVING hidden_reads > 0"""

READER_ACCESS_PERIODS = f"""
    WITH polls AS (
        SELECT polled_at, lead(polled_at, 1, 'infinity') OVER (ORDER BY polled_at) AS ends
        FROM (FROM {USABLE_POLLS} UNION ALL SELECT '-infinity'::TIMESTAMP)),
    edits AS (
        SELECT workspace_id, identity_name, edit_kind, edited_at, edit_id FROM mapping_edits
        UNION ALL SELECT *, 'add', '-infinity'::TIMESTAMP, 0 FROM custom_mapping),
    spans AS (
        SELECT workspace_id, identity_name, polled_at AS starts, ends
        FROM (SELECT workspace_id, identity_name, polled_at FROM {ASSIGNMENT_ENTRIES}
              UNION
              SELECT workspace_id, identity_name, '-infinity'::TIMESTAMP FROM identity_mapping)
        JOIN polls USING (polled_at)
        UNION
        SELECT {number("workspace_id")}, identity_name, edited_at,
               (SELECT coalesce(min(r.edited_at), 'infinity') FROM edits r
                WHERE r.edit_kind = 'remove' AND r.workspace_id = a.workspace_id
                  AND r.identity_name = a.identity_name
                  AND (r.edited_at, r.edit_id) > (a.edited_at, a.edit_id))
        FROM edits a WHERE edit_kind = 'add'),
    seen AS (
        SELECT *, max(ends) OVER (PARTITION BY reader_name, workspace_id ORDER BY starts, ends
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
        FROM (SELECT identity_name AS reader_name, workspace_id, starts, ends FROM spans
              UNION
              SELECT member_name, workspace_id, starts, ends
              FROM spans JOIN group_members ON identity_name = group_name)
        WHERE starts < ends AND workspace_id IS NOT NULL AND reader_name IS NOT NULL
          AND reader_name NOT IN {GROUPS})
    SELECT reader_name, workspace_id, nullif(min(starts), '-infinity') AS valid_from,
           nullif(max(ends), 'infinity') AS valid_to
    FROM (SELECT *, count(*) FILTER (starts > covered)
                    OVER (PARTITION BY reader_name, workspace_id ORDER BY starts, ends) AS period
          FROM seen)
    GROUP BY reader_name, workspace_id, period"""
