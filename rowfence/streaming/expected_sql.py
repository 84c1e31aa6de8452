"""DuckDB SQL that computes the expected final results of the streaming jobs for the tests."""

from rowfence.expected_sql import (
    GROUP_TEXT_GRANTS,
    WORKSPACE_NAMES,
    VISIBLE_AUDIT,
    UNENTITLED_EVENTS,
    latest_lines_sql,
    number,
    priced,
    valid_lines_sql,
)

STREAM_RESTRICTED_AUDIT = f"""
    SELECT DISTINCT workspace_name, a.*
    FROM {VISIBLE_AUDIT} a LEFT JOIN {WORKSPACE_NAMES} USING (workspace_id)"""

STREAM_RESTRICTED_SESSIONS = f"""
    WITH gaps AS (
        SELECT *, event_time - lag(event_time) OVER (
            PARTITION BY workspace_id, actor_name ORDER BY event_time) AS gap
        FROM (SELECT DISTINCT * FROM {VISIBLE_AUDIT}) WHERE actor_name IS NOT NULL),
    numbered AS (
        SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (
            PARTITION BY workspace_id, actor_name ORDER BY event_time) AS pauses
        FROM gaps)
    SELECT workspace_id, actor_name, min(event_time) AS session_start,
           max(event_time) AS session_end, count(*) AS events
    FROM numbered GROUP BY workspace_id, actor_name, pauses"""

STREAM_UNENTITLED_ALERTS = f"""
    SELECT workspace_id, actor_name, date_trunc('hour', event_time) AS hour_start,
           count(*) AS events, count(*) FILTER (status_code = 403) AS denied
    FROM {UNENTITLED_EVENTS} GROUP BY ALL HAVING events >= 3"""

STREAM_ACTIVITY_AFTER_REVOCATION = f"""
    WITH revoked AS (
        SELECT edit_id, {number("e.workspace_id")} AS workspace_id, identity_name, edited_at,
               unnest([identity_name, member_name]) AS actor_name
        FROM mapping_edits e LEFT JOIN group_members ON identity_name = group_name
        WHERE edit_kind = 'remove')
    SELECT DISTINCT edit_id, event_id, workspace_id, identity_name, actor_name, edited_at,
           event_time
    FROM (SELECT DISTINCT * FROM revoked) JOIN audit_log USING (workspace_id, actor_name)
    WHERE event_time > edited_at AND event_time <= edited_at + INTERVAL 7 DAY"""

STREAM_REGISTRY_UPSERT = f"""
    SELECT workspace_id, workspace_name, workspace_status, creation_time, polled_at, line_id
    FROM {latest_lines_sql(valid_lines_sql("workspace_name", "workspace_status"))}"""

STREAM_MAPPING_EDITS = """
    SELECT *
    FROM (SELECT workspace_id, identity_name, edit_kind = 'add' AS active, edit_id AS last_edit_id,
                 edited_at AS last_edited_at
          FROM mapping_edits WHERE edit_kind IN ('add', 'remove')
          UNION ALL SELECT *, true, NULL, NULL FROM custom_mapping)
    WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY workspace_id, identity_name
        ORDER BY last_edited_at DESC NULLS LAST, last_edit_id DESC) = 1"""

STREAM_GROUP_DAILY_COST = f"""
    SELECT group_name, usage_start_time::DATE AS usage_date, count(*) AS records,
           coalesce(sum(u.cost), 0)::DECIMAL(38, 8) AS cost
    FROM {priced("billing_usage")} u JOIN {GROUP_TEXT_GRANTS} USING (workspace_id) GROUP BY ALL"""
