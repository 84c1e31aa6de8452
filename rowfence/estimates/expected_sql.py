"""DuckDB reference SQL for the exact values that this package's queries are tested against."""

from rowfence.expected_sql import GRANTS, VISIBLE_AUDIT

APPROX_RESTRICTED_HEAVY_ACTORS = f"""
    SELECT actor_name, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM {VISIBLE_AUDIT} WHERE actor_name IS NOT NULL GROUP BY actor_name
    QUALIFY estimated_rows * 200 >= total_rows"""

APPROX_SIMILAR_WORKSPACES = f"""
    WITH sets AS (
        SELECT *, count(*) OVER (PARTITION BY workspace_id) AS n FROM {GRANTS} QUALIFY n >= 5)
    SELECT a.workspace_id AS workspace_a, b.workspace_id AS workspace_b,
           count(*) AS shared_identities, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM sets a JOIN sets b ON a.identity_name = b.identity_name AND a.workspace_id < b.workspace_id
    GROUP BY a.workspace_id, b.workspace_id, a.n, b.n HAVING similarity >= 0.5"""

EXACT_ACTORS_EXPOSED = f"""
    SELECT identity_name, count(DISTINCT workspace_id) AS workspaces,
           count(DISTINCT actor_name) AS actors
    FROM {GRANTS}
    LEFT JOIN (SELECT DISTINCT workspace_id, actor_name FROM audit_log) USING (workspace_id)
    GROUP BY identity_name"""

DURATIONS_PER_SERVICE = f"""
    SELECT workspace_id, service_name, list(duration_ms) AS durations
    FROM (SELECT DISTINCT * FROM {VISIBLE_AUDIT}) WHERE duration_ms IS NOT NULL GROUP BY ALL"""
