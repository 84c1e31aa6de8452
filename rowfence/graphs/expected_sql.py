"""DuckDB reference SQL for the results that this package's queries are tested against."""

from rowfence.expected_sql import GRANTS, WORKSPACE_NAMES, VISIBLE_LINEAGE


def _shortest_paths_sql(edges_sql: str) -> str:
    """Return SQL for all-pairs shortest paths (head, tail, hops), by BFS on a two-column edge list."""
    return f"""(
        WITH RECURSIVE edges (head, tail) AS (SELECT DISTINCT * FROM ({edges_sql})),
        paths (head, tail, hops) USING KEY (head, tail) AS (
            SELECT head, tail, 1 FROM edges
            UNION ALL
            SELECT DISTINCT p.head, e.tail, p.hops + 1 FROM paths p JOIN edges e ON p.tail = e.head
            WHERE NOT EXISTS (
                FROM recurring.paths known WHERE known.head = p.head AND known.tail = e.tail))
        FROM paths)"""


_MEMBERSHIP_PATHS = _shortest_paths_sql(
    "SELECT group_name, member_name FROM group_members"
)
_LINEAGE_PATHS = _shortest_paths_sql(
    f"SELECT source_table, target_table FROM {VISIBLE_LINEAGE} WHERE source_table <> target_table"
)

NESTED_GROUP_CLOSURE = f"""
    SELECT head AS group_name, tail AS member_name, hops AS depth FROM {_MEMBERSHIP_PATHS}"""

NESTED_GROUP_RESTRICTED_VIEW = f"""
    WITH held (identity_name, hops) AS (
        SELECT head, hops FROM {_MEMBERSHIP_PATHS} WHERE tail = 'reader@corp.example'
        UNION ALL SELECT 'reader@corp.example', 0),
    seen AS (
        SELECT workspace_id, min(hops) AS depth FROM {GRANTS} JOIN held USING (identity_name)
        GROUP BY ALL)
    SELECT workspace_id, workspace_name, depth, count(*) AS event_rows
    FROM seen JOIN audit_log USING (workspace_id) LEFT JOIN {WORKSPACE_NAMES} USING (workspace_id)
    GROUP BY ALL"""

GROUP_MEMBERSHIP_CYCLES = f"""
    WITH chains AS {_MEMBERSHIP_PATHS}
    SELECT there.head AS group_name, min(there.tail) AS ring_name, count(*) AS ring_size
    FROM chains there JOIN chains back ON there.head = back.tail AND there.tail = back.head
    GROUP BY ALL"""

SHARED_ADMIN_COMPONENTS = """
    WITH RECURSIVE admins AS (
        SELECT DISTINCT workspace_id, identity_name FROM identity_mapping
        WHERE workspace_id IS NOT NULL AND list_contains(permissions, 'ADMIN')),
    labels (workspace_id, component_id) USING KEY (workspace_id) AS (
        SELECT DISTINCT workspace_id, workspace_id FROM identity_mapping
        WHERE workspace_id IS NOT NULL
        UNION ALL
        SELECT workspace_id, min(offered)
        FROM (SELECT identity_name, min(component_id) AS offered
              FROM labels JOIN admins USING (workspace_id) GROUP BY identity_name)
        JOIN admins USING (identity_name) JOIN recurring.labels known USING (workspace_id)
        WHERE offered < known.component_id GROUP BY workspace_id)
    SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM labels"""

RESTRICTED_LINEAGE_REACH = f"""
    SELECT head AS table_name, count(*) AS downstream_tables, max(hops) AS farthest_hops
    FROM {_LINEAGE_PATHS} WHERE head <> tail GROUP BY head"""
