"""DuckDB reference SQL that gives the expected results of this package's queries in tests."""

from rowfence.expected_sql import ascii_lower

_SOURCES = """(
    SELECT DISTINCT table_schema, table_name, 'v_' || table_name AS view_name, column_names,
           list_contains(column_names, 'workspace_id') AS has_key
    FROM catalog_tables
    WHERE table_catalog = 'system'
      AND table_schema NOT IN ('information_schema', 'default', '__internal_logging'))"""

_VIEWS = """(
    SELECT DISTINCT table_schema, table_name AS view_name, column_names AS shown, true AS found
    FROM catalog_tables WHERE table_catalog = 'system_bu')"""

PLAN_CATALOG_VIEWS = f"""
    SELECT table_schema, table_name, view_name,
           CASE WHEN column_names IS NULL THEN 'unreadable'
                WHEN has_key THEN 'restricted' ELSE 'passthrough' END AS view_kind,
           (has_key AND list_contains([{ascii_lower("c")} FOR c IN column_names], 'workspace_name'))
               IS TRUE AS name_clash,
           table_schema NOT IN (SELECT table_schema FROM {_VIEWS}) AS new_schema
    FROM {_SOURCES}"""

FAIL_OPEN_TABLES = f"""
    SELECT table_schema, table_name,
           [c FOR c IN column_names IF contains({ascii_lower("c")}, 'workspace')]
               AS suspect_columns,
           found IS NOT NULL AS published
    FROM {_SOURCES} LEFT JOIN {_VIEWS} USING (table_schema, view_name)
    WHERE column_names IS NOT NULL AND has_key IS NOT TRUE"""

PUBLISHED_VIEW_DRIFT = f"""
    WITH expected AS (
        SELECT *, CASE WHEN has_key IS NOT TRUE THEN column_names
                       WHEN 'workspace_name' IN [{ascii_lower("c")} FOR c IN column_names]
                       THEN ['tenant_workspace_name'] || column_names
                       ELSE ['workspace_name'] || column_names END AS wanted
        FROM {_SOURCES})
    SELECT table_schema, view_name,
           CASE WHEN found IS NULL THEN 'missing' WHEN table_name IS NULL THEN 'stale'
                WHEN wanted IS NULL OR shown IS NULL THEN 'unreadable'
                WHEN wanted IS NOT DISTINCT FROM shown THEN 'current' ELSE 'drifted' END AS status,
           CASE WHEN status IN ('current', 'drifted') THEN list_sort(list_distinct(
               [c FOR c IN wanted IF NOT list_contains(shown, c)])) END AS hidden_columns,
           CASE WHEN status IN ('current', 'drifted') THEN list_sort(list_distinct(
               [c FOR c IN shown IF NOT list_contains(wanted, c)])) END AS obsolete_columns
    FROM expected FULL JOIN {_VIEWS} USING (table_schema, view_name)"""
