"""DuckDB reference queries for tests: the usage forecast and baselines for the other models."""

from rowfence.expected_sql import ASSIGNMENT_ENTRIES, VISIBLE_USAGE, grant_paths_sql

FORECAST_RESTRICTED_USAGE = f"""
    WITH seen AS (
        SELECT workspace_id, sku_name, usage_quantity,
               usage_start_time::DATE - min(usage_start_time::DATE) OVER () AS x
        FROM {VISIBLE_USAGE}),
    every_day AS (
        SELECT *, unnest(generate_series(0, (SELECT max(x) FROM seen))) AS x
        FROM (SELECT DISTINCT workspace_id, sku_name FROM seen)),
    series AS (
        SELECT workspace_id, sku_name, x, coalesce(sum(usage_quantity), 0)::DOUBLE AS y
        FROM every_day LEFT JOIN seen USING (workspace_id, sku_name, x) GROUP BY ALL)
    SELECT workspace_id, sku_name, IF(count(*) > 1, regr_slope(y, x), 0) AS daily_slope,
           greatest(30 * (avg(y) + daily_slope * (max(x) + 15.5 - avg(x))), 0) AS next_30_days
    FROM series GROUP BY workspace_id, sku_name"""

DENIAL_RATE_BASELINE = f"""
    WITH requests AS (
        SELECT DISTINCT event_id, action_name, status_code = 403 AS denied,
               event_time < TIMESTAMP '2025-03-01' AS is_past,
               EXISTS (FROM {grant_paths_sql()} r
                       WHERE r.name = a.actor_name AND r.workspace_id = a.workspace_id) AS entitled
        FROM audit_log a WHERE status_code IS NOT NULL)
    SELECT event_id, denied,
           (count(*) FILTER (is_past AND denied) OVER alike + 1)
               / (count(*) FILTER (is_past) OVER alike + 2) AS denial_probability
    FROM requests WINDOW alike AS (PARTITION BY action_name, entitled) QUALIFY NOT is_past"""

POPULARITY_BASELINE_HITS = f"""
    WITH pairs AS (
        SELECT DISTINCT workspace_id, identity_name FROM identity_mapping
        WHERE workspace_id IS NOT NULL AND identity_name IS NOT NULL),
    suggested AS (
        FROM (FROM (SELECT DISTINCT workspace_id FROM pairs),
                   (SELECT identity_name, count(*) AS n FROM pairs GROUP BY ALL))
        ANTI JOIN pairs USING (workspace_id, identity_name)
        QUALIFY row_number() OVER (PARTITION BY workspace_id ORDER BY n DESC, identity_name) <= 5)
    SELECT count(*) AS hits
    FROM suggested SEMI JOIN {ASSIGNMENT_ENTRIES} USING (workspace_id, identity_name)"""
