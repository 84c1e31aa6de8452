import re
from itertools import islice

import pytest

from rowfence.jobs.publish import Publisher
from rowfence.jobs.sandbox import MAPPING_TABLES, Sandbox
from rowfence.session import BROADCAST_BYTES, run_concurrently
from rowfence.sources.dataset import READER
from rowfence.sources.metastore import list_views
from rowfence.tables import MappingTables, create_schema, describe_table
from tests.compare import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)


def registered(workspace_id, name, creation_time):
    return (None, None, creation_time, *[None] * 8, workspace_id, name, None, None)


class PublishSandbox:
    """Sandbox granting workspaces 1 and 2 to ann, and workspace 3 to bob and the session user."""

    def __init__(self, spark, sandbox):
        current_user = spark.sql("VALUES (current_user())").first()[0]
        self.spark = spark
        self.box = sandbox(
            identity_mapping=[(1, None, "team", "group", None, None), (4, *[None] * 5)],
            custom_mapping=[
                ("002", "ann"),
                ("abc", "ann"),
                ("3", "bob"),
                ("3", current_user),
            ],
            group_members=[("team", "ann"), ("admins", "bob")],
            workspaces_detail=[registered(1, "old", 5), registered(1, "one", 6)],
        ).mount(*MAPPING_TABLES)

    def add(self, table, query, schema="logs", layout=""):
        name = self.box.deployment.source.table(schema, table)
        create_schema(self.spark, name.catalog, schema)
        self.spark.sql(f"CREATE TABLE {name.sql} USING parquet {layout} AS {query}")
        return name

    def publisher(self, **rules):
        return Publisher(self.spark, self.box.deployment.with_rules(**rules))

    def publish(self, **rules):
        results = self.publisher(**rules).run()
        return {result.view.table: (result.kind, result.action) for result in results}

    def read(self, source, reader=None):
        return self.box.read(source.view(self.box.deployment.destination), reader)

    def views(self):
        return {
            view.table
            for view in list_views(self.spark, self.box.deployment.destination)
        }


WORKSPACE_IDS_SQL = "SELECT explode(array(1L, 2, 2, 3, 4, 5, NULL)) AS workspace_id"
ANN_VISIBLE_ROWS = [("one", 1), (None, 2), (None, 2)]


@pytest.fixture
def estate(spark, sandbox):
    return PublishSandbox(spark, sandbox)


def test_view_filters_by_reader_and_defaults_to_session_user(estate):
    source = estate.add("events", WORKSPACE_IDS_SQL)
    estate.publish()
    reader_dfs = [
        estate.read(source, reader) for reader in ("ann", None, "Ann", "x' OR 'a'='a")
    ]
    assert [collect_sorted_rows(df) for df in reader_dfs] == [
        ANN_VISIBLE_ROWS,
        [(None, 3)],
        [],
        [],
    ]


def test_published_view_is_queryable_with_sql_from_new_session(spark, estate):
    view = estate.add("events", WORKSPACE_IDS_SQL).view(
        estate.box.deployment.destination
    )
    estate.publish()
    assert_rows_equal(
        spark.newSession().sql(f"SELECT workspace_id FROM {view.sql}"), [(3,)]
    )


def test_workspace_ids_are_compared_using_source_key_type(estate):
    string_source = estate.add(
        "texts", "SELECT explode(array('1', '01', '2', '002', 'abc')) workspace_id"
    )
    tinyint_source = estate.add(
        "small",
        f"SELECT TINYINT(workspace_id) AS workspace_id FROM ({WORKSPACE_IDS_SQL})",
    )
    estate.add("dated", "SELECT current_date() AS workspace_id")
    assert estate.publish()["v_dated"] == ("unreadable", "skipped")
    assert_rows_equal(
        estate.read(string_source, "ann"), [("one", "1"), (None, "002"), (None, "abc")]
    )
    assert_rows_equal(estate.read(tinyint_source, "ann"), ANN_VISIBLE_ROWS)


def test_workspace_name_column_does_not_collide_with_source_columns(estate):
    columns = [
        "Workspace_Name",
        "tenant_workspace_name",
        "name",
        "scope",
        "workspace_id",
    ]
    source = estate.add(
        "named", "SELECT " + ", ".join(f"1 AS {name}" for name in columns)
    )
    estate.publish()
    assert estate.read(source, "ann").columns == [
        "tenant_tenant_workspace_name",
        *columns,
    ]
    assert_rows_equal(estate.read(source, "ann"), [("one", 1, 1, 1, 1, 1)])


def test_case_insensitive_key_matching_is_opt_in(estate, caplog):
    source = estate.add(
        "events", f"SELECT workspace_id AS Workspace_ID FROM ({WORKSPACE_IDS_SQL})"
    )
    assert estate.publish() == {"v_events": ("passthrough", "created")}
    assert "unfiltered although it has ['Workspace_ID']" in caplog.text
    assert estate.publish(ignore_key_case=True) == {
        "v_events": ("restricted", "replaced")
    }
    assert_rows_equal(estate.read(source, "ann"), ANN_VISIBLE_ROWS)


def test_admin_bypass_is_opt_in_and_exposes_only_mapped_workspaces(estate):
    source = estate.add("events", WORKSPACE_IDS_SQL)
    estate.publish()
    assert_rows_equal(estate.read(source, "bob"), [(None, 3)])
    estate.publish(admin_group="admins")
    assert_rows_equal(
        estate.read(source, "bob"), [*ANN_VISIBLE_ROWS, (None, 3), (None, 4)]
    )
    assert_rows_equal(estate.read(source, "ann"), ANN_VISIBLE_ROWS)


@pytest.mark.parametrize("follow", [False, True])
def test_view_schema_evolution_is_opt_in(spark, estate, follow):
    source = estate.add("events", WORKSPACE_IDS_SQL)
    estate.publish(follow_new_columns=follow)
    spark.sql(f"ALTER TABLE {source.sql} ADD COLUMN note STRING")
    assert ("note" in estate.read(source, "ann").columns) == follow


def test_source_partitioned_by_workspace_uses_dynamic_partition_pruning(estate):
    query = f"SELECT 0 AS amount, * FROM ({WORKSPACE_IDS_SQL})"
    source = estate.add("events", query, layout="PARTITIONED BY (workspace_id)")
    estate.publish()
    assert "dynamicpruning" in get_physical_plan(estate.read(source, "ann"))
    assert_rows_equal(estate.read(source, "ann").drop("amount"), ANN_VISIBLE_ROWS)


def test_obsolete_views_are_reported_and_dropping_is_opt_in(spark, estate):
    estate.add("events", WORKSPACE_IDS_SQL)
    estate.add("prices", "SELECT 1 AS price")
    estate.add("edges", WORKSPACE_IDS_SQL, schema="lineage")
    estate.add("notes", WORKSPACE_IDS_SQL, schema="default")
    dropped_source = estate.add("gone", WORKSPACE_IDS_SQL)
    estate.publish()
    spark.sql(f"DROP TABLE {dropped_source.sql}")
    unmanaged_view = estate.box.deployment.destination.table("logs", "made_by_hand")
    spark.sql(f"CREATE VIEW {unmanaged_view.sql} AS SELECT 1 AS one")

    strict_rules = {"deny_unscoped": True, "excluded_schemas": ("lineage",)}
    reasons = {"v_prices": "denied", "v_edges": "excluded", "v_gone": "orphaned"}
    for action, drop in (("kept", False), ("dropped", True)):
        expected = {view: (reason, action) for view, reason in reasons.items()}
        results = estate.publish(**strict_rules, drop_obsolete=drop)
        assert results == expected | {"v_events": ("restricted", "replaced")}
    assert estate.views() == {"v_events", "made_by_hand"}


def test_interrupted_publish_leaks_no_rows_and_completes_on_rerun(estate):
    source_a = estate.add("a", WORKSPACE_IDS_SQL)
    source_b = estate.add("b", WORKSPACE_IDS_SQL)
    list(islice(estate.publisher().steps(), 1))
    assert estate.views() == {"v_a"}
    assert_rows_equal(estate.read(source_a, "ann"), ANN_VISIBLE_ROWS)
    for _ in range(2):
        estate.publish()
        assert estate.views() == {"v_a", "v_b"}
        assert_rows_equal(estate.read(source_b, "ann"), ANN_VISIBLE_ROWS)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
@pytest.mark.parametrize("source", ["audit_log", "billing_usage", "table_lineage"])
def test_views_and_dataframes_apply_same_policy(
    spark, configure, awkward_dir, source, limit
):
    configure(BROADCAST_BYTES, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    box = Sandbox(spark, awkward_dir).mount(source, *MAPPING_TABLES).publish(source)
    df = box.data[source]
    registry_df = box.data["workspaces_detail"]
    scope = box.data.policy().scope(
        READER, registry_df, df.schema["workspace_id"].dataType
    )
    view_df = box.view(source, READER)
    assert (view_df.columns, collect_sorted_rows(view_df)) == (
        scope.apply(df).columns,
        collect_sorted_rows(scope.apply(df)),
    )
    assert bool(count_shuffled_rows(view_df, df.columns[0])) == (limit == 0)


@pytest.mark.parametrize("limit", [0, 10**6], ids=["salted", "broadcast"])
def test_view_supports_predicate_pushdown_and_column_pruning(
    spark, configure, awkward_dir, limit
):
    configure(BROADCAST_BYTES, limit)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    box = (
        Sandbox(spark, awkward_dir)
        .mount("audit_log", *MAPPING_TABLES)
        .publish("audit_log")
    )
    denied_df = (
        box.view("audit_log", READER).filter("status_code = 403").select("event_id")
    )
    plan = get_physical_plan(denied_df)
    assert "EqualTo(status_code,403)" in plan
    assert f"EqualTo(member_name,{READER})" in plan
    assert not re.search("request_params|workspaces_detail", plan)
    assert bool(count_shuffled_rows(denied_df, "event_id")) == (limit == 0)


def test_scope_exceeding_broadcast_limit_shuffles_only_visible_rows(configure, estate):
    configure(BROADCAST_BYTES, 300)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    source = estate.add(
        "events", "SELECT id, id % 500 workspace_id, -id other FROM range(50000)"
    )
    estate.publish()
    ann_df = estate.read(source, "ann")
    bob_df = estate.read(source, "bob")
    assert (
        count_shuffled_rows(ann_df, "other"),
        count_shuffled_rows(bob_df, "other"),
    ) == (200, 0)
    scans = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(ann_df.groupBy().count())
    )
    assert "id:bigint,workspace_id:bigint" in scans and not any(
        "other" in scan for scan in scans
    )


def test_broadcast_size_includes_workspace_names(spark, configure, estate):
    configure(BROADCAST_BYTES, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    source = estate.add(
        "events", "SELECT id, id % 500 AS workspace_id FROM range(5000)"
    )
    estate.publish()
    assert count_shuffled_rows(estate.read(source, "bob"), "id") == 0
    registry = MappingTables.of(spark, estate.box.deployment).registry
    registry.overwrite(
        spark.createDataFrame([registered(3, "n" * 1000, 1)], registry.schema)
    )
    assert count_shuffled_rows(estate.read(source, "bob"), "id") == 10


def test_names_exceeding_broadcast_limit_are_not_truncated(spark, configure, estate):
    configure(BROADCAST_BYTES, 1000)
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    source = estate.add("events", "SELECT id, id % 5 AS workspace_id FROM range(50)")
    estate.publish()
    names = {1: "one", 2: "n" * 1000, 3: "m" * 1000}
    registry = MappingTables.of(spark, estate.box.deployment).registry
    rows = [registered(key, name, 2) for key, name in names.items()] + [
        registered(2, "old", 1)
    ]
    registry.overwrite(spark.createDataFrame(rows, registry.schema))
    ann_df = estate.read(source, "ann")
    assert_rows_equal(
        ann_df, [(names[n % 5], n, n % 5) for n in range(50) if n % 5 in (1, 2)]
    )
    assert count_shuffled_rows(ann_df.select("id"), "id") == 0


def test_view_filters_before_shuffle_when_mappings_outgrow_broadcast_threshold(
    configure, estate
):
    source = estate.add(
        "events", "SELECT id, id % 500 AS workspace_id FROM range(50000)"
    )
    estate.publish()
    assert count_shuffled_rows(estate.read(source, "ann"), "id") == 0
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    assert count_shuffled_rows(estate.read(source, "ann"), "id") == 200


def test_revocation_applies_to_session_with_cached_mapping_location(spark, sandbox):
    current_user = spark.sql("VALUES (current_user())").first()[0]
    events = [(key, key, *[None] * 9) for key in (7, 8, 9)]
    box = sandbox(
        audit_log=events, custom_mapping=[("7", current_user), ("8", current_user)]
    ).mount("audit_log")
    grants = box.copy("custom_mapping")
    view = box.publish("audit_log").name("audit_log").view(box.deployment.destination)
    reader_session = spark.newSession()
    assert_rows_equal(
        reader_session.table(view.sql).select("workspace_id"), [(7,), (8,)]
    )
    cached_location = describe_table(spark, grants.name)["location"]
    grants.overwrite(grants.read().replace("7", "9"))
    # Simulate the stale table location that a session caches under Spark's default settings.
    spark.sql(f"ALTER TABLE {grants.name.sql} SET LOCATION '{cached_location}'")
    assert_rows_equal(
        reader_session.table(view.sql).select("workspace_id"), [(8,), (9,)]
    )


def test_previews_do_not_leak_into_other_sessions_of_same_user(spark, estate):
    source = estate.add("events", WORKSPACE_IDS_SQL)
    estate.publish()
    view = source.view(estate.box.deployment.destination)
    preview_dfs, session_user_dfs = run_concurrently(
        spark,
        lambda: [estate.read(source, "ann") for _ in range(15)],
        lambda: [spark.newSession().table(view.sql) for _ in range(4)],
    )
    assert collect_sorted_rows(preview_dfs[-1]) == ANN_VISIBLE_ROWS
    assert [collect_sorted_rows(df) for df in session_user_dfs] == 4 * [[(None, 3)]]


def test_config_schema_is_created_with_comment(spark, sandbox):
    box = sandbox()
    box.tables.custom_mapping.create_if_absent()
    mapping_names = box.deployment.mappings
    schema = spark.catalog.getDatabase(
        mapping_names.catalog.schema_sql(mapping_names.schema)
    )
    assert schema.description == mapping_names.comment
