from rowfence.config import Catalog, Deployment, MappingNames
from rowfence.jobs.publish import Publisher
from rowfence.plans.catalog import plan_views, detect_view_drift
from rowfence.plans.privileges import privilege_script
from tests.compare import assert_rows_equal

TABLE_LISTING = [
    ("system", "logs", "events", "MANAGED", ["workspace_id"]),
    ("system", "logs", "odd`name", "MANAGED", ["Workspace_ID"]),
    ("system", "logs", "prices", "MANAGED", ["price"]),
    ("system", "logs", "prices", "MANAGED", ["price"]),
    ("system", "logs", "broken", "VIEW", None),
    ("system", "default", "scratch", "MANAGED", ["workspace_id"]),
    ("system_bu", "logs", "v_prices", "VIEW", ["price"]),
]
STRICT_DEPLOYMENT = Deployment(
    destination=Catalog("system_bu", "/views", native=True, owner="admins"),
    mappings=MappingNames(Catalog("platform", native=True)),
).with_rules(deny_unscoped=True, ignore_key_case=True)


def test_dry_run_applies_deployment_rules(dataset):
    listing_df = dataset(catalog_tables=TABLE_LISTING)["catalog_tables"]
    expected_kinds = {
        "events": "restricted",
        "odd`name": "restricted",
        "prices": "denied",
    }
    plan_df = plan_views(listing_df, STRICT_DEPLOYMENT).select(
        "table_name", "view_kind"
    )
    assert_rows_equal(plan_df, [*expected_kinds.items(), ("broken", "unreadable")])
    assert (
        detect_view_drift(listing_df, STRICT_DEPLOYMENT)
        .filter("view_name = 'v_prices'")
        .first()
        .status
        == "stale"
    )


def test_privilege_script_grants_select_only_on_allowed_views(dataset):
    script_df = privilege_script(
        dataset(catalog_tables=TABLE_LISTING)["catalog_tables"],
        STRICT_DEPLOYMENT,
        "all users",
    )
    assert [row.statement for row in script_df.sort("step", "statement").collect()] == [
        "CREATE CATALOG IF NOT EXISTS `platform`",
        "CREATE CATALOG IF NOT EXISTS `system_bu` MANAGED LOCATION '/views'",
        "CREATE SCHEMA IF NOT EXISTS `platform`.`access_config`",
        "CREATE SCHEMA IF NOT EXISTS `system_bu`.`logs`",
        "ALTER CATALOG `system_bu` OWNER TO `admins`",
        "ALTER SCHEMA `system_bu`.`logs` OWNER TO `admins`",
        "GRANT USAGE ON CATALOG `system_bu` TO `all users`",
        "GRANT USAGE ON SCHEMA `system_bu`.`logs` TO `all users`",
        "GRANT SELECT ON VIEW `system_bu`.`logs`.`v_events` TO `all users`",
        "GRANT SELECT ON VIEW `system_bu`.`logs`.`v_odd``name` TO `all users`",
        "REVOKE SELECT ON VIEW `system_bu`.`logs`.`v_prices` FROM `all users`",
    ]


def test_all_granted_securables_exist_after_publish(spark, sandbox):
    box = sandbox().mount("audit_log", "list_prices")
    table_names = [box.name(table) for table in ("audit_log", "list_prices")]
    tables = [
        (
            name.catalog.name,
            name.schema,
            name.table,
            "MANAGED",
            box.data[name.table].columns,
        )
        for name in table_names
    ]
    listing_df = spark.createDataFrame(tables, box.data["catalog_tables"].schema)
    Publisher(spark, box.deployment).run()
    script = privilege_script(listing_df, box.deployment, "all users").collect()
    existence_checks = {
        "VIEW": spark.catalog.tableExists,
        "SCHEMA": spark.catalog.databaseExists,
        "CATALOG": "`spark_catalog`".__eq__,
    }
    assert [step.securable_type for step in script].count("VIEW") == 2
    assert all(existence_checks[step.securable_type](step.securable) for step in script)
