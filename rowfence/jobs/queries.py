"""Run each batch job end to end in a sandbox over a directory of tables and return its output."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit

from rowfence import schemas
from rowfence.definitions import separate_run
from rowfence.functions.sqltext import quote_timestamp
from rowfence.jobs.custom_mapping import (
    get_added_grants,
    apply_edits,
    set_up,
    replay_edits,
)
from rowfence.jobs.extract import AuditExtract
from rowfence.jobs.publish import MissingMappingsError, Publisher, ViewOutcome
from rowfence.jobs.refresh import (
    note_skipped,
    refresh_mapping,
    refresh_registry,
    run_polls,
)
from rowfence.jobs.rollout import Rollout
from rowfence.jobs.sandbox import MAPPING_TABLES, SOURCE_SCHEMAS, Sandbox
from rowfence.jobs.statements import export_statements, group_statements
from rowfence.operators.materialize import written
from rowfence.plans.catalog import RESTRICTED
from rowfence.session import new_scratch_dir
from rowfence.sources.assignments import (
    GRANT_KEYS,
    latest_assignments,
    listed_assignments,
)
from rowfence.sources.dataset import GROUP_READER, READER
from rowfence.sources.listings import parse_identified_lines
from rowfence.tables import StoredTable


def setup_custom_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the requested grants to the custom mapping and read its grouped view."""
    sandbox = Sandbox(spark, data_dir)
    mapping = sandbox.copy("custom_mapping")
    set_up(mapping, get_added_grants(sandbox.data["mapping_edits"]))
    return sandbox.read(mapping.name.view())


def apply_mapping_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply additions and removals to the custom mapping in chronological order."""
    sandbox = Sandbox(spark, data_dir)
    mapping = sandbox.copy("custom_mapping")
    apply_edits(mapping, sandbox.data["mapping_edits"])
    return mapping.read()


def refresh_workspace_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw listings from all clouds into the registry table."""
    sandbox = Sandbox(spark, data_dir)
    registry = sandbox.copy("workspaces_detail")
    refresh_registry(sandbox.data["workspace_listings"], sandbox.tables)
    return registry.read()


def load_azure_registry(
    spark: SparkSession, data_dir: str, cloud: str = "azure"
) -> DataFrame:
    """Build the registry for one cloud from scratch, using its cloud-specific schema."""
    sandbox = Sandbox(spark, data_dir, cloud)
    refresh_registry(
        sandbox.data["workspace_listings"].filter(col("cloud") == cloud), sandbox.tables
    )
    return sandbox.tables.registry.read()


def refresh_identity_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the account mapping with the latest usable poll."""
    sandbox = Sandbox(spark, data_dir)
    mapping = sandbox.copy("identity_mapping")
    _refresh_account_mapping(sandbox)
    return mapping.read()


def upsert_mapping_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest assignment for each workspace and identity, without deleting any."""
    sandbox = Sandbox(spark, data_dir)
    mapping = sandbox.copy("identity_mapping")
    mapping.upsert(latest_assignments(sandbox.data["assignment_responses"]), GRANT_KEYS)
    return mapping.read()


def fetch_account_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each poll's listed workspaces to their responses; store usable polls and all skips."""
    sandbox = Sandbox(spark, data_dir)
    workspaces = parse_identified_lines(
        sandbox.data["workspace_listings"], "workspace_name"
    ).drop("line_id")
    assignments, _ = written(
        listed_assignments(workspaces, sandbox.data["assignment_responses"])
    )
    history = StoredTable(
        spark, sandbox.name("polled_assignments"), schemas.POLLED_ASSIGNMENTS
    )
    history.overwrite(
        history.fitted(assignments.filter("poll_usable AND outcome = 'loaded'"))
    )
    note_skipped(assignments.filter("outcome = 'skipped'"), sandbox.tables.skipped)
    return assignments


def run_account_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh one poll at a time, simulating a restart after the first, and return the run log."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.copy("workspaces_detail")
    sandbox.copy("identity_mapping")
    poll_inputs = (
        sandbox.data["workspace_listings"],
        sandbox.data["assignment_responses"],
    )
    next(run_polls(*poll_inputs, sandbox.tables), None)
    list(run_polls(*poll_inputs, sandbox.tables))
    return sandbox.tables.run_log.read()


def publish_restricted_catalog(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Publish the whole source catalog and count the rows visible to `reader` in each view."""
    sandbox = Sandbox(spark, data_dir).mount(*SOURCE_SCHEMAS, *MAPPING_TABLES)

    def summarize_view(outcome: ViewOutcome) -> DataFrame:
        view_df = sandbox.read(outcome.view, reader)
        workspace_name = view_df[0] if outcome.kind == RESTRICTED else lit(None)
        return view_df.agg(
            lit(outcome.view.schema).alias("table_schema"),
            lit(outcome.view.table).alias("view_name"),
            lit(outcome.kind).alias("view_kind"),
            expr("count(1) AS visible_rows"),
            count(workspace_name).alias("named_rows"),
        )

    return reduce(
        DataFrame.union, map(summarize_view, Publisher(spark, sandbox.deployment).run())
    )


def republish_after_stop(
    spark: SparkSession, data_dir: str, reader: str = GROUP_READER
) -> DataFrame:
    """Republish with stricter rules, simulating a restart midway, and summarize each view."""
    sources = ("audit_log", "billing_usage", "list_prices", "table_lineage")
    sandbox = Sandbox(spark, data_dir).mount(*sources, *MAPPING_TABLES)
    Publisher(spark, sandbox.deployment).run()
    strict_deployment = sandbox.deployment.with_rules(
        excluded_schemas=(*sandbox.deployment.rules.excluded_schemas, "lineage"),
        deny_unscoped=True,
        drop_obsolete=True,
    )
    next(Publisher(spark, strict_deployment).steps())

    def summarize_view(outcome: ViewOutcome) -> DataFrame:
        if outcome.exists:
            count_df = sandbox.read(outcome.view, reader).selectExpr(
                "count(1) AS visible_rows"
            )
        else:
            count_df = spark.sql("SELECT CAST(NULL AS BIGINT) AS visible_rows")
        return count_df.select(
            lit(outcome.view.schema).alias("table_schema"),
            lit(outcome.view.table).alias("view_name"),
            lit(outcome.action if outcome.exists else outcome.kind).alias("outcome"),
            "visible_rows",
        )

    return reduce(
        DataFrame.union, map(summarize_view, Publisher(spark, strict_deployment).run())
    )


def refresh_and_publish_end_to_end(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Roll out from raw inputs, restarting after setup, and count events visible to `reader`."""
    sandbox = Sandbox(spark, data_dir).mount("audit_log", "group_members")
    rollout = Rollout(
        spark,
        sandbox.deployment,
        listings=sandbox.data["workspace_listings"],
        responses=sandbox.data["assignment_responses"],
        new_grants=sandbox.data["custom_mapping"].union(
            get_added_grants(sandbox.data["mapping_edits"])
        ),
    )
    next(rollout.steps())
    rollout.run()
    events_by_workspace = sandbox.view("audit_log", reader).groupBy(
        "workspace_id", "workspace_name"
    )
    return events_by_workspace.agg(expr("count(1) AS event_rows"))


def run_jobs_separately(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Publish prematurely, then set up, publish and refresh; report what `reader` sees after each.

    Each job and report runs against newly named catalogs, so state is shared only through files.
    """
    scratch_dir = new_scratch_dir(spark, "runs")

    def run_isolated[T](job: Callable[[Sandbox], T]) -> T:
        sandbox = Sandbox(spark, data_dir, folder=scratch_dir)
        with separate_run(spark, sandbox.deployment):
            return job(sandbox)

    def write_mappings(sandbox: Sandbox) -> None:
        set_up(sandbox.tables.custom_mapping, sandbox.data["custom_mapping"])
        sandbox.tables.account_mapping.overwrite(sandbox.data["identity_mapping"])
        sandbox.tables.registry.overwrite(sandbox.data["workspaces_detail"])
        sandbox.mount("group_members")

    def publish(sandbox: Sandbox) -> None:
        Publisher(spark, sandbox.mount("audit_log").deployment).require_mappings().run()

    def collect_metrics(sandbox: Sandbox) -> list[int | None]:
        skipped = sandbox.tables.skipped
        view = sandbox.name("audit_log").view(sandbox.deployment.destination)
        return [
            (
                skipped.read().select("workspace_id").distinct().count()
                if skipped.exists()
                else 0
            ),
            (
                sandbox.read(view, reader).count()
                if spark.catalog.tableExists(view.sql)
                else None
            ),
        ]

    def run_and_report(run_number: int, job: Callable[[Sandbox], None]) -> DataFrame:
        status = "ok"
        try:
            run_isolated(job)
        except MissingMappingsError:
            status = "refused"
        return spark.sql(
            "SELECT ? run_number, ? status, BIGINT(?) skipped_workspaces, BIGINT(?) visible_rows",
            [run_number, status, *run_isolated(collect_metrics)],
        )

    jobs = (publish, write_mappings, publish, _refresh_account_mapping)
    return reduce(
        DataFrame.union,
        (run_and_report(*numbered_job) for numbered_job in enumerate(jobs, start=1)),
    )


def export_group_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each group's monthly usage statement, partitioned by month."""
    sandbox = Sandbox(spark, data_dir)
    data = sandbox.data
    statements = group_statements(
        data["billing_usage"], data.policy(), data["workspaces_detail"]
    )
    return export_statements(statements, sandbox.name("group_statements"))


def incremental_extract_refresh(
    spark: SparkSession,
    data_dir: str,
    reader: str = READER,
    built_at: datetime = datetime(2025, 3, 1),
) -> DataFrame:
    """Build the reader's extract as of `built_at`, refresh incrementally and return the changes."""
    sandbox = Sandbox(spark, data_dir)
    audit_log = sandbox.data["audit_log"]
    policy = sandbox.data.policy()
    extract = AuditExtract(spark, sandbox.name("audit_extract"), reader)
    extract.rebuild(
        audit_log.filter(f"ingested_at < {quote_timestamp(built_at)}"), policy
    )
    edited_mapping = replay_edits(policy.custom_mapping, sandbox.data["mapping_edits"])
    return extract.refresh(
        audit_log, replace(policy, custom_mapping=edited_mapping), since=built_at
    )


def _refresh_account_mapping(sandbox: Sandbox) -> None:
    if result := refresh_mapping(
        sandbox.data["assignment_responses"], sandbox.tables.account_mapping
    ):
        note_skipped(result.skipped, sandbox.tables.skipped)
