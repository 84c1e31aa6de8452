"""Entry points that run each report against a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.access.policy import GRANT_TABLES, grant_rows
from rowfence.access.reach import build_access_matrix
from rowfence.jobs.sandbox import MAPPING_TABLES, Sandbox
from rowfence.reports import activity, changes, costs, coverage, hygiene, review
from rowfence.reports.periods import access_periods
from rowfence.sources.dataset import READER, Dataset
from rowfence.tables import StoredTable

# Maps each source table that has a workspace key to the name of its row count column.
RESTRICTED_SOURCES = {
    "audit_log": "audit_rows",
    "billing_usage": "billing_rows",
    "table_lineage": "lineage_rows",
}


def effective_access_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the workspaces each reader can access, directly or through groups."""
    return build_access_matrix(Dataset(spark, data_dir).policy())


def workspace_access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-workspace metrics for the owner's periodic access review."""
    dataset = Dataset(spark, data_dir)
    return review.workspace_review(dataset.policy(), dataset["workspaces_detail"])


def reader_row_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each reader can access in each restricted table."""
    dataset = Dataset(spark, data_dir)
    sources = {
        count_col: dataset[table] for table, count_col in RESTRICTED_SOURCES.items()
    }
    return review.row_exposure(dataset.policy(), sources)


def group_removal_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much access would be lost by deleting each group."""
    return review.removal_impact(Dataset(spark, data_dir).policy())


def reader_access_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group readers with identical workspace access, who could therefore share one group."""
    return review.access_classes(Dataset(spark, data_dir).policy())


def redundant_custom_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find custom grants that add no access."""
    return review.find_redundant_grants(Dataset(spark, data_dir).policy())


def unreachable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count source rows that no reader can access through the restricted views."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_ungranted_workspaces(
        {table: dataset[table] for table in RESTRICTED_SOURCES},
        dataset["identity_mapping"],
        dataset["custom_mapping"],
        dataset["workspaces_detail"],
    )


def unentitled_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actors with activity in a workspace they have no grant for."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_activity_without_grant(dataset["audit_log"], dataset.policy())


def dormant_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List grants that have not been used for 30 days."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_idle_grants(dataset["audit_log"], dataset.policy())


def lint_custom_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check custom grants for duplicates, invalid workspace IDs and unknown identities."""
    dataset = Dataset(spark, data_dir)
    return hygiene.lint_grants(dataset.policy(), dataset["workspaces_detail"])


def identity_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names shared by a group and a user, and names that differ only in case or spaces."""
    return hygiene.find_name_collisions(Dataset(spark, data_dir).policy())


def vanished_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspaces that the account no longer lists and count their remaining grants."""
    dataset = Dataset(spark, data_dir)
    grants = grant_rows(dataset["identity_mapping"], dataset["custom_mapping"])
    return hygiene.find_unlisted_workspaces(
        dataset["workspace_listings"], dataset["workspaces_detail"], grants
    )


def thinly_administered_workspaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspaces with at most one administrator to review their access."""
    dataset = Dataset(spark, data_dir)
    return hygiene.find_under_administered_workspaces(
        dataset["workspaces_detail"],
        dataset["identity_mapping"],
        dataset["group_members"],
    )


def ineffective_revocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find removals from the custom mapping that leave the identity's access unchanged."""
    dataset = Dataset(spark, data_dir)
    return changes.find_ineffective_revocations(
        dataset.policy(), dataset["mapping_edits"]
    )


def unanswered_workspace_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find workspaces whose account grants a refresh would drop on a missing or failed response."""
    dataset = Dataset(spark, data_dir)
    return changes.find_unanswered_workspace_losses(
        dataset["assignment_responses"], dataset["identity_mapping"]
    )


def mapping_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the assignment additions, removals and permission changes a refresh would make."""
    dataset = Dataset(spark, data_dir)
    current_mapping = dataset["identity_mapping"]
    return changes.mapping_diff(
        current_mapping,
        changes.mapping_after_refresh(dataset["assignment_responses"], current_mapping),
    )


def refresh_access_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List readers who would gain or lose effective access to a workspace after a refresh."""
    dataset = Dataset(spark, data_dir)
    policy = dataset.policy()
    refreshed_mapping = changes.mapping_after_refresh(
        dataset["assignment_responses"], policy.account_mapping
    )
    return changes.access_changes(policy, refreshed_mapping)


def reader_access_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each reader's workspace access periods across all grant sources, for auditing."""
    dataset = Dataset(spark, data_dir)
    return access_periods(
        dataset.policy(), dataset["assignment_responses"], dataset["mapping_edits"]
    )


def assignment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the validity periods of all workspace assignments to a table and read it back."""
    sandbox = Sandbox(spark, data_dir)
    periods = changes.assignment_periods(sandbox.data["assignment_responses"])
    history_table = StoredTable(
        spark, sandbox.name("assignment_history"), periods.schema
    )
    history_table.overwrite(periods)
    return history_table.read()


def workspace_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the renames, status changes and tier changes of all workspaces."""
    return changes.workspace_changes(Dataset(spark, data_dir)["workspace_listings"])


def restricted_cost_report(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Compute a business unit's monthly cost from its published usage and price views."""
    sources = ("billing_usage", "list_prices")
    sandbox = (
        Sandbox(spark, data_dir).mount(*sources, *MAPPING_TABLES).publish(*sources)
    )
    usage, prices = (sandbox.view(source, reader) for source in sources)
    return costs.monthly_costs(usage, costs.PriceList(prices))


def group_cost_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each workspace's monthly cost equally among the groups granted access to it."""
    dataset = Dataset(spark, data_dir)
    return costs.chargeback(
        dataset["billing_usage"],
        costs.PriceList(dataset["list_prices"]),
        dataset.policy(),
    )


def restricted_top_consumers(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Rank the top consumers of each SKU in each of a business unit's workspaces."""
    return costs.top_consumers(
        Dataset(spark, data_dir).seen_by(reader, "billing_usage")
    )


def restricted_activity_and_usage(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Summarize a business unit's daily activity and billed usage from two published views."""
    sources = ("audit_log", "billing_usage")
    sandbox = Sandbox(spark, data_dir).mount(*sources, *GRANT_TABLES).publish(*sources)
    return activity.daily_overview(
        *(sandbox.view(source, reader) for source in sources)
    )


def restricted_login_failure_bursts(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Find bursts of failed logins in the workspaces that a business unit can access."""
    return activity.login_failure_bursts(
        Dataset(spark, data_dir).seen_by(reader, "audit_log")
    )


def hidden_lineage_consumers(
    spark: SparkSession, data_dir: str, reader: str = READER
) -> DataFrame:
    """Find a reader's tables that are read from workspaces excluded from its lineage view."""
    dataset = Dataset(spark, data_dir)
    return activity.find_hidden_consumers(
        dataset["table_lineage"], dataset.policy().visible(reader)
    )
