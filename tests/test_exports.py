from dataclasses import replace
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rowfence import versions
from rowfence.jobs.extract import AuditExtract
from rowfence.jobs.sandbox import Sandbox
from rowfence.jobs.statements import export_statements, group_statements
from rowfence.sources.dataset import READER
from rowfence.tables import PartitionedTable
from tests.compare import collect_sorted_rows

BUILT_AT = datetime(2025, 3, 5)


@pytest.fixture
def box(spark, awkward_dir):
    return Sandbox(spark, awkward_dir)


def make_reader_policy(box, *workspace_ids):
    """Return a policy that grants the reader access to only the given workspaces."""
    policy = box.data.policy()
    grants = [(str(workspace_id), READER) for workspace_id in workspace_ids]
    custom_mapping_df = box.spark.createDataFrame(grants, policy.custom_mapping.schema)
    return replace(
        policy,
        account_mapping=policy.account_mapping.limit(0),
        custom_mapping=custom_mapping_df,
    )


@pytest.fixture
def extract(spark, box):
    """Build an extract of workspaces 1 and 7 from the events ingested before `BUILT_AT`."""
    extract = AuditExtract(spark, box.name("extract"), READER)
    initial_events_df = box.data["audit_log"].filter(f"ingested_at < '{BUILT_AT}'")
    extract.rebuild(initial_events_df, make_reader_policy(box, 1, 7))
    return extract


def assert_matches_full_rebuild(box, extract, policy):
    expected_df = policy.restrict(box.data["audit_log"], READER).distinct()
    assert collect_sorted_rows(extract.read()) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize(
    ("workspaces", "kinds"),
    [((1, 7), {"append"}), ((1, 2, 3), {"append", "backfill", "delete"})],
    ids=["same grants", "other grants"],
)
def test_refresh_applies_changes_and_is_idempotent(box, extract, workspaces, kinds):
    policy = make_reader_policy(box, *workspaces)
    audit_log_df = box.data["audit_log"]
    assert {
        kind
        for *_, kind in collect_sorted_rows(
            extract.refresh(audit_log_df, policy, BUILT_AT)
        )
    } == kinds
    assert extract.refresh(audit_log_df, policy, BUILT_AT).isEmpty()
    assert_matches_full_rebuild(box, extract, policy)


def test_backfills_workspace_deleted_by_interrupted_refresh(box, extract, monkeypatch):
    original_replace = PartitionedTable.replace

    def replace_then_interrupt(*args):
        original_replace(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "replace", replace_then_interrupt)
        extract.refresh(box.data["audit_log"], make_reader_policy(box, 1, 2), BUILT_AT)
    extract.refresh(box.data["audit_log"], make_reader_policy(box, 1, 7), BUILT_AT)
    assert_matches_full_rebuild(box, extract, make_reader_policy(box, 1, 7))


def read_workspace_ids_on_disk(box):
    files = Path(urlparse(box.folder).path).glob("**/extract.versions/**/*.parquet")
    return {
        key for file in files for key in pq.read_table(file)["workspace_id"].to_pylist()
    }


def test_refresh_deletes_only_files_of_revoked_workspace(box, extract):
    original_files = set(extract.read().inputFiles())
    extract.refresh(
        box.data["audit_log"].limit(0), make_reader_policy(box, 1), BUILT_AT
    )
    assert set() < set(extract.read().inputFiles()) < original_files
    assert (read_workspace_ids_on_disk(box), extract.leftovers) == ({1}, [])


def test_stale_files_from_previous_run_are_reported_but_not_deleted(
    box, extract, monkeypatch
):
    monkeypatch.setattr(versions, "_made_here", set())
    extract.refresh(box.data["audit_log"], make_reader_policy(box, 1), BUILT_AT)
    assert_matches_full_rebuild(box, extract, make_reader_policy(box, 1))
    [stale_path] = extract.leftovers
    assert collect_sorted_rows(
        box.spark.read.parquet(stale_path).select("workspace_id").distinct()
    ) == [(7,)]


def test_failed_export_preserves_existing_statements(box):
    data = box.data
    table_name = box.name("statements")
    statements_df = group_statements(
        data["billing_usage"], data.policy(), data["workspaces_detail"]
    )
    exported_count = export_statements(statements_df, table_name).count()
    with pytest.raises(Exception, match="stop"):
        export_statements(
            statements_df.filter("assert_true(records < 0, 'stop') IS NULL"), table_name
        )
    box.spark.catalog.refreshTable(table_name.sql)
    assert box.spark.table(table_name.sql).count() == exported_count > 0


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_reexport_overwrites_all_month_partitions(box, configure, mode):
    configure("spark.sql.sources.partitionOverwriteMode", mode)
    data = box.data
    table_name = box.name("statements")
    statements_df = group_statements(
        data["billing_usage"], data.policy(), data["workspaces_detail"]
    )
    files = export_statements(statements_df, table_name).inputFiles()
    partition_dirs = {Path(urlparse(file).path).parent.name for file in files}
    assert partition_dirs == {f"usage_month=2025-0{month}-01" for month in (1, 2, 3)}

    march_df = statements_df.filter("usage_month = '2025-03-01'")
    assert collect_sorted_rows(
        export_statements(march_df, table_name)
    ) == collect_sorted_rows(march_df)
