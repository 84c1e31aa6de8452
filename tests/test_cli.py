from pathlib import Path
from types import SimpleNamespace

import pytest

from rowfence.cli import main
from rowfence.config import Catalog, Deployment, load_deployment
from rowfence.expected_sql import (
    EDITED_CUSTOM_MAPPING,
    POLLED_MAPPING,
    grants,
    restricted,
)
from rowfence.jobs.publish import MissingMappingsError
from rowfence.schemas import AUDIT_LOG
from rowfence.session import CHECKPOINT_DIR, ensure_checkpoint_dir
from rowfence.sources.dataset import READER, Dataset
from rowfence.tables import MappingTables, create_table
from tests.compare import assert_matches_sql

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "deployment.example.toml"


def test_example_deployment_produces_readable_view_end_to_end(
    spark, awkward_dir, tmp_path
):
    table_path = Dataset(spark, awkward_dir).path
    output_path = str(tmp_path / "seen")
    source_table = load_deployment(EXAMPLE_CONFIG_PATH).source.table(
        "access", "audit_log"
    )
    create_table(
        spark, source_table, AUDIT_LOG, f"LOCATION '{table_path('audit_log')}'"
    )
    poll_paths = [table_path("workspace_listings"), table_path("assignment_responses")]
    for command in (
        ["setup", "--grants", table_path("custom_mapping")],
        ["rollout", *poll_paths],
        ["members", table_path("group_members")],
        ["edit", table_path("mapping_edits")],
        ["preview", "access", "audit_log", READER, "--output", output_path],
    ):
        main(["--config", str(EXAMPLE_CONFIG_PATH), "--in-memory", *command])
    expected = restricted("audit_log", grants(POLLED_MAPPING, EDITED_CUSTOM_MAPPING))
    assert_matches_sql(
        spark.read.parquet(output_path).drop("workspace_name"), expected, awkward_dir
    )


def test_job_rejects_in_memory_catalog_by_default(spark):
    with pytest.raises(SystemExit, match="--in-memory"):
        main(["publish"])


def test_tables_persist_across_cli_invocations(spark, awkward_dir, tmp_path):
    table_path = Dataset(spark, awkward_dir).path

    def run_command(run_id: int, *command: str) -> MappingTables:
        """Run a command with a fresh catalog name to simulate a new process's empty catalog."""
        config_path = tmp_path / f"run{run_id}.toml"
        config_path.write_text(
            f"definitions = '{tmp_path}/saved'\n"
            f"mappings.catalog = {{ name = 'apart{run_id}', location = '{tmp_path}/tables' }}"
        )
        main(["--config", str(config_path), *command])
        return MappingTables.of(spark, load_deployment(config_path))

    run_command(1, "setup", "--grants", table_path("custom_mapping"))
    with pytest.raises(
        MissingMappingsError, match="workspaces_detail`, .*identity_mapping`.$"
    ):
        run_command(2, "publish")
    for run_id in (3, 4):
        edited_df = run_command(
            run_id, "edit", table_path("mapping_edits")
        ).custom_mapping.read()
        assert_matches_sql(edited_df, f"FROM {EDITED_CUSTOM_MAPPING}", awkward_dir)


def test_runs_builtin_query_by_name(spark, awkward_dir, capsys):
    main(["query", "latest_workspace_name", awkward_dir])
    assert "registry_rows" in capsys.readouterr().out


@pytest.mark.parametrize(
    "rule", ["deny_unscopd = true", "excluded_schemas = 'lineage'"]
)
def test_rejects_rule_with_unknown_key_or_wrong_type(tmp_path, rule):
    (tmp_path / "deployment.toml").write_text(f"[rules]\n{rule}\n")
    with pytest.raises(TypeError):
        load_deployment(tmp_path / "deployment.toml")


def test_views_cannot_be_published_into_the_source_catalog():
    with pytest.raises(ValueError, match="own catalog"):
        Deployment(source=Catalog("system"), destination=Catalog("System"))


def test_cluster_requires_explicit_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
