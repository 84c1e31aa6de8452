from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from rowfence import versions
from rowfence.config import Catalog
from rowfence.definitions import separate_run
from rowfence.jobs.sandbox import Sandbox
from rowfence.schemas import CUSTOM_MAPPING, SchemaMismatch
from rowfence.tables import PartitionedTable, create_schema
from tests.compare import assert_rows_equal

ROWS = [("1", "ann"), ("1", "ann"), (None, "bob")]
WRITERS = {
    "overwrite": lambda table, df: table.overwrite(df),
    "upsert": lambda table, df: table.upsert(df, ["workspace_id"]),
    "append": lambda table, df: table.append(df),
}
MISMATCHED_PROJECTIONS = [
    ("identity_name", "workspace_id"),
    ("BIGINT(workspace_id) AS workspace_id", "identity_name"),
    ("workspace_id", "coalesce(identity_name, '') AS identity_name"),
    ("workspace_id", "identity_name AS Identity_Name"),
    ("*", "identity_name AS note"),
    ("workspace_id",),
]


@pytest.fixture
def box(sandbox):
    return sandbox(custom_mapping=ROWS)


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_write_creates_table_only_when_schema_matches(box, write):
    table = box.tables.custom_mapping
    df = box.data["custom_mapping"]
    for projection in MISMATCHED_PROJECTIONS:
        mismatched_df = df.selectExpr(*projection)
        with pytest.raises(SchemaMismatch) as exc_info:
            write(table, mismatched_df)
        assert CUSTOM_MAPPING.toDDL() in str(exc_info.value)
        assert mismatched_df.schema.toDDL() in str(exc_info.value)
        assert not table.exists()
    write(table, df)
    assert_rows_equal(table.read(), ROWS)


@pytest.mark.parametrize(
    "definition",
    [
        "(workspace_id BIGINT) USING parquet",
        "(workspace_id STRING, identity_name STRING) USING orc",
    ],
)
def test_overwrite_rejects_incompatible_existing_table(spark, box, definition):
    table = box.tables.custom_mapping
    create_schema(spark, table.name.catalog, table.name.schema)
    spark.sql(f"CREATE TABLE {table.name.sql} {definition}")
    with pytest.raises(ValueError):
        table.overwrite(box.data["custom_mapping"])
    assert table.read().isEmpty()


def test_files_stay_within_location_with_special_characters(box, tmp_path):
    location = tmp_path / "a b%c"
    name = Catalog("odd_place", str(location)).table("config", "grants")
    table = replace(box.tables.custom_mapping, name=name)
    table.overwrite(box.data["custom_mapping"])
    assert_rows_equal(table.read(), ROWS)
    assert list(tmp_path.iterdir()) == [location]


def test_failed_overwrite_preserves_rows_and_label(box):
    table = box.tables.custom_mapping
    assert table.label() is None
    table.overwrite(box.data["custom_mapping"], label="first")
    raise_on_bob = expr("IF(identity_name = 'bob', raise_error('stop'), identity_name)")
    failing_df = table.read().withColumn("identity_name", raise_on_bob)
    with pytest.raises(Exception, match="stop"):
        table.overwrite(failing_df, label="second")
    assert table.label() == "first"
    assert_rows_equal(table.read(), ROWS)


def test_overwrite_from_same_table_preserves_reader_snapshot(box):
    table = box.copy("custom_mapping")
    snapshot_df = table.read()
    assert table.overwrite(table.read().filter("identity_name = 'bob'")) == 1
    assert_rows_equal(table.read(), ROWS[2:])
    assert_rows_equal(snapshot_df, ROWS)


def test_overwrite_is_immediately_visible_to_other_session(spark, box):
    table = box.copy("custom_mapping")
    other_session = spark.newSession()
    assert other_session.table(table.name.sql).count() == 3
    table.overwrite(table.read().limit(0))
    assert other_session.table(table.name.sql).count() == 0


def test_first_append_is_visible_to_session_that_cached_empty_table(spark, box):
    table = box.tables.custom_mapping
    table.create_if_absent()
    table.define_live_view()
    table.append(box.data["custom_mapping"])
    spark.sql(f"ALTER TABLE {table.name.sql} SET LOCATION '{box.folder}/as-cached'")
    assert_rows_equal(spark.table(table.name.live().sql), ROWS)


def test_partition_overwrite_persists_across_runs(spark, box, frame, monkeypatch):
    def make_df(*rows):
        return frame("name string, part long", list(rows))

    def apply_in_new_run(operation):
        monkeypatch.setattr(versions, "_made_here", set())
        run_box = Sandbox(spark, box.data.folder, folder=box.folder)
        with separate_run(spark, run_box.deployment):
            return operation(
                PartitionedTable(spark, run_box.name("parted"), make_df().schema)
            )

    apply_in_new_run(
        lambda table: table.append(make_df(("old", 1), ("old", 2), ("kept", 3)))
    )
    apply_in_new_run(lambda table: table.replace(make_df(("new", 1)), [1, 2]))
    apply_in_new_run(lambda table: table.append(make_df(("added", 2), ("added", 3))))
    expected = [("new", 1), ("added", 2), ("kept", 3), ("added", 3)]
    assert_rows_equal(apply_in_new_run(PartitionedTable.read), expected)
