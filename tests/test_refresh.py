from datetime import datetime

import pytest

from rowfence.jobs import refresh
from rowfence.jobs.custom_mapping import get_added_grants, apply_edits, set_up
from rowfence.jobs.expected_sql import (
    APPLY_MAPPING_EDITS,
    REFRESH_AND_PUBLISH_END_TO_END,
)
from rowfence.jobs.inbox import Inbox
from rowfence.jobs.rollout import Rollout
from rowfence.jobs.sandbox import Sandbox
from rowfence.schemas import registry_schema
from rowfence.sources.assignments import TOLERATED_ERROR, filter_by_poll
from tests.compare import assert_matches_sql, assert_rows_equal, collect_sorted_rows

FIRST = datetime(2025, 1, 1)
SECOND = datetime(2025, 1, 2)

# Synthetic account service responses; two lines are intentionally malformed.
LISTINGS = [
    (1, FIRST, "aws", '{"workspace_id":1,"workspace_name":"one"}'),
    (2, FIRST, "aws", '{"workspace_name":"no id"}'),
    (3, FIRST, "aws", '{"workspace_id":"2"}'),
    (4, SECOND, "aws", '{"workspace_id":1,"workspace_name":"renamed"}'),
    (5, SECOND, "aws", '{"workspace_id":'),
]
RESPONSES = [
    (
        1,
        FIRST,
        1,
        "one",
        None,
        [{"permissions": ["USER"], "principal": {"user_name": "ann"}}],
    ),
    (2, FIRST, 2, "two", TOLERATED_ERROR, None),
    (
        3,
        SECOND,
        1,
        "one",
        None,
        [{"permissions": ["USER"], "principal": {"user_name": "eve"}}],
    ),
    (4, SECOND, 2, "two", "Timed out.", None),
]
ANN_ROW = (1, "one", "ann", "user", ["USER"], None)


@pytest.fixture
def box(sandbox):
    return sandbox(workspace_listings=LISTINGS, assignment_responses=RESPONSES)


def read_registered_names(box):
    return box.tables.registry.read().select("workspace_id", "workspace_name")


def test_registry_reload_duplicates_only_rows_with_null_id(box):
    results = [
        refresh.refresh_registry(box.data["workspace_listings"], box.tables)
        for _ in range(2)
    ]
    assert results == [
        refresh.RegistryLoadResult(3, 2, 2),
        refresh.RegistryLoadResult(3, 2, 3),
    ]
    assert_rows_equal(
        read_registered_names(box), [(1, "renamed"), (None, "no id"), (None, "no id")]
    )
    assert_rows_equal(
        box.tables.quarantine.read().select("line_id", "problem"),
        [(3, "workspace_id is not an integer"), (5, "not a JSON object")],
    )


def test_registry_schema_rejects_unknown_cloud():
    with pytest.raises(ValueError, match="azure"):
        registry_schema("Azure")


def test_poll_with_fatal_error_writes_nothing(box):
    mapping = box.tables.account_mapping
    with pytest.raises(refresh.UnusablePollError, match="Timed out"):
        refresh.load_poll(
            filter_by_poll(box.data["assignment_responses"], SECOND), mapping
        )
    assert not mapping.exists()


def test_refresh_loads_latest_usable_poll_and_reports_skipped_workspaces(box, caplog):
    for _ in range(2):
        result = refresh.refresh_mapping(
            box.data["assignment_responses"], box.tables.account_mapping
        )
        assert_rows_equal(box.tables.account_mapping.read(), [ANN_ROW])
    assert_rows_equal(result.skipped, [(FIRST, 2, "two")])
    assert (result.skipped_workspaces, result.stored_rows) == (1, 1)
    assert "Timed out" in caplog.text


def test_mapping_is_unchanged_without_usable_poll(sandbox):
    box = sandbox(identity_mapping=[ANN_ROW], assignment_responses=RESPONSES[2:])
    mapping = box.copy("identity_mapping")
    assert refresh.refresh_mapping(box.data["assignment_responses"], mapping) is None
    assert_rows_equal(mapping.read(), [ANN_ROW])


def test_retry_is_idempotent_after_failure_before_run_log_write(box, monkeypatch):
    polls = box.data["workspace_listings"], box.data["assignment_responses"]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "_record", raise_interrupted)
        list(refresh.run_polls(*polls, box.tables))
    assert_rows_equal(read_registered_names(box), [(1, "one"), (None, "no id")])

    assert [run.status for run in refresh.run_polls(*polls, box.tables)] == [
        "ok",
        "failed",
    ]
    assert list(refresh.run_polls(*polls, box.tables)) == []
    assert_rows_equal(read_registered_names(box), [(1, "renamed"), (None, "no id")])
    assert_rows_equal(box.tables.account_mapping.read(), [ANN_ROW])
    expected_log = [(FIRST, "ok", 1, 1, 2, 1), (SECOND, "failed", 1, 0, 2, 1)]
    assert_rows_equal(box.tables.run_log.read(), expected_log)


def make_assignment_response(response_id, polled_at, workspace_id, user):
    assignment = {"permissions": ["USER"], "principal": {"user_name": user}}
    return response_id, polled_at, workspace_id, None, None, [assignment]


def read_stored_state(box):
    tables = box.tables
    state_tables = (
        tables.registry,
        tables.account_mapping,
        tables.quarantine,
        tables.skipped,
    )
    run_log_df = tables.run_log.read().drop("registry_rows", "mapping_rows")
    return [
        collect_sorted_rows(table.read()) for table in state_tables
    ], collect_sorted_rows(run_log_df)


@pytest.mark.parametrize(
    ("late_lines", "late_pages"),
    [((1, 3), (5, 7)), ((1, 2, 3), (1, 2, 5)), ((0,), (4, 8))],
    ids=["lines and pages", "a whole poll", "fatal errors"],
)
def test_late_arriving_data_produces_same_state_as_on_time_data(
    sandbox, late_lines, late_pages
):
    third = datetime(2025, 1, 3)
    fourth = datetime(2025, 1, 4)
    responses = [
        *RESPONSES,
        make_assignment_response(5, FIRST, 3, "old"),
        make_assignment_response(6, third, 1, "bob"),
        make_assignment_response(7, third, 2, "cat"),
        (8, fourth, 1, None, "Timed out.", None),
        make_assignment_response(9, fourth, 2, "dan"),
    ]
    on_time_box = sandbox()
    late_box = sandbox(workspace_listings=LISTINGS, assignment_responses=responses)
    listings_df = late_box.data["workspace_listings"]
    responses_df = late_box.data["assignment_responses"]
    list(refresh.run_polls(listings_df, responses_df, on_time_box.tables, at_once=True))
    for is_late in (False, True):
        listings_batch_df = listings_df.filter(
            listings_df.line_id.isin(*late_lines) == is_late
        )
        responses_batch_df = responses_df.filter(
            responses_df.response_id.isin(*late_pages) == is_late
        )
        assert list(
            refresh.run_polls(listings_batch_df, responses_batch_df, late_box.tables)
        )
    assert read_stored_state(late_box) == read_stored_state(on_time_box)
    assert_rows_equal(
        late_box.tables.account_mapping.read().select("identity_name"),
        [("bob",), ("cat",)],
    )
    assert_rows_equal(late_box.tables.skipped.read(), [(FIRST, 2, "two")])


def test_replaying_old_polls_after_rollout_does_not_revert_mapping(spark, sandbox):
    responses = [
        make_assignment_response(1, FIRST, 1, "removed"),
        make_assignment_response(2, SECOND, 1, "current"),
    ]
    box = sandbox(workspace_listings=LISTINGS, assignment_responses=responses)
    listings_df = box.data["workspace_listings"]
    responses_df = box.data["assignment_responses"]
    Rollout(spark, box.deployment, listings_df, responses_df).run()
    state_before = read_stored_state(box)
    assert list(refresh.run_polls(listings_df, responses_df, box.tables)) == []
    assert (
        refresh.refresh_mapping(
            filter_by_poll(responses_df, FIRST), box.tables.account_mapping
        )
        is None
    )
    assert read_stored_state(box) == state_before


def test_overlapping_and_interrupted_edit_batches_match_single_batch(
    spark, awkward_dir, monkeypatch
):
    box = Sandbox(spark, awkward_dir)
    mapping = box.copy("custom_mapping")
    edits_df = box.data["mapping_edits"]

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Inbox, "mark_done", raise_interrupted)
        apply_edits(mapping, edits_df.filter("edit_id % 3 = 1"))
    for batch_filter in (
        "edit_id % 3 > 0",
        "edit_kind <> 'add'",
        "true",
        "edit_kind = 'add'",
    ):
        apply_edits(mapping, edits_df.filter(batch_filter))
    assert_matches_sql(mapping.read(), APPLY_MAPPING_EDITS, awkward_dir)


def test_repeated_setup_duplicates_table_rows_but_not_view_rows(sandbox):
    grants = [("7", "bob"), ("7", "ann"), ("007", None)]
    box = sandbox(custom_mapping=grants)
    mapping = box.tables.custom_mapping
    for run_count in (1, 2):
        set_up(mapping, box.data["custom_mapping"])
        assert_rows_equal(mapping.read(), grants * run_count)
        assert_rows_equal(
            box.read(mapping.name.view()), [("7", ["ann", "bob"]), ("007", [])]
        )


def test_rollout_interrupted_before_publish_can_be_rerun(spark, awkward_dir):
    box = Sandbox(spark, awkward_dir).mount("audit_log", "group_members")
    data = box.data
    grants_df = data["custom_mapping"].union(get_added_grants(data["mapping_edits"]))
    polls = data["workspace_listings"], data["assignment_responses"]
    rollout = Rollout(spark, box.deployment, *polls, grants_df)
    steps = rollout.steps()
    assert [next(steps), next(steps)] == ["set-up", "refresh"]
    rollout.run()
    events_by_workspace = box.view("audit_log", "reader@corp.example").groupBy(
        "workspace_id", "workspace_name"
    )
    counts_df = events_by_workspace.count().withColumnRenamed("count", "event_rows")
    assert_matches_sql(counts_df, REFRESH_AND_PUBLISH_END_TO_END, awkward_dir)
