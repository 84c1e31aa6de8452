import json
from datetime import datetime
from types import SimpleNamespace

import pytest

from rowfence.schemas import ASSIGNMENT_RESPONSES
from rowfence.sources.account_service import (
    FetchLimits,
    fetch_assignments,
    fetch_listings,
)
from rowfence.sources.assignments import (
    TOLERATED_ERROR,
    flatten_entries,
    classify_responses,
)
from rowfence.sources.landing import write_polls, read_polls
from tests.compare import assert_rows_equal, collect_sorted_rows

NOW = datetime(2025, 4, 1, 2, 3, 4, 567891)


def make_fake_service():
    """Return a client factory for a fake account service.

    Workspace 1 is large, 2 is empty, 3 is not enabled, 4 fails once and 5 always fails.
    """

    def connect():
        requested_ids = set()

        def list_workspaces(account_id):
            records = [
                {"workspace_id": n, "workspace_name": f"{account_id}-{n}"}
                for n in range(1, 6)
            ]
            return [*map(json.dumps, records), json.dumps(records[0]), "{}", "not JSON"]

        def list_assignments(workspace_id):
            is_first_attempt = workspace_id not in requested_ids
            requested_ids.add(workspace_id)
            if workspace_id == 3:
                raise RuntimeError(
                    TOLERATED_ERROR if is_first_attempt else "Asked again."
                )
            if workspace_id == 5 or (workspace_id == 4 and is_first_attempt):
                raise TimeoutError("Timed out.")
            for number in range({1: 2500, 2: 0, 4: 1}[workspace_id]):
                yield {
                    "principal": {"user_name": f"user{number}", "principal_id": number}
                }

        return SimpleNamespace(
            list_workspaces=list_workspaces, list_assignments=list_assignments
        )

    return connect


def test_poll_paginates_retries_and_tolerates_only_known_error(frame):
    connect = make_fake_service()
    accounts_df = frame("account_id string, cloud string", [("acct", "aws")])
    listings_df = fetch_listings(accounts_df, connect, NOW)
    responses_df = fetch_assignments(
        listings_df, connect, NOW, FetchLimits(2, 2, pause_seconds=0)
    )
    assert listings_df.select("line_id").distinct().count() == 8
    assert_rows_equal(
        classify_responses(responses_df),
        [
            (NOW, 1, "loaded", 3, 2500, None, False),
            (NOW, 2, "empty", 1, 0, None, False),
            (NOW, 3, "skipped", 1, 0, None, False),
            (NOW, 4, "loaded", 1, 1, None, False),
            (NOW, 5, "fatal", 1, 0, "Timed out.", False),
        ],
    )


def test_read_polls_tolerates_empty_files_and_unknown_fields(spark, dataset, tmp_path):
    entries = [
        None,
        {"permissions": [], "principal": None},
        {"principal": {"user_name": ""}},
    ]
    responses = dataset(assignment_responses=[(1, NOW, 7, "é\n", None, entries)])
    write_polls(responses["assignment_responses"], str(tmp_path))
    (partition_dir,) = tmp_path.glob("polled_at=*")
    assert not any(":null" in file.read_text() for file in partition_dir.glob("*.json"))
    (partition_dir / "empty.json").touch()
    (partition_dir / "extra.json").write_text(
        '{"response_id":2,"workspace_id":8,"page":{"next":null}}\n'
    )

    landed_df = read_polls(spark, str(tmp_path), ASSIGNMENT_RESPONSES)
    assert landed_df.count() == 2
    assert collect_sorted_rows(flatten_entries(landed_df)) == collect_sorted_rows(
        flatten_entries(responses["assignment_responses"])
    )


def test_read_polls_raises_on_truncated_record(spark, tmp_path):
    # Synthetic record, intentionally truncated.
    (tmp_path / "cut.json").write_text('{"response_id":2,"assignments":[{"permis')
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_polls(spark, str(tmp_path), ASSIGNMENT_RESPONSES).collect()
