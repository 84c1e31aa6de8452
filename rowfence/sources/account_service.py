"""Poll the account service, distributing the per-workspace API calls across executors.

Each deployment supplies an `AccountClient` that wraps its provider's SDK. The client is
responsible for hosts, credentials and token refresh.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from itertools import batched
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema

from rowfence import schemas
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.functions.sqltext import quote_timestamp
from rowfence.operators.materialize import checkpointed
from rowfence.operators.ranking import latest_per_key
from rowfence.sources.assignments import TOLERATED_ERROR
from rowfence.sources.listings import LINE_ORDER, parse_identified_lines

PAGE_ENTRIES = 1000
_ROWS_PER_BATCH = 256


class AccountClient(Protocol):
    """Read-only account service client. Failed calls raise with the service's error message."""

    def list_workspaces(self, account_id: str) -> Iterable[str]:
        """Return the account's workspace records as JSON strings."""

    def list_assignments(self, workspace_id: int) -> Iterable[dict[str, Any]]:
        """Return a workspace's assignments, each with `permissions` and a `principal`."""


@dataclass(frozen=True)
class FetchLimits:
    """Limits on concurrent connections to the service and on attempts per workspace.

    Retries use exponential backoff, starting at `pause_seconds` and doubling each time.
    """

    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0


def fetch_listings(
    accounts: DataFrame,
    client_factory: Callable[[], AccountClient],
    polled_at: datetime,
) -> DataFrame:
    """Fetch the workspaces of each (account_id, cloud) as the listing lines of a single poll.

    `client_factory` is called once per task. A failed call fails the task, which Spark retries.
    """
    listing_schema = schemas.make_schema(cloud=schemas.TEXT, payload=schemas.TEXT)
    arrow_schema = to_arrow_schema(listing_schema)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        lines = (
            {"cloud": account["cloud"], "payload": payload}
            for batch in batches
            for account in batch.to_pylist()
            for payload in client.list_workspaces(account["account_id"])
        )
        for rows in batched(lines, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    listings = accounts.select("account_id", "cloud").mapInArrow(
        fetch_partition, listing_schema
    )
    return _materialize_poll(listings, "line_id", polled_at)


def fetch_assignments(
    listings: DataFrame,
    client_factory: Callable[[], AccountClient],
    polled_at: datetime,
    limits: FetchLimits = FetchLimits(),
) -> DataFrame:
    """Fetch the assignments of each workspace in `listings` as the responses of a single poll.

    Results are streamed page by page, so a workspace's assignments need not fit in memory. Errors
    become responses with an `error_message`. The tolerated error is recorded without retrying; any
    other is recorded after the last attempt and makes the poll unusable. An attempt that fails
    midway leaves duplicate pages, which the mapping refresh deduplicates.
    """
    response_schema = schemas.subset_schema(
        schemas.ASSIGNMENT_RESPONSES,
        WORKSPACE_KEY,
        "workspace_name",
        "error_message",
        "assignments",
    )
    arrow_schema = to_arrow_schema(response_schema)
    retry_delays = [
        limits.pause_seconds * 2**attempt for attempt in range(limits.attempts - 1)
    ]

    # Nested functions are pickled by value, so executors do not need this library installed.
    def fetch_with_retry(
        client: Any, workspace: dict[str, Any]
    ) -> Iterator[dict[str, Any]]:
        for delay in [*retry_delays, None]:
            try:
                pages = batched(
                    client.list_assignments(workspace["workspace_id"]), PAGE_ENTRIES
                )
                yield workspace | {"assignments": next(pages, ())}
                yield from (workspace | {"assignments": page} for page in pages)
                return
            except Exception as error:
                if delay is None or str(error) == TOLERATED_ERROR:
                    yield workspace | {"error_message": str(error)}
                    return
                time.sleep(delay)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        client = client_factory()
        workspace_rows = (row for batch in batches for row in batch.to_pylist())
        responses = (
            response
            for row in workspace_rows
            for response in fetch_with_retry(client, row)
        )
        for rows in batched(responses, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    lines = parse_identified_lines(listings, "workspace_name")
    workspaces = latest_per_key(lines, [WORKSPACE_KEY], LINE_ORDER).drop(*LINE_ORDER)
    partitioned = workspaces.repartition(limits.connections).sortWithinPartitions(
        WORKSPACE_KEY
    )
    return _materialize_poll(
        partitioned.mapInArrow(fetch_partition, response_schema),
        "response_id",
        polled_at,
    )


def _materialize_poll(df: DataFrame, id_column: str, polled_at: datetime) -> DataFrame:
    """Add a row ID and `polled_at`, then checkpoint so later actions do not repeat the API calls."""
    with_ids = df.select(
        monotonically_increasing_id().alias(id_column),
        expr(quote_timestamp(polled_at)).alias("polled_at"),
        "*",
    )
    return checkpointed(with_ids)[0]
