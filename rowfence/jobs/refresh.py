"""Refresh job: sync the workspace registry and account mapping with the account service."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from rowfence import schemas
from rowfence.functions.sqltext import quote_timestamp
from rowfence.jobs.inbox import Inbox
from rowfence.operators.materialize import checkpointed
from rowfence.operators.ranking import latest_per_key_keep_null_keys
from rowfence.session import run_concurrently
from rowfence.sources.assignments import (
    IS_FATAL,
    IS_SKIPPED,
    mapping_rows,
    filter_by_poll,
    poll_outcomes,
)
from rowfence.sources.listings import LINE_ORDER, get_latest_records, parse_listings
from rowfence.tables import MappingTables, StoredTable

log = logging.getLogger(__name__)

_POLL_LABEL = "poll"
_POLL_DIGITS_SQL = "rpad(translate(STRING(polled_at), '-: .', ''), 20, '0')"


class UnusablePollError(RuntimeError):
    """Raised when a poll is incomplete and must not overwrite the mapping."""

    def __init__(self, reason: str, skipped_workspaces: int):
        super().__init__(reason)
        self.skipped_workspaces = skipped_workspaces


@dataclass(frozen=True)
class RegistryLoadResult:
    """Row counts from loading a batch of listing lines into the registry."""

    loaded_lines: int
    rejected_lines: int
    stored_rows: int


@dataclass(frozen=True)
class MappingLoadResult:
    """Result of loading a poll; `skipped` lists workspaces that returned the tolerated error."""

    skipped: DataFrame
    skipped_workspaces: int
    stored_rows: int


@dataclass(frozen=True)
class Run:
    """Run log entry for a single poll."""

    polled_at: datetime
    status: str
    rejected_lines: int
    skipped_workspaces: int
    registry_rows: int
    mapping_rows: int


def quarantine_lines(lines: DataFrame, quarantine: StoredTable) -> None:
    """Quarantine parsed lines that have a `problem` for review, skipping any already recorded."""
    rejected = lines.filter("problem IS NOT NULL").select(
        *schemas.REJECTED_LISTINGS.names
    )
    quarantine.append_new(rejected, ["polled_at", "line_id"])


def note_skipped(workspaces: DataFrame, skipped: StoredTable) -> None:
    """Record the poll, ID and name of skipped workspaces, which lose their account grants."""
    skipped.append_new(
        skipped.fitted(workspaces).distinct(), ["polled_at", "workspace_id"]
    )


def refresh_registry(listings: DataFrame, tables: MappingTables) -> RegistryLoadResult:
    """Upsert valid lines into the registry and quarantine invalid ones. No rows are deleted.

    A line with a null ID never matches, so every call reinserts it; `run_polls` inserts it once.
    """
    registry = tables.registry
    lines, metrics = checkpointed(
        parse_listings(listings, registry.schema), bad="count(problem)"
    )
    row_count, _ = run_concurrently(
        registry.spark,
        lambda: registry.upsert(
            get_latest_records(lines, registry.schema), ["workspace_id"]
        ),
        lambda: quarantine_lines(lines, tables.quarantine),
    )
    result = RegistryLoadResult(
        metrics["count"] - metrics["bad"], metrics["bad"], row_count
    )
    log.info("%s: %s", registry.name.sql, result)
    return result


def load_poll(
    responses: DataFrame, mapping: StoredTable, label: str | None = None
) -> MappingLoadResult:
    """Overwrite the account mapping with the responses from a single poll.

    Raises `UnusablePollError` before writing if there are no responses or any has a fatal error.
    """
    skipped = (
        responses.filter(IS_SKIPPED)
        .select(*schemas.SKIPPED_WORKSPACES.names)
        .distinct()
    )
    summary = responses.selectExpr(
        "count(1) AS responses",
        f"min(error_message) FILTER (WHERE {IS_FATAL}) AS error",
        f"count(DISTINCT IF({IS_SKIPPED}, workspace_id, NULL)) AS skipped",
    ).first()
    if summary.responses == 0:
        raise UnusablePollError("The poll has no responses.", 0)
    if summary.error is not None:
        raise UnusablePollError(
            f"The account service answered {summary.error!r}.", summary.skipped
        )
    row_count = mapping.overwrite(mapping_rows(responses), label)
    log.info(
        "%s: %d rows, %d workspaces skipped",
        mapping.name.sql,
        row_count,
        summary.skipped,
    )
    return MappingLoadResult(skipped, summary.skipped, row_count)


def refresh_mapping(
    responses: DataFrame, mapping: StoredTable
) -> MappingLoadResult | None:
    """Load the latest usable poll. Return None if there is none or the stored mapping is newer."""
    stored_label = _get_stored_poll_label(mapping).partition("_")[0]
    for polled_at, error in sorted(poll_outcomes(responses).collect(), reverse=True):
        if error is not None:
            log.warning(
                "Refusing the poll of %s: the service answered %r", polled_at, error
            )
        elif _format_poll_label(polled_at) >= stored_label:
            return load_poll(
                filter_by_poll(responses, polled_at),
                mapping,
                _format_poll_label(polled_at),
            )
    mapping.create_if_absent()
    return None


def run_polls(
    listings: DataFrame,
    responses: DataFrame,
    tables: MappingTables,
    at_once: bool = False,
) -> Iterator[Run]:
    """Apply the lines and pages not seen before, oldest poll first, and yield each poll's entry.

    Input may come late, again, or without what came before. Registry and mapping end up as if all
    had come on time: a late line never overwrites a newer one, and the mapping is always the whole
    of the newest usable poll. A failed poll still updates the registry. A poll that gets more input
    has its entry in the run log replaced.

    With `at_once` all polls make one step. After a stop at any point, any call finishes the work.
    """
    runner = _RefreshRunner(tables)
    polls = runner.receive(listings, responses)
    last_done_id = runner.lines.done_until()
    loads = sorted((load_id, poll) for poll in polls for load_id in poll.load_ids)
    seen_polls = {poll for load_id, poll in loads if load_id <= last_done_id}
    pending_loads = [
        (load_id, poll) for load_id, poll in loads if load_id > last_done_id
    ]
    for batch in batched(pending_loads, max(len(pending_loads), 1) if at_once else 1):
        last_load_id, batch_polls = batch[-1][0], sorted({poll for _, poll in batch})
        seen_polls.update(batch_polls)
        row_counts = run_concurrently(
            listings.sparkSession,
            partial(runner.update_registry, last_load_id, batch_polls[0].polled_at),
            partial(runner.update_mapping, seen_polls),
        )
        runs = [poll.entry(*row_counts) for poll in batch_polls]
        _record(runs, tables.run_log)
        runner.lines.mark_done(last_load_id)
        yield from runs


@dataclass(frozen=True, order=True)
class _Poll:
    """Summary of all input received so far for a single poll."""

    polled_at: datetime
    rejected_lines: int
    pages: int
    skipped_workspaces: int
    fatal_message: str | None
    load_ids: tuple[str, ...]

    @property
    def is_usable(self) -> bool:
        return self.pages > 0 and self.fatal_message is None

    @property
    def label(self) -> str:
        """Version label that sorts by poll time, then by page count."""
        return f"{_format_poll_label(self.polled_at)}_{self.pages:012}"

    def entry(self, registry_rows: int, mapping_rows: int) -> Run:
        if not self.is_usable:
            log.warning(
                "The poll of %s failed: %s",
                self.polled_at,
                self.fatal_message or "empty",
            )
        counts = (
            self.rejected_lines,
            self.skipped_workspaces,
            registry_rows,
            mapping_rows,
        )
        return Run(self.polled_at, "ok" if self.is_usable else "failed", *counts)


class _RefreshRunner:
    """Implements the idempotent steps of `run_polls`."""

    def __init__(self, tables: MappingTables):
        self._tables = tables
        self._spark = tables.registry.spark
        parsed_schema = StructType(
            [*schemas.REJECTED_LISTINGS, *tables.registry.schema]
        )
        self.lines = Inbox(tables.registry, parsed_schema, LINE_ORDER)
        self.pages = Inbox(
            tables.account_mapping,
            schemas.ASSIGNMENT_RESPONSES,
            ["polled_at", "response_id"],
        )
        tables.run_log.create_if_absent()
        tables.account_mapping.create_if_absent()

    def receive(self, listings: DataFrame, responses: DataFrame) -> list[_Poll]:
        """Stage new input as one load per poll, and record rejected lines and skipped workspaces."""
        tables = self._tables
        line_inbox = self.lines
        page_inbox = self.pages
        base_load_id = max(
            run_concurrently(
                self._spark, line_inbox.next_delivery, page_inbox.next_delivery
            )
        )
        load_id_sql = f"'{base_load_id}_' || {_POLL_DIGITS_SQL}"
        parsed_lines = parse_listings(
            line_inbox.unseen(listings), tables.registry.schema
        )
        run_concurrently(
            self._spark,
            partial(line_inbox.add, parsed_lines, load_id_sql),
            partial(page_inbox.add, page_inbox.unseen(responses), load_id_sql),
        )
        polls, *_ = run_concurrently(
            self._spark,
            self._polls,
            partial(quarantine_lines, line_inbox.read(), tables.quarantine),
            partial(note_skipped, page_inbox.read().filter(IS_SKIPPED), tables.skipped),
        )
        return polls

    def update_registry(self, last_load_id: str, min_polled_at: datetime) -> int:
        """Upsert lines up to `last_load_id`, unless a newer line for the workspace is already loaded."""
        registry = self._tables.registry
        last_written_id = self.lines.written_until()
        if last_written_id >= last_load_id:
            return registry.read().count()
        valid_lines = self.lines.read().filter(
            f"problem IS NULL AND load_id <= '{last_load_id}'"
        )
        candidates = valid_lines.filter(
            f"polled_at >= {quote_timestamp(min_polled_at)}"
        )
        latest_lines = latest_per_key_keep_null_keys(
            candidates, ["workspace_id"], LINE_ORDER
        )
        updates = registry.fitted(latest_lines.filter(f"load_id > '{last_written_id}'"))
        return registry.upsert(updates, ["workspace_id"], last_load_id)

    def update_mapping(self, polls: set[_Poll]) -> int:
        """Write the latest usable poll in `polls`, unless the mapping holds a newer usable poll."""
        mapping = self._tables.account_mapping
        stored_label = _get_stored_poll_label(mapping)
        stored_poll_failed = any(
            stored_label.startswith(_format_poll_label(p.polled_at))
            for p in polls
            if p.fatal_message
        )
        latest_poll = max((poll for poll in polls if poll.is_usable), default=None)
        if (
            latest_poll is None
            or latest_poll.label <= stored_label
            and not stored_poll_failed
        ):
            return mapping.read().count()
        pages = filter_by_poll(self.pages.read(), latest_poll.polled_at)
        return mapping.overwrite(mapping_rows(pages), latest_poll.label)

    def _polls(self) -> list[_Poll]:
        staged = self.lines.read().select("polled_at", "load_id", "problem")
        staged = staged.unionByName(self.pages.read(), allowMissingColumns=True)
        polls = staged.groupBy("polled_at").agg(
            expr("count(problem)"),
            expr("count(response_id)"),
            expr(f"count(DISTINCT IF({IS_SKIPPED}, workspace_id, NULL))"),
            expr(f"min(error_message) FILTER (WHERE {IS_FATAL})"),
            expr("collect_set(load_id)"),
        )
        return [
            _Poll(*fields, tuple(load_ids)) for *fields, load_ids in polls.collect()
        ]


def _format_poll_label(polled_at: datetime) -> str:
    return f"{_POLL_LABEL}{polled_at:%Y%m%d%H%M%S%f}"


def _get_stored_poll_label(mapping: StoredTable) -> str:
    label = mapping.label() or ""
    return label if label.startswith(_POLL_LABEL) else ""


def _record(runs: list[Run], run_log: StoredTable) -> None:
    def format_row(polled_at: datetime, status: str, *counts: int) -> str:
        return f"({quote_timestamp(polled_at)}, '{status}', {', '.join(f'{n}L' for n in counts)})"

    entries = run_log.spark.sql(
        f"VALUES {', '.join(format_row(*astuple(run)) for run in runs)}"
    )
    timestamps_sql = ", ".join(quote_timestamp(run.polled_at) for run in runs)
    run_log.overwrite(
        run_log.read().filter(f"polled_at NOT IN ({timestamps_sql})").union(entries)
    )
