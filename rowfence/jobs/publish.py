"""Publish job: create a view in the destination catalog for each table in the source catalog."""

from __future__ import annotations

import logging
import threading
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowfence.config import VIEW_PREFIX, Deployment, PublishRules, TableName
from rowfence.functions.ids import is_key_type
from rowfence.plans.catalog import DENIED, KEY_HINT, PASSTHROUGH, RESTRICTED, UNREADABLE
from rowfence.plans.views import RestrictedView, key_column, passthrough_view_sql
from rowfence.session import (
    broadcast_limit,
    fits_auto_broadcast,
    run_concurrently,
    shuffle_partitions,
)
from rowfence.sources.metastore import get_table_schema, list_tables, list_views
from rowfence.tables import MappingTables, StoredTable, create_schema

log = logging.getLogger(__name__)

MAX_CONCURRENT_VIEWS = 8

EXCLUDED = "excluded"
ORPHANED = "orphaned"

CREATED = "created"
REPLACED = "replaced"
SKIPPED = "skipped"
KEPT = "kept"
DROPPED = "dropped"


class MissingMappingsError(RuntimeError):
    """Raised when publishing is attempted before the jobs that write the mappings have run."""


@dataclass(frozen=True)
class ViewOutcome:
    """Result of publishing a single view.

    For a published view, `kind` is 'restricted' or 'passthrough' and `action` is 'created' or
    'replaced'. Otherwise `kind` is the reason it was not published: 'denied', 'unreadable',
    'excluded' or 'orphaned' (its source table no longer exists). In that case `action` is 'skipped'
    if the view did not exist, and 'kept' or 'dropped' if it did.
    """

    view: TableName
    kind: str
    action: str

    @property
    def exists(self) -> bool:
        return self.action not in (SKIPPED, DROPPED)


def view_kind(table_schema: StructType | None, rules: PublishRules) -> str:
    """Return the view kind for a table schema. A table with an unsupported key type gets no view."""
    if table_schema is None:
        return UNREADABLE
    key_field = key_column(table_schema, rules)
    if key_field is None:
        return DENIED if rules.deny_unscoped else PASSTHROUGH
    return RESTRICTED if is_key_type(key_field.dataType) else UNREADABLE


class Publisher:
    """A single run of the publish job. Writes only view definitions and copies no data."""

    def __init__(self, spark: SparkSession, deployment: Deployment):
        self.spark = spark
        self.deployment = deployment
        self._preparing = threading.Lock()

    def require_mappings(self) -> Publisher:
        """Raise `MissingMappingsError` unless the registry and both mapping tables exist."""
        tables = MappingTables.of(self.spark, self.deployment)
        required = (tables.registry, tables.account_mapping, tables.custom_mapping)
        if missing := [table.name.sql for table in required if not table.exists()]:
            raise MissingMappingsError(
                f"Run set-up and refresh first; missing: {', '.join(missing)}."
            )
        return self

    def run(self) -> list[ViewOutcome]:
        return list(self.steps(at_once=MAX_CONCURRENT_VIEWS))

    def steps(self, at_once: int = 1) -> Iterator[ViewOutcome]:
        """Publish the whole catalog, `at_once` views at a time, and yield each view's outcome.

        Runs are stateless: the desired state comes from the source catalog and the current state
        from the destination. Each view is fully defined by a single statement, so an interrupted
        run never exposes restricted rows, and the next run completes the remaining work.
        """
        source = self.deployment.source
        destination = self.deployment.destination
        skipped_schemas = self.deployment.rules.skipped_schemas
        tables = list_tables(self.spark, source, skipped_schemas)
        for batch in batched(tables, at_once):
            yield from run_concurrently(
                self.spark, *(partial(self.publish, table) for table in batch)
            )

        processed_views = {table.view(destination) for table in tables}
        for view in list_views(self.spark, destination):
            if view.table.startswith(VIEW_PREFIX) and view not in processed_views:
                is_excluded = view.schema.lower() in map(str.lower, skipped_schemas)
                yield self._retire(view, EXCLUDED if is_excluded else ORPHANED)

    def publish(self, source: TableName) -> ViewOutcome:
        """Create or replace the view for one table, choosing the view kind from its schema."""
        view = source.view(self.deployment.destination)
        table_schema = get_table_schema(self.spark, source)
        kind = view_kind(table_schema, self.deployment.rules)
        view_existed = self.spark.catalog.tableExists(view.sql)
        if kind == RESTRICTED:
            statement = self._restricted_view_sql(source, table_schema)
        elif kind == PASSTHROUGH:
            if key_like_columns := [
                name for name in table_schema.names if KEY_HINT in name.lower()
            ]:
                log.warning(
                    "%s is published unfiltered although it has %s",
                    source.sql,
                    key_like_columns,
                )
            statement = passthrough_view_sql(self.deployment, source)
        elif view_existed:
            return self._retire(view, kind)
        else:
            return _log_outcome(ViewOutcome(view, kind, SKIPPED))
        create_schema(self.spark, view.catalog, view.schema)
        self.spark.sql(statement)
        return _log_outcome(
            ViewOutcome(view, kind, REPLACED if view_existed else CREATED)
        )

    def _retire(self, view: TableName, reason: str) -> ViewOutcome:
        if not self.deployment.rules.drop_obsolete:
            return _log_outcome(ViewOutcome(view, reason, KEPT))
        self.spark.sql(f"DROP VIEW IF EXISTS {view.sql}")
        return _log_outcome(ViewOutcome(view, reason, DROPPED))

    def _restricted_view_sql(self, source: TableName, table_schema: StructType) -> str:
        view = RestrictedView(
            self.deployment, source, table_schema, broadcast_limit(self.spark)
        )
        with self._preparing:
            can_broadcast = fits_auto_broadcast(*self._mappings)
        if can_broadcast:
            return view.for_small_mappings()
        return view.for_any_size(shuffle_partitions(self.spark))

    @cached_property
    def _mappings(self) -> list[DataFrame]:
        """Lookup tables for restricted views. Missing tables are created empty and grant no access."""

        def prepare_table(table: StoredTable) -> DataFrame:
            table.create_if_absent()
            table.define_live_view()
            return table.read()

        tables = MappingTables.of(self.spark, self.deployment)
        tables.registry.create_if_absent()
        grant_tables = (
            tables.account_mapping,
            tables.custom_mapping,
            tables.group_members,
        )
        return run_concurrently(
            self.spark,
            *(partial(prepare_table, t) for t in (tables.registry, *grant_tables)),
        )


def _log_outcome(outcome: ViewOutcome) -> ViewOutcome:
    log.info("%s: %s (%s)", outcome.view.sql, outcome.action, outcome.kind)
    return outcome
