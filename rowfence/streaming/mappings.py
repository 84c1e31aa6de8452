"""Streaming jobs that update the workspace registry and manually managed grants.

Each stored row records its position in the input order and is replaced only by a later record, so
late, duplicate and replayed input is handled safely. Read the results through `v_<table>`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BooleanType

from rowfence import schemas
from rowfence.config import TableName
from rowfence.functions.ids import WORKSPACE_KEY
from rowfence.jobs.custom_mapping import IS_ADD, IS_REMOVE
from rowfence.jobs.refresh import quarantine_lines
from rowfence.operators.materialize import checkpointed
from rowfence.schemas import BIGINT, TEXT, TIME, make_schema
from rowfence.session import run_concurrently
from rowfence.sources.assignments import GRANT_KEYS
from rowfence.sources.listings import LINE_ORDER, parse_listings
from rowfence.streaming.job import StreamJob
from rowfence.streaming.ledger import UpsertTable
from rowfence.tables import StoredTable

_LISTED_FIELDS = make_schema(
    workspace_id=BIGINT,
    workspace_name=TEXT,
    workspace_status=TEXT,
    creation_time=BIGINT,
)
LIVE_REGISTRY = schemas.extend_schema(_LISTED_FIELDS, polled_at=TIME, line_id=BIGINT)
GRANT_STATES = schemas.extend_schema(
    schemas.CUSTOM_MAPPING,
    active=BooleanType(),
    last_edit_id=BIGINT,
    last_edited_at=TIME,
)


class RegistryStream(StreamJob):
    """Upserts the latest valid line per workspace. Invalid lines go to `<target>_rejected`."""

    inputs = (schemas.WORKSPACE_LISTINGS,)

    def __init__(self, spark: SparkSession, target: TableName):
        super().__init__(spark, target)
        self.registry = UpsertTable(
            spark, target, LIVE_REGISTRY, [WORKSPACE_KEY], LINE_ORDER
        )
        self.quarantine = StoredTable(
            spark, target.suffixed("rejected"), schemas.REJECTED_LISTINGS
        )

    def prepare(self, listings_df: DataFrame) -> DataFrame:
        return parse_listings(listings_df, _LISTED_FIELDS, require_id=True)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df, _ = checkpointed(batch_df)
        run_concurrently(
            self.spark,
            lambda: quarantine_lines(lines_df, self.quarantine),
            lambda: self.registry.upsert(lines_df.filter("problem IS NULL")),
        )

    def result(self) -> DataFrame:
        return self.registry.read()

    def compact(self) -> None:
        self.registry.compact()


class GrantStateStream(StreamJob):
    """Sets each manual grant's `active` flag from its latest edit, seeded from `mapping_df`."""

    inputs = (schemas.MAPPING_EDITS,)

    def __init__(self, spark: SparkSession, target: TableName, mapping_df: DataFrame):
        super().__init__(spark, target)
        initial_df = mapping_df.dropna().selectExpr(
            *GRANT_KEYS, "true", "BIGINT(NULL)", "CAST(NULL AS TIMESTAMP_NTZ)"
        )
        order = ["last_edited_at", "last_edit_id"]
        self.states = UpsertTable(
            spark,
            target,
            GRANT_STATES,
            GRANT_KEYS,
            order,
            initial=initial_df.toDF(*GRANT_STATES.names),
        )

    def prepare(self, edits_df: DataFrame) -> DataFrame:
        valid_df = edits_df.filter(f"{IS_ADD} OR {IS_REMOVE}").dropna(subset=GRANT_KEYS)
        return valid_df.selectExpr(*GRANT_KEYS, IS_ADD, "edit_id", "edited_at").toDF(
            *GRANT_STATES.names
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.states.upsert(batch_df)

    def result(self) -> DataFrame:
        return self.states.read()

    def compact(self) -> None:
        self.states.compact()
