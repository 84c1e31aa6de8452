"""Append-only tables for streaming jobs. Batches never rewrite them and prune reads by date."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, lit
from pyspark.sql.types import StructType

from rowfence.config import TableName
from rowfence.functions.times import truncate_to_day, truncate_to_month
from rowfence.operators.joins import Lookup
from rowfence.operators.materialize import checkpointed, observed
from rowfence.operators.ranking import latest_per_key, top_per_key
from rowfence.schemas import BIGINT, DATE, extend_schema
from rowfence.tables import PartitionedTable, StoredTable

_SMALL_FILE_BYTES = 8 << 20


@dataclass(frozen=True)
class DaySet:
    """A set of dates. With `and_later`, it covers every date from the earliest one onward."""

    days: Collection[date]
    and_later: bool = False

    def __bool__(self) -> bool:
        return bool(self.days)

    def __or__(self, other: DaySet) -> DaySet:
        return DaySet({*self.days, *other.days}, self.and_later or other.and_later)

    def widened(self, before: int = 0, after: int = 0) -> DaySet:
        offsets = [timedelta(days) for days in range(-before, after + 1)]
        return DaySet(
            {day + offset for day in self.days for offset in offsets}, self.and_later
        )

    def onward(self) -> DaySet:
        return DaySet(self.days, and_later=True)

    def condition(self) -> str:
        """Return a SQL predicate that prunes partitions by month and row groups by day."""
        if not self.days:
            return "false"
        if self.and_later:
            start = min(self.days)
            return f"_month >= DATE '{start.replace(day=1)}' AND _day >= DATE '{start}'"
        months = {day.replace(day=1) for day in self.days}
        return f"_month IN ({_date_list_sql(months)}) AND _day IN ({_date_list_sql(self.days)})"


def _date_list_sql(days: Collection[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in sorted(days))


def checkpoint_with_days(df: DataFrame, time_col: str) -> tuple[DataFrame, DaySet]:
    """Checkpoint `df` and return it with the distinct dates in `time_col`."""
    checkpoint_df, metrics = checkpointed(
        df, days=f"collect_set(CAST({time_col} AS DATE))"
    )
    return checkpoint_df, DaySet(metrics["days"])


class EventTable:
    """A table of immutable rows, partitioned by the month of `time_col` and sorted by day."""

    def __init__(
        self, spark: SparkSession, name: TableName, schema: StructType, time_col: str
    ):
        self._columns, self._time = schema.names, time_col
        self._table = PartitionedTable(
            spark, name, extend_schema(schema, _day=DATE, _month=DATE)
        )

    def read(self, days: DaySet | None = None) -> DataFrame:
        df = self._table.read()
        return (df if days is None else df.filter(days.condition())).select(
            *self._columns
        )

    def append(self, df: DataFrame) -> DaySet:
        """Append `df` and return the dates it contains."""
        sorted_df = self._filed(df).sortWithinPartitions("_month", "_day")
        sorted_df, observation = observed(sorted_df, days="collect_set(_day)")
        self._table.append(sorted_df)
        return DaySet(observation.get["days"])

    def compact(
        self, transform: Callable[[DataFrame], DataFrame] = DataFrame.distinct
    ) -> None:
        """Rewrite monthly partitions that have multiple small files, applying `transform`."""
        small_files_df = self._table.read().filter(
            f"_metadata.file_size < {_SMALL_FILE_BYTES}"
        )
        counts_df = small_files_df.groupBy("_month").agg(
            expr("count(DISTINCT _metadata.file_path) AS files")
        )
        if months := [row["_month"] for row in counts_df.filter("files > 1").collect()]:
            df = (
                self._table.read()
                .filter(col("_month").isin(months))
                .select(*self._columns)
            )
            compacted_df = self._filed(transform(df)).repartitionByRange(
                "_month", "_day", self._time
            )
            self._table.replace(
                compacted_df.sortWithinPartitions("_month", "_day"), months
            )
            self._table.discard_replaced()

    def forget_months_before(self, cutoff: date) -> None:
        """Drop the monthly partitions that end before `cutoff`."""
        expired_df = self._table.read().filter(
            f"_month < DATE '{cutoff.replace(day=1)}'"
        )
        self._table.replace(
            expired_df.limit(0),
            [row[0] for row in expired_df[["_month"]].distinct().collect()],
        )
        self._table.discard_replaced()

    def append_new(self, df: DataFrame, keys: Sequence[str], days: DaySet) -> None:
        """Append rows with new keys. `df` must be deduplicated and fall entirely within `days`."""
        self.append(df.join(self.read(days), list(keys), "anti"))

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.select(
            *self._columns,
            truncate_to_day(self._time).alias("_day"),
            truncate_to_month(self._time).alias("_month"),
        )


class VersionedTable:
    """A table of mutable rows, where each batch appends a new version of every key it updates.

    The view `v_<table>` exposes the latest version of each row if it satisfies the SQL predicate
    `alive`. `time_col` must be one of the `keys`, so that all versions of a row are stored under
    the same date. A retried batch reads the same earlier versions and appends identical rows, so
    query results are unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: TableName,
        schema: StructType,
        keys: Sequence[str],
        time_col: str,
        alive: str = "true",
    ):
        self._spark = spark
        self._view = name.view()
        self._keys = keys
        self._alive = alive
        self._latest = [
            f"max_by({c}, revision) AS {c}" for c in schema.names if c not in keys
        ]
        self._columns = schema.names
        self._ledger = EventTable(
            spark, name, extend_schema(schema, revision=BIGINT), time_col
        )
        spark.sql(f"""CREATE OR REPLACE VIEW {self._view.sql} AS
                SELECT {", ".join(self._columns)}
                FROM (SELECT {", ".join([*keys, *self._latest])} FROM {name.sql} GROUP BY ALL)
                WHERE {alive}""")

    def revise(self, df: DataFrame, batch_id: int) -> None:
        self._ledger.append(df.withColumn("revision", lit(batch_id)))

    def before(
        self, batch_id: int, days: DaySet, among: Lookup | None = None
    ) -> DataFrame:
        """Return a snapshot of `days` prior to `batch_id`, optionally semi-joined with `among`."""
        versions_df = self._ledger.read(days).filter(f"revision < {batch_id}")
        if among is not None:
            versions_df = among.join(versions_df, among.rows.columns, "semi")
        latest_df = versions_df.groupBy(*self._keys).agg(*map(expr, self._latest))
        return latest_df.filter(self._alive).select(*self._columns)

    def current(self) -> DataFrame:
        return self._spark.table(self._view.sql)

    def compact(self) -> None:
        """Compact to the latest two versions per key, since the last batch may still be retried."""
        newest_first = [desc("revision")]
        self._ledger.compact(
            lambda df: top_per_key(df.distinct(), self._keys, newest_first, 2)
        )


class UpsertTable:
    """A merge-on-read table that resolves each key to the row with the highest `order` values.

    Upserts only append, so their cost depends only on the batch size. The view `v_<table>` exposes
    the latest row per key, and `compact` removes superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: TableName,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[str],
        initial: DataFrame | None = None,
    ):
        self._table = StoredTable(spark, name, schema)
        self._keys = keys
        self._order = order
        if initial is not None and not self._table.exists():
            self.upsert(initial)
        self._table.create_if_absent()
        value_cols = ", ".join(column for column in schema.names if column not in keys)
        select_list = ", ".join(c if c in keys else f"latest.{c}" for c in schema.names)
        spark.sql(f"""CREATE OR REPLACE VIEW {name.view().sql} AS
                SELECT {select_list}
                FROM (SELECT {", ".join(keys)},
                             max_by(struct({value_cols}), struct({", ".join(order)})) AS latest
                      FROM {name.sql} GROUP BY ALL)""")

    def upsert(self, df: DataFrame) -> None:
        self._table.append(
            latest_per_key(self._table.fitted(df), self._keys, self._order)
        )

    def read(self) -> DataFrame:
        return self._table.spark.table(self._table.name.view().sql)

    def compact(self) -> None:
        self._table.overwrite(self.read())
        self._table.discard_replaced()
