"""Run the setup, refresh and publish jobs in order with a shared configuration."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from rowfence.config import Deployment
from rowfence.jobs.custom_mapping import set_up
from rowfence.jobs.publish import Publisher
from rowfence.jobs.refresh import run_polls
from rowfence.tables import MappingTables


@dataclass(frozen=True)
class Rollout:
    """Pipeline from raw account responses and manually maintained grants to published views.

    Each job is idempotent from a reader's perspective, so an interrupted rollout can be recovered
    by rerunning it from the start.
    """

    spark: SparkSession
    deployment: Deployment
    listings: DataFrame
    responses: DataFrame
    new_grants: DataFrame | None = None

    def run(self) -> list[str]:
        return list(self.steps())

    def steps(self) -> Iterator[str]:
        """Run one job per step and yield its name."""
        tables = MappingTables.of(self.spark, self.deployment)
        set_up(tables.custom_mapping, self.new_grants)
        yield "set-up"
        list(run_polls(self.listings, self.responses, tables, at_once=True))
        yield "refresh"
        Publisher(self.spark, self.deployment).run()
        yield "publish"
