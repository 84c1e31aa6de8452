"""Run jobs against a deployment, or a predefined query against a directory of tables."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rowfence import schemas
from rowfence.access.identity import read_view_as
from rowfence.config import Deployment, load_deployment
from rowfence.definitions import separate_run
from rowfence.graphs.groups import flatten_groups
from rowfence.jobs.custom_mapping import apply_edits, set_up
from rowfence.jobs.publish import Publisher
from rowfence.jobs.refresh import run_polls
from rowfence.jobs.rollout import Rollout
from rowfence.session import build_session
from rowfence.sources.landing import read_polls
from rowfence.tables import MappingTables

QUERY_PACKAGES = (
    "jobs access sources plans reports streaming graphs estimates models".split()
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's `queries` module, keyed by name."""
    module = import_module(f"rowfence.{package}.queries")
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def discover_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in discover_queries(package).items()
    }


class Commands:
    """CLI command handlers. Each handler's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, options: Namespace):
        self.spark = spark
        self.options = options
        self.deployment = (
            load_deployment(options.config) if options.config else Deployment()
        )
        self.tables = MappingTables.of(spark, self.deployment)

    def setup(self) -> None:
        """Create the custom mapping and its grouped view, and append grants to the mapping."""
        set_up(self.tables.custom_mapping, self._new_grants())

    def edit(self) -> None:
        """Apply additions and removals to the custom mapping."""
        edits = self._read(self.options.edits, schemas.MAPPING_EDITS)
        apply_edits(self.tables.custom_mapping, edits)

    def members(self) -> None:
        """Overwrite the group membership table."""
        members = self._read(self.options.members, schemas.GROUP_MEMBERS)
        if self.options.flatten:
            members = flatten_groups(members).drop("depth")
        self.tables.group_members.overwrite(members)

    def refresh(self) -> None:
        """Apply new account polls; fail if the latest poll could not replace the mapping."""
        runs = list(run_polls(*self._polls(), self.tables))
        latest_run = (
            self.tables.run_log.read().orderBy("polled_at", ascending=False).first()
        )
        if runs and latest_run.status != "ok":
            raise SystemExit(
                f"The poll of {latest_run.polled_at} failed; the mapping is from before."
            )

    def publish(self) -> None:
        """Create or replace a view for every table in the source catalog."""
        Publisher(self.spark, self.deployment).require_mappings().run()

    def rollout(self) -> None:
        """Run setup, refresh and publish in a single command."""
        Rollout(self.spark, self.deployment, *self._polls(), self._new_grants()).run()

    def preview(self) -> None:
        """Read a source table's published view as another reader."""
        view = self.deployment.destination.table(
            self.options.schema, self.options.table
        ).view()
        self._deliver(read_view_as(self.spark, view, self.options.reader))

    def query(self) -> None:
        """Run a predefined query against a directory of Parquet tables."""
        self._deliver(
            discover_all_queries()[self.options.name](self.spark, self.options.folder)
        )

    def forgets_tables(self) -> bool:
        """Return whether the deployment relies on an in-memory session catalog lost on exit."""
        deployment = self.deployment
        get_conf = self.spark.conf.get
        catalogs = (
            deployment.source,
            deployment.destination,
            deployment.mappings.catalog,
        )
        return (
            deployment.definitions is None
            and not all(catalog.native for catalog in catalogs)
            and get_conf("spark.sql.catalogImplementation") == "in-memory"
            and get_conf("spark.sql.catalog.spark_catalog", "builtin") == "builtin"
        )

    def _read(self, path: str, schema: StructType) -> DataFrame:
        if self.options.format == "json":
            return read_polls(self.spark, path, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _polls(self) -> tuple[DataFrame, DataFrame]:
        return (
            self._read(self.options.listings, schemas.WORKSPACE_LISTINGS),
            self._read(self.options.responses, schemas.ASSIGNMENT_RESPONSES),
        )

    def _new_grants(self) -> DataFrame | None:
        path = self.options.grants
        return self._read(path, schemas.CUSTOM_MAPPING) if path else None

    def _deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=40)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rowfence", description=__doc__)
    parser.add_argument("--config", help="TOML file that describes the deployment")
    parser.add_argument(
        "--format", choices=("parquet", "json"), help="of the jobs' input files"
    )
    parser.add_argument(
        "--in-memory",
        action="store_true",
        help="accept a catalog that ends with the process",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, *positional_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=getattr(Commands, name).__doc__)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    for job_parser in (
        add_command("setup"),
        add_command("rollout", "listings", "responses"),
    ):
        job_parser.add_argument(
            "--grants", help="rows to append to the hand-kept mapping"
        )
    add_command("edit", "edits")
    add_command("members", "members").add_argument(
        "--flatten", action="store_true", help="let members of nested groups in as well"
    )
    add_command("refresh", "listings", "responses")
    add_command("publish")
    preview_parser = add_command("preview", "schema", "table", "reader")
    query_parser = add_command("query")
    query_parser.add_argument("name", choices=discover_all_queries(), metavar="name")
    query_parser.add_argument("folder")
    for read_parser in (preview_parser, query_parser):
        read_parser.add_argument(
            "--output", help="new Parquet folder for the whole result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rowfence").setLevel(logging.INFO)
    commands = Commands(build_session(), options)
    if (
        options.command != "query"
        and not options.in_memory
        and commands.forgets_tables()
    ):
        raise SystemExit(
            "This session keeps its catalog in memory, so no other command would find the tables."
            " Configure a lasting metastore, name a folder for `definitions`, or pass --in-memory."
        )
    spark = commands.spark
    deployment = commands.deployment
    with separate_run(spark, deployment) if deployment.definitions else nullcontext():
        getattr(commands, options.command)()
