"""Built-in queries for checking account service data in a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence import schemas
from rowfence.session import new_scratch_dir
from rowfence.sources.assignments import flatten_entries, classify_responses
from rowfence.sources.dataset import Dataset
from rowfence.sources.landing import write_polls, read_polls
from rowfence.sources.listings import detect_schema_drift


def gather_assignment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the responses as JSON files, then read them back as one flat table of assignments."""
    landing_dir = new_scratch_dir(spark, "responses")
    write_polls(Dataset(spark, data_dir)["assignment_responses"], landing_dir)
    return flatten_entries(read_polls(spark, landing_dir, schemas.ASSIGNMENT_RESPONSES))


def triage_assignment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether assignments loaded for each poll and workspace, and if not, why."""
    return classify_responses(Dataset(spark, data_dir)["assignment_responses"])


def listing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the keys and JSON types observed in the listings, and which keys are declared."""
    return detect_schema_drift(Dataset(spark, data_dir)["workspace_listings"])
