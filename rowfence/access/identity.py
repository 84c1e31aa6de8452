"""Reader identity for published views.

A restricted view always filters by the session user; this cannot be overridden. To preview it as
another reader, its stored definition is run with that reader as a parameter. This does not affect
other sessions and requires read access to the source and mapping tables, which readers lack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowfence.config import TableName
from rowfence.functions.sqltext import quote_name
from rowfence.tables import describe_table

READER_SQL = "current_user(/* the reader */)"


def read_view_as(
    spark: SparkSession, view: TableName, reader: str | None = None
) -> DataFrame:
    """Read a published view as `reader`, defaulting to the session user."""
    metadata = {} if reader is None else describe_table(spark, view)
    if READER_SQL not in metadata.get("view_text", ""):
        return spark.table(view.sql)
    df = spark.sql(
        metadata["view_text"].replace(READER_SQL, ":reader"), {"reader": reader}
    )
    if metadata.get("view_schema_mode") == "EVOLUTION":
        return df
    return df.select(*(quote_name(column["name"]) for column in metadata["columns"]))
