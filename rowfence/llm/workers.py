"""Distribute this library so that a Spark session's Python workers can import it."""

from __future__ import annotations

import uuid
from functools import lru_cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext, SparkFiles
from pyspark.sql import SparkSession

_PACKAGE = Path(__file__).resolve().parents[1]


def ship_library(spark: SparkSession) -> None:
    """Ship the library's code to all current and future executors, once per application."""
    _ship_archive(spark.sparkContext)


@lru_cache(maxsize=1)
def _ship_archive(sc: SparkContext) -> None:
    if not _PACKAGE.is_dir():
        return  # Imported from an archive that `--py-files` has already distributed.
    zip_path = Path(
        SparkFiles.getRootDirectory(), uuid.uuid4().hex, f"{_PACKAGE.name}-tasks.zip"
    )
    zip_path.parent.mkdir(parents=True)
    with ZipFile(zip_path, "w") as zip_file:
        for module in sorted(_PACKAGE.rglob("*.py")):
            zip_file.writestr(
                module.relative_to(_PACKAGE.parent).as_posix(), module.read_bytes()
            )
    sc.addPyFile(zip_path.as_uri())
