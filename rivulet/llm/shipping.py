"""Making this package importable in the Python tasks of a session."""

from __future__ import annotations

import shutil
import tempfile
from functools import cache
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import SparkSession

import rivulet

_folder = tempfile.TemporaryDirectory(prefix="rivulet-package-")


@cache
def _archive() -> str:
    """The installed package as a zip file, which goes when the process ends."""
    package = Path(rivulet.__file__).resolve().parent
    return shutil.make_archive(f"{_folder.name}/rivulet", "zip", package.parent, package.name)


@cache
def _ship(context: SparkContext) -> None:
    context.addPyFile(_archive())


def ship_package(spark: SparkSession) -> None:
    """Sends the package to the executors, once per Spark application.

    Tasks import it by name, so that their caches live as long as the Python worker does, and
    a cluster need not have it installed.
    """
    _ship(spark.sparkContext)
