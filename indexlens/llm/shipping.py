"""Make this package importable in the Python workers of a session."""

from __future__ import annotations

import os
import shutil
import tempfile

from pyspark.sql import SparkSession

import indexlens

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's source to the executors, once per application.

    Workers import it by name then, so tables that a module loads once
    (vocabularies, models) stay in memory between tasks.
    """
    context = spark.sparkContext
    if context.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.realpath(indexlens.__file__))
    folder = os.path.realpath(tempfile.mkdtemp(prefix="indexlens-source-"))
    archive = shutil.make_archive(os.path.join(folder, "indexlens_source"), "zip",
                                  os.path.dirname(root), os.path.basename(root))
    context.addPyFile(archive)
    _SHIPPED.add(context.applicationId)
