"""A bar table divided by year, where upkeep touches only the years that need it.

Each year is a folder with versions of its own, laid out as in
:mod:`indexlens.sources.store`::

    <table>/year=<y>/version=<v>/load=<n>/part-*.parquet

Landing adds a load to the current version of every year it has bars of.  Cleaning
finds the years that hold a key more than once and publishes a new version of those
alone, each in one rename.  A filter on ``year`` reads only that year's files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from indexlens.operators.staging import first_arrival
from indexlens.sources.store import _children, _delete_own, _rename, current_version, loads_of

_YEAR = re.compile(r"^year=(\d+)$")


def years_of(spark: SparkSession, table: str) -> list[int]:
    return [int(y) for y in _children(spark, table, _YEAR)]


def read_years(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All stored bars with their ``year``, by which the files can be pruned."""
    paths = [f"{table}/year={y}/version={current_version(spark, f'{table}/year={y}')}" for y in years_of(spark, table)]
    if not paths:
        return spark.createDataFrame([], StructType([*schema.fields, StructField("year", IntegerType())]))
    stored = spark.read.schema(schema).option("basePath", table).parquet(*paths)
    return stored.select(*schema.names, "year")


def _write_by_year(df: DataFrame, folder: str, load: int) -> None:
    """Write ``<folder>/year=<y>/load=<load>``.  The hint gives each year few files and
    splits years that are large."""
    (df.withColumn("load", F.lit(load)).hint("rebalance", "year")
     .write.partitionBy("year", "load").parquet(folder))


def land_by_year(bars: DataFrame, table: str, schema: StructType) -> None:
    """Add bars (with a ``date``) to the years they belong to, exactly as they are."""
    spark = bars.sparkSession
    staging = f"{table}/_staging/{uuid.uuid4().hex}"
    loads = [int(n) for y in years_of(spark, table) for n in loads_of(spark, f"{table}/year={y}")]
    load = max(loads, default=-1) + 1
    _write_by_year(bars.where("date IS NOT NULL").select(*schema.names, F.year("date").alias("year")), staging, load)
    for year in years_of(spark, staging):
        version = current_version(spark, f"{table}/year={year}")
        if version is None:
            _rename(spark, f"{staging}/year={year}", f"{table}/year={year}/version=0")
        else:
            _rename(spark, f"{staging}/year={year}/load={load}", f"{table}/year={year}/version={version}/load={load}")
    _delete_own(spark, staging)


def clean_years(spark: SparkSession, table: str, keys: Sequence[str], schema: StructType) -> list[int]:
    """Reduce repeated ``keys`` to their first arrival; returns the years rewritten.

    Other years keep their files.  Old versions stay, so running readers can finish.
    """
    stored = read_years(spark, table, schema)
    repeated = stored.groupBy("year", *keys).count().where("count > 1").select("year").distinct()
    years = sorted(r.year for r in repeated.collect())  # at most one row per calendar year
    if years:
        staging = f"{table}/_staging/{uuid.uuid4().hex}"
        _write_by_year(first_arrival(stored.where(F.col("year").isin(years)), ["year", *keys], schema.names), staging, 0)
        for year in years:
            own = f"{table}/year={year}"
            _rename(spark, f"{staging}/year={year}", f"{own}/version={current_version(spark, own) + 1}")
        _delete_own(spark, staging)
    return years


def rows_by_year(spark: SparkSession, table: str, schema: StructType) -> dict[int, int]:
    """Stored rows of each year, from the file footers."""
    return {r.year: r["count"] for r in read_years(spark, table, schema).groupBy("year").count().collect()}


__all__ = ["clean_years", "land_by_year", "read_years", "rows_by_year", "years_of"]
