"""Append-only Parquet tables with atomic publishing.

A stored table is a folder of versions; each version is a folder of loads::

    <table>/version=<v>/load=<n>/part-*.parquet

* An append writes the new rows to ``<table>/_staging/<unique>/`` and then
  renames that folder to ``version=<v>/load=<n>``.  A rename is one metadata
  step, so readers see the whole load or none of it, and a crashed job leaves
  only an ignored staging folder (names starting with ``_`` are hidden from
  Spark's file listing).
* A rewrite (compaction, a replaced snapshot) writes a complete new version the
  same way; readers always take the highest complete version, so the old
  table is replaced in one step and the path being read is never overwritten.
* Loads are numbered in the order of their publication, by one writer at a time.  A
  caller that may retry, such as a stream, adds a name of its own (``load=<n>-<name>``)
  and finds out from it whether a load is already there.
* A load may carry a small summary (for the price store: last date and row
  count per ticker) in ``load=<n>/_summary/``.  It is written into the staging
  folder before the rename, so data and summary are published together, and
  later loads read watermarks and totals from the summaries instead of
  scanning the stored rows.
* Every second load also holds the merged summary of a run of loads that ends with
  it: 2 loads, then 4, 8 and so on, as in a binary counter.  After n loads all
  summaries are read from at most log2(n) + 1 folders, so a stream's micro-batches
  don't get slower with its age.

The layout relies on the file system's atomic directory rename (HDFS, local
and most cluster file systems).
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructType

from indexlens.sources.tables import _hadoop_path, path_exists

_VERSION = re.compile(r"^version=(\d+)$")
_LOAD = re.compile(r"^load=(\d+(?:-[\w-]+)?)$")


def _children(spark: SparkSession, path: str, pattern: re.Pattern) -> list[str]:
    if not path_exists(spark, path):
        return []
    fs, hpath = _hadoop_path(spark, path)
    out = []
    for status in fs.listStatus(hpath):
        m = pattern.match(status.getPath().getName())
        if m and status.isDirectory():
            out.append(m.group(1))
    return sorted(out, key=lambda name: (_number(name), name))


def _number(name: str) -> int:
    return int(name.partition("-")[0])


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, hsrc = _hadoop_path(spark, src)
    _, hdst = _hadoop_path(spark, dst)
    parent = hdst.getParent()
    if not fs.exists(parent):
        fs.mkdirs(parent)
    # a rename onto an existing folder would move the source inside it
    if fs.exists(hdst) or not fs.rename(hsrc, hdst):
        raise OSError(f"could not publish {src} as {dst}")


def _delete_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, hpath = _hadoop_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def current_version(spark: SparkSession, table: str) -> int | None:
    versions = _children(spark, table, _VERSION)
    return int(versions[-1]) if versions else None


def loads_of(spark: SparkSession, table: str) -> list[str]:
    """Names of the current version's loads in the order of their publication."""
    v = current_version(spark, table)
    return [] if v is None else _children(spark, f"{table}/version={v}", _LOAD)


def read_stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The current version of a stored table; empty with ``schema`` if none."""
    v = current_version(spark, table)
    if v is None or not loads_of(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/version={v}/load=*")


def _write_counted(df: DataFrame, path: str) -> int:
    """Write ``df`` to ``path`` and return its row count, observed during the
    write itself (no second pass)."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    df.observe(obs, F.count(F.lit(1)).alias("n")).write.mode("error").parquet(path)
    return int(obs.get["n"])


def merge_summaries(summaries: DataFrame) -> DataFrame:
    """One summary of several loads.  Text columns are its key; dates merge to the
    latest and counts to their sum."""
    kinds = {f.name: f.dataType for f in summaries.schema}
    keys = [name for name, kind in kinds.items() if isinstance(kind, StringType)]
    return summaries.groupBy(*keys).agg(*(
        (F.max if isinstance(kind, DateType) else F.sum)(name).alias(name) for name, kind in kinds.items()
        if name not in keys))


def _summary_places(last: int, first: int = 0) -> list[int]:
    """Positions (from 1) of the loads whose summaries cover those after ``first`` up to ``last``.

    The load at a position covers as many loads as its lowest binary digit says.
    """
    places = []
    while last > first:
        places.append(last)
        last -= last & -last
    return places


def summary_paths(spark: SparkSession, table: str) -> list[str]:
    """Folders that hold the summaries of all loads of the current version."""
    loads = loads_of(spark, table)
    return _summary_folders(f"{table}/version={current_version(spark, table)}", loads, _summary_places(len(loads)))


def _summary_folders(version: str, loads: list[str], places: list[int]) -> list[str]:
    return [f"{version}/load={loads[at - 1]}/{'_summary' if at % 2 else '_merged'}" for at in places]


def find_load(spark: SparkSession, table: str, load_id: str) -> str | None:
    """Name of the load that was published as ``load_id``, if there is one."""
    return _find(loads_of(spark, table), load_id)


def _find(loads: list[str], load_id: str) -> str | None:
    return next((name for name in loads if load_id in (name, name.partition("-")[2])), None)


def append_load(spark: SparkSession, df: DataFrame, table: str,
                load_id: str | None = None,
                summarize: Callable[[DataFrame], DataFrame] | None = None
                ) -> tuple[int, str | None]:
    """Append ``df`` as one load; returns (rows appended, name of the load or None).

    An empty result writes nothing.  With an explicit ``load_id`` an already
    published load of that id is left alone and (0, None) is returned, so a
    retried job never applies the same load twice.  ``summarize`` maps the
    written rows to the load's summary, published in the same rename.
    """
    version = f"{table}/version={current_version(spark, table) or 0}"
    existing = _children(spark, version, _LOAD)
    if load_id is not None and _find(existing, load_id):
        return 0, None
    staging = f"{table}/_staging/{uuid.uuid4().hex}"
    n = _write_counted(df, staging)
    if n == 0:
        _delete_own(spark, staging)
        return 0, None
    if summarize is not None:
        summary = summarize(spark.read.schema(df.schema).parquet(staging))
        summary.write.parquet(f"{staging}/_summary")
        place = len(existing) + 1
        if place % 2 == 0:
            earlier = _summary_folders(version, existing, _summary_places(place - 1, place - (place & -place)))
            merged = merge_summaries(spark.read.schema(summary.schema).parquet(f"{staging}/_summary", *earlier))
            merged.write.parquet(f"{staging}/_merged")
    number = _number(existing[-1]) + 1 if existing else 0
    target = str(number) if load_id is None else f"{number}-{load_id}"
    _rename(spark, staging, f"{version}/load={target}")
    return n, target


def read_summaries(spark: SparkSession, table: str, schema: StructType,
                   load_id: str | None = None) -> DataFrame:
    """Summaries of one load, or of all loads of the current version in merged parts."""
    if load_id is None:
        paths = summary_paths(spark, table)
    else:
        found = find_load(spark, table, load_id)
        paths = [f"{table}/version={current_version(spark, table)}/load={found}/_summary"] if found else []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def has_load(spark: SparkSession, table: str, load_id: str) -> bool:
    return find_load(spark, table, load_id) is not None


def publish_version(spark: SparkSession, df: DataFrame, table: str,
                    summarize: Callable[[DataFrame], DataFrame] | None = None) -> int:
    """Write ``df`` as a complete new version and make it current in one
    rename.  Returns the row count.  An empty frame still publishes (an empty
    version), so a replaced table can become empty."""
    root = f"{table}/_staging/{uuid.uuid4().hex}"
    n = _write_counted(df, f"{root}/load=0")
    if summarize is not None:
        summarize(spark.read.parquet(f"{root}/load=0")).write.parquet(f"{root}/load=0/_summary")
    current = current_version(spark, table)
    target = 0 if current is None else current + 1
    _rename(spark, root, f"{table}/version={target}")
    return n


def stored_count(spark: SparkSession, table: str, schema: StructType) -> int:
    return read_stored(spark, table, schema).count()


__all__ = ["append_load", "current_version", "find_load", "has_load", "loads_of", "publish_version",
           "read_stored", "read_summaries", "stored_count"]
