"""Screen price bars as they land: faulty ones are set aside before they distort
returns or, with a date in the future, block later loads of their ticker."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from indexlens.functions import local_date
from indexlens.sources import store
from indexlens.sources.schemas import PRICE_BARS
from indexlens.streaming.feed_stream import _start

#: Landed batches that one micro-batch screens.
BATCHES_AT_ONCE = 16

_QUARANTINE = StructType([*PRICE_BARS.fields, StructField("faults", ArrayType(StringType()))])
_PRICES = ("open", "high", "low", "close", "adj_close")


def bar_faults() -> Column:
    """The faults of a bar, an array of 'price', 'range' and 'future'.

    A price must be positive and finite.  Among such prices, the high must not be
    below and the low not above the others.  A bar must not be dated after the day on
    which it was received, both in the exchange's zone.
    """
    good = {c: F.when((F.col(c) > 0) & (F.col(c) < float("inf")), F.col(c)) for c in _PRICES}
    missing = reduce(or_, (good[c].isNull() for c in _PRICES))
    # greatest and least skip the prices that are missing
    crossed = (good["high"] < F.greatest(good["open"], good["low"], good["close"])) | (
        good["low"] > F.least(good["open"], good["close"]))
    zone = F.col("exchange_tz")
    future = local_date("bar_ts", zone) > local_date("received_at", zone)
    return F.array_compact(F.array(*(F.when(fault, F.lit(name)) for fault, name in (
        (missing, "price"), (crossed, "range"), (future, "future")))))


def start_screening(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                    available_now: bool = True) -> StreamingQuery:
    """Start a stream that puts every landed bar into ``clean`` or ``quarantine``.

    Each micro-batch is one load of either table, named by the stream and its epoch, so
    a repeated micro-batch adds nothing and a stopped stream goes on where it ended.
    """
    def screen(bars: DataFrame, _: list[int], load_id: str) -> None:
        found = bars.withColumn("faults", bar_faults())
        store.append_load(spark, found.where(F.size("faults") == 0).drop("faults"), f"{out_dir}/clean", load_id)
        store.append_load(spark, found.where(F.size("faults") > 0), f"{out_dir}/quarantine", load_id)

    return _start(spark, landing_dir, checkpoint_dir, PRICE_BARS, screen, available_now, BATCHES_AT_ONCE)


def clean_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    return store.read_stored(spark, f"{out_dir}/clean", PRICE_BARS)


def quarantined_faults(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per faulty bar and fault.  Copies of a bar count once, whichever
    micro-batches they arrived in."""
    faulty = store.read_stored(spark, f"{out_dir}/quarantine", _QUARANTINE)
    return faulty.select("bar_id", "ticker", local_date("bar_ts", F.col("exchange_tz")).alias("date"),
                         F.explode("faults").alias("fault")).distinct()
