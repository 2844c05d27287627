"""Screening of landed bars: rules on made-up bars, and a stream that stops and goes on."""

from __future__ import annotations

import datetime as dt
import math
from indexlens.sources.schemas import PRICE_BARS
from indexlens.streaming import screening


def _bar(bar_id, prices, day=6, received=7, zone="America/New_York"):
    at = lambda d: dt.datetime(2025, 1, d, 3, tzinfo=dt.timezone.utc)
    return (bar_id, "A", at(day), zone, *prices, 1, 0.0, 0.0, 1, at(received))


def test_faults_of_single_bars(spark):
    good = (2.0, 3.0, 1.0, 2.0, 2.0)  # open, high, low, close, adjusted close
    cases = {1: (good, []), 2: ((2.0, 1.5, 1.0, 1.0, 9.0), ["range"]), 3: ((2.0, 3.0, 2.5, 3.0, 2.0), ["range"]),
             4: ((2.0, None, 1.0, 2.0, math.nan), ["price"]), 5: ((0.0, 3.0, 4.0, math.inf, 1.0), ["price", "range"])}
    rows = [_bar(i, prices) for i, (prices, _) in cases.items()]
    rows += [_bar(6, good, 8, 7), _bar(7, good, 7, 7), _bar(8, good, 7, 7, "Asia/Tokyo")]
    got = {r.bar_id: r.f for r in spark.createDataFrame(rows, PRICE_BARS).select("bar_id", screening.bar_faults().alias("f")).collect()}
    assert got == {i: faults for i, (_, faults) in cases.items()} | {6: ["future"], 7: [], 8: []}
