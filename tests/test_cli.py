"""The command-line runner and the load stamp."""

from __future__ import annotations

import datetime as dt
import os

from indexlens import __main__ as cli


def test_run_writes_the_result(spark, sf0001, scratch_dir):
    out = os.path.join(scratch_dir, "composition")
    assert cli.main(["run", "sector_composition", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
