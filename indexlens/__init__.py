"""Spark-native analytics for a stock index.

The package loads membership snapshots, a membership change log and landed daily
price feeds, checks their quality and computes membership tenure, daily and annual
returns, volatility, win rates, gain/loss ratios, performance against a benchmark,
return concentration and sector distributions.

Layout:

* ``functions`` – column expressions shared by many jobs (local trading date,
  symbol spelling, strict date parsing, rounding).
* ``sources``   – declared raw schemas, table scans, HTML snapshot extraction and
  the incremental price/benchmark loaders.
* ``operators`` – DataFrame -> DataFrame building blocks: staging, returns,
  membership history, marts, cross-sectional statistics and quality checks.
* ``plans``     – named jobs that read a folder of raw tables and compose the
  operators into one result each.
* ``streaming`` – restartable Structured Streaming versions of the feed loads.
"""

__version__ = "0.1.0"
