"""Named jobs: each reads a folder of raw tables and returns one result.

Every job is a function ``(spark, tables_dir, ...) -> DataFrame`` that builds a
lazy plan; nothing is computed until the caller writes or collects it.
"""
