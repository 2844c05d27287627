"""Column expressions shared by the jobs.  All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from indexlens.functions.columns import (
    BENCHMARK_ZONE,
    CHANGE_DATE_REGEX,
    INDEX_INCEPTION,
    has_visible_char,
    local_date,
    nan_to_null,
    parse_change_date,
    parse_iso_date,
    provider_symbol,
    round_half_up,
    strip_spaces,
)

__all__ = [
    "BENCHMARK_ZONE",
    "CHANGE_DATE_REGEX",
    "INDEX_INCEPTION",
    "has_visible_char",
    "local_date",
    "nan_to_null",
    "parse_change_date",
    "parse_iso_date",
    "provider_symbol",
    "round_half_up",
    "strip_spaces",
]
