"""Reusable column expressions.

Every helper returns a :class:`pyspark.sql.Column` built from Spark's own
functions, so Catalyst can fold, push down and code-generate it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Zone of the benchmark listing; its bars are cut to dates in this zone.
BENCHMARK_ZONE = "America/New_York"

#: First day of the index; a ticker whose history starts with an exit is taken
#: to have been a member since then.
INDEX_INCEPTION = _dt.date(1957, 3, 4)

#: A change-log date: full English month name, one space, a one- or two-digit
#: day, a comma, one space and a four-digit year ("March 4, 1957").
CHANGE_DATE_REGEX = (
    r"^(January|February|March|April|May|June|July|August|September|October"
    r"|November|December) [0-9]{1,2}, [0-9]{4}$"
)
CHANGE_DATE_FORMAT = "MMMM d, yyyy"

ISO_DATE_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

#: Matches any character that is neither ASCII white space nor a Unicode
#: separator (which includes the no-break space).
VISIBLE_CHAR_REGEX = r"[^\s\p{Z}]"


_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(ts: Column | str, zone: Column | str) -> Column:
    """Calendar date of an instant in an IANA zone.

    ``from_utc_timestamp`` shifts the instant's microseconds by the zone's
    offset at that instant; the shifted count divided by a day's microseconds
    is the local day number.  Both steps are plain arithmetic on the instant,
    so the result does not depend on the session's time-zone setting.
    ``zone`` is a column (one zone per row, such as ``F.col("exchange_tz")``)
    or a zone name, which Spark resolves once.
    """
    shifted = F.from_utc_timestamp(_col(ts), zone)
    day = F.floor(F.unix_micros(shifted) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def nan_to_null(c: Column | str) -> Column:
    """Turn a floating-point NaN into NULL; other values pass through."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def provider_symbol(c: Column | str) -> Column:
    """The price provider's ticker spelling: every '.' becomes '-'."""
    return F.translate(_col(c), ".", "-")


def strip_spaces(c: Column | str) -> Column:
    """The text without white space at its ends; any Unicode space counts."""
    return F.regexp_replace(_col(c), r"^[\s\p{Z}\x1C-\x1F\x85]+|[\s\p{Z}\x1C-\x1F\x85]+$", "")


def has_visible_char(c: Column | str) -> Column:
    """True when the text holds at least one character other than white space
    (any Unicode space counts as white space); NULL for a NULL input."""
    return _col(c).rlike(VISIBLE_CHAR_REGEX)


def parse_change_date(c: Column | str, strict: bool = False) -> Column:
    """Parse a change-log date such as ``March 4, 1957`` or ``March 04, 1957``.

    Texts that do not have exactly that shape (abbreviated month, a leading
    space, a footnote mark, free text) and impossible dates give NULL.  With
    ``strict=True`` such a non-NULL text fails the job instead.
    """
    text = _col(c)
    parsed = F.when(text.rlike(CHANGE_DATE_REGEX),
                    F.try_to_date(text, CHANGE_DATE_FORMAT))
    if not strict:
        return parsed
    return F.when(text.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(
        F.lit("unparseable change date: '"), text, F.lit("'"))).cast("date"))


def parse_iso_date(c: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` when it is the whole text; anything else is NULL."""
    text = _col(c)
    return F.when(text.rlike(ISO_DATE_REGEX), F.try_to_date(text, "yyyy-MM-dd"))


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, on the decimal value
    a double prints as (0.145 gives 0.15)."""
    return F.round(_col(c), digits)
