"""Strict release-date parsing and month labels.

Listing feeds send ``release_date`` as text meant to be ``YYYY-MM-DD``, but
real replies carry '', '2026', '2026-9-7', ' 2026-10-03' and impossible days.
Only exactly ten characters in that shape naming a real calendar day become a
date; everything else is NULL, so a malformed value never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text) -> Column:
    """DATE for text exactly 'YYYY-MM-DD' naming a real day, else NULL."""
    t = _col(text)
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def month_label(day) -> Column:
    """English three-letter month, a space and the four-digit year: 'Oct 2026'."""
    return F.date_format(_col(day), "MMM yyyy")


def release_month(text) -> Column:
    """Month label of a strictly parsed release date, NULL when it is not one."""
    return month_label(strict_date(text))


def valid_release_date(text) -> Column:
    """True when the text is a strict calendar day (NULL-safe: False for NULL)."""
    return F.coalesce(strict_date(text).isNotNull(), F.lit(False))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = _col(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(t) / F.lit(86400)).cast("int"))


def utc_hour(ts) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    t = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(t) / F.lit(3600)) * F.lit(3600))
