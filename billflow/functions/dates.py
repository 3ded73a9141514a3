"""Date reading and invoice ageing expressions.

Issue dates arrive as exported text in several shapes. The reading used by
every report is an ISO reading: the trimmed text must be ``y-M-d`` with a
four-digit year and one- or two-digit month and day forming a real date,
optionally followed by a space or ``T`` and any text (a time of day); a bare
``yyyy`` or ``yyyy-M`` means the first day. Anything else reads as null, so a
bad date never fails a job. Day-first text (``d/M/yyyy``) is a separate,
opt-in reading.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Full ISO date, optionally followed by a time part; (?s) lets the tail span lines.
_ISO_FULL = r"(?s)^(\d{4}-\d{1,2}-\d{1,2})(?:[ T].*)?$"
# Year alone, or year and month: the first day of that year or month.
_ISO_PARTIAL = r"^\d{4}(?:-\d{1,2})?$"
# Day-first text with one- or two-digit day and month.
_DAY_FIRST = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
# Leading and trailing white space, tabs and line breaks included.
_EDGE_SPACE = r"^\s+|\s+$"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with white space removed from both ends."""
    return F.regexp_replace(_col(c).cast("string"), _EDGE_SPACE, "")


def parse_issue_date(c: Column | str) -> Column:
    """ISO reading of an issue date; null when the text is not a real date."""
    text = trimmed(c)
    full = F.regexp_extract(text, _ISO_FULL, 1)
    return (
        F.when(full != "", full.try_cast("date"))
        .when(text.rlike(_ISO_PARTIAL), text.try_cast("date"))
    )


def parse_day_first_date(c: Column | str) -> Column:
    """Day-first reading (``d/M/yyyy``); ISO and other text give null."""
    text = trimmed(c)
    day = F.regexp_extract(text, _DAY_FIRST, 1)
    month = F.regexp_extract(text, _DAY_FIRST, 2)
    year = F.regexp_extract(text, _DAY_FIRST, 3)
    iso = F.concat_ws("-", year, month, day)
    return F.when(text.rlike(_DAY_FIRST), iso.try_cast("date"))


def as_of_date(spark: SparkSession, as_of: _dt.date | str | None = None) -> _dt.date:
    """The ageing date of a run: the given date, or today in the session time zone.

    Resolved once on the driver so that every report of a run, and every write
    of a report, ages invoices against the same day.
    """
    if as_of is None:
        return spark.sql("SELECT current_date()").collect()[0][0]
    if isinstance(as_of, str):
        return _dt.date.fromisoformat(as_of)
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    return as_of


def age_in_days(issued: Column | str, as_of: _dt.date) -> Column:
    """Signed whole days from the issue date to ``as_of``; null without a date."""
    return F.datediff(F.lit(as_of), _col(issued))


def late_flag(age: Column | str, term_days: int = 30) -> Column:
    """1 when the age is strictly above the payment term, else 0 (null age included)."""
    return F.when(_col(age) > F.lit(term_days), F.lit(1)).otherwise(F.lit(0))


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)
