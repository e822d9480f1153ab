"""Cleaning rules for raw text: times, labels, statuses and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The one accepted shape of a time text: 'YYYY-MM-DD HH:MM:SS'.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
#: Texts that stand for a missing time rather than a bad one.
NULL_TIME_TEXTS = ("\\N", "0000-00-00 00:00:00")
#: A whole number, optionally written with a zero fraction such as '40.0'.
WHOLE_NUMBER_PATTERN = r"^\d+(\.0+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_timestamp(c) -> Column:
    """Zone-less timestamp from the exact form 'YYYY-MM-DD HH:MM:SS' naming a
    real calendar time; anything else (blank, '\\N', zero dates, date only,
    slashes, February 31) gives null."""
    c = _col(c)
    return F.when(c.rlike(TIME_PATTERN), c.try_cast("timestamp_ntz"))


def time_is_missing(c) -> Column:
    """True when a time text stands for 'no time': null, blank, '\\N' or the zero date."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "") | c.isin(*NULL_TIME_TEXTS)


def time_is_unreadable(c) -> Column:
    """True when a time text is present but not a valid exact time."""
    return ~time_is_missing(c) & strict_timestamp(c).isNull()


def clean_status(c) -> Column:
    """Order status trimmed and lower-cased; empty becomes null."""
    return F.nullif(F.lower(F.trim(_col(c))), F.lit(""))


def blank_to_null(c) -> Column:
    """Label trimmed of surrounding blanks; empty text and '\\N' become null."""
    t = F.trim(_col(c))
    return F.when((t == "") | (t == "\\N"), F.lit(None).cast("string")).otherwise(t)


def count_text_missing(c) -> Column:
    """A count written as null, blank or '\\N'."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | (t == "\\N")


def count_text_readable(c) -> Column:
    """A count whose trimmed text is a whole number, optionally with '.0…'."""
    return F.trim(_col(c)).rlike(WHOLE_NUMBER_PATTERN)


def parse_count(c) -> Column:
    """Integer from a count text ('40.0' gives 40); null when missing or unreadable."""
    t = F.trim(_col(c))
    return F.when(t.rlike(WHOLE_NUMBER_PATTERN), F.regexp_extract(t, r"^(\d+)", 1).try_cast("int"))
