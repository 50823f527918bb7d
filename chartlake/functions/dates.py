"""Strict date parsing: invalid dates and values that don't exactly match the format become null."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions.text import as_column

ISO_DATE_FORMAT = "yyyy-MM-dd"

# Birth date formats accepted when the format is detected per value; month-first formats are not supported.
BIRTH_DATE_FORMATS = (ISO_DATE_FORMAT, "yyyy/MM/dd", "dd/MM/yyyy", "dd-MM-yyyy")


def parse_date(text: Column | str, date_format: str) -> Column:
    """Parse ``text`` as a date in ``date_format``, requiring zero padding. Return null if invalid.

    Extracting the date parts and casting is several times faster than pattern-based parsing, and is
    independent of the session time zone and time parser policy.
    """
    text = as_column(text)
    regex = re.sub("[yMd]", "[0-9]", date_format.replace("yyyy", "(?!0000)yyyy"))
    iso_text = text
    if date_format != ISO_DATE_FORMAT:
        parts = [
            text.substr(date_format.index(part) + 1, len(part))
            for part in ISO_DATE_FORMAT.split("-")
        ]
        iso_text = F.concat_ws("-", *parts)
    return F.when(text.rlike(rf"\A{regex}\z"), iso_text.try_cast("date"))


def parse_birth_date(text: Column | str) -> Column:
    """Parse ``text`` as a date in any of ``BIRTH_DATE_FORMATS``. Return null if invalid."""
    return F.coalesce(
        *(parse_date(text, date_format) for date_format in BIRTH_DATE_FORMATS)
    )


def leading_date(text: Column | str) -> Column:
    """Parse the first ten characters as an ISO date, ignoring any trailing time component."""
    return parse_date(F.substring(text, 1, 10), ISO_DATE_FORMAT)


def month_label(date_col: Column | str) -> Column:
    """Format a date as yyyy-MM."""
    return as_column(date_col).cast("string").substr(1, 7)


def truncate_to_utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour, regardless of the session time zone."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))
