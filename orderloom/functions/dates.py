"""Date parsing and calendar arithmetic, independent of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    concat_ws,
    date_from_unix_date,
    floor,
    left,
    length,
    lit,
    month,
    pmod,
    substring,
    timestamp_micros,
    to_date,
    unix_micros,
    unix_seconds,
    when,
    year,
)

# Supported order date formats, in order of precedence: 03/04/2025 parses as 3 April.
ISO = "yyyy-MM-dd"
DAY_FIRST = "dd/MM/yyyy"
MONTH_FIRST = "MM/dd/yyyy"
YEAR_FIRST = "yyyy/MM/dd"
ORDER_DATE_FORMATS = (ISO, DAY_FIRST, MONTH_FIRST, YEAR_FIRST)
LOOSE_ISO = "loose_iso"

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def parse_date_strict(text: Column, fmt: str) -> Column:
    """Parse `text` as a date in exactly the given format, or return null.

    Spark's pattern parser throws and catches an exception for every non-matching value, which is
    most values when formats are mixed. Matching a regex first and then casting avoids that overhead.
    """
    pattern = rf"\A{re.sub('[yMd]', '[0-9]', fmt)}\z"
    parts = [
        substring(text, fmt.index(field) + 1, len(field))
        for field in ("yyyy", "MM", "dd")
    ]
    iso_text = text if fmt == ISO else concat_ws("-", *parts)
    return when(text.rlike(pattern), iso_text.try_cast("date"))


def parse_order_date_candidates(text: Column) -> dict[str, Column]:
    """Return one parsed date per supported format, keyed by format name, in order of precedence.

    The last is Spark's lenient cast, which accepts surrounding whitespace, single-digit fields,
    a time component, and a bare year or year-month.
    """
    return {fmt: parse_date_strict(text, fmt) for fmt in ORDER_DATE_FORMATS} | {
        LOOSE_ISO: text.try_cast("date")
    }


def read_order_date(text: Column) -> Column:
    """Return the first valid date among `parse_order_date_candidates`, or null.

    The lenient cast accepts all ISO dates and no slash-separated dates, so it can replace the strict ISO parse.
    """
    non_iso_dates = [
        parse_date_strict(text, fmt) for fmt in ORDER_DATE_FORMATS if fmt != ISO
    ]
    return coalesce(text.try_cast("date"), *non_iso_dates)


def detect_order_date_format(text: Column) -> Column:
    """Return the name of the format that `read_order_date` matches, or null."""
    return coalesce(
        *[
            when(date.isNotNull(), name)
            for name, date in parse_order_date_candidates(text).items()
        ]
    )


def read_delivery_date(text: Column) -> Column:
    """Parse a delivery date. These come from a single source system, so only its ISO format is accepted."""
    return parse_date_strict(text, ISO)


def format_month(date: Column | str) -> Column:
    """Format a date as yyyy-MM.

    Truncates the date string because `date_format` overflows on a mistyped six-digit year.
    """
    text = to_date(date).cast("string")
    return left(text, length(text) - len("-dd"))


def month_number(date_col: str) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def format_month_number(month_col: str) -> Column:
    """Format a `month_number` column as yyyy-MM."""
    return format_month(add_months(date_from_unix_date(lit(0)), col(month_col)))


def period_start(timestamp_col: str, period_micros: int) -> Column:
    """Round a timestamp column down to the start of its epoch-aligned period."""
    micros = unix_micros(timestamp_col)
    return timestamp_micros(micros - pmod(micros, lit(period_micros)))


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return date_from_unix_date(floor(unix_seconds(timestamp_col) / 86_400).cast("int"))
