"""Lenient parsing of the date text found in documents.

Accepted forms are ``yyyy[-M[-d]]``, optionally followed by ``T`` or a space and
``H[:m[:s[.fraction]]]`` and then an ignored zone offset (``Z``, ``+03:00``,
``+0300`` or ``+03``).  Missing parts take their lowest value.  Anything else,
including impossible calendar dates such as 2022-02-30, parses to null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The date, or the date and time without their zone offset.
_DATE = r"[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2})?)?(?=\z)"
_DATE_TIME = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[T ][0-9]{1,2}(?::[0-9]{1,2}(?::[0-9]{1,2}(?:\.[0-9]+)?)?)?(?=(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?\z)"
ACCEPTED = f"^({_DATE}|{_DATE_TIME})"

# Written forms of date values, by shape only (see date_form).
FORM_YEAR = r"^[0-9]{4}\z"
FORM_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
FORM_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
FORM_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"
FORM_OFFSET = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def parse_timestamp(text: Column) -> Column:
    """Date text to TIMESTAMP_NTZ under the accepted forms, else null.

    ``text`` is read once: filters repeat this expression for each comparison, and
    code that grows too long for the JVM to compile runs many times slower.
    """
    return F.regexp_extract(text, ACCEPTED, 1).try_cast("timestamp_ntz")


def date_form(text: Column) -> Column:
    """Classify a date value by its written shape."""
    return (
        F.when(text == "", "empty")
        .when(F.regexp_like(text, F.lit(FORM_YEAR)), "year")
        .when(F.regexp_like(text, F.lit(FORM_MONTH)), "month")
        .when(F.regexp_like(text, F.lit(FORM_DAY)), "day")
        .when(F.regexp_like(text, F.lit(FORM_DATETIME)), "datetime")
        .when(F.regexp_like(text, F.lit(FORM_OFFSET)), "offset")
        .otherwise("other")
    )


def month_end(ts: Column) -> Column:
    """Last day of the month of a timestamp or date."""
    return F.last_day(F.to_date(ts))


def clock_labels(ts: Column) -> tuple[Column, Column]:
    """A zone-less time as English (``1/5/2024, 12:07:09 AM``) and German (``5.1.2024, 00:07:09``) text.

    The parts are read from the value itself, so no time zone can shift them;
    fractions of a second are cut.
    """
    two = lambda part: F.lpad(part.cast("string"), 2, "0")
    hour, rest = F.hour(ts), F.concat(F.lit(":"), two(F.minute(ts)), F.lit(":"), two(F.extract(F.lit("SECOND"), ts).cast("int")))
    english = F.concat(
        F.concat_ws("/", F.month(ts), F.dayofmonth(ts), F.year(ts)), F.lit(", "), (F.pmod(hour + 11, F.lit(12)) + 1).cast("string"),
        rest, F.when(hour < 12, " AM").otherwise(" PM"),
    )
    german = F.concat(F.concat_ws(".", F.dayofmonth(ts), F.month(ts), F.year(ts)), F.lit(", "), two(hour), rest)
    return english, german


def micros_between(start: Column, end: Column) -> Column:
    """Microseconds from ``start`` to ``end``; zone-less, so no daylight-saving shifts."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole days from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor(micros_between(start, end) / F.lit(86_400_000_000)).cast("int")


def whole_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded toward negative infinity."""
    return F.floor(micros_between(start, end) / F.lit(1_000_000)).cast("bigint")
