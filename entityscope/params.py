"""Report parameters shared by every job.

One frozen value carries the clock reading and the scope so that all outputs of
a run agree.  Timestamps are zone-less (``TIMESTAMP_NTZ``) throughout.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_lit(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def as_datetime(value: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))


@dataclass(frozen=True)
class ReportParams:
    """Clock, scope and cut-offs of one reporting run.

    ``as_of``        the clock reading a record must be in force at.
    ``country``      target country code the reports are aimed at (exact match).
    ``since``        starts must be strictly after this instant.
    ``recent_after`` a start strictly after this instant is *recent*.
    ``old_before``   a start strictly before this instant is *old*.
    ``base_url``     site root used for the UN icon link.
    """

    as_of: dt.datetime = dt.datetime(2024, 1, 20)
    country: str = "ru"
    since: dt.datetime = dt.datetime(2014, 1, 1)
    recent_after: dt.datetime = dt.datetime(2022, 2, 21)
    old_before: dt.datetime = dt.datetime(2022, 2, 22)
    base_url: str = "https://example.org"

    def with_run(self, as_of, country: str | None = None) -> "ReportParams":
        return replace(self, as_of=as_datetime(as_of), country=country or self.country)


DEFAULT_PARAMS = ReportParams()
