"""Validity intervals of sanction records and the scope filters built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityscope.functions.dates import parse_timestamp
from entityscope.params import ReportParams, ts_lit

START_SOURCES = ("listingdate", "startdate", "date")


def chosen_start_text(listing: Column, start: Column, date: Column) -> Column:
    """Smallest string of the first present list among listingDate, startDate, date.

    The choice is made on the strings, before parsing: a bad listing date does
    not fall back to a start date.
    """
    return F.coalesce(F.array_min(listing), F.array_min(start), F.array_min(date))


def chosen_start_property(listing: Column, start: Column, date: Column) -> Column:
    return (
        F.when(listing.isNotNull(), "listingDate")
        .when(start.isNotNull(), "startDate")
        .when(date.isNotNull(), "date")
    )


def with_interval(records: DataFrame) -> DataFrame:
    """Add ``start`` and ``end`` (TIMESTAMP_NTZ) from the record's date lists."""
    start_text = chosen_start_text(F.col("listingdate"), F.col("startdate"), F.col("date"))
    return records.withColumns(
        {
            "start": parse_timestamp(start_text),
            "end": parse_timestamp(F.array_max(F.col("enddate"))),
        }
    )


def in_force(start: Column, end: Column, as_of: Column) -> Column:
    """Strictly started before ``as_of`` and not ended by it; never null."""
    return F.coalesce((start < as_of) & F.coalesce(end > as_of, F.lit(True)), F.lit(False))


def flag_active(df: DataFrame, as_of) -> DataFrame:
    return df.withColumn("active", in_force(F.col("start"), F.col("end"), ts_lit(as_of)))


def aimed_at(countries: Column, country: str) -> Column:
    """Exact membership of ``country`` in the target's country list; null lists fail."""
    return F.coalesce(F.array_contains(countries, F.lit(country)), F.lit(False))


def started_after(start: Column, instant) -> Column:
    return F.coalesce(start > ts_lit(instant), F.lit(False))


def is_recent(start: Column, params: ReportParams) -> Column:
    return F.coalesce(start > ts_lit(params.recent_after), F.lit(False))


def is_old(start: Column, params: ReportParams) -> Column:
    return F.coalesce(start < ts_lit(params.old_before), F.lit(False))


def scope(facts: DataFrame, params: ReportParams, *, active: bool = True, country: bool = True) -> DataFrame:
    """Keep facts in force at ``as_of``, aimed at the country and started after ``since``."""
    cond = started_after(F.col("start"), params.since)
    if active:
        cond = cond & in_force(F.col("start"), F.col("end"), ts_lit(params.as_of))
    if country:
        cond = cond & aimed_at(F.col("countries"), params.country)
    return facts.where(cond)
