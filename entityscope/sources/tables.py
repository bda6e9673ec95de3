"""Readers of the store tables, always with an explicit schema.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a fixed schema means a drifted source fails loudly instead of
silently changing types, and lets the scan prune columns before parsing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("first_seen", T.TimestampNTZType()),
        T.StructField("last_seen", T.TimestampNTZType()),
    ]
)

CHANGES_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("entity", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

AUTHORITY_CODES_SCHEMA = T.StructType(
    [T.StructField("authority", T.StringType()), T.StructField("code", T.StringType())]
)

REPORT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("as_of", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
    ]
)

SCHEMAS = {
    "entity_store": STORE_SCHEMA,
    "store_changes": CHANGES_SCHEMA,
    "authority_codes": AUTHORITY_CODES_SCHEMA,
    "report_runs": REPORT_RUNS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its fixed schema.

    Filters on parsed fields are pushed into the scan stage by Catalyst, so a
    store split into many files parses and filters in parallel before any
    shuffle.
    """
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The entity store: ``id, dataset, entity, first_seen, last_seen``."""
    return read_table(spark, tables_dir, "entity_store")


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The store's change feed, as delivered (redeliveries included)."""
    return read_table(spark, tables_dir, "store_changes")


def read_authority_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lookup from joined authority text to issuer code (small, fixed size)."""
    return read_table(spark, tables_dir, "authority_codes")


def read_report_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clock readings and countries of past report runs."""
    return read_table(spark, tables_dir, "report_runs")
