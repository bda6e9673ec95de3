"""The fact table: one row per (sanction row, target row) pair of the join."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.functions.json import first
from entityscope.operators.documents import join_targets, target_columns
from entityscope.operators.intervals import scope, with_interval
from entityscope.params import DEFAULT_PARAMS, ReportParams
from entityscope.session import new_folder
from entityscope.sources.typed_documents import read_documents, typed_documents

FACT_COLUMNS = (
    "sanction_id", "entity_id", "schema", "name", "countries", "origin", "authority",
    "program", "reason", "sourceurl", "start", "end",
)


def parsed(store: DataFrame) -> DataFrame:
    """The typed documents of a store; one that still holds JSON text is parsed and written once."""
    if "entity" not in store.columns:
        return store
    return typed_documents(store, new_folder(store.sparkSession, "documents"))


def joined_facts(store: DataFrame, *of_target: str) -> DataFrame:
    """Every sanction row joined to every store row with the referenced id, unfiltered.

    ``store`` holds parsed documents or store rows.  Columns: the fact columns
    plus ``dataset`` of the sanction row and the properties ``of_target``.
    """
    docs = parsed(store)
    records = with_interval(docs.where(F.col("schema") == "Sanction")).select(
        F.col("id").alias("sanction_id"),
        "dataset",
        "ref",
        F.col("issuers"),
        "authority", "program", "reason", "sourceurl", "start", "end",
    )
    pairs = join_targets(records, target_columns(docs.withColumnRenamed("issuers", "countries"), *of_target))
    return pairs.select(
        "sanction_id", "entity_id", "schema", "name", "countries",
        first(F.col("issuers")).alias("origin"),
        "authority", "program", "reason", "sourceurl", "start", "end", "dataset", *of_target,
    )


def scoped(store: DataFrame, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Facts in force at ``as_of``, aimed at ``country`` and started after ``since``."""
    return scope(joined_facts(store), params)


def scoped_facts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Sanction records joined to their targets and kept when in force, aimed at
    the country and started after ``since``; one row per (record row, target row)."""
    return scoped(read_documents(spark, tables_dir), params).select(*FACT_COLUMNS)
