"""Change-feed operators: deduplication, validation and merging into the store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityscope.functions import json as J

UPSERT, DELETE = "upsert", "delete"
STORE_COLUMNS = ("id", "dataset", "entity", "updated_at")


def dedupe(changes: DataFrame) -> DataFrame:
    """One row per ``seq`` (redeliveries are whole copies), op lower-cased."""
    return changes.dropDuplicates(["seq"]).withColumn("op", F.lower("op"))


def change_problem(op: Column, row_id: Column, entity: Column, changed_at: Column, received_at: Column) -> Column:
    """First problem that makes a change unusable, or null."""
    lop = F.lower(op)
    doc = J.parse_document(entity)
    is_obj = J.is_object(entity, doc)
    doc_id = J.variant_at(doc, J.member_path("id"))
    id_differs = doc_id.isNotNull() & ~F.coalesce(
        (F.schema_of_variant(doc_id) == "STRING") & (F.variant_get(doc_id, "$", "string") == row_id), F.lit(False)
    )
    return (
        F.when(~lop.isin(UPSERT, DELETE) | lop.isNull(), "unknown_op")
        .when((lop == UPSERT) & (entity.isNull() | (entity == "")), "missing_document")
        .when((lop == UPSERT) & ~is_obj, "invalid_document")
        .when(id_differs, "id_mismatch")
        .when((lop == DELETE) & entity.isNotNull(), "unexpected_document")
        .when(received_at < changed_at, "time_order")
    )


def with_problem(changes: DataFrame) -> DataFrame:
    return changes.withColumn(
        "problem",
        change_problem(F.col("op"), F.col("id"), F.col("entity"), F.col("changed_at"), F.col("received_at")),
    )


def valid_changes(deduped: DataFrame) -> DataFrame:
    return with_problem(deduped).where(F.col("problem").isNull()).drop("problem")


def latest_per_id(changes: DataFrame) -> DataFrame:
    """The latest change per id by (changed_at, seq), whatever the arrival order.

    ``max_by`` is an ordinary aggregate, so a much-changed id is combined
    map-side rather than sorted in one task.
    """
    return changes.groupBy("id").agg(
        F.max_by(F.struct("op", "entity", "changed_at", "seq"), F.struct("changed_at", "seq")).alias("c")
    ).select("id", "c.op", "c.entity", "c.changed_at", "c.seq")


def merge(store: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge valid changes into the store by id: the latest upsert replaces all
    of an id's rows, the latest delete removes them; other ids keep their rows."""
    latest = latest_per_id(changes)
    untouched = store.join(latest.select("id"), "id", "left_anti").select(
        "id", "dataset", "entity", F.lit(None).cast("timestamp_ntz").alias("updated_at")
    )
    upserts = latest.where(F.col("op") == UPSERT).select(
        "id", F.lit(None).cast("string").alias("dataset"), "entity", F.col("changed_at").alias("updated_at")
    )
    return untouched.unionByName(upserts)


def versions(changes: DataFrame) -> DataFrame:
    """Validity intervals per id: each change is valid until the id's next change."""
    by_id = Window.partitionBy("id").orderBy("changed_at", "seq")
    nxt = F.lead("changed_at").over(by_id)
    return changes.select(
        "id", "seq", "op",
        F.when(F.col("op") == UPSERT, F.col("entity")).alias("entity"),
        F.col("changed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )
