"""Parsing store rows into documents and joining records to their targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityscope.functions import json as J

# Kinds of documents that sanctions are aimed at.
TARGET_KINDS = ("Person", "Company", "Organization", "LegalEntity", "Vessel", "Airplane")
# Properties a sanction record contributes to its facts, keyed by output column.
SANCTION_PROPERTIES = {
    "ref": "entity",
    "issuers": "country",
    "authority": "authority",
    "program": "program",
    "reason": "reason",
    "sourceurl": "sourceUrl",
    "listingdate": "listingDate",
    "startdate": "startDate",
    "date": "date",
    "enddate": "endDate",
}


def parse_store(store: DataFrame, properties: dict[str, str] | None = None, keep=("id", "dataset")) -> DataFrame:
    """Parse each row's ``entity`` once and read the wanted fields.

    Returns ``keep`` columns plus ``is_object``, ``schema``, ``caption`` and one
    strict string-list column per entry of ``properties`` (output name ->
    property name).  Rows that are not JSON objects keep ``is_object = false``
    and null fields; callers filter on it.
    """
    properties = properties or {}
    # The parse is the row's one costly step.  Producing it from a generator
    # keeps Catalyst from inlining it into each pushed-down filter and
    # projection that reads a field, so every document is parsed exactly once.
    parsed = store.select(
        *keep,
        F.inline(F.array(F.struct(F.col("entity").alias("_text"), J.parse_document(F.col("entity")).alias("_doc")))),
    )
    doc = F.col("_doc")
    fields = [
        J.is_object(F.col("_text"), doc).alias("is_object"),
        J.json_string(doc, J.member_path("schema")).alias("schema"),
        J.json_string(doc, J.member_path("caption")).alias("caption"),
    ]
    if not properties:
        return parsed.select(*keep, *fields)
    # One expression reads all properties: written out for each, they make code too long to be compiled.
    lists = F.inline(F.array(F.struct(J.string_lists(doc, list(properties.values())).alias("_lists"))))
    return parsed.select(*keep, *fields, lists).select(
        *keep, "is_object", "schema", "caption", *[F.get("_lists", F.lit(i)).alias(name) for i, name in enumerate(properties)]
    )


def documents(store: DataFrame, properties: dict[str, str] | None = None, keep=("id", "dataset")) -> DataFrame:
    """Store rows whose entity is a JSON object, parsed as in :func:`parse_store`."""
    return parse_store(store, properties, keep).where("is_object").drop("is_object")


def sanction_records(store: DataFrame, keep=("id", "dataset")) -> DataFrame:
    """Sanction documents with the properties facts are built from."""
    return documents(store, SANCTION_PROPERTIES, keep).where(F.col("schema") == "Sanction")


def targets(store: DataFrame) -> DataFrame:
    """Every document as a possible target: ``entity_id, schema, name, countries``."""
    return target_columns(documents(store, {"countries": "country"}, keep=("id",)))


def target_columns(docs: DataFrame, *more: str) -> DataFrame:
    return docs.select(F.col("id").alias("entity_id"), "schema", F.col("caption").alias("name"), "countries", *more)


# A reference named by at least one in so many records is joined in slices of that size.
SLICES = 200
# References are counted in so many buckets first: few buckets hold as many records as a frequent reference has.
BUCKETS = 20 * SLICES


def frequent_references(records: DataFrame, ref: str = "ref") -> DataFrame:
    """``_ref, _slices``: references named by a large share of all records, ``SLICES`` at most.

    Only references in large buckets are counted one by one.  A task passes on
    one count for each bucket, however many references it has read.
    """
    refs = records.select(J.first(F.col(ref)).alias("_ref")).withColumn("_bucket", F.pmod(F.xxhash64("_ref"), F.lit(BUCKETS)))
    buckets = refs.groupBy("_bucket").agg(F.count(F.lit(1)).alias("n")).withColumn("_all", F.sum("n").over(Window.partitionBy()))
    large = buckets.where(F.col("n") * SLICES >= F.col("_all")).select("_bucket", "_all")
    counts = refs.join(F.broadcast(large), "_bucket").groupBy("_ref", "_all").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") * SLICES / F.col("_all")
    return counts.where(share >= 1).select("_ref", F.ceil(share).cast("int").alias("_slices"))


def join_targets(records: DataFrame, targets_df: DataFrame, ref: str = "ref", record_id: str = "sanction_id") -> DataFrame:
    """Inner equi-join from each record's first reference to target ``entity_id``.

    Repeated target ids multiply rows; dangling references drop.  Both sides
    grow with the store, so both are shuffled.  Records of a reference that many
    name are dealt into slices, and its target is given to each: no task gets
    more than a small share of the records, and an aggregation by target that
    follows combines the slices before it brings them together.
    """
    frequent = F.broadcast(frequent_references(records, ref))
    keyed = records.withColumn("_ref", J.first(F.col(ref))).where(F.col("_ref").isNotNull()).join(frequent, "_ref", "left")
    dealt = keyed.withColumn("_slice", F.when(F.col("_slices") > 1, F.pmod(F.xxhash64(record_id), F.col("_slices"))).otherwise(0).cast("int")).drop("_slices")
    slices = frequent.select(F.col("_ref").alias("entity_id"), F.explode(F.sequence(F.lit(0), F.col("_slices") - 1)).alias("_slice"))
    given = targets_df.join(F.broadcast(slices), "entity_id", "left").withColumn("_slice", F.coalesce("_slice", F.lit(0)))
    return dealt.join(given, (F.col("_ref") == F.col("entity_id")) & (dealt["_slice"] == given["_slice"])).drop("_ref", "_slice")


def first_value(col: str | Column) -> Column:
    return J.first(F.col(col) if isinstance(col, str) else col)
