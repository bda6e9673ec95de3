"""Batch jobs over the store's change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityscope.functions.dates import micros_between, parse_timestamp, whole_seconds
from entityscope.functions.text import clean_name
from entityscope.operators.changes import DELETE, UPSERT, dedupe, latest_per_id, merge, valid_changes, versions, with_problem
from entityscope.operators.documents import TARGET_KINDS, documents, parse_store
from entityscope.params import DEFAULT_PARAMS, ReportParams, as_datetime, ts_lit
from entityscope.plans.facts import scoped
from entityscope.session import stored, source_key, work_path
from entityscope.sources.sinks import exists, publish, publish_table
from entityscope.sources.tables import read_changes, read_store
from entityscope.sources.typed_documents import PROPERTIES, read_documents

DAY_MICROS = 86_400_000_000


def dedupe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change feed with redelivered rows removed: one row per change (seq)."""
    return dedupe(read_changes(spark, tables_dir))


def quarantine_changes(changes: DataFrame) -> DataFrame:
    return with_problem(dedupe(changes)).where(F.col("problem").isNotNull()).select("seq", "id", "problem")


def validate_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes that cannot be applied, each with the first problem found.

    The quarantine is written as its own table under the work folder.
    """
    out = work_path(spark, "changes", source_key(tables_dir), "quarantine")
    publish_table(quarantine_changes(read_changes(spark, tables_dir)), out)
    return spark.read.parquet(out)


def merged_store(store: DataFrame, changes: DataFrame, received_by=None) -> DataFrame:
    valid = valid_changes(dedupe(changes))
    if received_by is not None:
        valid = valid.where(F.col("received_at") <= ts_lit(received_by))
    return merge(store, valid)


def apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current store after merging the whole change feed by id.

    Writes the merged store and the quarantine of invalid changes as tables and
    returns the merged store.
    """
    changes = read_changes(spark, tables_dir)
    out = work_path(spark, "changes", source_key(tables_dir), "merged_store")
    publish_table(merged_store(read_store(spark, tables_dir), changes), out)
    publish_table(quarantine_changes(changes), work_path(spark, "changes", source_key(tables_dir), "quarantine"))
    return spark.read.parquet(out)


def store_as_known_at(spark: SparkSession, tables_dir: str, t="2023-10-01 00:00:00") -> DataFrame:
    """The store as known at instant ``t``: only changes received by then are merged."""
    return merged_store(read_store(spark, tables_dir), read_changes(spark, tables_dir), as_datetime(t))


def entity_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History of every changed id as validity intervals, one row per valid change.

    The version table is written under the work folder; rows of ids changed in
    this feed replace their earlier rows, other ids keep theirs.
    """
    new = versions(valid_changes(dedupe(read_changes(spark, tables_dir))))
    out = work_path(spark, "changes", source_key(tables_dir), "entity_versions")
    if exists(spark, out):
        old = spark.read.parquet(out)
        kept = old.join(new.select("id").distinct(), "id", "left_anti")
        new = kept.unionByName(new)
    publish_table(new, out)
    return spark.read.parquet(out)


def change_lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changes per arrival day and lateness band, with the largest lateness in seconds."""
    changes = dedupe(read_changes(spark, tables_dir))
    lateness = micros_between(F.col("changed_at"), F.col("received_at"))
    band = (
        F.when(lateness < 0, "negative")
        .when(lateness <= 600 * 1_000_000, "on_time")
        .when(lateness <= 3600 * 1_000_000, "minutes")
        .when(lateness <= DAY_MICROS, "hours")
        .otherwise("days")
    )
    return changes.groupBy(F.to_date("received_at").alias("day"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("changes"),
        F.max(whole_seconds(F.col("changed_at"), F.col("received_at"))).alias("max_lateness_seconds"),
    )


def target_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per changed id: changes, upserts, deletes, first and last change, late arrivals."""
    changes = dedupe(read_changes(spark, tables_dir))
    late = micros_between(F.col("changed_at"), F.col("received_at")) > DAY_MICROS
    return changes.groupBy("id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("op") == UPSERT).alias("upserts"),
        F.count_if(F.col("op") == DELETE).alias("deletes"),
        F.min("changed_at").alias("first_changed"),
        F.max("changed_at").alias("last_changed"),
        F.count_if(late).alias("late"),
    )


def merged_documents(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """The parsed store after merging the feed; only the documents that the feed brings are parsed."""
    latest = latest_per_id(valid_changes(dedupe(changes)))
    upserts = latest.where(F.col("op") == UPSERT).withColumn("dataset", F.lit(None).cast("string"))
    return docs.join(latest.select("id"), "id", "left_anti").unionByName(documents(upserts, PROPERTIES))


def fact_keys(store: DataFrame, params: ReportParams) -> DataFrame:
    return scoped(store, params).select("sanction_id", "entity_id").distinct()


def scope_changes(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Fact keys that entered or left scope because of the change feed."""
    before = read_documents(spark, tables_dir)
    after = stored(merged_documents(before, read_changes(spark, tables_dir)), "merged-documents")
    tagged = fact_keys(before, params).withColumn("side", F.lit(1)).unionByName(
        fact_keys(after, params).withColumn("side", F.lit(2))
    )
    sides = tagged.groupBy("sanction_id", "entity_id").agg(F.sum("side").alias("sides"))
    return sides.where(F.col("sides") != 3).select(
        "sanction_id", "entity_id", F.when(F.col("sides") == 2, "entered").otherwise("left").alias("change")
    )


def _ends(df: DataFrame, keep) -> DataFrame:
    """JSON-object rows of ``df`` with ``schema`` and parsed ``end``."""
    docs = parse_store(df, {"enddate": "endDate"}, keep=keep).where("is_object")
    return docs.select(*keep, "schema", parse_timestamp(F.array_max("enddate")).alias("end"))


def delisting_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts that give a sanction an end date where its previous version had none.

    The previous version is the id's latest earlier valid change, or failing
    that its JSON-object store rows.  The ordered look-back runs only over ids
    that have a candidate.
    """
    changes = valid_changes(dedupe(read_changes(spark, tables_dir)))
    ends = _ends(changes.where(F.col("op") == UPSERT).select("seq", "entity"), keep=("seq",))
    marked = changes.select("seq", "id", "op", "changed_at").join(ends, "seq", "left").withColumns(
        {
            "is_candidate": (F.col("op") == UPSERT) & (F.col("schema") == "Sanction") & F.col("end").isNotNull(),
            "has_end": F.col("end").isNotNull(),
        }
    )
    candidate_ids = marked.where("is_candidate").select("id").distinct()
    by_id = Window.partitionBy("id").orderBy("changed_at", "seq")
    with_prev = (
        marked.join(candidate_ids, "id", "left_semi")
        .withColumns({"prev_op": F.lag("op").over(by_id), "prev_has_end": F.lag("has_end").over(by_id)})
        .where("is_candidate")
    )
    store_rows = _ends(read_store(spark, tables_dir).join(candidate_ids, "id", "left_semi"), keep=("id",))
    store_state = store_rows.groupBy("id").agg(F.max(F.col("end").isNotNull()).alias("store_has_end"))
    joined = with_prev.join(store_state, "id", "left")
    delisting = F.when(
        F.col("prev_op").isNotNull(), (F.col("prev_op") == UPSERT) & ~F.col("prev_has_end")
    ).otherwise(F.col("store_has_end").isNotNull() & ~F.col("store_has_end"))
    return joined.where(delisting).select("seq", F.col("id").alias("sanction_id"), "changed_at", "end")


def name_change_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upserts that change the display name of a target, with the name before and after.

    The name before is that of the id's latest earlier change.  For its first
    change it is that of its store rows, which must all differ from the new one.
    """
    changes = parse_store(valid_changes(dedupe(read_changes(spark, tables_dir))), keep=("seq", "id", "op", "changed_at"))
    named = changes.select("seq", "id", "op", "changed_at", "schema", clean_name(F.col("caption")).alias("name"))
    before = F.lag(F.struct("op", "name")).over(Window.partitionBy("id").orderBy("changed_at", "seq"))
    upserts = named.withColumn("before", before).where((F.col("op") == UPSERT) & F.col("schema").isin(*TARGET_KINDS))

    first = upserts.where(F.col("before").isNull())
    stored_names = read_documents(spark, tables_dir).join(first.select("id"), "id", "left_semi").select("id", clean_name(F.col("caption")).alias("old"))
    in_store = stored_names.groupBy("id").agg(F.collect_set("old").alias("names"), F.bool_or(F.col("old").isNull()).alias("unnamed"))
    same = F.when(F.col("name").isNull(), F.col("unnamed")).otherwise(F.array_contains("names", F.col("name")))
    renamed = first.join(in_store, "id").where(~same).withColumn("old_name", F.array_min("names"))
    later = upserts.where((F.col("before.op") == UPSERT) & ~F.col("before.name").eqNullSafe(F.col("name"))).withColumn("old_name", F.col("before.name"))
    columns = ["seq", F.col("id").alias("entity_id"), "changed_at", "old_name", F.col("name").alias("new_name")]
    return later.select(*columns).unionByName(renamed.select(*columns))


def daily_deltas(store: DataFrame, changes: DataFrame) -> DataFrame:
    """``day, id, op, entity``: the ids whose content differs between the end of a day and the end of the day before.

    An id's content is its set of document texts.  On a day it is that of the
    id's latest change, by the time it happened, that has arrived by then.
    """
    state = F.struct("changed_at", "seq", "op", "entity")
    arrived = valid_changes(dedupe(changes)).groupBy("id", F.to_date("received_at").alias("day")).agg(F.max(state).alias("latest"))
    days = Window.partitionBy("id").orderBy("day")
    known = arrived.select(
        "id", "day", F.max("latest").over(days.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max("latest").over(days.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
    )
    one = lambda text: F.struct(F.coalesce(text, F.lit("")).alias("text"), text.isNull().alias("missing"))
    in_store = store.join(arrived.select("id").distinct(), "id", "left_semi").groupBy("id").agg(F.collect_set(one(F.col("entity"))).alias("stored"))
    none = F.array().cast("array<struct<text:string,missing:boolean>>")
    content = lambda c: F.when(F.col(f"{c}.op") == UPSERT, F.array(one(F.col(f"{c}.entity")))).otherwise(none)
    compared = known.join(in_store, "id", "left").select(
        "id", "day", content("now").alias("after"), F.when(F.col("before").isNotNull(), content("before")).otherwise(F.coalesce("stored", none)).alias("was"),
        F.when(F.col("now.op") == UPSERT, F.col("now.entity")).alias("entity"),
    )
    op = F.when(F.size("was") == 0, "add").when(F.size("after") == 0, "delete").otherwise("change")
    return compared.where("was != after").select("day", "id", op.alias("op"), "entity")


def daily_store_deltas(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """What changed in the store each day, written as one folder a day for those who keep a copy."""
    path = out_dir or work_path(spark, "changes", source_key(tables_dir), "daily_deltas")
    deltas = daily_deltas(read_store(spark, tables_dir), read_changes(spark, tables_dir))
    publish(deltas.repartition("day"), path, partition_by=("day",))
    return spark.read.schema(deltas.schema).parquet(path).select(*deltas.columns)
