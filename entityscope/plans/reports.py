"""The published reports: detail table, cross-tabs, period summary and headline figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.functions.json import first
from entityscope.functions.labels import (
    CATEGORY_DE,
    DETAIL_CATEGORIES,
    TYPE_BUCKETS,
    TYPE_COLUMNS,
    TYPE_COLUMNS_DE,
    authority_label,
    bucket_category,
    count_to_text,
    lookup,
    markdown_link,
    origin_icon,
)
from entityscope.functions.text import clean_name, join_by_length
from entityscope.operators.intervals import in_force, is_recent
from entityscope.operators.lookup import with_lookup
from entityscope.operators.summary import PERIODS, dimension_rank, period_summary_rows
from entityscope.params import DEFAULT_PARAMS, ReportParams, ts_lit
from entityscope.plans.facts import joined_facts, scoped
from entityscope.session import cut_lineage, source_key, work_path
from entityscope.sources.sinks import publish_json_object
from entityscope.sources.tables import read_authority_codes
from entityscope.sources.typed_documents import read_documents

DETAIL_COLUMNS = ("name", "category_en", "category_de", "start", "end", "authority", "sourceurl")


# ---------------------------------------------------------------- detail table

def with_authority_label(facts: DataFrame, codes: DataFrame, base_url: str) -> DataFrame:
    """Add ``authority_text`` (joined shortest first) and its display ``authority_label``."""
    with_text = facts.withColumn("authority_text", join_by_length(F.col("authority")))
    coded = with_lookup(with_text, F.col("authority_text"), codes, "authority", "code", "authority_code")
    return coded.withColumn(
        "authority_label",
        authority_label(F.col("authority_text"), F.col("origin"), F.col("authority_code"), base_url),
    )


def with_display_names(docs: DataFrame) -> DataFrame:
    """Parsed documents with their display name as caption.

    Cleaning a name is costly, and many records may name one target: its name
    is cleaned here, before the join, and not again for each of its facts.
    """
    return docs.withColumn("caption", clean_name(F.col("caption")))


def detail_rows(facts: DataFrame, codes: DataFrame, params: ReportParams) -> DataFrame:
    """Deduplicated display rows of facts with display names, newest start first (nulls last)."""
    labelled = with_authority_label(facts, codes, params.base_url)
    category = bucket_category(F.col("schema"), DETAIL_CATEGORIES)
    rows = labelled.select(
        "name",
        category.alias("category_en"),
        lookup(category, CATEGORY_DE).alias("category_de"),
        F.to_date("start").alias("start"),
        F.to_date("end").alias("end"),
        F.col("authority_label").alias("authority"),
        markdown_link(first(F.col("sourceurl"))).alias("sourceurl"),
    )
    # The other columns break ties, so that the rows of one busy day can be split over tasks.
    return rows.distinct().orderBy(F.col("start").desc_nulls_last(), *(c for c in rows.columns if c != "start"))


def detail_table(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Deduplicated display table of scoped sanctions: clean target name, category
    in English and German, start and end day, issuer label and source link."""
    facts = scoped(with_display_names(read_documents(spark, tables_dir)), params)
    return detail_rows(facts, read_authority_codes(spark, tables_dir), params)


def authority_labels(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Issuer display label for every (authority list, issuer country) among scoped facts."""
    facts = scoped(read_documents(spark, tables_dir), params).select(
        join_by_length(F.col("authority")).alias("authority"), "origin"
    ).distinct()
    codes = read_authority_codes(spark, tables_dir)
    coded = with_lookup(facts, F.col("authority"), codes, "authority", "code", "code")
    return coded.select(
        "authority", "origin",
        authority_label(F.col("authority"), F.col("origin"), F.col("code"), params.base_url).alias("label"),
    )


def latinized_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, Latin-script, title-cased name of every caption of a target named by a record."""
    captions = joined_facts(read_documents(spark, tables_dir)).select(F.col("name").alias("caption")).distinct()
    return captions.select("caption", clean_name(F.col("caption")).alias("name"))


def target_country_labels(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Each scoped target's country list as display text, shortest code first."""
    pairs = scoped(read_documents(spark, tables_dir), params).select("entity_id", "countries").distinct()
    return pairs.select("entity_id", join_by_length(F.col("countries")).alias("countries"))


# ---------------------------------------------------------------- cross-tabs

def recent_facts(facts: DataFrame, params: ReportParams) -> DataFrame:
    return facts.where(is_recent(F.col("start"), params))


def recent_counts(facts: DataFrame, params: ReportParams, key: Column) -> DataFrame:
    """``day, key, n``: recent facts per day and key, stored: a cross-tab takes its columns and its cells from it."""
    counts = recent_facts(facts, params).groupBy(F.to_date("start").alias("day"), key.alias("key")).agg(F.count(F.lit(1)).alias("n"))
    return cut_lineage(counts.where(F.col("key").isNotNull()))


def cross_tab(counts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per day with a column of counts for each of ``keys``, null where there is none."""
    cells = [F.sum(F.when(F.col("key") == k, F.col("n"))).alias(k) for k in keys]
    return counts.groupBy("day").agg(*cells)


def by_type_rows(facts: DataFrame, params: ReportParams, days: int = 10) -> DataFrame:
    """Latest ``days`` days with recent facts, counted by type bucket.

    Only buckets that occur among all recent rows become columns.
    """
    counts = recent_counts(facts, params, bucket_category(F.col("schema"), TYPE_BUCKETS))
    present = {r[0] for r in counts.select("key").distinct().collect()}
    columns = [b for b in TYPE_COLUMNS if b in present]
    if not columns:
        return counts.select(F.col("day").alias("start")).limit(0)
    daily = cross_tab(counts, columns).na.fill(0).withColumnRenamed("day", "start")
    return daily.orderBy(F.col("start").desc()).limit(days)


def recent_by_type(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Latest ten days with recent scoped sanctions, counted as Company, Other and Person."""
    return by_type_rows(scoped(read_documents(spark, tables_dir), params), params)


def german_headers(wide: DataFrame) -> DataFrame:
    """The type cross-tab with German column headers, in the same order."""
    return wide.withColumnsRenamed({k: v for k, v in TYPE_COLUMNS_DE.items() if k in wide.columns})


def recent_by_type_de(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The type cross-tab with German headers (Unternehmen, Sonstige Ziele, Person)."""
    return german_headers(recent_by_type(spark, tables_dir, params))


def by_origin_rows(facts: DataFrame, params: ReportParams) -> DataFrame:
    """All recent days by issuing country, as text, under an icon row.

    ``start`` is the day as ISO text (empty on the icon row); each origin column
    holds the day's count as text, empty when there is none.  Columns follow the
    origins in ascending order.  With no issuing country there is no column to
    carry an icon, so the result has no rows.
    """
    counts = recent_counts(facts, params, F.col("origin"))
    origins = [r[0] for r in counts.select("key").distinct().orderBy("key").collect()]
    if not origins:
        return counts.select(F.lit("").alias("start")).limit(0)
    cells = [count_to_text(F.col(f"`{o}`")).alias(o) for o in origins]
    body = cross_tab(counts, origins).select(F.col("day").cast("string").alias("start"), *cells)
    icons = body.sparkSession.range(1).select(
        F.lit("").alias("start"), *[origin_icon(F.lit(o), params.base_url).alias(o) for o in origins]
    )
    return icons.unionByName(body).orderBy((F.col("start") == "").desc(), F.col("start").desc())


def recent_by_origin(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Every recent day by issuing country, as text cells under an icon row."""
    return by_origin_rows(scoped(read_documents(spark, tables_dir), params), params)


# ---------------------------------------------------------------- summary

def summary_rows(facts: DataFrame, params: ReportParams) -> DataFrame:
    return period_summary_rows(facts, params).orderBy(dimension_rank(F.col("dimension")), "key")


def period_summary(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows, distinct targets, and per-issuer and per-type rows of scoped facts for
    the old, recent and whole periods."""
    return summary_rows(scoped(read_documents(spark, tables_dir), params), params)


ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def summary_document_row(summary: DataFrame, params: ReportParams, keys=(), clock: str | None = None) -> DataFrame:
    """Nest summary rows as period -> key -> count, plus ``last_updated``.

    ``last_updated`` is ``params.as_of``, or with ``clock`` the value of that
    column, one of ``keys`` (each run of a backfill has its own clock).

    A key in several dimensions keeps the value of the highest-ranked one
    (schema over origin over total).  The input holds one row per key, so the
    final one-row collect is bounded by the number of issuer codes and kinds.
    """
    keys = list(keys)
    ranked = summary.withColumn("_rank", dimension_rank(F.col("dimension")))
    per_key = ranked.groupBy(*keys, "key").agg(
        F.max_by(F.struct(*PERIODS), F.col("_rank")).alias("v")
    )
    maps = per_key.groupBy(*keys).agg(
        *[
            F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.col("key"), F.col("v")[p])))).alias(p)
            for p in PERIODS
        ]
    )
    empty = F.create_map().cast("map<string,bigint>")
    return maps.select(
        *keys,
        *[F.coalesce(F.col(p), empty).alias(p) for p in PERIODS],
        F.date_format(F.col(clock) if clock else ts_lit(params.as_of), ISO_MICROS).alias("last_updated"),
    )


def summary_of(spark: SparkSession, tables_dir: str, params: ReportParams) -> DataFrame:
    """The period summary as one row: old, recent and all maps and the run time."""
    return summary_document_row(period_summary(spark, tables_dir, params), params)


def summary_document(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS,
                     out_dir: str | None = None) -> DataFrame:
    """The period summary as one document, written as a JSON object for the web page and returned."""
    document = cut_lineage(summary_of(spark, tables_dir, params))
    publish_json_object(document, out_dir or work_path(spark, "summary", source_key(tables_dir)))
    return document


# Headline numbers on the page: (period, key) pairs read from the summary maps.
HEADLINE_METRICS = (
    ("recent", "sanctions"), ("all", "sanctions"), ("recent", "Person"), ("recent", "Company"),
    ("recent", "Vessel"), ("recent", "Airplane"), ("recent", "us"), ("recent", "eu"),
    ("recent", "gb"), ("recent", "uno"), ("recent", "ch"), ("recent", "ar"), ("recent", "jp"),
    ("recent", "au"),
)
# Shown as one number: the sum of both keys, or 0 when either is missing.
HEADLINE_SUMS = (("recent", ("Organization", "LegalEntity")),)


def headline_rows(document: DataFrame) -> DataFrame:
    entries = [
        F.struct(F.lit(f"{p}.{k}").alias("metric"), F.coalesce(F.try_element_at(F.col(p), F.lit(k)), F.lit(0)).cast("bigint").alias("value"))
        for p, k in HEADLINE_METRICS
    ]
    for p, keys in HEADLINE_SUMS:
        total = None
        for k in keys:
            v = F.try_element_at(F.col(p), F.lit(k))
            total = v if total is None else total + v
        entries.append(F.struct(F.lit(f"{p}.{'+'.join(keys)}").alias("metric"), F.coalesce(total, F.lit(0)).cast("bigint").alias("value")))
    return document.select(F.inline(F.array(*entries)), "last_updated")


def headline_figures(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """The fifteen headline numbers of the page, each 0 when its key is missing."""
    return headline_rows(summary_of(spark, tables_dir, params))


# ---------------------------------------------------------------- audit

FUNNEL_STAGES = ("joined", "active", "scoped", "recent")


def funnel_counts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Rows left after each stage of the reporting job, from one aggregation."""
    facts = joined_facts(read_documents(spark, tables_dir))
    active = in_force(F.col("start"), F.col("end"), ts_lit(params.as_of))
    scoped_cond = active & F.coalesce(F.array_contains("countries", F.lit(params.country)), F.lit(False)) & F.coalesce(
        F.col("start") > ts_lit(params.since), F.lit(False)
    )
    recent_cond = scoped_cond & is_recent(F.col("start"), params)
    counts = facts.agg(
        F.count(F.lit(1)).alias("joined"),
        F.count_if(active).alias("active"),
        F.count_if(scoped_cond).alias("scoped"),
        F.count_if(recent_cond).alias("recent"),
    )
    return counts.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("rows")) for s in FUNNEL_STAGES]))
    )
