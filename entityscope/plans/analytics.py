"""Analyses of scoped facts beyond the published reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityscope.functions.dates import month_end, whole_days
from entityscope.functions.labels import TYPE_BUCKETS, bucket_category
from entityscope.functions.text import clean_name, name_key
from entityscope.operators.calendar import monthly_counts
from entityscope.operators.documents import TARGET_KINDS
from entityscope.operators.graph import shortest_reach
from entityscope.operators.intervals import aimed_at, is_recent, scope
from entityscope.operators.summary import PERIODS, flag_periods
from entityscope.params import DEFAULT_PARAMS, ReportParams, ts_lit
from entityscope.plans.facts import joined_facts, scoped
from entityscope.sources.typed_documents import read_documents

def _scoped(spark, tables_dir, params):
    return scoped(read_documents(spark, tables_dir), params)


# ---------------------------------------------------------------- per target

def top_targets(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, n: int = 10) -> DataFrame:
    """The ``n`` targets with the most scoped facts (ties by id), with kind and clean name."""
    per_target = _scoped(spark, tables_dir, params).groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("facts"), F.min("schema").alias("schema"), F.min("name").alias("caption")
    )
    top = per_target.orderBy(F.col("facts").desc(), F.col("entity_id").asc()).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("facts").desc(), F.col("entity_id").asc())))
    return ranked.select(
        F.col("rank").cast("int"), "entity_id", "facts", "schema", clean_name(F.col("caption")).alias("name")
    ).orderBy("rank")


def target_profiles(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """One profile per scoped target: facts, distinct records, first and last start, issuers, recent facts."""
    facts = _scoped(spark, tables_dir, params)
    return facts.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("sanction_id").alias("sanctions"),
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.array_sort(F.collect_set("origin")).alias("issuers"),
        F.count_if(is_recent(F.col("start"), params)).alias("recent"),
    )


def facts_per_target_histogram(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Number of targets per fact count."""
    per_target = _scoped(spark, tables_dir, params).groupBy("entity_id").agg(F.count(F.lit(1)).alias("facts"))
    return per_target.groupBy("facts").agg(F.count(F.lit(1)).alias("targets")).orderBy("facts")


def issuer_co_listing(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Targets shared by each pair of issuing countries.

    Targets are first grouped by their set of issuers, so pairs are expanded
    once per distinct issuer set (weighted by how many targets hold it) rather
    than once per target: the pair work is bounded by the issuer vocabulary,
    not by the number of targets.
    """
    facts = _scoped(spark, tables_dir, params).where(F.col("origin").isNotNull())
    issuer_sets = facts.groupBy("entity_id").agg(F.array_sort(F.collect_set("origin")).alias("issuers"))
    weighted = issuer_sets.where(F.size("issuers") >= 2).groupBy("issuers").agg(F.count(F.lit(1)).alias("targets"))
    pairs = weighted.select(
        F.explode(
            F.flatten(
                F.transform(
                    "issuers",
                    lambda a, i: F.transform(
                        F.slice("issuers", i + 2, F.size("issuers")),
                        lambda b: F.struct(a.alias("issuer_a"), b.alias("issuer_b")),
                    ),
                )
            )
        ).alias("pair"),
        "targets",
    )
    return pairs.groupBy(F.col("pair.issuer_a").alias("issuer_a"), F.col("pair.issuer_b").alias("issuer_b")).agg(
        F.sum("targets").cast("bigint").alias("targets")
    )


def new_targets_by_issuer_month(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Per issuer and month, targets that issuer listed for the first time."""
    facts = _scoped(spark, tables_dir, params).where(F.col("origin").isNotNull())
    firsts = facts.groupBy("origin", "entity_id").agg(F.min("start").alias("first_start"))
    return firsts.groupBy("origin", month_end(F.col("first_start")).alias("month_end")).agg(
        F.count(F.lit(1)).alias("targets")
    )


def issuer_response_times(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """How long each issuing country takes to follow another one that listed a target first.

    A target holds one day per issuer, so what is gathered for it is bounded by
    the number of issuing countries.  The median is exact: it needs one count
    for each number of days.
    """
    facts = _scoped(spark, tables_dir, params).where(F.col("origin").isNotNull())
    days = facts.groupBy("entity_id", "origin").agg(F.to_date(F.min("start")).alias("day"))
    shared = days.groupBy("entity_id").agg(F.min("day").alias("first"), F.collect_list(F.struct("origin", "day")).alias("listed")).where(F.size("listed") > 1)
    lags = shared.select(F.inline("listed"), "first").withColumn("lag", F.date_diff("day", "first"))
    return lags.groupBy("origin").agg(
        F.count(F.lit(1)).alias("targets"), F.count_if(F.col("lag") == 0).alias("led"),
        F.median(F.when(F.col("lag") > 0, F.col("lag"))).alias("median_days"),
    )


FOREVER = "9999-12-31 23:59:59.999999"


def sanctioned_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken periods during which each target was under sanction by anyone.

    Facts with the same times are counted first, so the ordered pass over a
    target's facts depends on how many different times it has, not on how many
    records name it.
    """
    facts = joined_facts(read_documents(spark, tables_dir)).where("start is not null and (end is null or end > start)")
    spans = facts.groupBy("entity_id", "start", "end").agg(F.count(F.lit(1)).alias("facts"), F.collect_set("origin").alias("issuers"))
    until = F.coalesce("end", F.lit(FOREVER).cast("timestamp_ntz"))
    by_start = Window.partitionBy("entity_id").orderBy("start", until)
    covered = F.max(until).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = spans.withColumn("begins", F.when(F.col("start") <= covered, 0).otherwise(1))
    numbered = begins.withColumn("period", F.sum("begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("entity_id", "period").agg(
        F.min("start").alias("start"), F.when(~F.bool_or(F.col("end").isNull()), F.max("end")).alias("end"), F.sum("facts").alias("facts"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("issuers")))).alias("issuers"),
    ).drop("period")


# ---------------------------------------------------------------- breakdowns

def program_counts(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Scoped facts per sanctions programme (a value repeated in one list counts once)."""
    facts = _scoped(spark, tables_dir, params)
    memberships = facts.select(
        F.explode_outer(F.array_distinct("program")).alias("program"), "entity_id", "start"
    )
    return memberships.groupBy("program").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(is_recent(F.col("start"), params)).alias("recent"),
        F.count_distinct("entity_id").alias("targets"),
    )


def dataset_coverage(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Scoped facts and distinct records per source dataset and target category."""
    facts = _scoped(spark, tables_dir, params)
    return facts.groupBy("dataset", bucket_category(F.col("schema"), TYPE_BUCKETS).alias("category")).agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("sanction_id").alias("sanctions")
    )


def _in_force_any_country(spark, tables_dir, params):
    return scope(joined_facts(read_documents(spark, tables_dir)), params, country=False)


def scope_by_country(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Facts in force per target country code, for every code at once."""
    facts = _in_force_any_country(spark, tables_dir, params)
    per_code = facts.select(F.explode(F.array_distinct("countries")).alias("country"), "entity_id", "start")
    return per_code.groupBy("country").agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct("entity_id").alias("targets"),
        F.count_if(is_recent(F.col("start"), params)).alias("recent"),
    )


def issuer_by_target_country(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Issuing country against target country for facts in force, in long form."""
    facts = _in_force_any_country(spark, tables_dir, params)
    per_code = facts.select("origin", F.explode(F.array_distinct("countries")).alias("country"), "entity_id")
    return per_code.groupBy("origin", "country").agg(
        F.count(F.lit(1)).alias("facts"), F.count_distinct("entity_id").alias("targets")
    )


def country_scope_misses(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, alpha3: str = "rus") -> DataFrame:
    """Facts in force that the country filter misses, because the target's country is spelled differently or only its flag names it."""
    facts = scope(joined_facts(read_documents(spark, tables_dir), "flag"), params, country=False)
    missed = facts.where(~aimed_at(F.col("countries"), params.country))

    def meant(values: str) -> Column:
        plain = lambda v: F.translate(F.regexp_replace(v, r"(?U)^\s+|\s+$", ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
        return F.coalesce(F.filter(values, lambda v: plain(v).isin(params.country, alpha3)), F.array().cast("array<string>"))

    found = missed.select("entity_id", meant("countries").alias("spelled"), meant("flag").alias("flagged"))
    causes = found.select(
        "entity_id", F.when(F.size("spelled") > 0, "spelling").when(F.size("flagged") > 0, "flag").alias("cause"),
        F.when(F.size("spelled") > 0, F.col("spelled")).otherwise(F.col("flagged")).alias("written"),
    ).where(F.col("cause").isNotNull())
    # Targets repeat the same lists in each of their facts, so these are counted before they are put together.
    lists = causes.groupBy("entity_id", "cause", "written").agg(F.count(F.lit(1)).alias("facts"))
    return lists.groupBy("entity_id", "cause").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("written")))).alias("written"), F.sum("facts").alias("facts")
    )


def expiring_soon(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, days: int = 90) -> DataFrame:
    """Scoped facts that lapse within ``days`` days after the clock."""
    as_of = ts_lit(params.as_of)
    facts = _scoped(spark, tables_dir, params).where(
        (F.col("end") > as_of) & (F.col("end") <= as_of + F.expr(f"INTERVAL {int(days)} DAYS"))
    )
    return facts.select(
        "sanction_id", "entity_id", "name", "origin", "end", whole_days(as_of, F.col("end")).alias("days_left")
    ).distinct()


# ---------------------------------------------------------------- daily history

def in_force_daily_series(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Facts aimed at the country in force on each day, and their distinct targets.

    A fact is in force on day d when start < d 00:00 and (end null or end > d
    00:00), i.e. on the days [date(start) + 1, last) with last = date(end) when
    end is at midnight and date(end) + 1 otherwise.  Each fact becomes a +1 and
    a -1 event; events are summed per day and a running sum over the calendar
    gives the count, so no fact is ever paired with a day.  Targets use the
    same idea per target: its own running count is taken over its event days
    (at most one row per day per target), and a target adds +1 or -1 on the
    days its count leaves or returns to zero.
    """
    first_day = F.date_add(F.to_date(ts_lit(params.since)), 1)
    last_day = F.to_date(ts_lit(params.as_of))
    facts = scope(joined_facts(read_documents(spark, tables_dir)), params, active=False)
    spans = facts.select(
        "entity_id",
        F.date_add(F.to_date("start"), 1).alias("lo"),
        F.when(F.col("end").isNull(), F.lit(None).cast("date"))
        .when(F.col("end") == F.to_timestamp_ntz(F.to_date("end")), F.to_date("end"))
        .otherwise(F.date_add(F.to_date("end"), 1))
        .alias("hi"),
    ).where(F.col("hi").isNull() | (F.col("hi") > F.col("lo")))
    # Both events of a span come out of the one row, so the facts are computed once.
    pair = F.array(
        F.struct(F.col("lo").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.col("hi").alias("day"), F.lit(-1).alias("delta")),
    )
    events = spans.select("entity_id", F.inline(pair)).where(F.col("day").isNotNull()).withColumn(
        "day", F.greatest(F.col("day"), first_day)
    ).where(F.col("day") <= last_day)

    per_target_day = events.groupBy("entity_id", "day").agg(F.sum("delta").alias("delta"))
    running = Window.partitionBy("entity_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_level = per_target_day.withColumn("level", F.sum("delta").over(running))
    target_events = with_level.select(
        "day",
        (F.when((F.col("level") > 0) & (F.col("level") - F.col("delta") <= 0), 1)
         .when((F.col("level") <= 0) & (F.col("level") - F.col("delta") > 0), -1)
         .otherwise(0)).alias("t_delta"),
        F.col("delta").alias("f_delta"),
    )
    per_day = target_events.groupBy("day").agg(
        F.sum("f_delta").alias("f_delta"), F.sum("t_delta").alias("t_delta")
    )
    calendar = spark.range(1).select(F.explode(F.sequence(first_day, last_day)).alias("day"))
    daily = calendar.join(per_day, "day", "left").fillna(0, subset=["f_delta", "t_delta"])
    over_days = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "day",
        F.sum("f_delta").over(over_days).cast("bigint").alias("in_force"),
        F.sum("t_delta").over(over_days).cast("bigint").alias("targets"),
    ).orderBy("day")


# ---------------------------------------------------------------- approximate

def approx_distinct_targets(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct targets per period (HyperLogLog++, ~1% standard error)."""
    flagged = flag_periods(_scoped(spark, tables_dir, params), params)
    est = flagged.agg(
        *[F.approx_count_distinct(F.when(F.col(p) == 1, F.col("entity_id")), rsd).alias(p) for p in PERIODS]
    )
    return est.select(
        F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).cast("double").alias("targets")) for p in PERIODS]))
    )


def approx_distinct_targets_by_origin(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct targets per issuing country and period."""
    flagged = flag_periods(_scoped(spark, tables_dir, params).where(F.col("origin").isNotNull()), params)
    est = flagged.groupBy("origin").agg(
        *[F.approx_count_distinct(F.when(F.col(p) == 1, F.col("entity_id")), rsd).alias(p) for p in PERIODS]
    )
    return est.select(
        "origin",
        F.inline(F.array(*[F.struct(F.lit(p).alias("period"), F.col(p).cast("double").alias("targets")) for p in PERIODS])),
    )


QUANTILES = (0.1, 0.5, 0.9)


def approx_start_quantiles(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile start per issuing country (rank error 1/accuracy)."""
    facts = _scoped(spark, tables_dir, params).where(F.col("origin").isNotNull())
    per_origin = facts.groupBy("origin").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("start", list(QUANTILES), accuracy).alias("qs"),
    )
    return per_origin.select(
        "origin",
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("q"), F.col("qs").alias("start"))),
        "rows",
    ).select("origin", F.col("q").cast("double"), "rows", "start")


def approx_frequent_targets(spark: SparkSession, tables_dir: str, share: float = 0.01, tracked: int = 100_000) -> DataFrame:
    """Targets holding at least ``share`` of all joined facts, found in one pass.

    A frequent-items sketch (``approx_top_k``) is merged across partitions; its
    count error is at most a few per 100,000 of all facts.  The cut is set
    halfway between ``share`` and ``share / 2``, so every target at or above
    ``share`` appears and none below half of it does.
    """
    facts = joined_facts(read_documents(spark, tables_dir))
    top = int(round(2 / share))
    sketch = facts.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(entity_id, {top}, {int(tracked)})").alias("top"),
    )
    items = sketch.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("entity_id"), F.col("t.count").cast("double").alias("facts"), "n"
    )
    return items.where(F.col("facts") >= F.lit(0.75 * share) * F.col("n")).select(
        "entity_id", "facts", (F.col("facts") / F.col("n")).alias("share")
    )


# ---------------------------------------------------------------- entities

def possible_duplicate_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of distinct target ids whose names agree after latinising."""
    docs = read_documents(spark, tables_dir).where(F.col("schema").isin(list(TARGET_KINDS)))
    keyed = docs.select(name_key(F.col("caption")).alias("name_key"), "id", "schema").where(F.col("name_key").isNotNull()).distinct()
    groups = keyed.groupBy("name_key").agg(
        F.array_sort(F.collect_set("id")).alias("ids"), F.array_sort(F.collect_set("schema")).alias("schemas")
    )
    return groups.where(F.size("ids") >= 2)


def ownership_exposure(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS) -> DataFrame:
    """Entities owned directly or through ownership chains by a scoped target, with the shortest chain."""
    docs = read_documents(spark, tables_dir)
    roots = scoped(docs, params).select(F.col("entity_id").alias("root"))
    ownership = docs.where(F.col("schema") == "Ownership")
    edges = ownership.select(F.explode("owner").alias("src"), "asset").select("src", F.explode("asset").alias("dst"))
    return shortest_reach(roots, edges)
