"""Consistency checks between the outputs of one reporting run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.functions.labels import TYPE_COLUMNS_DE
from entityscope.operators.summary import PERIODS
from entityscope.params import DEFAULT_PARAMS, ReportParams
from entityscope.sources.typed_documents import read_documents
from entityscope.plans.facts import FACT_COLUMNS, scoped
from entityscope.plans.publish import read_published, report_frames, write_outputs
from entityscope.plans.reports import summary_rows, with_display_names
from entityscope.session import cut_lineage, source_key, work_path
from entityscope.sources import tables


class ReportCheckError(RuntimeError):
    """Raised when published outputs break a law they must satisfy."""


def _check(name: str, failures: DataFrame, describe) -> DataFrame:
    """One row: ``check``, ``passed`` and the first offending key as ``detail``."""
    first = failures.select(describe.alias("d")).agg(F.count(F.lit(1)).alias("n"), F.min("d").alias("d"))
    return first.select(
        F.lit(name).alias("check"),
        (F.col("n") == 0).alias("passed"),
        F.when(F.col("n") > 0, F.col("d")).alias("detail"),
    )


def _one_to_one(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two one-row aggregates side by side (on a constant key)."""
    return left.withColumn("_k", F.lit(1)).join(right.withColumn("_k", F.lit(1)), "_k", "left").drop("_k")


def _long_origin_cells(by_origin: DataFrame) -> DataFrame:
    origins = [c for c in by_origin.columns if c != "start"]
    body = by_origin.where(F.col("start") != "")
    if not origins:
        return body.select("start", F.lit(None).cast("string").alias("origin"), F.lit(0).cast("bigint").alias("n")).limit(0)
    stacked = body.select(
        "start",
        F.explode(F.array(*[F.struct(F.lit(o).alias("origin"), F.col(f"`{o}`").alias("v")) for o in origins])).alias("c"),
    )
    return stacked.select(
        "start", F.col("c.origin").alias("origin"),
        F.coalesce(F.when(F.col("c.v") != "", F.col("c.v")).cast("bigint"), F.lit(0)).alias("n"),
    )


def consistency_checks(frames: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """Evaluate every law over one run's outputs; one row per check."""
    sanctions = summary.where((F.col("dimension") == "total") & (F.col("key") == "sanctions"))
    checks = []

    tl = frames["timeline"].agg(F.coalesce(F.sum("sanction_id"), F.lit(0)).alias("t"))
    tl_bad = _one_to_one(tl, sanctions.select("all"))
    checks.append(_check(
        "timeline_total", tl_bad.where(F.col("t") != F.coalesce(F.col("all"), F.lit(0))),
        F.concat(F.lit("timeline sums to "), F.col("t").cast("string")),
    ))

    def per_period(dim: str):
        sums = summary.where(F.col("dimension") == dim).agg(*[F.coalesce(F.sum(p), F.lit(0)).alias(p) for p in PERIODS])
        tot = sanctions.select(*[F.col(p).alias(f"t_{p}") for p in PERIODS])
        joined = _one_to_one(sums, tot)
        return joined.select(F.explode(F.array(*[
            F.struct(F.lit(p).alias("period"), F.col(p).alias("s"), F.col(f"t_{p}").alias("t")) for p in PERIODS
        ])).alias("x")).select("x.*")

    schema_sums = per_period("schema")
    checks.append(_check("schema_total", schema_sums.where(F.col("s") != F.col("t")), F.col("period")))
    origin_sums = per_period("origin")
    checks.append(_check("origin_total", origin_sums.where(F.col("s") > F.col("t")), F.col("period")))
    checks.append(_check(
        "period_overlap", summary.where(F.col("old") + F.col("recent") < F.col("all")),
        F.concat_ws(":", "dimension", "key"),
    ))

    cells = _long_origin_cells(frames["by_origin"])
    col_sums = cells.groupBy("origin").agg(F.sum("n").alias("n"))
    recent_by_origin = summary.where(F.col("dimension") == "origin").select(F.col("key").alias("origin"), "recent")
    cmp = col_sums.join(recent_by_origin, "origin", "full")
    checks.append(_check(
        "origin_columns", cmp.where(F.coalesce(F.col("n"), F.lit(0)) != F.coalesce(F.col("recent"), F.lit(0))),
        F.col("origin"),
    ))

    by_type = frames["by_type_en"]
    type_cols = [c for c in by_type.columns if c != "start"]
    type_total = by_type.select(
        F.col("start").cast("string").alias("start"),
        reduce(lambda a, b: a + b, [F.col(f"`{c}`") for c in type_cols], F.lit(0)).alias("type_n"),
    )
    origin_day = cells.groupBy("start").agg(F.sum("n").alias("origin_n"))
    day_cmp = type_total.join(origin_day, "start", "left")
    checks.append(_check(
        "type_vs_origin", day_cmp.where(F.col("type_n") < F.coalesce(F.col("origin_n"), F.lit(0))), F.col("start")
    ))

    en, de = frames["by_type_en"], frames["by_type_de"]
    expected = [TYPE_COLUMNS_DE.get(c, c) for c in en.columns]
    same_header = de.columns == expected
    renamed = de.toDF(*en.columns)
    diff = en.exceptAll(renamed).unionByName(renamed.exceptAll(en)) if same_header else en
    checks.append(_check(
        "de_header", diff if same_header else en.limit(1),
        F.lit("rows differ") if same_header else F.lit("header " + ",".join(de.columns)),
    ))
    return reduce(DataFrame.unionByName, checks)


def check_outputs(spark: SparkSession, out_dir: str, summary: DataFrame) -> DataFrame:
    """The laws over the files of one run, as a reader of them sees them."""
    frames = read_published(spark, out_dir)
    for name in ("timeline", "by_type_en", "by_type_de"):
        wide = frames[name]
        frames[name] = wide.select("start", *(F.col(f"`{c}`").cast("bigint").alias(c) for c in wide.columns if c != "start"))
    frames["by_origin"] = frames["by_origin"].na.fill("")
    return cut_lineage(consistency_checks(frames, summary))


def report_consistency_checks(spark: SparkSession, tables_dir: str, params: ReportParams = DEFAULT_PARAMS,
                              out_dir: str | None = None, fail: bool = True) -> DataFrame:
    """Publish one run's outputs, check them against each other, and fail on any broken law."""
    out = out_dir or work_path(spark, "checked_reports", source_key(tables_dir))
    facts = cut_lineage(scoped(with_display_names(read_documents(spark, tables_dir)), params).select(*FACT_COLUMNS))
    write_outputs(report_frames(facts, tables.read_authority_codes(spark, tables_dir), params), out)
    result = check_outputs(spark, out, summary_rows(facts, params))
    failed = result.where(~F.col("passed")).collect()
    if fail and failed:
        raise ReportCheckError("; ".join(f"{r.check}: {r.detail}" for r in failed))
    return result
