"""Shared helpers of the corpus jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.sources.tables import table_path

ASCII_UPPER, ASCII_LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def read_corpus(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, table))


@contextmanager
def small_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Jobs run inside send ``rows`` rows at a time to Python, where texts are long and memory is short."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(rows))
    try:
        yield
    finally:
        spark.conf.set(name, before)


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else; pure ASCII text takes the faster built-in."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, ASCII_UPPER, ASCII_LOWER)
    )


def text_key() -> Column:
    """A 64-bit digest of the text; with doc_id it tells apart rows that share an id."""
    return F.xxhash64("text")


def keep_once(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by doc_id and text_key; rows alike in both stay once."""
    keys = [F.coalesce("doc_id", F.lit(0)).alias("id"), F.col("doc_id").isNull().alias("no_id")]
    rows = docs.select(*keys, text_key().alias("key"), F.struct("*").alias("row"))
    named = kept.select(*keys, F.col("text_key").alias("key"))
    return rows.join(named, ["id", "no_id", "key"], "left_semi").dropDuplicates(["id", "no_id", "key"]).select("row.*")
