"""Counting tokens with a cache of counts by content digest.

Texts are looked up by digest and tokenizer version; only distinct texts that
the cache lacks are encoded, and their counts are appended to it.  A text that
a third of all documents share is encoded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.session import new_folder
from entityscope.llm.encoding import encoder, tokenizer_digest
from entityscope.sources.sinks import exists

CACHE_SCHEMA = "digest binary, tokenizer string, n_tokens long"


def token_counts(docs: DataFrame, tokenizer_path: str, cache_path: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row; a null text has no bytes and no tokens.

    ``cache_path`` names a Parquet folder of counts to read and append to, for
    any number of tokenizers; without it the run starts a cache of its own.
    Two runs that append the same texts at once leave repeated entries, which
    do no harm.
    """
    spark, version = docs.sparkSession, tokenizer_digest(tokenizer_path)
    cache_path = cache_path or new_folder(spark, "token-counts")
    text = F.coalesce("text", F.lit(""))
    content = docs.select(text.alias("text")).withColumn("digest", F.unhex(F.sha2("text", 256)))
    misses = content.dropDuplicates(["digest"])
    if exists(spark, cache_path):
        known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
        misses = misses.join(known, "digest", "left_anti")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = encoder(tokenizer_path).count(batch["text"].to_pylist())
            yield pa.record_batch([batch["digest"], pa.array([version] * len(counts), pa.string()), pa.array(counts, pa.int64())], ["digest", "tokenizer", "n_tokens"])

    misses.select("digest", "text").mapInArrow(count, CACHE_SCHEMA).write.mode("append").parquet(cache_path)
    known = spark.read.schema(CACHE_SCHEMA).parquet(cache_path).where(F.col("tokenizer") == version)
    counts = known.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.unhex(F.sha2(text, 256)).alias("digest"))
    return rows.join(counts, "digest").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
