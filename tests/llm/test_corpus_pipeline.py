"""Stages of the corpus pipeline on small made-up documents."""

from collections import Counter

from pyspark.sql import functions as F

from corpus_pipeline import identify_language, mix_by_source, write_tokens
from entityscope.llm.source_mix import mix_sources


def test_documents_stay_when_no_language_is_given(docs, spark, rows):
    found = identify_language(spark, docs.withColumn("lang", F.lit(None).cast("string")), "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(r[:2] for r in rows if any(map(str.isalpha, r[1] or "")))
    assert {r["lang"] for r in found} == {None}


def test_tokens_follow_the_source_mix(spark, scratch):
    rows = [(i, "word " * (i * 37 % 500), "large" if i % 9 else "small") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")  # several files, as large tables have
    try:
        mix_by_source(spark, docs, "").write.parquet(f"{scratch}/mixed")
        found = write_tokens(spark, spark.read.parquet(f"{scratch}/mixed"), "").orderBy("start").collect()
    finally:
        spark.conf.unset(name)
    assert [r["doc_id"] for r in found] == [r["doc_id"] for r in mix_sources(docs).orderBy("place").collect()]
