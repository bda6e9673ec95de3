"""The corpus jobs over a tables folder, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.llm.common import read_corpus
from entityscope.session import new_folder
from entityscope.llm.compression_quality import quality_verdicts
from entityscope.llm.decontamination import with_passages
from entityscope.llm.filter_audit import audit_orders, filter_failures
from entityscope.llm.frequent_lines import drop_frequent_lines
from entityscope.llm.language_id import held_out, language_of, language_samples
from entityscope.llm.main_text import extract_main_text
from entityscope.llm.near_duplicates import near_duplicates
from entityscope.llm.ngram_join import ngram_groups
from entityscope.llm.repeated_bytes import repeated_spans
from entityscope.llm.source_mix import mix_sources
from entityscope.llm.token_counts import token_counts
from entityscope.llm.token_table import read_token_table, with_checksums, write_token_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_corpus(spark, tables_dir, "pages"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is over a 512-token context."""
    return token_counts(read_corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), limit=512)


def document_token_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the token table in doc_id order and returns each document's place and checksum as read back."""
    path = new_folder(spark, "token-table")
    write_token_table(read_corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path, end_id=0)
    return with_checksums(read_token_table(spark, path))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reading order of all documents with small sources lifted: one row for each time a document is read."""
    return mix_sources(read_corpus(spark, tables_dir, "documents").select("doc_id", "source"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learnt from labelled documents outside the held-out quarter."""
    docs = read_corpus(spark, tables_dir, "documents")
    samples = language_samples(docs, ~held_out())
    found = docs.select("doc_id", held_out().alias("held_out"), language_of("text", samples).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose two-word shingles are 80% alike, directly or over others."""
    found = near_duplicates(read_corpus(spark, tables_dir, "documents"), size=2, percent=80)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that lie in ten-word passages of benchmark items, and the items found."""
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    found = with_passages(docs, read_corpus(spark, tables_dir, "benchmark"), window=10).select("doc_id", "passages.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["upto"] - s["from"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )


def repeated_text_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the 400-byte strings that occur elsewhere too."""
    found = repeated_spans(read_corpus(spark, tables_dir, "documents"), length=400)
    n_removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["upto"] - s["from"])
    return found.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), "kept_sha256")


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, compression ratios and the verdict for each document."""
    return quality_verdicts(read_corpus(spark, tables_dir, "documents"))


def frequent_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line counts and the digest of each document after the lines found in 10 or more documents are gone."""
    out = drop_frequent_lines(read_corpus(spark, tables_dir, "documents"), min_docs=10, min_chars=1)
    return out.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interaction_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five text filters removes in each language, for every order of the filters."""
    return audit_orders(filter_failures(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels")))


def ngram_jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose four-word n-grams are 85% alike, directly or over others."""
    return ngram_groups(read_corpus(spark, tables_dir, "documents"), size=4, percent=85)
