"""From raw documents to mixed token ids, stage by stage.

Each stage takes the documents that the one before it kept and returns
documents again; the last one returns token ids.  Between stages the documents
are written to the shared folder, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from entityscope.llm.common import keep_once, read_corpus
from entityscope.session import new_folder
from entityscope.llm.decontamination import with_passages
from entityscope.llm.language_id import UNKNOWN, language_of, language_samples
from entityscope.llm.near_duplicates import near_duplicates
from entityscope.llm.queries import tokenizer_file
from entityscope.llm.source_mix import mix_sources
from entityscope.llm.token_table import read_token_table, write_token_table


BATCH_ROWS = 1500


def bound_batches(spark: SparkSession) -> None:
    """Sends whole texts to Python so many at a time; Spark's 10,000 would stand in an executor's memory several times over."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose text is null or has no letter, and fills in missing ``lang`` values.

    Where no document has a ``lang`` to learn from, the values stay missing.
    """
    bound_batches(spark)
    found = language_of("text", language_samples(docs, F.lit(True)))
    rows = docs.where(F.col("text").rlike(r"\p{L}")).select(F.struct("*").alias("row"), found.alias("found"))
    lang = F.coalesce("row.lang", F.nullif(F.col("found.lang"), F.lit(UNKNOWN)))
    return rows.select(*(lang.alias(c) if c == "lang" else F.col(f"row.`{c}`") for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of each group that is 80% alike in five-word shingles."""
    bound_batches(spark)
    return keep_once(docs, near_duplicates(docs, size=5, percent=80).where("kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    bound_batches(spark)
    rows = docs.select("text", F.struct("*").alias("row"))
    return with_passages(rows, read_corpus(spark, sf_dir, "benchmark")).where(F.size("passages.spans") == 0).select("row.*")


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds ``place``, the order of the source mix; documents of small sources come more than once.

    Files of a table are read in any order, so the place stays with each row.
    """
    rows = docs.drop("place").select("doc_id", "source", F.struct("*").alias("row"))
    return mix_sources(rows).select("row.*", "place")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Writes token ids in the order of ``place`` and returns ``doc_id, start, n_tokens, ids``."""
    path = new_folder(spark, "token-table")
    docs = docs.select("doc_id", "text", "place").repartitionByRange("place").sortWithinPartitions("place")
    write_token_table(docs, tokenizer_file("byte_bpe_50k.json"), path, by_id=False)
    return read_token_table(spark, path)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_by_source),
    ("token output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
