"""Dropping lines that many documents share.

Only 128-bit hashes of lines travel; texts stay where they are until the last
step.  They are stored by range of the hash and slice of documents, so that the
rows of one very common line spread over many tasks, and the documents of each
line are counted by grouping.  What comes back per document is a bitmap, one bit for a line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityscope.llm.common import lower_ascii, text_key
from entityscope.session import stored

BLANKS = " \t\n\u000b\f\r"
HASH_RANGE_BITS, DOC_SLICES = 12, 64
LINE, DOC = ["h1", "h2"], ["doc_id", "text_key"]


def lines_of(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line with a key: ``h1, h2, doc_id, text_key, pos``, kept sorted in the shared folder."""
    lines = (
        docs.select("doc_id", text_key().alias("text_key"), F.posexplode(lines_of(F.col("text"))).alias("pos", "line"))
        .select(*DOC, "pos", F.btrim("line", F.lit(BLANKS)).alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(*DOC, "pos", lower_ascii(F.col("key")).alias("key"))
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), *DOC, "pos")
    )
    ranges = F.shiftright("h1", 64 - HASH_RANGE_BITS), F.pmod("text_key", F.lit(DOC_SLICES))
    return stored(lines.repartition(*ranges).sortWithinPartitions(*LINE, *DOC, "pos"), "line-hashes")


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``doc_id, text_key, keep``: which lines stay, for documents that lose any.

    ``keep`` holds 64 lines in each bigint, lowest bit first; lines past its end
    all stay.  A line goes from every document if its key (blanks stripped,
    A-Z lower-cased) has ``min_chars`` code points and is in ``min_docs``
    documents.
    """
    lines = line_hashes(docs, min_chars)
    firsts = lines.groupBy(*LINE, *DOC).agg(F.min("pos"))
    frequent = firsts.groupBy(*LINE).count().where(F.col("count") >= min_docs).select(*LINE)
    dropped = lines.join(frequent, LINE, "left_semi")
    words = dropped.groupBy(*DOC, F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    sparse = words.groupBy(*DOC).agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("w"))
    dense = """flatten(transform(w, (x, i) -> concat(
        array_repeat(-1L, x.word - if(i = 0, 0, w[i - 1].word + 1)), array(~x.bits))))"""
    return sparse.select(*DOC, F.expr(dense).alias("keep"))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """``doc_id, text, n_lines, n_dropped``: each document without the lines that many documents share.

    A null text counts as one empty line, and an empty line never goes while
    ``min_chars`` is 1 or more.  Rows alike in doc_id and text are one document
    seen twice: both are returned, and they count once.  Rows that share an id
    but not the text, and rows without an id, are documents of their own.
    """
    docs = docs.select("doc_id", "text")
    marks = keep_bitmaps(docs, min_docs, min_chars).select(
        F.col("doc_id").alias("marked_id"), F.col("text_key").alias("marked_key"), "keep"
    )
    joined = docs.withColumn("text_key", text_key()).join(
        marks, F.col("doc_id").eqNullSafe(F.col("marked_id")) & (F.col("text_key") == F.col("marked_key")), "left"
    )
    stays = "filter(lines, (x, i) -> shiftright(coalesce(get(keep, cast(i div 64 as int)), -1L), i % 64) & 1L = 1L)"
    return (
        joined.select("doc_id", lines_of(F.col("text")).alias("lines"), "keep")
        .select("doc_id", F.size("lines").alias("n"), F.when(F.col("keep").isNull(), F.col("lines")).otherwise(F.expr(stays)).alias("kept"))
        .select(
            "doc_id",
            F.array_join("kept", "\n").alias("text"),
            F.col("n").cast("long").alias("n_lines"),
            (F.col("n") - F.size("kept")).cast("long").alias("n_dropped"),
        )
    )
