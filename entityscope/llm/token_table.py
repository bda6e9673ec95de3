"""Token ids as a Parquet table: one list per document, in shards.

Ids are dictionary-encoded (a vocabulary fits one dictionary page and packs an
id into about 16 bits), offsets are delta-encoded, and small pages with a page
index let a reader fetch some documents, or only the counts, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from entityscope.llm.common import small_batches
from entityscope.llm.encoding import encoder

TABLE_SCHEMA = "doc_id long, shard int, shard_start long, n_tokens long, ids array<int>"
LAYOUT = {
    "compression": "snappy",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
}


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 0, by_id: bool = True) -> None:
    """Encode each text whole, append ``end_id``, and write the ids to a new folder.

    With ``by_id`` the table is in ascending doc_id order (rows without an id
    first, rows alike in id by text).  Otherwise rows stay in the order in
    which they come, and nothing is shuffled.  A null text has the end id only.
    ``shard_start`` counts the ids before the document in its shard.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    if by_id:
        docs = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, end = TaskContext.get().partitionId(), 0, np.array([end_id], np.int32)
        for batch in batches:
            for i in range(0, len(batch), 128):
                part = batch.slice(i, 128)
                lists = [x for ids in encoder(tokenizer_path).encode(part["text"].to_pylist()) for x in (ids, end)]
                lengths = np.array([len(x) + 1 for x in lists[::2]], np.int64)
                ends = np.cumsum(lengths)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(np.concatenate(lists)))
                starts = start + ends - lengths
                start += int(ends[-1])
                shards = pa.array(np.full(len(part), shard, np.int32))
                yield pa.record_batch([part["doc_id"], shards, pa.array(starts), pa.array(lengths), ids], ["doc_id", "shard", "shard_start", "n_tokens", "ids"])

    with small_batches(docs.sparkSession):
        docs.mapInArrow(encode, TABLE_SCHEMA).write.options(**LAYOUT).parquet(path)


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids``: the table with each document's place among all ids.

    Only counts are read to place the shards; there is one row for each shard.
    """
    table = spark.read.schema(TABLE_SCHEMA).parquet(path)
    shards = table.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = shards.select("shard", before.alias("before"))
    return table.join(F.broadcast(places), "shard").select("doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "n_tokens", "ids")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32``: the crc32 of each list as little-endian 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["ids"]
            values, at = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_pylist()
            crc = [zlib.crc32(values[a:b]) for a, b in zip(at, at[1:])]
            yield pa.record_batch([batch["doc_id"], batch["start"], batch["n_tokens"], pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
