"""A sparse document-term matrix: a dictionary of all words, and the counts of each document in shards of rows."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARD_ROWS, SHARD_BYTES = 2000, 4_000_000


def one_list(values: pa.Array) -> pa.Array:
    """A column of one row that holds all ``values``."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def shard_slices(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and length of each shard: up to ``SHARD_ROWS`` texts and ``SHARD_BYTES``, or one longer text."""
    ends, at = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64), 0
    while at < len(ends):
        full = int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SHARD_BYTES, "right"))
        upto = min(max(full, at + 1), at + SHARD_ROWS)
        yield at, upto - at
        at = upto


def count_words(texts: list[str | None]) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words, and the rows of the matrix: where each starts, its columns (places in the words) and counts."""
    split = [(t or "").encode().split() for t in texts]
    place = {w: i for i, w in enumerate(dict.fromkeys(chain.from_iterable(split)))}
    sizes = np.array([len(s) for s in split])
    columns = np.fromiter(map(place.__getitem__, chain.from_iterable(split)), np.int64, sizes.sum())
    width = max(1, len(place))
    cells, counts = np.unique(np.repeat(np.arange(len(split)), sizes) * width + columns, return_counts=True)
    return list(place), np.searchsorted(cells, np.arange(len(split) + 1) * width), cells % width, counts


def count_symbols(texts: list[str | None], symbols: str) -> pa.Array:
    """How many characters of each text are in ``symbols``, which are all ASCII."""
    data, gone = [(t or "").encode() for t in texts], symbols.encode()
    return pa.array([len(d) - len(d.translate(None, gone)) for d in data], pa.int64())


def local_shards(docs: DataFrame, row: Column, symbols: dict[str, str]) -> DataFrame:
    """Shards of documents whose columns are places in the shard's own ``words``.

    A shard is one large row.  Shards go on to the next step one at a time and are
    not stored: files are read and written many rows at once, which would take
    the memory of all shards of a file.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for place in shard_slices(batch["text"]):
                part = batch.slice(*place)
                words, *arrays = count_words(part["text"].to_pylist())
                lists = [one_list(pa.array(a, pa.int32())) for a in arrays]
                fields = [*part["row"].flatten(), *(count_symbols(part["text"].to_pylist(), chars) for chars in symbols.values())]
                rows = one_list(pa.StructArray.from_arrays(fields, kept))
                yield pa.record_batch([pa.array([number]), rows, *lists, one_list(pa.array(words, pa.string()))], names)
                number += 1

    source = docs.select("text", row.alias("row"))
    fields = [(f.name, f.dataType.simpleString()) for f in source.schema["row"].dataType] + [(name, "bigint") for name in symbols]
    kept, kind = [name for name, _ in fields], "struct<" + ",".join(f"`{name}`: {of}" for name, of in fields) + ">"
    names = ["shard", "rows", "starts", "columns", "counts", "words"]
    schema = f"shard long, rows array<{kind}>, starts array<int>, columns array<int>, counts array<int>, words array<string>"
    return source.mapInArrow(build, schema)


def dictionary(shards: DataFrame) -> DataFrame:
    """``term, word``: every word of the shards with its number."""
    return shards.select(F.explode("words").alias("word")).distinct().select(F.xxhash64("word").alias("term"), "word")


def term_matrix(docs: DataFrame, row: Column, symbols: dict[str, str] | None = None) -> DataFrame:
    """``shard, rows, starts, terms, counts, words``: compressed sparse rows of word counts.

    Words stand between ASCII blanks; ``row`` is a struct of what to keep of
    each document.  The cells of the i-th of ``rows`` are those from
    ``starts[i]`` up to ``starts[i + 1]`` of ``terms`` and ``counts``.  A term is
    the number of a word in the dictionary of all shards, a 64-bit hash, so that
    shards need not exchange their words to agree on it.  Cells are counted word
    by word, so two words of one number would still be two cells.  A null or
    blank text has no cells.  For each entry of ``symbols``, the row also holds
    the number of such characters.
    """
    shards = local_shards(docs, row, symbols or {})
    return shards.select("shard", "rows", "starts", F.expr("transform(columns, c -> xxhash64(words[c]))").alias("terms"), "counts", "words")


def row_totals(matrix: DataFrame) -> DataFrame:
    """The columns of ``row`` for each document, its number of words and of distinct words."""
    of_row = """transform(rows, (r, i) -> struct(r as row,
        aggregate(slice(counts, starts[i] + 1, starts[i + 1] - starts[i]), 0L, (n, c) -> n + c) as n_words,
        cast(size(slice(terms, starts[i] + 1, starts[i + 1] - starts[i])) as long) as n_distinct))"""
    return matrix.select(F.inline(F.expr(of_row))).select("row.*", "n_words", "n_distinct")
