"""Removing long byte strings that occur more than once in a corpus.

Every string of ``length`` bytes is filed under its anchor: the place in it
whose next ``SEED`` bytes have the least hash.  Equal strings have equal
anchors, neighbouring strings mostly share one, and so a text is described by
about one row for each 140 bytes.  Rows whose seed occurs once are done with.
Where the whole stretch around an anchor occurs again, all its strings do.
Stretches that agree in part only, at the edges of repeated passages, are cut
into shorter ones and compared again, down to single strings; a piece is dropped
as soon as the bytes that all its strings have in common occur once.  Each step
counts hashes, which combine before they are shuffled, however many documents
share a passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.session import stored
from entityscope.llm.shingles import mix

SEED = 128
BASE = 0x9E3779B97F4A7C15 | 1
BYTE_CODES = np.random.default_rng(11).integers(0, 2**64, 256, np.uint64)
WIDTHS = 16, 1  # strings in a piece, from step to step
PLACE = ["first", "last", "anchor"]
KIND = ["common", "whole"]
DOC = "doc struct<id: long, key: long>"


class Hashes:
    """Hashes of any stretch of a text in constant time, from running sums."""

    powers = inverses = np.ones(1, np.uint64)

    def __init__(self, data: bytes):
        n = len(data) + 1
        if len(self.powers) < n:
            for name, base in (("powers", BASE), ("inverses", pow(BASE, -1, 2**64))):
                steps = np.full(2 * n, base, np.uint64)
                steps[0] = 1
                setattr(Hashes, name, np.multiply.accumulate(steps))
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * self.powers[: n - 1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverses[start])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[:n], left[width - 1 : width - 1 + n])


def stretches(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """``first, last, anchor, common, whole``: strings start from ``first`` to ``last`` and have the seed in common."""
    if len(data) < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    hashes = Hashes(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = hashes.of(at, at + SEED)
    low = np.uint64(0xFFFFFFFF)
    anchors = (window_minima(seeds & ~low | at.astype(np.uint64), length - SEED + 1) & low).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    anchors = anchors[first]
    whole = hashes.of(first, last + length)
    return first, last, anchors, seeds[anchors], mix(whole + (anchors - first).astype(np.uint64) * np.uint64(BASE) + (last - first).astype(np.uint64))


def pieces(data: bytes, places: list[dict], length: int, width: int) -> tuple[np.ndarray, ...]:
    """The given stretches in pieces of ``width`` strings, which start at multiples of it from the anchor."""
    hashes = Hashes(data)
    steps = [np.arange((p["first"] - p["anchor"]) // width, (p["last"] - p["anchor"]) // width + 1) for p in places]
    sizes = [len(x) for x in steps]
    anchors = np.repeat([p["anchor"] for p in places], sizes)
    above = np.repeat(np.array([p["common"] for p in places], np.int64).view(np.uint64), sizes)
    start = anchors + np.concatenate(steps) * width
    first = np.maximum(start, np.repeat([p["first"] for p in places], sizes))  # each string is in one piece only
    last = np.minimum(start + width - 1, np.repeat([p["last"] for p in places], sizes))
    common = mix(hashes.of(start + width - 1, start + length) + above * np.uint64(BASE))
    return first, last, anchors, common, mix(hashes.of(first, last + length) + (first - start).astype(np.uint64) * np.uint64(BASE) + (last - start).astype(np.uint64))


def batch_of(docs: pa.Array, columns: list[tuple[np.ndarray, ...]], known: list[np.ndarray] | None = None) -> pa.RecordBatch:
    """Rows for each document; those ``known`` to be repeated have no hashes."""
    owner = pa.array(np.repeat(np.arange(len(columns)), [len(c[0]) for c in columns]))
    first, last, anchor, common, whole = (np.concatenate(c) for c in zip(*columns))
    mask = np.concatenate(known) if known else None
    hashes = [pa.array(x.view(np.int64), mask=mask) for x in (common, whole)]
    return pa.record_batch([docs.take(owner), pa.array(first), pa.array(last), pa.array(anchor), *hashes], ["doc", *PLACE, *KIND])


ROWS = f"{DOC}, first long, last long, anchor long, common long, whole long"


def anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    """``doc, first, last, anchor, common, whole``: stretches of each text once; starts of strings repeated in it have no hashes."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                columns, known = [], []
                for text in part["text"].to_pylist():
                    rows = stretches(text.encode(), length)
                    _, index, inverse, counts = np.unique(rows[3] ^ mix(rows[4]), return_index=True, return_inverse=True, return_counts=True)
                    twice = counts[inverse] > 1
                    opens, closes = twice & ~np.append(False, twice[:-1]), twice & ~np.append(twice[1:], False)
                    columns.append(tuple(np.append(x[index], x[closes if k == 1 else opens]) for k, x in enumerate(rows)))
                    known.append(np.arange(len(columns[-1][0])) >= len(index))
                yield batch_of(part["doc"], columns, known)

    return docs.mapInArrow(describe, ROWS)


def piece_rows(edges: DataFrame, length: int, width: int) -> DataFrame:
    """The same columns for the pieces of the given ``places`` of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                yield batch_of(part["doc"], [pieces(t.encode(), p, length, width) for t, p in zip(part["text"].to_pylist(), part["places"].to_pylist())])

    return edges.mapInArrow(cut, ROWS)


def without_repeats(found: DataFrame, length: int) -> DataFrame:
    """``doc, text, spans``: each text without the bytes that its repeated strings cover."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch["text"].to_pylist(), batch["places"].to_pylist()):
                data, spans, at, kept = text.encode(), [], 0, []
                for p in sorted(places, key=lambda p: p["first"]):
                    a, b = p["first"], p["last"] + length
                    if spans and a <= spans[-1]["upto"]:
                        spans[-1]["upto"] = max(b, spans[-1]["upto"])
                    else:
                        spans.append({"from": a, "upto": b})
                for s in spans:
                    kept.append(data[at : s["from"]])
                    at = s["upto"]
                rows.append((b"".join([*kept, data[at:]]), spans))
            spans = pa.array([s for _, s in rows], pa.list_(pa.struct([("from", pa.int64()), ("upto", pa.int64())])))
            yield pa.record_batch([batch["doc"], pa.array([hashlib.sha256(k).hexdigest() for k, _ in rows]), spans], ["doc", "kept_sha256", "spans"])

    return found.mapInArrow(cut, f"{DOC}, kept_sha256 string, spans array<struct<from: long, upto: long>>")


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """``doc_id, n_bytes, kept_sha256, spans`` for each row of ``docs``.

    ``spans`` are the maximal runs of UTF-8 bytes (from, up to) covered by
    strings of ``length`` bytes that also start anywhere else, in the same
    document or another; ``kept_sha256`` is the digest of the other bytes.  A
    null text has no bytes.  A row that is there twice is two documents.
    """
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(F.struct(F.col("doc_id").cast("long").alias("id"), F.xxhash64(text).alias("key")).alias("doc"), text.alias("text"))
    rows = stored(anchor_rows(docs, length), "anchors")
    found, texts = rows.where("common is null").select("doc", "first", "last"), None
    rows = rows.where("common is not null")
    for width in (*WIDTHS, None):
        again = stored(rows.groupBy("common").count().where("count > 1").select("common"), "common")
        live = stored(rows.join(again, "common", "left_semi"), "live")
        if texts is None:
            holders = live.select("doc").union(found.select("doc")).distinct()
            texts = stored(docs.join(holders, "doc", "left_semi").dropDuplicates(["doc"]), "holders")
        kinds = stored(live.groupBy(*KIND).agg(F.count("*").alias("n"), F.min(F.struct("doc", *PLACE)).alias("one")), "kinds")
        repeated = stored(kinds.where("n > 1").select(*KIND), "repeated")
        found = found.union(live.join(repeated, KIND, "left_semi").select("doc", "first", "last"))
        if width:
            partly = stored(kinds.groupBy("common").count().where("count > 1").select("common"), "partly")
            edges = kinds.join(partly, "common", "left_semi").select("one.*", "common")
            places = edges.groupBy("doc").agg(F.collect_list(F.struct(*PLACE, "common")).alias("places"))
            rows = stored(piece_rows(texts.join(places, "doc"), length, width), "pieces")

    found = found.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("places"))
    cut = without_repeats(texts.join(found, "doc"), length)
    plain = docs.select("doc", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha"))
    none = F.expr("cast(array() as array<struct<from: long, upto: long>>)")
    return plain.join(cut, "doc", "left").select(
        F.col("doc.id").alias("doc_id"), "n_bytes", F.coalesce("kept_sha256", "sha").alias("kept_sha256"), F.coalesce("spans", none).alias("spans")
    )
