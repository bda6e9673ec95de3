"""Documents linked by the Jaccard similarity of their n-grams, by prefix filtering.

All n-grams are put in one order, the rarest first.  Two similar sets must share
one of the first n-grams of both, and its place in each bounds what they can
share in all.  So sets are joined on their first n-grams only, and most n-grams
that come first occur in one set and join with nothing.

Equal sets are one node.  Of the nodes that share an n-gram, all are first
compared with the one that has the fewest n-grams of its own, which in a group
of edited copies is the text they come from.  Only pairs that this leaves in different
components are formed after that: links inside a component change nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from entityscope.llm.common import small_batches, text_key
from entityscope.session import stored
from entityscope.operators.components import connected_components
from entityscope.llm.shingles import mix, shingle_sets

SLICE_ROWS, PAIR_ROWS, DEALT_ROWS = 1000, 200, 2000
RANGES = np.arange(1024, dtype=np.uint64) << np.uint64(54)
CUTS = np.arange(1, 16, dtype=np.uint64) << np.uint64(60)


def as_lists(arrays: list[np.ndarray]) -> pa.Array:
    flat = np.concatenate([np.empty(0, np.uint64), *arrays]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum([len(a) for a in arrays])), pa.int32()), pa.array(flat))


def sample_length(n: int, percent: int) -> int:
    """How many of its n-grams a set of ``n`` is first known by.

    A similar set lacks at most ``n - ceil(percent * n / 100)`` of them, so of
    these, at least a twentieth of the set and one are held by others too.
    """
    return min(n, n - -(-percent * n // 100) + 1 + -(-n // 20))


def least_shared(n: int, percent: int) -> int:
    """How many n-grams the sample of a set of ``n`` shares with that of any similar set, which may be smaller."""
    smallest = -(-percent * n // 100)
    return sample_length(smallest, percent) - smallest + -(-percent * smallest // 100)


def packed(values: np.ndarray) -> bytes:
    """64-bit integers with their first bytes together, then their second ones and so on, which compresses well."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(parts: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(p, np.uint8).reshape(8, -1).T.copy().view(np.int64)[:, 0] for p in parts.to_pylist()])


def shared_codes(lists: DataFrame) -> DataFrame:
    """``node, x, df``: each hash ``x`` in the lists (``node, codes``) that more than one of them holds, and how many do.

    Hashes are dealt by their range and packed, many to a row: as rows of their
    own they would take several times the space of the texts.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = batch["codes"].flatten().to_numpy().view(np.uint64)
            nodes = np.repeat(batch["node"].to_numpy(), batch["codes"].value_lengths().to_numpy())
            order = np.argsort(codes)
            codes, nodes = codes[order], nodes[order]
            ends = np.append(np.searchsorted(codes, RANGES), len(codes))
            filled = np.flatnonzero(np.diff(ends))
            columns = [pa.array([packed(v[ends[r] : ends[r + 1]]) for r in filled], pa.binary()) for v in (codes, nodes)]
            yield pa.record_batch([pa.array(filled, pa.int64()), *columns], ["part", "codes", "nodes"])

    def count(part: pa.Table) -> pa.Table:
        codes, nodes = unpacked(part["codes"]), unpacked(part["nodes"])
        order = np.argsort(codes)
        codes, nodes = codes[order], nodes[order]
        held = np.diff(np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1], [True]])))
        df = np.repeat(held, held)
        shared = df > 1
        return pa.table({"node": nodes[shared], "x": codes[shared], "df": df[shared]})

    dealt = lists.select("node", "codes").mapInArrow(deal, "part long, codes binary, nodes binary")
    return dealt.groupBy("part").applyInArrow(count, "node long, x long, df long")


def described_sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, d1, d2, needed, first``: size and 128-bit digest of each set, and its first n-grams by hash.

    A set has no partner if others hold fewer than ``needed`` of these.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = shingle_sets(part["text"].to_pylist(), size)
                digests = [pa.array([int(mix(s, k).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()) for k in (1, 2)]
                first = as_lists([s[: sample_length(len(s), percent)] for s in sets])
                counts = pa.array([len(s) for s in sets], pa.int64())
                needed = pa.array([least_shared(len(s), percent) for s in sets], pa.int64())
                columns = [part["doc_id"], part["text_key"], counts, *digests, needed, first]
                yield pa.record_batch(columns, ["doc_id", "text_key", "n_shingles", "d1", "d2", "needed", "first"])

    schema = "doc_id long, text_key long, n_shingles long, d1 long, d2 long, needed long, first array<long>"
    return docs.select("doc_id", "text_key", "text").mapInArrow(describe, schema)


def full_sets(texts: DataFrame, size: int) -> DataFrame:
    """``node, n, codes``: the sorted n-gram hashes of each text."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                sets = shingle_sets(part["text"].to_pylist(), size)
                yield pa.record_batch([part["node"], pa.array([len(s) for s in sets], pa.int64()), as_lists(sets)], ["node", "n", "codes"])

    return texts.select("node", "text").mapInArrow(build, "node long, n long, codes array<long>")


def rare_first_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``x, node, n, own, pos``: the n-grams in the prefix of each set that other sets hold too, and their places from 0.

    N-grams of one set only come first in the order.  They are counted in
    ``own`` and in the places but not listed.
    """
    of_set = Window.partitionBy("node").orderBy(F.desc("df"), F.desc("x"))
    shared = F.count("*").over(of_set.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    places = (F.col("n") - shared).alias("own"), (F.col("n") - F.row_number().over(of_set)).alias("pos")
    with small_batches(sets.sparkSession, DEALT_ROWS):
        grams = stored(shared_codes(sets), "shared-n-grams")
    placed = grams.join(sets.select("node", "n"), "node").select("x", "node", "n", *places)
    return placed.where(f"pos <= n - ceil({percent} * n / 100)")


def similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    Before two sets are compared hash by hash, both are cut at the same hashes;
    they share no more than the lesser size of each part.
    """

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            sides = []
            for name in ("codes_a", "codes_b"):
                lists = batch[name]
                flat, ends = lists.flatten().to_numpy().view(np.uint64), lists.value_lengths().to_numpy().cumsum()
                sides.append(np.split(flat, ends[:-1]))
            for i, (a, b) in enumerate(zip(*sides)):
                total = percent * (len(a) + len(b))
                parts = [np.diff(np.searchsorted(s, CUTS), prepend=0, append=len(s)) for s in (a, b)]
                if (100 + percent) * np.minimum(*parts).sum() >= total:
                    keep[i] = (100 + percent) * len(np.intersect1d(a, b, assume_unique=True)) >= total
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    # Each side is looked up by itself, so that only sets in pairs are shuffled when the pairs are few.
    sides = [sets.select(F.col("node").alias(side), F.col("codes").alias(f"codes_{side}")).join(pairs, side) for side in ("a", "b")]
    both = sides[0].join(sides[1], ["a", "b"]).select("a", "b", "codes_a", "codes_b")
    with small_batches(sets.sparkSession, PAIR_ROWS):
        return stored(both.mapInArrow(verify, "a long, b long"), "similar-pairs")


def can_be_similar(percent: int) -> str:
    """Whether a shared n-gram at the places ``pos`` and ``pos_b`` leaves enough after it in sets of ``n`` and ``n_b``."""
    return f"{100 + percent} * least(n - pos, n_b - pos_b) >= {percent} * (n + n_b)"


def linked_components(sets: DataFrame, percent: int) -> DataFrame:
    """``node, component`` for each set that is similar to another, directly or over others."""
    prefixes = stored(rare_first_prefixes(sets, percent), "prefixes")
    plainest = F.min(F.struct("own", "node", "n", "pos")).alias("hub")
    hubs = prefixes.groupBy("x").agg(plainest, F.count("*").alias("members")).where("members > 1")
    hubs = hubs.select("x", F.col("hub.node").alias("b"), F.col("hub.n").alias("n_b"), F.col("hub.pos").alias("pos_b"))
    with_hub = prefixes.join(hubs, "x").where("node != b").where(can_be_similar(percent))
    pairs = stored(with_hub.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct(), "pairs")
    found = connected_components(similar_pairs(pairs, sets, percent))

    members = stored(prefixes.join(found, "node", "left").select("x", "node", "n", "pos", F.coalesce("component", "node").alias("c")), "members")
    divided = members.groupBy("x").agg(F.min("c").alias("low"), F.max("c").alias("high")).where("low < high").select("x")
    left = stored(members.join(divided, "x"), "divided")
    right = left.select("x", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("pos").alias("pos_b"), F.col("c").alias("c_b"))
    smaller = left.where(f"{100 + percent} * (n - pos) >= {2 * percent} * n")
    across = smaller.join(right, "x").where("c != c_b and (n < n_b or n = n_b and node < b)").where(can_be_similar(percent))
    late = across.select(F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct().join(pairs, ["a", "b"], "left_anti")
    links = similar_pairs(stored(late, "late-pairs"), sets, percent)
    return connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))


def ngram_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word n-grams is at least ``percent`` hundredths.  A text of fewer
    words is one n-gram.  ``component_id`` is the least doc_id that can be
    reached over links.  A text that is null or has no words is linked with
    nothing, and rows without an id pass links on but name no component.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    described = stored(described_sets(docs, size, percent).withColumn("row", F.monotonically_increasing_id()), "described-sets")
    holder = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("holder")
    equal = described.where("n_shingles > 0").groupBy("d1", "d2")
    nodes = equal.agg(F.min("row").alias("node"), holder, F.min("needed").alias("needed"), F.count("*").alias("copies"))
    nodes = stored(nodes.select("node", "d1", "d2", F.col("holder.doc_id").alias("id"), F.col("holder.text_key").alias("key"), "needed", "copies"), "nodes")

    # A set with too many n-grams of its own has no partner; the others are put in the order of rarity.
    with small_batches(docs.sparkSession, DEALT_ROWS):
        held = shared_codes(described.select(F.col("row").alias("node"), F.col("first").alias("codes")))
        held = stored(held.groupBy("node", "df").agg(F.count("*").alias("shared")), "held-by-others")
    partners = nodes.join(held, "node").where("df > copies").groupBy("node", "id", "key", "needed").agg(F.sum("shared").alias("shared"))
    wanted = stored(partners.where("shared >= needed").select("node", "id", "key"), "wanted")  # of known size, so that a small one is broadcast
    held = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    sets = stored(full_sets(held.groupBy("node").agg(F.min("text").alias("text")), size), "sets")
    components = linked_components(sets, percent)

    of_set = stored(nodes.join(components, "node", "left").select("d1", "d2", "id", F.coalesce("component", "node").alias("component")), "set-components")
    least = of_set.groupBy("component").agg(F.min("id").alias("least"))
    named = of_set.join(least, "component").select("d1", "d2", "least")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return described.select("doc_id", "n_shingles", "d1", "d2").join(named, ["d1", "d2"], "left").select("doc_id", "n_shingles", component.alias("component_id"))
