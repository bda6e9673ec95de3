"""Near-duplicate documents by one-permutation MinHash, banded buckets and stars.

Documents with equal shingle sets are one node from the start.  In each bucket
every node is paired with one hub only, the member that shares most buckets,
which in a group of edited copies is the text they come from.  Pairs are
compared on the full sets.  That leaves members that are not linked with their
hub but may be with each other.  What two of them share lies in the hub or
outside it; the first part is at most what either shares with the hub, and the
second is small, since edited copies differ from their hub in few places.  Only
pairs that could still be similar enough by this bound are compared, so no link
is lost, and a group of thousands does not become all of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.llm.common import text_key
from entityscope.session import stored
from entityscope.operators.components import connected_components
from entityscope.llm.shingles import BANDS, band_keys, mix, only_first, shingle_sets

SET = ["d1", "d2"]


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_key, n_shingles, d1, d2, keys``: the set's size, a 128-bit digest of it and its bucket keys."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                sets = shingle_sets(part["text"].to_pylist(), size)
                digests = [pa.array([int(mix(s, k).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()) for k in (1, 2)]
                counts = np.array([len(s) for s in sets])
                keys = np.concatenate([np.empty(0, np.int64), *(band_keys(s) for s in sets if len(s))])
                ends = np.append(0, np.cumsum((counts > 0) * BANDS))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys))
                yield pa.record_batch([part["doc_id"], part["text_key"], pa.array(counts, pa.int64()), *digests, lists], ["doc_id", "text_key", "n_shingles", *SET, "keys"])

    return docs.select("doc_id", "text_key", "text").mapInArrow(sign, "doc_id long, text_key long, n_shingles long, d1 long, d2 long, keys array<long>")


def compared(pairs: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    """``a, b, n, n_b, shared, outside``: the sizes of both full sets, of what they share, and hashes of what only ``a`` has."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                left, right = part["text_a"].to_pylist(), part["text_b"].to_pylist()
                distinct = list(dict.fromkeys(left + right))
                sets = dict(zip(distinct, shingle_sets(distinct, size)))
                outside = [only_first(sets[x], sets[y]) for x, y in zip(left, right)]
                n, n_b = (np.array([len(sets[x]) for x in side]) for side in (left, right))
                shared = n - np.array([len(x) for x in outside])
                lists = pa.array([x.view(np.int64) for x in outside], pa.list_(pa.int64()))
                yield pa.record_batch([part["a"], part["b"], pa.array(n), pa.array(n_b), pa.array(shared), lists], ["a", "b", "n", "n_b", "shared", "outside"])

    both = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    schema = "a long, b long, n long, n_b long, shared long, outside array<long>"
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, schema)


def open_pairs(stars: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a, b`` of members of one star in different components that may be linked all the same."""
    common = stars.select("b", F.explode("outside").alias("x")).groupBy("b", "x").count().where("count > 1").select("b", "x")
    in_others = stars.select("a", "b", F.explode("outside").alias("x")).join(stored(common, "outside"), ["b", "x"]).groupBy("a", "b").agg(F.collect_set("x").alias("more"))
    of_hub = components.select(F.col("node").alias("b"), F.col("component").alias("main"))
    members = stars.select("a", "b", "n", "shared").join(in_others, ["a", "b"], "left").join(components.withColumnRenamed("node", "a"), "a", "left").join(of_hub, "b", "left")
    members = stored(
        members.select("a", "b", "n", "shared", F.coalesce("more", F.expr("cast(array() as array<long>)")).alias("more"), F.coalesce("component", "a").alias("component"), F.coalesce("main", "b").alias("main")),
        "members",
    )
    apart = members.where("component != main").select("b", *(F.col(c).alias(f"u_{c}") for c in ("a", "n", "shared", "more", "component")))
    possible = f"(100 + {percent}) * (least(shared, u_shared) + size(array_intersect(more, u_more))) >= {percent} * (n + u_n)"
    # Two members are similar by what lies in the hub alone only if each has most of itself there; others must share something outside.
    inside = apart.where(f"100 * u_shared >= {percent} * u_n").join(members.where(f"100 * shared >= {percent} * n"), "b")
    outside = apart.withColumn("x", F.explode("u_more")).join(members.withColumn("x", F.explode("more")), ["b", "x"]).drop("x")
    rest = inside.unionByName(outside).where("component != u_component and (component = main or a < u_a)").where(possible)
    return rest.select(F.col("u_a").alias("a"), F.col("a").alias("b")).distinct()


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, text_key, kept`` for each row of ``docs``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word shingles is at least ``percent`` hundredths.
    ``component_id`` is the least doc_id that can be reached over links, and
    the document with that id is ``kept``.  A document without words is linked
    with nothing.  Rows with one id and equal sets share a component and are
    both kept; a row without an id is kept only if no row of its component has one.
    """
    docs = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    signed = stored(signatures(docs, size), "signatures")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    nodes = signed.where("n_shingles > 0").groupBy(*SET).agg(first, F.min("keys").alias("keys"))
    node = F.col("d1").alias("node")
    members = nodes.select(node, F.explode("keys").alias("key"))
    sizes = stored(members.groupBy("key").count().where("count > 1"), "bucket-sizes")
    shared = stored(members.join(sizes, "key"), "buckets")

    rank = shared.groupBy("node").agg(F.struct(F.sum("count").alias("sum"), F.col("node")).alias("rank"))
    hubs = shared.join(rank, "node").groupBy("key").agg(F.max("rank").alias("rank")).select("key", F.col("rank.node").alias("hub"))
    hubs = stored(hubs, "hubs")
    pairs = stored(shared.join(hubs, "key").where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct(), "pairs")

    holders = nodes.select(F.col("first.doc_id").alias("id"), F.col("first.text_key").alias("key"), node).join(shared.select("node").distinct(), "node", "left_semi")
    held = docs.join(holders, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")))
    texts = stored(held.groupBy("node").agg(F.min("text").alias("text")), "candidate-texts")
    similar = f"100 * shared >= {percent} * (n + n_b - shared)"
    stars = stored(compared(pairs, texts, size), "stars")
    found = connected_components(stars.where(similar))
    late = stored(compared(open_pairs(stars, found, percent), texts, size).where(similar).select("a", "b"), "links")
    components = connected_components(found.select(F.col("node").alias("a"), F.col("component").alias("b")).union(late))

    of_set = nodes.select(*SET, F.col("first.doc_id").alias("first_id"), node).join(components, "node", "left")
    of_set = stored(of_set.select(*SET, "first_id", F.coalesce("component", "node").alias("component")), "sets")
    least = stored(of_set.groupBy("component").agg(F.min("first_id").alias("least")), "components")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("least"))
    return (
        signed.select("doc_id", "text_key", "n_shingles", *SET).join(of_set.join(least, "component").select(*SET, "least"), SET, "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), "text_key")
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
