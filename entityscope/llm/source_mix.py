"""Mixing sources to target weights with a proportionate-fair schedule.

A source with weight w gets its i-th block no earlier than slot (i-1)/w and no
later than slot i/w.  Taking the released block with the earliest deadline in
each slot meets all of these times, so that after any number of blocks every
source has its share to within one block.  The driver works out one slot for
each block; a run has about as many blocks at every size, and the place of a
document follows from its number within its source.
"""

from __future__ import annotations

import heapq
import math
from array import array

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SLICE_BITS, SLOTS_A_ROW = 10, 1024
BLOCKS = 100_000  # of a whole run; the driver and each executor hold 8 bytes for each
WEIGHT_UNITS = 1 << 60  # weights as integers, so that release times and deadlines are exact


def schedule(weights: dict[str | None, float], blocks: dict[str | None, int]) -> dict[str | None, array]:
    """The slots of each source, up to the one in which the last source has had its number of ``blocks``."""
    names, total = list(weights), sum(weights.values())
    shares = [max(1, round(weights[s] / total * WEIGHT_UNITS)) for s in names]
    whole = sum(shares)
    slots = [array("q") for _ in names]
    missing = [blocks[s] for s in names]
    ready = [(-(-whole // share), k) for k, share in enumerate(shares)]  # by deadline
    heapq.heapify(ready)
    waiting: list[tuple[int, int]] = []  # by release time
    slot, left = 0, sum(n > 0 for n in missing)
    while left:
        while waiting and waiting[0][0] <= slot:
            k = heapq.heappop(waiting)[1]
            heapq.heappush(ready, (-(-(len(slots[k]) + 1) * whole // shares[k]), k))
        k = heapq.heappop(ready)[1]
        slots[k].append(slot)
        left -= len(slots[k]) == missing[k]
        heapq.heappush(waiting, (len(slots[k]) * whole // shares[k], k))
        slot += 1
    return dict(zip(names, slots))


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, smoothing: float = 0.7, block_rows: int | None = None) -> DataFrame:
    """All columns of ``docs`` with ``epoch``, ``block`` and ``place``, the order in which to read them.

    ``weights`` gives the share of every source; by default it is the number of
    its documents to the power ``smoothing``, which lifts small sources.  Every
    document appears: the mix goes on until each source has been read once,
    and sources that end before that start over (``epoch`` 1, 2, ...).  Each
    block holds ``block_rows`` documents of one source, by default as many as
    cut the run into ``BLOCKS``.  Within a source the order is by hash of the
    id; rows alike in id may change places from run to run.  Documents without a source form one of their
    own, and columns named as the three new ones are replaced.  Only a count
    for each source goes to the driver.
    """
    spark = docs.sparkSession
    docs = docs.drop("epoch", "block", "place")
    order = F.xxhash64("doc_id", F.lit("mix"))
    rows = docs.select(F.col("source").alias("name"), order.alias("order"), F.shiftright(order, 64 - SLICE_BITS).alias("slice"), F.struct("*").alias("row"))
    slices = docs.groupBy(F.col("source").alias("name"), F.shiftright(order, 64 - SLICE_BITS).alias("slice")).count()
    counts = {r["name"]: r["n"] for r in slices.groupBy("name").agg(F.sum("count").alias("n")).collect()}
    if not counts:
        return docs.select("*", *(F.lit(0).cast("long").alias(c) for c in ("epoch", "block", "place")))
    given = {s: (weights or {}).get(s, 0.0) if weights else n**smoothing for s, n in counts.items()}
    if min(given.values()) <= 0:
        raise ValueError(f"no weight for {sorted(map(str, (s for s, w in given.items() if w <= 0)))}")
    longest = max(n * sum(given.values()) / given[s] for s, n in counts.items())
    block_rows = block_rows or math.ceil(longest / BLOCKS)
    slots = schedule(given, {s: -(-n // block_rows) for s, n in counts.items()})
    sources = [(k, s, counts[s], len(x) * block_rows) for k, (s, x) in enumerate(slots.items())]
    plan = spark.createDataFrame(sources, "source_no int, source_name string, size long, uses long")
    parts = [(k, at // SLOTS_A_ROW, x[at : at + SLOTS_A_ROW]) for k, x in enumerate(slots.values()) for at in range(0, len(x), SLOTS_A_ROW)]
    columns = [pa.array([p[0] for p in parts], pa.int32()), pa.array([p[1] for p in parts], pa.int64()), pa.array([p[2] for p in parts], pa.list_(pa.int64()))]
    slot_rows = spark.createDataFrame(pa.table(columns, ["slots_of", "part", "slots"]))
    before = F.coalesce(F.sum("count").over(Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = slices.select(F.col("name").alias("start_name"), F.col("slice").alias("start_slice"), before.alias("before"))
    within = F.row_number().over(Window.partitionBy("name", "slice").orderBy("order")) - 1
    numbered = rows.withColumn("within", within).join(starts, F.col("name").eqNullSafe(F.col("start_name")) & (F.col("slice") == F.col("start_slice")))
    placed = numbered.join(F.broadcast(plan), F.col("name").eqNullSafe(F.col("source_name"))).select(
        "row", "size", "source_no", (F.col("before") + F.col("within")).alias("number"), "uses"
    )
    copies = placed.select("*", F.explode(F.expr("sequence(0L, (uses - 1 - number) div size)")).alias("epoch"))
    numbers = copies.withColumn("nth", F.col("epoch") * F.col("size") + F.col("number"))
    blocks = numbers.withColumn("nth_block", F.expr(f"nth div {block_rows}"))
    part = F.expr(f"nth_block div {SLOTS_A_ROW}")
    return (
        blocks.join(F.broadcast(slot_rows), (F.col("source_no") == F.col("slots_of")) & (part == F.col("part")))
        .select("row", "epoch", "nth", F.expr(f"slots[cast(nth_block % {SLOTS_A_ROW} as int)]").alias("block"))
        .select("row.*", "epoch", "block", (F.col("block") * block_rows + F.col("nth") % block_rows).alias("place"))
    )
