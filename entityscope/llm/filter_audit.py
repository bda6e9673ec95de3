"""What each text filter removes, alone and after others, for every order of the filters.

A document matters only through the set of filters that it fails, so documents
are counted by that set first; all orders are worked out from these few counts.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from entityscope.llm.common import ASCII_UPPER, small_batches
from entityscope.session import stored
from entityscope.llm.term_matrix import SHARD_ROWS, row_totals, term_matrix

MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_UPPER_PERCENT = 200, 50, 3
MARKUP = "#$%&*|"


def letters(failures: dict[str, Column]) -> Column:
    """The names of the filters whose failure holds, as one string."""
    return F.concat(*(F.when(failed, F.lit(name)).otherwise("") for name, failed in failures.items()))


def filter_failures(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, fails, n, good, toxic``: documents counted by language and by the filters they fail.

    A: under 200 words.  B: under half of the words are distinct.  C: over 3% of
    the characters are A-Z.  D: holds one of ``#$%&*|``.  E: another document of
    a smaller ``doc_id`` has the same text.  A null text is an empty one and a
    null language the part ``''``.  Of rows with one id and text, all but one
    fail E; rows without an id come after all others.  A document with several
    labels counts as good or toxic if one of them says so.
    """
    text = F.coalesce("text", F.lit(""))
    row = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.char_length(text).alias("n_chars"), F.sha2(text, 256).alias("digest"),
    )
    totals = row_totals(term_matrix(docs, row, {"n_upper": ASCII_UPPER, "n_markup": MARKUP}))
    failures = {
        "A": F.col("n_words") < MIN_WORDS,
        "B": 100 * F.col("n_distinct") < MIN_DISTINCT_PERCENT * F.col("n_words"),
        "C": 100 * F.col("n_upper") > MAX_UPPER_PERCENT * F.col("n_chars"),
        "D": F.col("n_markup") > 0,
    }
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"), F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic")
    )
    kind = ["part", "fails", "good", "toxic"]
    flagged = totals.join(marks, "doc_id", "left").na.fill(0, ["good", "toxic"]).withColumn("fails", letters(failures))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")
    with small_batches(docs.sparkSession, SHARD_ROWS):
        alike = stored(flagged.groupBy("digest", *kind).agg(F.count("*").alias("n"), first), "alike")

    originals = alike.groupBy("digest").agg(F.min(F.struct("first", *kind)).alias("of")).select("of.*").groupBy(*kind).agg(F.count("*").alias("n"))
    copied = F.concat("fails", F.lit("E")).alias("fails")
    rest = alike.groupBy(*kind).agg(F.sum("n").alias("n")).union(originals.select(*kind, -F.col("n")))
    counted = originals.union(rest.select("part", copied, "good", "toxic", "n"))
    sums = [F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic")]
    return counted.groupBy("part", "fails").agg(*sums)


def audit_orders(failures: DataFrame, names: str = "ABCDE") -> DataFrame:
    """One row for each part, order of the filters ``names`` and step, with what the filter of that step does.

    ``failures`` counts documents (``n``, of these ``good`` and ``toxic``) by
    ``part`` and by the letters of the filters that they fail.  ``shapley`` is
    what the filter removes over all orders: of the filters a document fails,
    each comes first equally often.
    """
    orders = ",".join(map("".join, permutations(names)))
    steps = failures.withColumn("filter_order", F.explode(F.split(F.lit(orders), ","))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    gone = F.expr("translate(fails, substring(filter_order, 1, step - 1), '') != fails")
    own = F.expr("substring(filter_order, step, 1)")
    hit = F.contains("fails", own)

    def total(when: Column, count: str = "n") -> Column:
        return F.sum(F.when(when, F.col(count)).otherwise(0)).cast("long")

    share = F.expr(f"n * ({factorial(len(names))} div greatest(length(fails), 1))")
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~hit & ~gone).alias("kept"), total(hit & ~gone).alias("removed"), total(hit & gone).alias("redundant"), total(F.col("fails") == own).alias("unique_fails"),
        total(hit & ~gone, "good").alias("good_lost"), total(hit & ~gone, "toxic").alias("toxic_lost"), F.sum(F.when(hit, share).otherwise(0)).cast("long").alias("shapley"),
    )
