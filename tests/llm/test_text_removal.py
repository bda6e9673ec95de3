"""Line removal, repeated strings and near-duplicates against brute force."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from entityscope.llm.frequent_lines import drop_frequent_lines
from entityscope.llm.near_duplicates import near_duplicates, open_pairs
from entityscope.llm.repeated_bytes import repeated_spans


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_frequent_lines(docs, no_docs, rows):
    key = lambda line: lower(line.strip(" \t\n\v\f\r"))
    found_in = Counter(k for _, text in {r[:2] for r in rows} for k in {key(x) for x in (text or "").split("\n")} if k)
    want = Counter()
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if found_in[key(x)] < 10]
        want[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    assert Counter(map(tuple, drop_frequent_lines(docs).collect())) == want
    assert sum(k[3] for k in want) > 50
    assert drop_frequent_lines(no_docs).collect() == []


def test_repeated_strings(docs, no_docs, rows):
    texts = [(r[1] or "").encode() for r in rows]
    starts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    want = Counter()
    for (doc_id, *_), text in zip(rows, texts):
        gone = [any(starts[text[j : j + 400]] > 1 for j in range(max(0, i - 399), min(i, len(text) - 400) + 1)) for i in range(len(text))]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        want[doc_id, len(text), hashlib.sha256(kept).hexdigest(), runs, sum(gone)] += 1
    got = Counter((r[0], r[1], r[2], len(r[3]), sum(b - a for a, b in r[3])) for r in repeated_spans(docs).collect())
    assert got == want
    assert repeated_spans(no_docs).collect() == []


def test_star_of_unlinked_members_forms_no_pairs(spark):
    """Copies of a part of the hub with much text of their own: none can be linked, so none are paired."""
    schema = "a long, b long, n long, n_b long, shared long, outside array<long>"
    stars = spark.range(1, 3001).selectExpr("id a", "0L b", "100L n", "100L n_b", "70L shared", "array(id * 2, id * 2 + 1, -1L) outside").select(*(c.split()[0] for c in schema.split(", ")))
    nothing = spark.createDataFrame([], "node long, component long")
    pairs = open_pairs(stars.withColumn("outside", F.expr("slice(outside, 1, 2)")), nothing, 80)
    assert pairs.count() == 0
    alike = stars.where("a <= 2").withColumn("outside", F.sequence(F.lit(1).cast("long"), F.lit(30).cast("long")))
    assert [tuple(r) for r in open_pairs(alike, nothing, 80).collect()] == [(2, 1)]


def test_near_duplicates(docs, no_docs, rows):
    sets = []
    for _, text, *_ in rows:
        words = lower(text or "").replace("\n", " ").replace("\t", " ").split(" ")
        words = [w for w in words if w]
        sets.append({tuple(words[i : i + 2]) for i in range(max(1, len(words) - 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = Counter()
    for i, (doc_id, *_) in enumerate(rows):
        ids = [r[0] for r, g in zip(rows, group) if g == group[i] and r[0] is not None]
        least = min(ids, default=None)
        want[doc_id, len(sets[i]), least, doc_id == least] += 1
    got = near_duplicates(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept").collect()
    assert Counter(map(tuple, got)) == want
    assert near_duplicates(no_docs).collect() == []
