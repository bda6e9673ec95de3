"""The n-gram join and the filter audit against brute force."""

import random
import re
from collections import Counter
from itertools import permutations

from entityscope.llm.filter_audit import audit_orders, filter_failures
from entityscope.llm.ngram_join import ngram_groups, shared_codes
from entityscope.llm.term_matrix import dictionary, row_totals, term_matrix
from pyspark.sql import functions as F


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def plain_groups(rows, size, percent):
    """Doc id, set size and least id reachable, from all pairs."""
    sets = []
    for _, text, *_ in rows:
        words = lower(text or "").split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {}
    for r, g in zip(rows, group):
        if r[0] is not None:
            least[g] = min(r[0], least.get(g, r[0]))
    return Counter((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, group))


def test_groups_of_odd_documents(docs, no_docs, rows):
    assert Counter(map(tuple, ngram_groups(docs, size=4, percent=85).collect())) == plain_groups(rows, 4, 85)
    assert ngram_groups(no_docs).collect() == []


def test_hashes_held_by_several_sets(spark):
    """Hashes of all ranges, negative ones too, are counted over all sets and keep their nodes."""
    rng = random.Random(5)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(300)] + [-1, 0, 2**63 - 1, -(2**63)]
    sets = {rng.randrange(-(2**63), 2**63): rng.sample(hashes, rng.randint(0, 40)) for _ in range(50)}
    held = Counter(x for codes in sets.values() for x in codes)
    want = {(node, x, held[x]) for node, codes in sets.items() for x in codes if held[x] > 1}
    found = shared_codes(spark.createDataFrame(list(sets.items()), "node long, codes array<long>").repartition(3)).collect()
    assert len(found) == len(want) > 500 and set(map(tuple, found)) == want


def test_groups_of_edited_copies(spark):
    """Families of copies near the limit, some without the text that they come from."""
    rng = random.Random(11)
    rows = []
    for family in range(6):
        base = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(30, 200))]
        for copy in range(25):
            words = list(base)
            for _ in range(rng.randint(0 if family % 2 else 2, 1 + len(base) // 25)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(9000)}"
            rows.append((len(rows), " ".join(words[: rng.randint(len(words) - 8, len(words))])))
    want = plain_groups(rows, 2, 80)
    assert Counter(map(tuple, ngram_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=2, percent=80).collect())) == want
    assert 6 < len({k[2] for k in want}) < 150


def test_matrix_holds_all_words(docs, no_docs, rows):
    key = F.struct("doc_id", F.col("text"))
    terms = {r["term"]: r["word"] for r in dictionary(term_matrix(docs, key)).collect()}
    assert len(terms) == len(set(terms.values())) == len({w for r in rows for w in (r[1] or "").split()})
    got = Counter()
    for shard in term_matrix(docs, key).collect():
        for row, at, upto in zip(shard["rows"], shard["starts"], shard["starts"][1:]):
            got[row["text"], frozenset(zip((terms[t] for t in shard["terms"][at:upto]), shard["counts"][at:upto]))] += 1
    assert got == Counter((r[1], frozenset(Counter((r[1] or "").split()).items())) for r in rows)
    totals = Counter((r["text"], r["n_words"], r["n_distinct"]) for r in row_totals(term_matrix(docs, key)).collect())
    assert totals == Counter((r[1], len((r[1] or "").split()), len(set((r[1] or "").split()))) for r in rows)
    assert term_matrix(no_docs, key).collect() == []


def test_shards_are_bounded_by_bytes_and_pass_through(spark):
    """Made-up texts, one of them longer than a whole shard: long texts make smaller shards, and none is written to a file."""
    texts = ["é" * 900_000] * 5 + [None, "a b"] + ["x " * 2_500_000, "c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    matrix = term_matrix(docs, F.struct("doc_id"))
    assert [[r["doc_id"] for r in shard["rows"]] for shard in matrix.select("rows").collect()] == [[0, 1], [2, 3], [4, 5, 6], [7], [8]]
    assert matrix.inputFiles() == []


def plain_audit(rows, labels):
    """The audit counted document by document for every order."""
    docs, seen = [], set()
    for doc_id, text, lang in sorted(rows, key=lambda r: (r[0] is None, r[0] or 0)):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": text in seen,
        }
        seen.add(text)
        docs.append((lang or "", {f for f, failed in fails.items() if failed}, *labels.get(doc_id, (0, 0))))
    out = {}
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        shapley = Counter()
        for order in map("".join, permutations("ABCDE")):
            for step, letter in enumerate(order, 1):
                before = set(order[: step - 1])
                here = [d for d in own if letter in d[1] and not d[1] & before]
                shapley[letter] += len(here)
                out[part, order, step] = [
                    sum(not d[1] & (before | {letter}) for d in own), len(here), sum(letter in d[1] and bool(d[1] & before) for d in own),
                    sum(d[1] == {letter} for d in own), sum(d[2] for d in here), sum(d[3] for d in here),
                ]
        for (p, order, step), counts in out.items():
            if p == part:
                counts.append(shapley[order[step - 1]])
    return {(*k, *v) for k, v in out.items()}


def test_audit_of_all_orders(spark, docs, no_docs, rows):
    marks = {i: (int(i % 3 == 0), int(i % 5 == 0)) for i in range(0, 90, 2)}
    labels = spark.createDataFrame([(i, *m) for i, m in marks.items()] + [(None, 1, 1), (200, None, None)], "doc_id long, quality int, toxic int")
    unique = {r[0]: r for r in reversed(rows) if r[0] is not None}
    frame = spark.createDataFrame([r[:3] for r in unique.values()], "doc_id long, text string, lang string")
    got = {tuple(r) for r in audit_orders(filter_failures(frame, labels)).collect()}
    assert got == plain_audit([r[:3] for r in unique.values()], marks)
    whole = audit_orders(filter_failures(docs, labels)).where("step = 1 and filter_order = 'ABCDE'").agg(F.sum(F.col("kept") + F.col("removed"))).first()[0]
    assert whole == len(rows)
    assert audit_orders(filter_failures(no_docs, labels)).collect() == []
