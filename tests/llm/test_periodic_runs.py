"""Runs of repeated words against a plain search over all periods."""

import random
from collections import Counter

from entityscope.llm.periodic_runs import periodic_runs, text_runs


def plain_runs(words, min_length):
    found = {}
    for p in range(1, len(words) // 2 + 1):
        i = 0
        while i + p < len(words):
            begin = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            if i > begin and i + p - begin >= max(min_length, 2 * p):
                found.setdefault((begin, i + p), p)
            i += 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def plain_result(text, min_length):
    words = (text or "").split()
    runs = plain_runs(words, min_length)
    gone = {i for start, length, p in runs for i in range(start + p, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in gone)


def test_runs_of_short_alphabets():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", " ".join("x" * 2000)]
    for _ in range(400):
        words = [rng.choice("abcde"[: rng.choice((1, 2, 3, 5))]) for _ in range(rng.randint(1, 90))]
        a, p = rng.randrange(len(words)), rng.randint(1, 40)
        texts.append(" ".join(words[:a] + (words[a : a + p] * len(words))[: len(words) - a]))
    for min_length in (1, 12):
        found = [(n, [tuple(map(int, r)) for r in runs], kept) for n, runs, kept in text_runs(texts, min_length)]
        assert found == [plain_result(t, min_length) for t in texts]


def test_runs_of_documents(docs, no_docs, rows):
    got = Counter((r[0], r[1], tuple(map(tuple, r[2])), r[3]) for r in periodic_runs(docs, min_length=3).collect())
    want = Counter()
    for doc_id, text, *_ in rows:
        n, runs, kept = plain_result(text, 3)
        want[doc_id, n, tuple(runs), kept] += 1
    assert got == want
    assert periodic_runs(no_docs).collect() == []
