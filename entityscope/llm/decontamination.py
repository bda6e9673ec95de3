"""Finding benchmark passages in a corpus with an FM-index for each batch of documents."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from entityscope.session import stored
from entityscope.llm.fm_index import FMIndex
from entityscope.llm.worker_memory import held

# Letters a-z, digits and all bytes past ASCII make words; A-Z are lower-cased.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
BLOCK_BYTES = 32 << 20
DOCS_AN_INDEX = 1500  # bounds the memory of a task
PASSAGES = "struct<n_words: long, spans: array<struct<from: long, upto: long>>, items: array<string>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split(b" ")


class Phrases:
    """The distinct windows of all items, by length, with the items that hold them."""

    def __init__(self, items: tuple[tuple[str | None, str], ...], window: int):
        self.number: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            ids = [self.number.setdefault(w, len(self.number) + 1) for w in words_of(text) if w]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                found.setdefault(tuple(ids[at : at + window]), set()).update([item] if item is not None else [])
        self.shortest = min(map(len, found), default=1)
        self.by_length: dict[int, tuple[np.ndarray, list[set[str]]]] = {}
        for n in sorted(set(map(len, found))):
            rows = [(p, names) for p, names in found.items() if len(p) == n]
            self.by_length[n] = np.array([p for p, _ in rows]), [names for _, names in rows]

    def find(self, texts: list[str | None]) -> list[tuple[int, list[tuple[int, int]], list[str]]]:
        """For each text: its number of words, the merged spans of words that phrases cover, and their items.

        Only runs of benchmark words long enough for a phrase are indexed; no
        phrase can lie elsewhere.
        """
        split = [[w for w in words_of(t) if w] for t in texts]
        lengths = np.array([len(w) for w in split])
        words = [w for doc in split for w in (*doc, b"")]
        symbols = np.fromiter(map(self.number.get, words, repeat(0)), np.int64, len(words))
        first = np.append(0, np.cumsum(lengths + 1))
        ends = np.flatnonzero(symbols == 0)
        sizes = np.diff(ends, prepend=-1) - 1
        long = sizes >= self.shortest
        keep = np.zeros(len(symbols) + 1, np.int64)
        np.add.at(keep, (ends - sizes)[long], 1)
        np.add.at(keep, ends[long] + 1, -1)
        places = np.flatnonzero(np.cumsum(keep[:-1]))
        covered, names = np.zeros(len(symbols) + 1, np.int64), [set() for _ in texts]
        if len(places) and self.by_length:
            index = FMIndex(symbols[places])
            for n, (phrases, items) in self.by_length.items():
                low, high = index.search(phrases)
                counts = high - low
                which = np.repeat(np.arange(len(phrases)), counts)
                rows = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts - low, counts)
                at = places[index.locate(rows)]
                np.add.at(covered, at, 1)
                np.add.at(covered, at + n, -1)
                docs = np.searchsorted(first, at, "right") - 1
                for pair in np.unique(docs * len(phrases) + which):
                    names[pair // len(phrases)] |= items[pair % len(phrases)]
        hit = np.cumsum(covered[:-1]) > 0
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        spans: list[list[tuple[int, int]]] = [[] for _ in texts]
        for a, b in edges.reshape(-1, 2).tolist():
            doc = int(np.searchsorted(first, a, "right")) - 1
            spans[doc].append((a - int(first[doc]), b - int(first[doc])))
        return [(int(n), s, sorted(x)) for n, s, x in zip(lengths, spans, names)]


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Sorted spans without overlaps; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def searcher(block: tuple[tuple[str | None, str], ...], window: int):
    """A function of texts and what earlier blocks of the benchmark found in them."""

    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, before in batches:
            parts = (texts[i : i + DOCS_AN_INDEX].tolist() for i in range(0, len(texts), DOCS_AN_INDEX))
            new = [found for part in parts for found in held(Phrases, block, window).find(part)]
            old = [([], []) if s is None else ([(x["from"], x["upto"]) for x in s], list(i)) for s, i in zip(before["spans"], before["items"])]
            yield pd.DataFrame({
                "n_words": [x[0] for x in new],
                "spans": [[{"from": a, "upto": b} for a, b in merged(s + x[1])] for (s, _), x in zip(old, new)],
                "items": [sorted({*i, *x[2]}) for (_, i), x in zip(old, new)],
            })

    return F.pandas_udf(search, PASSAGES)


def with_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """All columns of ``docs`` with ``passages``: ``n_words, spans, items``.

    ``spans`` are the runs of words (from, up to) inside any occurrence of
    ``window`` consecutive words of an item; a shorter item is one phrase as a
    whole.  ``items`` are the ids, as sorted strings, of the items found; an
    item without an id marks words but is not named.  A null text has no words.
    A column already named ``passages`` is replaced.

    The benchmark is the query set: it goes to every task in blocks of a
    bounded size, with one pass over the documents for each block.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_blocks = 1 + size // BLOCK_BYTES
    found = docs.withColumn("passages", F.lit(None).cast(PASSAGES))
    for n in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == n).collect()
        block = tuple(sorted(((r["id"], r["text"]) for r in rows), key=str))

        found = (stored(found, "benchmark-pass") if n else found).withColumn("passages", searcher(block, window)("text", "passages"))
    return found
