"""Runs: stretches of words that repeat with a period, found as each text is read.

Once ``m`` words are complete, ``m`` a power of two, they become a catcher.  It
waits for its own words to come again, ``2m - 1`` to ``4m - 2`` words later: for
each appended word, the last ``m`` words are compared with the two catchers that
stand so far back.  A square of period ``p`` repeats at least ``p`` words, and
these hold a whole catcher of the size that waits for ``p``, so none is missed.
What neighbouring catchers find at one distance belongs to one run.

The comparisons of all appended words of a batch of texts are made side by side,
one size of catcher after the other: about two for each word and size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from entityscope.llm.shingles import mix

SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
BATCH_WORDS = 100_000


def suffix_names(words: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each power of two up to ``longest``, a 64-bit name of the words that begin at each place."""
    names = [mix(words)]
    while 2 ** len(names) <= longest:
        half, before = 2 ** (len(names) - 1), names[-1]
        names.append(mix(before[:-half] * np.uint64(3) + mix(before[half:], 1)))
    return names


def caught(names: np.ndarray, m: int) -> tuple[np.ndarray, np.ndarray]:
    """Catchers of ``m`` words whose words come again, and how many words later, in order of distance and place."""
    suffix = np.arange(2 * m - 1, len(names))
    nearest = (suffix - (2 * m - 1)) // m * m
    found = []
    for catcher in (nearest, nearest - m):
        hit = np.flatnonzero((names[suffix] == names[catcher]) & (catcher >= 0))
        found.append((catcher[hit], suffix[hit] - catcher[hit]))
    starts, periods = (np.concatenate(side) for side in zip(*found))
    order = np.lexsort((starts, periods))
    return starts[order], periods[order]


def reach(names: list[np.ndarray], at: np.ndarray, periods: np.ndarray, m: int, step: int) -> np.ndarray:
    """How many words, fewer than ``m``, stay equal to those a period later from ``at`` on (``step`` 1) or before it (-1)."""
    moved = np.zeros(len(at), np.int64)
    for k in range(m.bit_length() - 2, -1, -1):
        left = at + moved if step > 0 else at - moved - 2**k
        inside = (left >= 0) & (left + periods < len(names[k]))
        left = np.where(inside, left, 0)
        moved += (inside & (names[k][left] == names[k][np.where(inside, left + periods, 0)])) * 2**k
    return moved


def find_runs(words: np.ndarray, longest: int, min_length: int) -> np.ndarray:
    """Rows ``start, end, period`` of all runs in ``words`` (64-bit codes), by start, then period.

    No run is longer than ``longest`` words.
    """
    names = suffix_names(words, max(1, longest // 2))
    found = [np.empty((0, 3), np.int64)]
    for k, level in enumerate(names):
        m = 2**k
        starts, periods = caught(level, m)
        if not len(starts):
            continue
        first = np.append(True, (np.diff(periods) != 0) | (np.diff(starts) != m))
        last = np.append(first[1:], True)
        begin, end, period = starts[first], starts[last] + m, periods[first]
        begin = begin - reach(names, begin, period, m, -1)
        end = end + reach(names, end, period, m, 1) + period
        keep = end - begin >= np.maximum(min_length, 2 * period)
        found.append(np.stack([begin, end, period], 1)[keep])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    # A run also repeats with multiples of its period; these have the same ends.
    first = np.append(True, (np.diff(runs[:, 0]) != 0) | (np.diff(runs[:, 1]) != 0))[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def text_runs(texts: list[str | None], min_length: int) -> Iterator[tuple[int, np.ndarray, str]]:
    """Number of words, runs and collapsed text of each text."""
    split = [(t or "").encode().split() for t in texts]
    sizes = np.array([len(s) for s in split])
    begins = np.cumsum(sizes + 1) - sizes - 1
    codes = np.empty(int((sizes + 1).sum()), np.int64)
    for own, at, n in zip(split, begins, sizes):
        codes[at : at + n] = np.fromiter(map(hash, own), np.int64, n)
    codes = mix(codes.view(np.uint64), 2)
    codes[begins + sizes] = mix(np.arange(len(texts), dtype=np.uint64), 3)  # ends of texts equal nothing
    runs = find_runs(codes, int(sizes.max(initial=0)), min_length)
    of_text = np.searchsorted(runs[:, 0], np.append(begins, len(codes)))
    depth = np.zeros(len(codes) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 1], -1)
    kept = np.cumsum(depth) == 0
    for i, (own, at, n) in enumerate(zip(split, begins, sizes)):
        mine = runs[of_text[i] : of_text[i + 1]]
        if len(mine):
            own = [own[j] for j in np.flatnonzero(kept[at : at + n])]
        yield int(n), np.stack([mine[:, 0] - at, mine[:, 1] - mine[:, 0], mine[:, 2]], 1), b" ".join(own).decode()


def groups_of_words(texts: list[str | None]) -> Iterator[list[str | None]]:
    """The texts in order, in groups of a bounded size unless one text alone is larger."""
    group, size = [], 0
    for text in texts:
        size += len(text or "") // 5
        if group and size > BATCH_WORDS:
            yield group
            group, size = [], len(text or "") // 5
        group.append(text)
    if group:
        yield group


def periodic_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """``doc_id, n_words, runs, collapsed`` for each row of ``docs``.

    Words stand between ASCII blanks and are numbered from 0.  A run is a
    stretch of at least ``min_length`` words and two periods that repeats with
    its smallest ``period`` and cannot be made longer; ``runs`` lists them by
    start, then period.  ``collapsed`` is the text with only the first period
    of each run, its words joined by one space.  A null or blank text has no
    words and no runs; repeated rows and rows without an id are kept as they come.
    """

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in groups_of_words(batch["text"].to_pylist()):
                counts, runs, collapsed = zip(*text_runs(group, min_length))
                fields = np.concatenate(runs).T
                rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
                ends = np.append(0, np.cumsum([len(r) for r in runs]))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)
                ids = batch["doc_id"].slice(at, len(group))
                at += len(group)
                yield pa.record_batch([ids, pa.array(counts, pa.int64()), lists, pa.array(collapsed, pa.string())], ["doc_id", "n_words", "runs", "collapsed"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(detect, SCHEMA)
