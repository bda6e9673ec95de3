"""Language identification by cross-parsing.

A text is cut greedily into the longest phrases that occur in a sample of a
language.  Naming a phrase takes longer the larger the sample is; the language
in which the whole text is named in the least length explains it best.  The
samples are held as suffix automata, which follow every substring of a sample
from one start state, as dense tables, so that many stretches of text are
parsed side by side with one table look-up for each character.
"""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from entityscope.llm.worker_memory import held

UNKNOWN = "und"
LETTERS_KEPT = 95  # distinct letters told apart; the rest count as one
LENGTH_COST = 1.0  # of naming how long a phrase is, in nats
STRETCH = 512  # letters parsed as one run; a longer text is the sum of its stretches
LANES = 8192
TEXTS_A_TIME = 1500


def letters(text: str) -> np.ndarray:
    """Code points of a text in lower case, with each run of anything but letters as one space around words."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(is_letter()[np.minimum(points, 0xFFFF)], points, 32)
    blank = points == 32
    return points[~(blank & np.append(False, blank[:-1]))]


@functools.cache
def is_letter() -> np.ndarray:
    """For each code point below 65,535; all above count as letters."""
    return np.array([chr(i).isalpha() for i in range(0xFFFF)] + [True])


def suffix_automaton(symbols: list[int], width: int) -> np.ndarray:
    """States by symbols: the state after one more symbol of a phrase, or -1 where no phrase of the sample goes on."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in symbols:
        new = len(step)
        step.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p >= 0 and c not in step[p]:
            step[p][c] = new
            p = link[p]
        if p >= 0:
            q = step[p][c]
            if length[p] + 1 == length[q]:
                link[new] = q
            else:
                split = len(step)
                step.append(dict(step[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p >= 0 and step[p].get(c) == q:
                    step[p][c] = split
                    p = link[p]
                link[q] = link[new] = split
        last = new
    table = np.full((len(step), width), -1, np.int32)
    for state, steps in enumerate(step):
        table[state, list(steps)] = list(steps.values())
    return table


class CrossParser:
    """Counts phrases of texts against a sample of each language."""

    def __init__(self, samples: dict[str, str]):
        self.languages = sorted(x for x, text in samples.items() if any(map(str.isalpha, text)))
        runs = [letters(samples[x]) for x in self.languages]
        common = [c for c, _ in Counter(np.concatenate(runs).tolist()).most_common(LETTERS_KEPT)] if runs else []
        self.symbol = np.full(0x10000, len(common), np.int32)
        self.symbol[np.minimum(common, 0xFFFF).astype(int)] = np.arange(len(common))
        width = len(common) + 2  # one for other letters, one for the end of a text
        # A phrase is named by its place in the sample, or by its letter where the sample lacks it, and by its length.
        self.cost = np.log([len(run) + width for run in runs]) + LENGTH_COST
        self.tables = []
        for run in runs:
            table = suffix_automaton(self.symbol[np.minimum(run, 0xFFFF)].tolist(), width)
            ends = table < 0  # the phrase ends before this symbol, which starts the next one
            after = (np.where(ends, np.maximum(table[0], 0), table) * (width * 2) + ends).astype(np.int32)
            after[:, -1] = np.arange(len(table)) * width * 2
            self.tables.append(after.ravel())
        self.end = width - 1

    def phrases(self, texts: list[str]) -> np.ndarray:
        """Texts by languages: how many phrases each text takes."""
        runs = [self.symbol[np.minimum(letters(t), 0xFFFF)] for t in texts]
        pieces = [(i, run[at : at + STRETCH]) for i, run in enumerate(runs) for at in range(0, len(run), STRETCH)]
        pieces.sort(key=lambda x: -len(x[1]))
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for at in range(0, len(pieces), LANES):
            part = pieces[at : at + LANES]
            lanes = np.full((len(part[0][1]), len(part)), self.end, np.int64)
            for lane, (_, run) in enumerate(part):
                lanes[: len(run), lane] = run
            owner = np.array([i for i, _ in part])
            for k, table in enumerate(self.tables):
                state, found = np.zeros(len(part), np.int64), np.ones(len(part), np.int64)
                for symbols in lanes:
                    state = table[(state >> 1) + symbols]
                    found += state & 1
                np.add.at(counts[:, k], owner, found)
        return counts

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """The language that names the text in the least length, and its share of the probability that these lengths stand for."""
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        out = [(UNKNOWN, 0.0)] * len(texts)
        if known:
            lengths = self.phrases([texts[i] for i in known]) * self.cost
            weights = np.exp(lengths.min(1, keepdims=True) - lengths)
            for i, k, share in zip(known, lengths.argmin(1), 1 / weights.sum(1)):
                out[i] = (self.languages[k], float(share))
        return out


def language_samples(docs: DataFrame, learn: Column, rows: int = 60, chars: int = 400) -> dict[str, str]:
    """A stretch of up to ``chars`` characters from each of ``rows`` labelled documents per language.

    Rows are picked by a hash of their id among those where ``learn`` holds,
    and the stretch starts at a place picked the same way.  This bounds what
    the driver gets.
    """
    labelled = docs.where(learn & F.col("lang").isNotNull() & (F.char_length("text") > 0))
    place = F.xxhash64("doc_id", F.lit("sample"))
    first = Window.partitionBy("lang").orderBy("place", "doc_id")
    picked = (
        labelled.select("doc_id", "lang", place.alias("place")).withColumn("n", F.row_number().over(first))
        .where(F.col("n") <= rows).select("doc_id", "lang").distinct()
    )
    start = F.pmod(place, F.greatest(F.char_length("text") - chars, F.lit(1))) + 1
    texts = labelled.join(F.broadcast(picked), ["doc_id", "lang"]).groupBy("doc_id", "lang").agg(F.min(F.col("text").substr(start.cast("int"), F.lit(chars))).alias("text"))
    samples: dict[str, list[str]] = {}
    for row in sorted(texts.collect(), key=lambda r: (r["lang"], r["doc_id"])):
        samples.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(parts) for lang, parts in samples.items()}


def parser(samples: tuple[tuple[str, str], ...]) -> CrossParser:
    return CrossParser(dict(samples))


def held_out() -> Column:
    """A quarter of the documents, by the digest of their id, that nothing is learnt from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))


def language_of(text: str, samples: dict[str, str]) -> Column:
    """``lang`` and ``score`` (0 to 1) for the column named ``text``.

    A text that is null or has no letter gets ``und`` and 0; ties go to the
    language that sorts first.
    """
    given = tuple(sorted(samples.items()))

    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            parts = (batch[i : i + TEXTS_A_TIME].tolist() for i in range(0, len(batch), TEXTS_A_TIME))
            yield pd.DataFrame([found for part in parts for found in held(parser, given).predict(part)], columns=["lang", "score"])

    return F.pandas_udf(predict, "lang string, score double")(text)
