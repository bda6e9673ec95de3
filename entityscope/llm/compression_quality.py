"""Quality rules: simple counts, and bands for how far a text compresses.

Text that zstandard shrinks far more than prose of its length repeats itself;
text that hardly shrinks is noise.  Fixed chunks catch a stretch of either kind
inside a long document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame

# (below so many bytes, least ratio, largest ratio) for whole texts.  Short texts carry the
# format's own overhead, so they have no upper limit; long ones offer more to match.
BANDS = ((256, 0.40, np.inf), (1024, 0.38, 0.90), (4096, 0.34, 0.80), (16384, 0.28, 0.75), (np.inf, 0.22, 0.75))
CHUNK_BYTES, CHUNK_BAND = 4096, (0.20, 0.85)
MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
BLANKS, SYMBOLS = b" \t\n\r\x0b\x0c", b"#*$%&|<>"

SCHEMA = """doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, ratio double, least_chunk_ratio double, largest_chunk_ratio double"""


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur more than once, first occurrences included."""
    if len(words) < 4:
        return 0
    h = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = h[:-2] * np.uint64(0x9E3779B97F4A7C15) + h[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + h[2:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(windows, twice)
    inside = np.zeros(len(words), bool)
    for shift in range(3):
        inside[shift : shift + len(again)] |= again
    return int(inside.sum())


def compression_ratios(data: bytes, compressor: zstandard.ZstdCompressor) -> tuple[float, float, float]:
    """Compressed by plain size: of the whole, and the least and largest of full chunks (of the whole if none).

    The last chunk ends with the text and may overlap the one before.
    """
    whole = len(compressor.compress(data)) / max(len(data), 1)
    last = len(data) - CHUNK_BYTES
    starts = [*range(0, last, CHUNK_BYTES), last] if last >= 0 else []
    chunks = [len(compressor.compress(data[i : i + CHUNK_BYTES])) / CHUNK_BYTES for i in starts]
    return whole, min(chunks, default=whole), max(chunks, default=whole)


def in_band(size: int, whole: float, least: float, largest: float) -> bool:
    low, high = next((low, high) for below, low, high in BANDS if size < below)
    return low <= whole <= high and (size < CHUNK_BYTES or (CHUNK_BAND[0] <= least and largest <= CHUNK_BAND[1]))


def measures(text: str | None, compressor: zstandard.ZstdCompressor) -> tuple:
    data = (text or "").encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    word_chars = len(text or "") - (len(data) - len(data.translate(None, BLANKS)))
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    repeats = repeated_words(words)
    failed = len(words) < MIN_WORDS or 100 * repeats > MAX_REPEATED_PERCENT * len(words)
    ratios = compression_ratios(data, compressor)
    kept = not failed and in_band(len(data), *ratios)
    return len(words), word_chars, n_symbols, len(lines) - len(set(lines)), repeats, failed, kept, *ratios


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` with its counts, its compression ratios and ``kept``.

    Words stand between ASCII blanks.  ``base_failed`` marks texts of under 50
    words or with over half of their words in repeated three-word windows; a
    null text has no words and fails.  The rest are kept if their ratios lie in
    the bands for their length.
    """

    def judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=3)
        names = [c.split()[0] for c in SCHEMA.split(",")]
        for frame in frames:
            rows = pd.DataFrame([measures(t, compressor) for t in frame["text"]], columns=names[1:], index=frame.index)
            rows.insert(0, "doc_id", frame["doc_id"].astype("Int64"))
            yield rows

    return docs.select("doc_id", "text").mapInPandas(judge, SCHEMA)
