"""Token counts and tables against the tokenizers library, and the source mix against its own promise."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest

from entityscope.llm.source_mix import mix_sources, schedule
from entityscope.llm.token_counts import token_counts
from entityscope.llm.token_table import read_token_table, with_checksums, write_token_table


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return os.path.join(os.environ["TOKENIZER_DIR"], request.param)


def ids_of(tokenizer, rows):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    return [library.encode(r[1] or "", add_special_tokens=False).ids for r in rows]


def test_counts_and_cache(docs, no_docs, rows, tokenizer, scratch):
    cache = os.path.join(scratch, "counts")
    want = Counter((r[0], len((r[1] or "").encode()), len(ids), len(ids) > 50) for r, ids in zip(rows, ids_of(tokenizer, rows)))
    for _ in range(2):
        assert Counter(map(tuple, token_counts(docs, tokenizer, cache, limit=50).collect())) == want
        assert docs.sparkSession.read.parquet(cache).count() == len({r[1] or "" for r in rows})
    assert token_counts(no_docs, tokenizer).collect() == []


def test_table_round_trip(docs, no_docs, rows, tokenizer, scratch):
    write_token_table(docs, tokenizer, f"{scratch}/t", end_id=0)
    got = sorted(with_checksums(read_token_table(docs.sparkSession, f"{scratch}/t")).collect(), key=lambda r: r["start"])
    want = Counter((r[0], len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4").tobytes())) for r, ids in zip(rows, ids_of(tokenizer, rows)))
    assert Counter((r[0], r[2], r[3]) for r in got) == want
    assert [r["start"] for r in got] == [0, *np.cumsum([r["n_tokens"] for r in got])[:-1]]
    order = [(r["doc_id"] is not None, r["doc_id"] or 0) for r in got]
    assert order == sorted(order)
    write_token_table(no_docs, tokenizer, f"{scratch}/none")
    assert read_token_table(docs.sparkSession, f"{scratch}/none").collect() == []


@pytest.mark.parametrize("weights, blocks", [
    ({"a": 3, "b": 1.5, "c": 0.2, None: 0.001}, {"a": 200, "b": 90, "c": 9, None: 1}),
    ({"large": 10_000_000**0.7, "small": 10**0.7}, {"large": 625_000, "small": 1}),
])
def test_schedule_stays_within_one_block(weights, blocks):
    slots = schedule(weights, blocks)
    end = sum(map(len, slots.values()))
    assert np.array_equal(np.sort(np.concatenate([np.array(s) for s in slots.values()])), np.arange(end))
    for name, weight in weights.items():
        had = np.searchsorted(np.array(slots[name]), np.arange(end + 1))
        assert np.abs(had - weight / sum(weights.values()) * np.arange(end + 1)).max() < 1
        assert len(slots[name]) >= blocks[name]


def test_mix_reads_every_document(docs, no_docs, rows):
    got = sorted(mix_sources(docs, block_rows=2).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in got] == list(range(len(got)))
    assert Counter((r["doc_id"], r["text"]) for r in got if r["epoch"] == 0) == Counter(r[:2] for r in rows)
    assert all(len({r["source"] for r in got[i : i + 2]}) == 1 for i in range(0, len(got), 2))
    assert mix_sources(no_docs).collect() == []
