"""Token ids of whole texts with the tokenizers library, encoding each distinct word once."""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from itertools import repeat

import numpy as np

from entityscope.llm.worker_memory import held

CACHED_WORDS = 500_000
WORDS_A_PIECE = 64  # the library is slower on longer texts
CHARS_A_BATCH = 200_000


def tokenizer_digest(path: str) -> str:
    """The version of a tokenizer: the digest of its file."""
    with open(path, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


class WordPool:
    """Ids of words seen so far in one flat array; emptied when it is full.

    A word is kept as it stands after a space, or with a leading line break.
    ``opens`` tells for each id whether its token begins with a space or is a
    line break, which only the first token of such a word does.
    """

    def __init__(self, encode, opens: np.ndarray):
        self.encode, self.opens = encode, opens
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.ids = np.empty(1 << 20, np.int32)
        self.ends = np.zeros(CACHED_WORDS + 1, np.int64)

    def add(self, words: list[str]) -> None:
        """Encode new words, many in one piece, and cut the ids where a word begins."""
        spelt = [w if w[0] == "\n" else " " + w for w in words]
        pieces = ["".join(spelt[i : i + WORDS_A_PIECE]) for i in range(0, len(spelt), WORDS_A_PIECE)]
        ids = np.concatenate([np.array(x, np.int32) for x in self.encode(pieces)])
        n = len(self.index)
        first = self.ends[n]
        upto = first + len(ids)
        if upto > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty(max(len(self.ids), len(ids)), np.int32)])
        self.ids[first:upto] = ids
        self.ends[n + 1 : n + 1 + len(words)] = first + np.append(np.flatnonzero(self.opens[ids])[1:], len(ids))
        self.index.update(zip(words, range(n, n + len(words))))

    def look_up(self, words: list[str]) -> np.ndarray:
        """The number of each word, new words included."""
        found = np.fromiter(map(self.index.get, words, repeat(-1)), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if len(missing):
            new = list(dict.fromkeys(map(words.__getitem__, missing)))
            if len(self.index) + len(new) > CACHED_WORDS:
                self.clear()
                new, missing = list(dict.fromkeys(words)), np.arange(len(words))
            self.add(new)
            found[missing] = np.fromiter((self.index[words[i]] for i in missing), np.int64, len(missing))
        return found


class TextEncoder:
    """Encodes texts as the library does, without begin, end or padding tokens.

    Byte-level tokenizers split at a single space or line break between words
    whatever stands around it.  Texts whose blanks are all of that kind are put
    together from the ids of their words; others, and all texts of other kinds
    of tokenizers, go to the library whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        rules = json.loads(self.tokenizer.to_str())
        split = rules["pre_tokenizer"] or {}
        by_word = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split["add_prefix_space"]
        plain = not rules["normalizer"] and not any(" " in t["content"] or "\n" in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in rules["added_tokens"])
        self.pool = WordPool(self._whole, self._opening()) if by_word and plain else None

    def _opening(self) -> np.ndarray:
        """For each id, whether its token begins with a space or is a line break."""
        space, line_break = (self.tokenizer.id_to_token(self._whole([c])[0][0]) for c in " \n")
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        opens = np.zeros(max(vocabulary.values()) + 1, bool)
        opens[[i for token, i in vocabulary.items() if token[0] == space or token == line_break]] = True
        return opens

    def _whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _words(self, text: str) -> list[str] | None:
        """The words, each with a leading line break if it starts a line; None if other blanks occur."""
        plain = text.split()
        n = len(plain) - 1
        if n < 0 or text.count(" ") + text.count("\n") != n or len("".join(plain)) + n != len(text):
            return None
        return ("\n" + text.replace("\n", " \n")).split(" ")

    def _together(self, texts: list[list[str]]) -> Iterator[np.ndarray]:
        """The ids of texts given as words; the leading line break of each goes."""
        found = self.pool.look_up([w for words in texts for w in words])
        starts = self.pool.ends[found]
        lengths = self.pool.ends[found + 1] - starts
        ends = np.cumsum(lengths)
        ids = self.pool.ids[np.arange(ends[-1]) + np.repeat(starts - ends + lengths, lengths)]
        last = ends[np.cumsum([len(words) for words in texts]) - 1]
        return (ids[a + 1 : b] for a, b in zip([0, *last], last))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        at = 0
        while at < len(texts):
            upto, chars = at, 0
            while upto < len(texts) and (upto == at or chars + len(texts[upto]) <= CHARS_A_BATCH):
                chars += len(texts[upto])
                upto += 1
            part = texts[at:upto]
            words = [self._words(t) if self.pool and len(t) <= CHARS_A_BATCH else None for t in part]
            by_word = self._together([w for w in words if w]) if any(words) else iter(())
            for text, w in zip(part, words):
                yield next(by_word) if w else np.array(self._whole([text])[0], np.int32)
            at = upto

    def count(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self.encode(texts)]


def encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker."""
    return held(TextEncoder, path)
