"""Token counts without merging most words.

Many vocabulary strings come out of the tokenizer as the one token they are.
That is proved once, before any text is read.  A word of a text that is such
a string counts as one token; only the other words go through the merges.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tarmac.llm.chunks import BYTE_CHARACTERS, REMEMBERED, load, special_strings, split
from tarmac.llm.tables import map_texts

# The split pattern of the byte-level vocabulary, as its description states it, for chunks that each end with "\0".
_WORDS = regex.compile(r"\0|'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}\0]+|\s+(?![^\s\0])|\s+")
# Outside these characters Unicode versions may differ on a character's class; such chunks are encoded whole.
_UNSETTLED = "[^\t-\r\x20-\x7e\xa1-ɏ]"


def whole_tokens(path: str) -> frozenset[str]:
    """The vocabulary strings that encode, alone, as exactly their own token."""
    tokenizer = load(path)
    named = {i: tokenizer.decode([i], skip_special_tokens=False) for i in range(tokenizer.get_vocab_size())}
    named = {i: s for i, s in named.items() if s and "�" not in s}
    coded = tokenizer.encode_batch_fast(list(named.values()), add_special_tokens=False)
    return frozenset(s for (i, s), e in zip(named.items(), coded) if e.ids == [i])


class Counts:
    """Token counts of chunks.  What had to be merged or encoded is remembered while it is in use."""

    def __init__(self, path: str, whole: frozenset[str]):
        self.tokenizer, self.special, self.whole = load(path), special_strings(path), whole
        self.model = self.tokenizer.model
        self.known: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def merged(self, words: list[str]) -> list[int]:
        """Tokens of words that need no more splitting, so only the merges run."""
        return [len(self.model.tokenize(w.encode().decode("latin-1").translate(BYTE_CHARACTERS))) for w in words]

    def encoded(self, chunks: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def count(self, strings: list[str], how: Callable[[list[str]], list[int]]) -> np.ndarray:
        """Tokens of each string; ``how`` counts those that are neither whole tokens nor remembered."""
        known, older, new = self.known, self.older, []
        for s in set(strings).difference(self.whole, known):
            if s in older:
                known[s] = older[s]
            else:
                new.append(s)
        known.update(zip(new, how(new)))
        return np.fromiter(map(known.get, strings, repeat(1)), np.int64, len(strings))

    def __call__(self, chunks: list[str]) -> np.ndarray:
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known
        column = pa.array(chunks, pa.string())
        odd = pc.match_substring_regex(column, _UNSETTLED).to_numpy(zero_copy_only=False)
        for s in self.special:
            odd = odd | pc.match_substring(column, s).to_numpy(zero_copy_only=False)
        counts = np.empty(len(chunks), np.int64)
        counts[odd] = self.count([*compress(chunks, odd)], self.encoded)
        words = _WORDS.findall("\0".join([*compress(chunks, ~odd), ""]))
        tokens = self.count(words, self.merged)
        ends = np.fromiter(map("\0".__eq__, words), bool, len(words))
        tokens[ends] = 0
        counts[~odd] = np.diff(np.cumsum(tokens)[ends], prepend=0)
        return counts


@lru_cache(maxsize=2)
def _counts(path: str, whole: frozenset[str]) -> Counts:
    return Counts(path, whole)


def count_tokens(docs: DataFrame, path: str, text: str = "text", limit: int = 1024, keep=None) -> DataFrame:
    """Documents with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``path`` is a byte-level vocabulary for the tokenizers library, readable
    on every executor.  Nulls count as empty texts, which have 0 tokens;
    repeated rows are counted each for itself.  Every text is read whole.
    """
    whole = docs.sparkSession.sparkContext.broadcast(whole_tokens(path))  # at most the vocabulary

    def run(texts: pa.Array):
        codes, starts, chunks = split(texts, True, special_strings(path))
        sums = np.concatenate([[0], np.cumsum(_counts(path, whole.value)(chunks)[codes])])
        tokens = sums[starts[1:]] - sums[starts[:-1]]
        return pc.binary_length(texts).cast(pa.int64()), tokens, tokens > limit

    return map_texts(docs, run, [("n_bytes", "bigint"), ("n_tokens", "bigint"), ("over_limit", "boolean")], text, keep)
