"""Stretches of a text that repeat with a period, such as a looping sentence.

A repetition with period q holds, somewhere in it, an aligned block of 2**k
words that occurs again q words later.  So blocks of every dyadic length are
looked up in the windows that follow them.  The words' suffix array lists a
block's occurrences next to each other, and a wavelet tree over it answers
which of them is the first at or after a place.  Occurrences in a window no
longer than the block are evenly spaced, so the first, the last and their
number give them all.  Each distance is a candidate period, which is then
extended both ways as far as it holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.tables import map_texts

#: Words of the shortest block that is looked up.
_SHORTEST = 4


def _group_starts(keys: np.ndarray) -> np.ndarray:
    """For sorted keys, the place where each key's group begins."""
    return np.maximum.accumulate(np.where(np.diff(keys, prepend=keys[:1] - 1) != 0, np.arange(len(keys)), 0))


def suffix_array(codes: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and for each k the ranks of the 2**k words at every place.

    Equal stretches have equal ranks: the first place in the suffix array
    that such a stretch has.  One more rank, -1, stands for the end.  The last
    ranks are all different.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    rank = np.full(n + 1, -1, np.int64)
    rank[order] = _group_starts(codes[order])
    ranks = [rank]
    while True:
        size = np.bincount(rank[:-1], minlength=n)
        slots = np.flatnonzero(size[rank[order]] > 1)  # only groups of equal stretches need more words
        if not len(slots):
            return order, ranks
        at = order[slots]
        key = rank[at] * (n + 1) + rank[np.minimum(at + (1 << len(ranks) - 1), n)] + 1
        by = np.argsort(key, kind="stable")
        order[slots] = at[by]
        rank = rank.copy()
        rank[at[by]] = slots[_group_starts(key[by])]
        ranks.append(rank)


class Wavelet:
    """A wavelet tree over whole numbers below 2**bits, level by level from the highest bit."""

    def __init__(self, values: np.ndarray, bits: int):
        self.bits = bits
        self.zeros, self.total = [], []
        for bit in range(bits - 1, -1, -1):
            one = (values >> bit & 1).astype(bool)
            self.zeros.append(np.concatenate([[0], np.cumsum(~one)]))
            self.total.append(int(self.zeros[-1][-1]))
            values = np.concatenate([values[~one], values[one]])

    def below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers from place ``low`` up to ``high`` are smaller than ``value``."""
        found = np.where(value >> self.bits > 0, high - low, 0)
        for bit, zeros, total in zip(range(self.bits - 1, -1, -1), self.zeros, self.total):
            a, b, one = zeros[low], zeros[high], (value >> bit & 1).astype(bool)
            found = found + np.where(one & (value >> self.bits == 0), b - a, 0)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return found

    def smallest(self, low: np.ndarray, high: np.ndarray, k: np.ndarray) -> np.ndarray:
        """The number with ``k`` smaller ones from place ``low`` up to ``high``."""
        value = np.zeros_like(k)
        for bit, zeros, total in zip(range(self.bits - 1, -1, -1), self.zeros, self.total):
            a, b = zeros[low], zeros[high]
            one = k >= b - a
            value |= one.astype(np.int64) << bit
            k = np.where(one, k - (b - a), k)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return value


def _forward(ranks: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words from ``i`` and from ``j`` > ``i`` on are equal."""
    start = j
    for k in range(len(ranks) - 1, -1, -1):
        same = (ranks[k][i] == ranks[k][j]).astype(np.int64) << k
        i, j = i + same, j + same
    return j - start


def _backward(ranks: list[np.ndarray], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many words just before ``i`` and just before ``j`` > ``i`` are equal."""
    start = j
    for k in range(len(ranks) - 1, -1, -1):
        a, b = i - (1 << k), j - (1 << k)
        same = ((a >= 0) & (ranks[k][np.maximum(a, 0)] == ranks[k][np.maximum(b, 0)])).astype(np.int64) << k
        i, j = i - same, j - same
    return start - j


def _candidates(order: np.ndarray, ranks: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``(place, period)``: blocks that occur again so many words later; every repetition holds one of them with its smallest period."""
    n, base = len(order), _SHORTEST.bit_length() - 1
    none = np.zeros(0, np.int64)
    if len(ranks) <= base:
        return none, none
    # Blocks that occur once can't repeat, so the tree leaves their places out.
    repeated = np.bincount(ranks[base][:-1], minlength=n)[ranks[base][order]] > 1
    place = np.concatenate([[0], np.cumsum(repeated)])
    tree = Wavelet(order[repeated], max(n - 1, 1).bit_length())
    found = []
    for k in range(base, len(ranks)):
        length, rank = 1 << k, ranks[k]
        size = np.bincount(rank[:-1], minlength=n)
        # The shortest blocks begin at every other word and serve all periods up to 4 * _SHORTEST - 2.
        at = np.arange(0, n, length if k > base else length // 2)
        at = at[size[rank[at]] > 1]
        if not len(at):
            continue
        low = place[rank[at]]
        high = place[rank[at] + size[rank[at]]]
        begin = at + 1 if k == base else at + 2 * length - 1
        before = tree.below(low, high, begin)
        for _ in range(4 if k == base else 2):
            upto = tree.below(low, high, begin + length)
            some = np.flatnonzero(upto > before)
            if len(some):
                s, a, b = at[some], low[some], high[some]
                count = (upto - before)[some]
                first, last = tree.smallest(a, b, before[some]), tree.smallest(a, b, upto[some] - 1)
                step = np.maximum((last - first) // np.maximum(count - 1, 1), 1)
                # A block inside one long repetition with the period ``step`` meets only multiples of it.
                inside = (count > 2) & (_forward(ranks, s, s + step) >= first - s)
                count = np.where(inside, 1, count)
                which = np.repeat(np.arange(len(s)), count)
                nth = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
                found.append((s[which], (first - s)[which] + nth * step[which]))
            before, begin = upto, begin + length
    if not found:
        return none, none
    return np.concatenate([s for s, _ in found]), np.concatenate([q for _, q in found])


def repetitions(codes: np.ndarray, shortest: int = 12) -> np.ndarray:
    """``start, length, period`` of every repetition, by start and period.

    ``codes`` are the words as numbers.  A repetition has a smallest period,
    at least two rounds of it and at least ``shortest`` words, and no
    neighbouring word continues it.
    """
    if shortest < 3 * _SHORTEST:
        raise ValueError(f"repetitions shorter than {3 * _SHORTEST} words may hold none of the blocks looked up")
    order, ranks = suffix_array(codes)
    s, q = _candidates(order, ranks)
    start = s - _backward(ranks, s, s + q)
    length = s + q + _forward(ranks, s, s + q) - start
    good = length >= np.maximum(shortest, 2 * q)
    runs = np.unique(np.stack([start[good], length[good], q[good]], 1), axis=0)
    # The same stretch also repeats with multiples of its period.
    runs = runs[np.flatnonzero((np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(1))]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _word_codes(texts: Sequence[list[bytes]]) -> np.ndarray:
    """All words as numbers, one text after another; two texts never share a number."""
    words = pa.array([w for words in texts for w in words], pa.binary()).dictionary_encode()
    text = np.repeat(np.arange(len(texts)), [len(words) for words in texts])
    return text * len(words.dictionary) + words.indices.to_numpy()


def find(docs: DataFrame, text: str = "text", keep: Sequence[str] | None = None, shortest: int = 12) -> DataFrame:
    """Documents with their ``repeats`` and ``collapsed``, the text with one round of each repetition.

    Words are what white space (ASCII) separates, numbered from 0.
    ``repeats`` lists start, length and smallest period of every stretch that
    goes at least twice through its period and has ``shortest`` words or more,
    by start and period.  In ``collapsed`` all words of such a stretch after
    its first round are left out, and one space parts the others.  Texts are
    read whole.  A null or empty text has no repeats and collapses to an empty
    one.  Repeated rows are handled each for itself.
    """
    def run(texts: pa.Array):
        split = [t.encode().split() for t in texts.to_pylist()]
        ends = np.cumsum([len(words) for words in split])
        runs = repetitions(_word_codes(split), shortest)
        start, length, period = runs.T
        change = np.zeros(int(ends[-1]) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        dropped = np.cumsum(change) > 0
        doc = np.searchsorted(ends, start, "right")
        firsts = np.searchsorted(doc, np.arange(len(split) + 1))
        begins = ends - [len(words) for words in split]
        collapsed = []
        for i, words in enumerate(split):
            if firsts[i] < firsts[i + 1]:
                words = [w for w, gone in zip(words, dropped[begins[i]:ends[i]].tolist()) if not gone]
            collapsed.append(b" ".join(words).decode())
        columns = [pa.array(c) for c in (start - begins[doc], length, period)]
        repeats = pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.StructArray.from_arrays(columns, ["start", "length", "period"]))
        return repeats, collapsed

    return map_texts(docs, run, [("repeats", "array<struct<start:bigint,length:bigint,period:bigint>>"), ("collapsed", "string")], text, keep)
