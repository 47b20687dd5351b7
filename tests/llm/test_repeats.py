"""Repeating stretches against a search of every period at every place."""

import random

import numpy as np
import pytest

from tarmac.llm import repeats


def _plain(words, shortest=12):
    """Every maximal stretch for every period; of equal stretches the smallest period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            length = i - start + period
            if i > start and length >= max(shortest, 2 * period):
                found.setdefault((start, length), period)
            i += i == start
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def _made(kind, rng):
    n, letters = rng.randrange(100), rng.randint(1, 4)
    if kind == "random":
        return [rng.randrange(letters) for _ in range(n)]
    if kind == "periodic":
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 30))]
        words = (part * n)[:n]
        for _ in range(rng.randrange(3) if n else 0):
            words[rng.randrange(n)] = 9
        return words
    a, b = [0], [0, 1]  # Fibonacci words hold nearly as many repetitions as a text can
    while len(b) < 150:
        a, b = b, b + a
    start = rng.randrange(50)
    return b[start:start + n]


@pytest.mark.parametrize("kind", ["random", "periodic", "fibonacci"])
def test_all_repetitions_are_found(kind):
    rng = random.Random(kind)
    for _ in range(400):
        words = _made(kind, rng)
        assert list(map(tuple, repeats.repetitions(np.array(words, np.int64)).tolist())) == _plain(words), words


def test_one_word_repeated_all_through():
    assert repeats.repetitions(np.zeros(50_000, np.int64)).tolist() == [[0, 50_000, 1]]


def test_range_successor():
    values = np.random.default_rng(3).permutation(200)
    tree = repeats.Wavelet(values, 8)
    for low, high, least in [(0, 200, 50), (20, 90, 0), (5, 6, 300), (30, 30, 4), (100, 170, 199)]:
        a, b = np.array([low]), np.array([high])
        smaller = tree.below(a, b, np.array([least]))
        part = np.sort(values[low:high])
        assert smaller[0] == (part < least).sum()
        if smaller[0] < high - low:
            assert tree.smallest(a, b, smaller)[0] == part[part >= least][0]


def test_documents_are_collapsed(spark):
    # Made-up texts: a loop after a beginning, two equal rows, odd white space, nothing at all.
    loop = "start here " + "one two three four " * 5 + "one end"
    rows = [(1, loop, "x"), (1, loop, "x"), (2, None, "x"), (3, "", "x"), (4, " \n\t", None), (5, "a\u00a0b \x0b c", "x"), (None, "la " * 30, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, repeats string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.repeats], r.collapsed) for r in repeats.find(docs).select("doc_id", "repeats", "collapsed").collect()), key=repr)
    collapsed = (1, [(2, 21, 4)], "start here one two three four end")
    assert got == sorted([collapsed, collapsed, (2, [], ""), (3, [], ""), (4, [], ""), (5, [], "a\u00a0b c"), (None, [(0, 30, 1)], "la")], key=repr)
    assert repeats.find(docs.limit(0)).count() == 0
