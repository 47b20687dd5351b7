"""Toxicity from a weighted lexicon that labelled documents teach.

Texts are folded first, so that look-alike letters and digits put in for
letters do not hide a word.  The lexicon holds word beginnings that mark toxic
documents.  An Aho-Corasick automaton finds all of them in one pass over a
text.  The weight of the matches, for the length of the text, gives the score.
Phrases known from clean documents are exceptions and do not count.
"""

from __future__ import annotations

import math
import re
from ast import literal_eval
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import map_texts, slices

# Letters and signs that pass for a Latin letter; l, 1, ! and | all read as i.
_LOOKS_LIKE = {
    "a": "4@аα", "b": "8в", "c": "сϲ", "d": "ԁ", "e": "3€еεё", "h": "һн", "i": "l1!|іιӏ", "j": "јϳ", "k": "кκ", "m": "м",
    "n": "п", "o": "0оοσ", "p": "рρ", "s": "5$ѕ", "t": "7тτ", "u": "υ", "v": "ѵν", "w": "ԝω", "x": "хχ", "y": "уγ",
}
_FOLD = str.maketrans({c: letter for letter, like in _LOOKS_LIKE.items() for c in like} | dict.fromkeys("­​‌‍⁠﻿"))
_WORD = re.compile(r"[^\W\d_]+")
_NEXT = re.compile(r"\w*\W+(\w+)")
_SHORTEST, _LONGEST = 4, 12

#: Labelled documents that a lexicon is learnt from, at most (about).
SAMPLE = 10_000


def fold(text: str) -> str:
    """Lower case, with look-alikes as plain letters and invisible characters removed."""
    return text.lower().translate(_FOLD)


@dataclass(frozen=True)
class Lexicon:
    """Word beginnings with weights, exception phrases, and the line from density to score."""

    entries: tuple[tuple[str, float], ...]
    exceptions: frozenset[tuple[str, str]] = frozenset()
    slope: float = 0.0
    intercept: float = -4.0


@lru_cache(maxsize=2)
def _automaton(entries: tuple[tuple[str, float], ...]):
    found = ahocorasick.Automaton()
    for entry, weight in entries:
        found.add_word(entry, (entry, weight))
    found.make_automaton()
    return found


def matches(text: str, lexicon: Lexicon) -> Iterator[tuple[str, float, str]]:
    """``(entry, weight, next word)`` of every entry that begins a word of the folded text."""
    if lexicon.entries:
        for end, (entry, weight) in _automaton(lexicon.entries).iter(text):
            start = end - len(entry)
            if start < 0 or not text[start].isalpha():
                following = _NEXT.match(text, end + 1)
                yield entry, weight, following[1] if following else ""


def density(found: list[tuple[str, float, str]], words: int, exceptions: frozenset[tuple[str, str]]) -> float:
    """Weight of the matches per hundred words, on a log scale; a shorter text counts as a hundred words."""
    return math.log1p(100 * sum(w for e, w, after in found if (e, after) not in exceptions) / max(words, 100))


def _beginnings(batches):
    schema = pa.schema([("entry", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())])
    for batch in slices(batches, "text"):
        seen = {0: Counter(), 1: Counter()}
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            words = set(_WORD.findall(fold(text)))
            seen[toxic].update({w[:n] for w in words for n in range(_SHORTEST, min(_LONGEST, len(w)) + 1)})
        entries = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays([pa.array(entries, pa.string()), *(pa.array([seen[k][e] for e in entries], pa.int64()) for k in (1, 0))], schema=schema)


def learn(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> Lexicon:
    """The lexicon that best tells documents labelled ``toxic`` 1 from those labelled 0.

    About ``sample`` labelled documents are used, chosen by a hash of the id;
    their number is the only bound.  Null labels are left out, and a repeated
    label counts as toxic if one of its rows does.  Without documents of both
    kinds, or if no word tells them apart, the lexicon is empty and all scores
    are the same low value.
    """
    labels = labels.where(F.col("toxic").isNotNull() & F.col(doc_id).isNotNull()).groupBy(doc_id).agg(F.max("toxic").cast("int").alias("toxic"))
    total = labels.count()
    part = labels.where(F.pmod(F.xxhash64(doc_id), F.lit(1 << 30)) < int(min(1.0, sample / max(total, 1)) * (1 << 30)))
    chosen = docs.select(doc_id, F.col(text).cast("string").alias("text")).join(F.broadcast(part), doc_id).select("text", "toxic")  # about `sample` rows
    sizes = {r["toxic"]: r["count"] for r in chosen.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Lexicon(())

    share = toxic / (toxic + clean)
    both = F.col("toxic") + F.col("clean")
    # Twice this is the likelihood ratio of "marks toxic documents" against chance.
    gain = F.col("toxic") * F.log(F.col("toxic") / (both * share)) + F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (both * (1 - share)))).otherwise(0)
    counted = chosen.mapInArrow(_beginnings, "entry string, toxic bigint, clean bigint").groupBy("entry").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    marked = counted.where((F.col("toxic") >= 3) & (F.col("toxic") * clean > 5 * F.col("clean") * toxic)).withColumn("gain", gain)
    rows = marked.where("gain > 11").orderBy(F.desc("gain"), F.desc(F.length("entry")), "entry").collect()  # word beginnings of the sample
    entries: dict[str, float] = {}
    longer: set[str] = set()  # what an entry begins with
    for r in rows:
        e = r["entry"]
        beginnings = {e[:n] for n in range(_SHORTEST, len(e))}
        if e not in longer and beginnings.isdisjoint(entries):
            entries[e] = math.log((r["toxic"] + 0.5) / (toxic + 1) * (clean + 1) / (r["clean"] + 0.5))
            longer |= beginnings
    return _calibrate(chosen, Lexicon(tuple(sorted(entries.items())))) if entries else Lexicon(())


def _calibrate(chosen: DataFrame, lexicon: Lexicon) -> Lexicon:
    """Find the exception phrases, and fit the score to the sample by logistic regression.

    Matches always speak for a toxic text, and a text without any never
    scores one half.
    """
    def run(texts: pa.Array):
        found = [(len(t.split()), list(matches(fold(t), lexicon))) for t in texts.to_pylist()]
        return [n for n, _ in found], [repr([(e, w, after) for e, w, after in m]) for _, m in found]

    rows = [(r["toxic"], r["words"], literal_eval(r["found"])) for r in map_texts(chosen, run, [("words", "bigint"), ("found", "string")], keep=["toxic"]).toLocalIterator()]
    phrases = {0: Counter(), 1: Counter()}
    for toxic, _, found in rows:
        phrases[toxic].update({(e, after) for e, _, after in found if after})
    exceptions = frozenset(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p])
    x = np.array([density(found, words, exceptions) for _, words, found in rows])
    y = np.array([toxic for toxic, _, _ in rows], float)
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))  # both kinds count the same
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-4 * beta
        beta += np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 1e-4 * np.eye(2), gradient)
    return Lexicon(lexicon.entries, exceptions, max(float(beta[0]), 0.0), min(float(beta[1]), -0.1))


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", keep=None) -> DataFrame:
    """Documents with ``score`` from 0 to 1 and ``predicted``, 1 for a score of 0.5 or more.

    Every text is read whole.  Texts without a match, null and empty ones
    among them, get the lowest score, which is under 0.5.  Repeated rows are
    scored each for itself, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)  # words and phrases of the sample

    def run(texts: pa.Array):
        lex = shared.value
        x = np.array([density(list(matches(fold(t), lex)), t.count(" ") + t.count("\n") + 1, lex.exceptions) for t in texts.to_pylist()])
        scores = 1 / (1 + np.exp(-np.clip(lex.slope * x + lex.intercept, -30, 30)))
        return scores, (scores >= 0.5).astype(np.int32)

    return map_texts(docs, run, [("score", "double"), ("predicted", "int")], text, keep)
