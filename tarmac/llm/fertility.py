"""Quality rules: repetition, and how well a public vocabulary fits the text.

A tokenizer splits ordinary prose of a language into few, varied tokens.
Symbols, shouted or scrambled text and foreign encodings take more tokens per
character, fall back to single bytes, or repeat a few tokens.  Each language
has its own band for these measures, found from all of its documents.
"""

from __future__ import annotations

from functools import lru_cache
from unicodedata import name

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.chunks import REMEMBERED, memory, split, take
from tarmac.llm.tables import map_texts, written

_WINDOW = 8
MEASURES = ("chars_per_token", "byte_share", "token_entropy")
#: Documents that a limit rests on, where there are so many.
_ENOUGH = 50


class WordPieces:
    """Ids of words under a sentencepiece model, each word encoded once while it is remembered."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.is_byte = np.array([self.model.is_byte(i) for i in range(self.model.vocab_size())])
        self.known: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list({w for w in words if w not in self.known})
        self.known.update((w, np.array(ids, np.int32).tobytes()) for w, ids in zip(new, self.model.encode(new, num_threads=1)))
        found = [self.known[w] for w in words]
        return np.frombuffer(b"".join(found), np.int32), np.fromiter(map(len, found), np.int64, len(found)) // 4


def _per_text(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values)])
    return sums[starts[1:]] - sums[starts[:-1]]


@lru_cache(1 << 16)
def _script(letter: str) -> str:
    return name(letter, "").partition(" ")[0]


def _scripts(words: list[str], codes: np.ndarray, owner: np.ndarray, texts: int) -> list[str]:
    """For each text, the script that most of its words begin in."""
    number = {"": 0}
    of_word = np.fromiter((number.setdefault(_script(c) if (c := next(filter(str.isalpha, w), "")) else "", len(number)) for w in words), np.int64, len(words))
    times = np.bincount(owner * len(number) + of_word[codes], minlength=texts * len(number)).reshape(texts, -1)
    names = list(number)
    return [names[i] for i in times.argmax(1)]


def _repeated_words(codes: np.ndarray, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each text, its words inside runs of eight words that it has twice or more."""
    n = len(codes) - _WINDOW + 1
    covered = np.zeros(len(codes) + 1, np.int64)
    if n > 0:
        with np.errstate(over="ignore"):
            key = owner[:n].astype(np.uint64)
            for k in range(_WINDOW):
                key = key * np.uint64(0x9E3779B97F4A7C15) + codes[k:k + n].astype(np.uint64) + np.uint64(1)
                key ^= key >> np.uint64(29)
        at = np.flatnonzero(owner[:n] == owner[_WINDOW - 1:])
        _, which, times = np.unique(key[at], return_inverse=True, return_counts=True)
        twice = at[times[which] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + _WINDOW, -1)
    return _per_text(np.cumsum(covered)[:-1] > 0, starts)


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    coded = lines.flatten().dictionary_encode()
    filled = np.fromiter((bool(w.strip(" \t\n\v\f\r")) for w in coded.dictionary.to_pylist()), bool, len(coded.dictionary))
    codes = coded.indices.to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(texts)), np.diff(lines.offsets.to_numpy()))
    own = filled[codes]
    distinct = np.unique(owner[own] * len(filled) + codes[own]) // max(len(filled), 1)
    return np.bincount(owner[own], minlength=len(texts)) - np.bincount(distinct, minlength=len(texts))


def measure(docs: DataFrame, model: str, text: str = "text", keep=None) -> DataFrame:
    """Documents with counts of words, symbols and repetition, and the three tokenizer measures.

    ``model`` is a sentencepiece model with byte fallback, readable on every
    executor.  Words are what white space separates.  Texts are read whole.  A
    text without words, null or not, has zero counts and null measures.
    ``__script`` is the script that most words begin in.
    """
    def run(texts: pa.Array):
        codes, starts, words = split(pc.replace_substring_regex(texts, r"[\t-\r]", " "), spaces=False)
        real = np.fromiter(map(bool, words), bool, len(words))[codes]
        starts = np.concatenate([[0], np.cumsum(real)])[starts]
        codes = codes[real]
        owner = np.repeat(np.arange(len(texts)), np.diff(starts))
        n_words, chars = np.diff(starts), _per_text(np.fromiter(map(len, words), np.int64, len(words))[codes], starts)

        pieces = memory(WordPieces, model)
        flat, lengths = pieces(words)
        ids, of = take(flat, lengths, codes), np.repeat(owner, lengths[codes])
        n_tokens = np.bincount(of, minlength=len(texts))
        pairs, times = np.unique(of * len(pieces.is_byte) + ids, return_counts=True)
        of_pair = pairs // len(pieces.is_byte)
        with np.errstate(divide="ignore", invalid="ignore"):
            share = times / n_tokens[of_pair]
            entropy = np.bincount(of_pair, -share * np.log2(share), minlength=len(texts))
            tokens = np.where(n_tokens > 0, n_tokens, np.nan)
            measures = [chars / tokens, np.bincount(of, pieces.is_byte[ids], minlength=len(texts)) / tokens, np.where(n_tokens > 0, entropy, np.nan)]
        return [
            n_words, chars, pc.count_substring_regex(texts, r"[#*$%&|<>]").cast(pa.int64()), _repeated_lines(texts), _repeated_words(codes, starts, owner),
            *(pa.array(m, from_pandas=True) for m in measures), _scripts(words, codes, owner, len(texts)),
        ]

    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return map_texts(docs, run, [*((c, "bigint") for c in counts), *((m, "double") for m in MEASURES), ("__script", "string")], text, keep)


def _bands(good: DataFrame) -> DataFrame:
    """The quartiles of each measure for every language and length.

    Where a language has fewer than ``_ENOUGH`` documents of a length, those of
    the nearest lengths join them, and after these the documents of all
    languages in the same script, again the nearest lengths first.
    """
    kind = ["__language", "__length"]
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.round(m, 3).alias("value")) for m in MEASURES)))
    counts = written(good.select(*kind, "__script", values.alias("v")).groupBy(*kind, "__script", "v.measure", "v.value").agg(F.count("*").alias("n")), "counts")

    one = counts.where(F.col("measure") == MEASURES[0])
    scripts = one.groupBy("__language", "__script").agg(F.sum("n").alias("n")).groupBy("__language").agg(F.max_by("__script", F.struct("n", "__script")).alias("__of"))
    own = counts.groupBy(*kind, "measure", "value").agg(F.sum("n").alias("n")).join(scripts, "__language")
    shared = own.groupBy("__of", "__length", "measure", "value").agg(F.sum("n").alias("n"))
    # A pool is the documents of one length, of a language or of all languages in a script.
    pools = own.select(F.lit(0).alias("wide"), F.col("__language").alias("name"), F.col("__length").alias("length"), "measure", "value", "n").unionByName(
        shared.select(F.lit(1).alias("wide"), F.col("__of").alias("name"), F.col("__length").alias("length"), "measure", "value", "n"))
    sizes = pools.where(F.col("measure") == MEASURES[0]).groupBy("wide", "name", "length").agg(F.sum("n").alias("size"))
    kinds = one.select(*kind).distinct().join(scripts, "__language")
    wanted = kinds.select(*kind, F.explode(F.array(
        F.struct(F.lit(0).alias("wide"), F.col("__language").alias("name")), F.struct(F.lit(1).alias("wide"), F.col("__of").alias("name")))).alias("p")).select(*kind, "p.*")
    far = wanted.join(sizes, ["wide", "name"]).withColumn("far", F.abs(F.col("length") - F.col("__length")) + 100 * F.col("wide"))
    nearer = F.sum("size").over(Window.partitionBy(*kind).orderBy("far").rangeBetween(Window.unboundedPreceding, -1))
    chosen = far.withColumn("nearer", F.coalesce(nearer, F.lit(0))).where(F.col("nearer") < _ENOUGH)
    return chosen.join(pools, ["wide", "name", "length"]).groupBy(*kind).agg(*(
        F.percentile(F.when(F.col("measure") == m, F.col("value")), [0.25, 0.5, 0.75], F.col("n")).alias(f"__{m}") for m in MEASURES))


def judge(measured: DataFrame, language: str = "lang", width: float = 5.0) -> DataFrame:
    """Measured documents with ``base_failed`` and ``kept``.

    A document fails the base rules if it has under 20 words or if over 30 %
    of them lie in repeated runs.  Of the others, those are rejected that
    have too few characters per token, too many byte tokens or too little
    entropy for their language and length (by powers of two of the tokens).
    A limit lies ``width`` times as far from the median as the quartile on
    the good side does, so bad documents don't widen it.  Rare languages and
    lengths share the limits of those next to them.  A null language is one of
    its own.

    ``measured`` is read twice, so pass a written table.
    """
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = measured.withColumns({
        "base_failed": failed, "__language": F.coalesce(F.col(language).cast("string"), F.lit("")),
        "__length": F.floor(F.log2(F.col("word_chars") / F.col("chars_per_token"))).cast("int"),
    })

    def limit(m: str, side: int, least: float):
        """``side``: of the median, where bad documents are; ``least``: a quartile never counts as nearer to the median than this."""
        middle = F.col(f"__{m}")[1]
        return middle + side * width * F.greatest(F.abs(F.col(f"__{m}")[1 - side] - middle), F.lit(least))

    inside = (
        (F.col("chars_per_token") >= limit("chars_per_token", -1, 0.02))
        & (F.col("byte_share") <= limit("byte_share", 1, 0.02))
        & (F.col("token_entropy") >= limit("token_entropy", -1, 0.05))
    )
    joined = rows.join(F.broadcast(_bands(rows.where(~failed))), ["__language", "__length"], "left")
    kept = [c for c in measured.columns if c != "__script"]
    return joined.withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))).select(*kept, "base_failed", "kept")


def apply_rules(docs: DataFrame, model: str, language: str = "lang", text: str = "text", keep=None) -> DataFrame:
    """Documents with all measures and both verdicts; ``keep`` must name the language column."""
    return judge(written(measure(docs, model, text, keep), "measures"), language)
