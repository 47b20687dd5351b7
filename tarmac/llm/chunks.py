"""Tokenising by distinct chunks of text.

A text is cut at its spaces.  Both kinds of byte-pair tokenizer served here
never build a token across such a cut, so a chunk always has the same ids and
is encoded once for many places.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Before a space that a non-space follows, a byte-level tokenizer always starts a new word.
_CUT = re.compile(r"(?= \S)")

_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
#: The character that a byte-level vocabulary writes for each byte: a printable Latin-1 byte
#: stands for itself, and the others, in order, are the characters from U+0100 on.
BYTE_CHARACTERS = {b: b for b in _PRINTABLE} | {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}

#: Chunks remembered by one worker process, about; those not met for longest are forgotten.
REMEMBERED = 300_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the setting TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def load(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def split(texts: pa.Array, spaces: bool, special: tuple[str, ...] = ()) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Chunks of many texts: ``(codes, starts, chunks)``.

    Text ``i`` is made of ``chunks[c]`` for c in ``codes[starts[i]:starts[i + 1]]``.
    With ``spaces`` a chunk carries the space before it, as byte-level
    tokenizers need; a text with one of the ``special`` strings is then one
    chunk, because white space before such a string counts differently.
    Without, the spaces are dropped.
    """
    pieces = pc.split_pattern(texts, " ")
    starts = pieces.offsets.to_numpy().astype(np.int64)
    starts -= starts[0]
    coded = pieces.flatten().dictionary_encode()
    codes = coded.indices.to_numpy().astype(np.int64)
    words = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # to_pylist() makes an object more for each word
    if not spaces:
        return codes, starts, words
    first = starts[:-1]
    loose = np.fromiter((not w or w[0].isspace() for w in words), bool, len(words))[codes]
    loose[first] = False
    odd = np.add.reduceat(loose, first, dtype=np.int64) > 0 if len(first) else np.zeros(0, bool)
    whole = np.zeros(len(texts), bool)
    for s in special:
        whole |= pc.match_substring(texts, s).to_numpy(zero_copy_only=False)
    chunks = [" " + w for w in words]
    codes[first] = len(chunks) + np.arange(len(first))
    chunks += pc.list_element(pieces, 0).to_pylist()
    if not (odd | whole).any():
        return codes, starts, chunks
    parts, lengths = [], np.diff(starts)
    for i in np.flatnonzero(odd | whole).tolist():
        text = texts[i].as_py()
        own = [text] if whole[i] else _CUT.split(text)
        parts.append((i, np.arange(len(chunks), len(chunks) + len(own))))
        chunks += own
    out, last = [], 0
    for i, own in parts:
        out += [codes[starts[last]:starts[i]], own]
        lengths[i] = len(own)
        last = i + 1
    out.append(codes[starts[last]:])
    return np.concatenate(out), np.concatenate([[0], np.cumsum(lengths)]), chunks


def take(flat: np.ndarray, lengths: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` (of the given lengths, one after another) named by ``codes``, joined."""
    begins = np.cumsum(lengths) - lengths
    n = lengths[codes]
    ends = np.cumsum(n)
    shift = np.repeat(begins[codes] - (ends - n), n)
    return flat[shift + np.arange(len(shift))]


class ChunkIds:
    """Ids of chunks as little-endian 32-bit words, each chunk encoded once while it is remembered."""

    def __init__(self, path: str):
        self.tokenizer = load(path)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab() if suffix else {}
        self.closing = np.zeros(self.tokenizer.get_vocab_size() if suffix else 0, bool)
        self.closing[[i for piece, i in vocabulary.items() if piece.endswith(suffix)]] = True

    def _add(self, new: list[str]) -> None:
        # A word of plain letters has one closing token, its last.  Many such words are encoded
        # as one text, which costs less than a text each.
        joined = [c for c in new if c.isascii() and c.isalpha()] if len(self.closing) else []
        if joined:
            texts = [" ".join(joined[i:i + 500]) for i in range(0, len(joined), 500)]
            ids = np.concatenate([np.array(e.ids, "<u4") for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)])
            ends = (4 * np.flatnonzero(self.closing[ids]) + 4).tolist()
            flat = ids.tobytes()
            self.known.update((c, flat[a:b]) for c, a, b in zip(joined, [0, *ends], ends))
            new = [c for c in new if c not in self.known]
        for i in range(0, len(new), 20_000):
            part = new[i:i + 20_000]
            coded = self.tokenizer.encode_batch_fast(part, add_special_tokens=False)
            self.known.update((c, np.array(e.ids, "<u4").tobytes()) for c, e in zip(part, coded))

    def __call__(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``(flat ids, ids per chunk)`` of the chunks in order."""
        if len(self.known) > REMEMBERED // 2:
            self.known, self.older = {}, self.known  # what is still in use moves over
        known, older = self.known, self.older
        new = []
        for c in set(chunks).difference(known):
            if c in older:
                known[c] = older[c]
            else:
                new.append(c)
        self._add(new)
        found = [known[c] for c in chunks]
        return np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4


@lru_cache(maxsize=1)
def memory(kind: type, path: str):
    """A worker process's memory of words; turning to another vocabulary forgets those of the last."""
    return kind(path)


def special_strings(path: str) -> tuple[str, ...]:
    return tuple(t.content for t in load(path).get_added_tokens_decoder().values())


def encode_texts(texts: pa.Array, path: str, spaces: bool) -> tuple[np.ndarray, np.ndarray]:
    """``(ids, starts)``: the ids of text ``i`` are ``ids[starts[i]:starts[i + 1]]``."""
    codes, starts, chunks = split(texts, spaces, special_strings(path) if spaces else ())
    flat, lengths = memory(ChunkIds, path)(chunks)
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    return take(flat, lengths, codes), ends[starts]
