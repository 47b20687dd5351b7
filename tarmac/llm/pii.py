"""Personal data in texts: patterns, and a skip-chain random field for what they miss.

Patterns find well-formed addresses and numbers.  People repeat themselves in
other forms: a phone number without its country code, the name part of an
address.  A conditional random field over a document's tokens finds those.
Neighbouring tokens are linked, and so are distant tokens that share digits or
a name; linked tokens tend to have the same label.  Loopy message passing lets
what is known about one mention reach the others.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import map_texts, slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Starting only where no digit comes before keeps long runs of digits from being scanned again and again.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"\S+")
_EDGE = " .,;:!?\"'()[]{}<>"

#: Strength of the pull between neighbours, and between tokens that share digits or a name.
_NEAR, _ALIKE = 2.0, 4.0
_SWEEPS = 8
#: Log odds of each kind for a token of which the shape was not seen.
_UNSEEN = (-2.0,) * len(KINDS)


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data, by kind and place.  A match that fails its check is dropped."""
    found: list[Span] = []
    if "@" in text:
        free = 0  # where the text before an @ may begin: after the last match and the last @
        for m in _DOMAIN.finditer(text):
            before = text[max(free, text.rfind("@", free, m.start()) + 1):m.start()]
            local = len(before) - len(before.rstrip(_LOCAL))
            if local:
                found.append(("email", m.start() - local, m.end()))
                free = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def _tokens(text: str) -> list[tuple[int, int]]:
    """Places of the words, without punctuation at their ends."""
    out = []
    for m in _TOKEN.finditer(text):
        word = m[0].lstrip(_EDGE)
        start = m.end() - len(word)
        if word := word.rstrip(_EDGE):
            out.append((start, start + len(word)))
    return out


def shape(token: str) -> str:
    """The token's length class and the kinds of signs in it: seven classes with any of seven kinds."""
    signs = {"9" if c in "0123456789" else "a" if c.isalpha() else c if c in "@.-+" else "*" for c in token}
    return f"{min(len(token).bit_length(), 7)}{''.join(sorted(signs))}"


def _odds(token: str, potentials: Mapping[str, tuple[float, ...]]) -> np.ndarray:
    """Log odds of each kind for the token, never likelier of a kind than not."""
    return np.minimum(potentials.get(shape(token), _UNSEEN), -1.0)


def _keys(token: str, names: set[str]) -> str | None:
    """What makes distant tokens alike: the last seven digits, or the name part of a known address."""
    if "@" in token:
        return token[:token.index("@")].lower()
    if token.lower() in names:
        return token.lower()
    digits = "".join(c for c in token if c in "0123456789")
    return digits[-7:] if len(digits) >= 7 else None


def _groups(text: str, tokens: list[tuple[int, int]], fixed: np.ndarray, known: list[Span]) -> list[tuple[int, int, str]]:
    """Known numbers repeated in groups of digits: first and last token, and all digits.

    The last seven digits must be a known number's; groups before them belong
    to it as far as they agree with it, but for leading zeros.
    """
    numbers: dict[str, set[str]] = {}
    for kind, a, b in known:
        if kind in ("phone", "card"):
            whole = "".join(c for c in text[a:b] if c in "0123456789")
            numbers.setdefault(whole[-7:], set()).add(whole)
    if not numbers:
        return []
    digits = ["" if f or text[a:b].strip("0123456789()+-./") else re.sub("[^0-9]", "", text[a:b]) for (a, b), f in zip(tokens, fixed.tolist())]

    def before(i: int) -> str:
        """The digits just before token ``i``, if only signs are between."""
        return digits[i - 1] if i and tokens[i][0] - tokens[i - 1][1] <= 4 and not text[tokens[i - 1][1]:tokens[i][0]].strip(" \n\t().+-/") else ""

    found = []
    for last, joined in enumerate(digits):
        first = last
        while joined and len(joined) < 7 and (more := before(first)):
            first, joined = first - 1, more + joined
        if wholes := numbers.get(joined[-7:]):
            while (more := before(first)) and any(len(more + joined) <= len(w) + 2 and w.endswith((more + joined).lstrip("0")) for w in wholes):
                first, joined = first - 1, more + joined
            if first < last:
                found.append((first, last, joined))
    return found


def _message(belief: np.ndarray, pull: float) -> np.ndarray:
    """What a link tells its other end: log sum over labels, where equal labels gain ``pull``."""
    belief = belief - belief.max(-1, keepdims=True)
    each = np.exp(belief)
    out = np.log(each.sum(-1, keepdims=True) + (np.exp(pull) - 1) * each)
    return out - out.max(-1, keepdims=True)


def field_spans(text: str, known: list[Span], potentials: Mapping[str, tuple[float, ...]]) -> list[Span]:
    """Further mentions of the personal data in ``known``.

    The labels are "none" and the kinds.  A token inside a known span has its
    kind.  Others start from how often tokens of their shape belong to each
    kind, but never likelier of a kind than not, so that a new span always
    needs a linked token to speak for it.  The name part of an address links
    to its repeats unless it is a plain word or number, as in support@...: that
    stands in texts for many other reasons.
    """
    if not known:
        return []
    names = {text[a:text.index("@", a)].lower() for kind, a, _ in known if kind == "email"}
    names = {n for n in names if not n.isalpha() and any(map(str.isalpha, n))}
    tokens = [(a, b) for a, b in _tokens(text) if any(c in "0123456789@" for c in text[a:b]) or text[a:b].lower() in names]
    unary = np.zeros((len(tokens), len(KINDS) + 1))
    fixed = np.zeros(len(tokens), bool)
    spans, at = sorted((a, b, KINDS.index(kind) + 1) for kind, a, b in known), 0
    for i, (a, b) in enumerate(tokens):
        while at < len(spans) - 1 and spans[at][1] <= a:
            at += 1
        if spans[at][0] < b and a < spans[at][1]:
            unary[i, spans[at][2]] = 10
            fixed[i] = True
        else:
            unary[i, 1:] = _odds(text[a:b], potentials)
    # A whole phone number speaks through its last token, where its last digits are.
    keys = [_keys(text[a:b], names) for a, b in tokens]
    starts = [a for a, _ in tokens]
    for a, b, _ in spans:
        last = bisect_left(starts, b) - 1
        if last >= 0 and starts[last] >= a and keys[last] is None:
            keys[last] = _keys(text[a:b], names)
    # All groups of a repeated number share its link, and start from the odds of the number in one word.
    for first, last, joined in _groups(text, tokens, fixed, known):
        keys[first:last + 1] = [joined[-7:]] * (last + 1 - first)
        unary[first:last + 1, 1:] = _odds(joined, potentials)
    number: dict[str | None, int] = {}
    alike = np.array([number.setdefault(k if k is not None else f"\0{i}", len(number)) for i, k in enumerate(keys)], np.int64)
    near = np.array([tokens[i + 1][0] - tokens[i][1] <= 2 for i in range(len(tokens) - 1)], bool)[:, None]

    # Tokens that are alike meet in one hub each, so messages grow with the tokens and not with their pairs.
    # Where some of them are known, only these speak: many repeats must not outvote what is certain.
    certain = np.zeros(len(number), bool)
    certain[alike[fixed]] = True
    speaks = (fixed | ~certain[alike])[:, None]
    from_hub, from_left, from_right = np.zeros_like(unary), np.zeros_like(unary), np.zeros_like(unary)
    for _ in range(_SWEEPS):
        to_hub = _message(unary + from_left + from_right, _ALIKE) * speaks
        hubs = np.zeros((len(number), unary.shape[1]))
        np.add.at(hubs, alike, to_hub)
        from_hub = _message(hubs[alike] - to_hub, _ALIKE)
        right = _message((unary + from_hub + from_left)[:-1], _NEAR) * near
        left = _message((unary + from_hub + from_right)[1:], _NEAR) * near
        from_left[1:], from_right[:-1] = right, left
    labels = (unary + from_hub + from_left + from_right).argmax(1)

    found: list[list[int]] = []
    for i in np.flatnonzero((labels > 0) & ~fixed).tolist():
        a, b = tokens[i]
        if found and found[-1][0] == labels[i] and found[-1][3] == i - 1 and near[i - 1, 0]:
            found[-1][2:] = [b, i]
        else:
            found.append([int(labels[i]), a, b, i])
    return [(KINDS[k - 1], a, b) for k, a, b, _ in found]


def learn_potentials(docs: DataFrame, text: str = "text") -> dict[str, tuple[float, ...]]:
    """Log odds of each kind against "none" for all token shapes, over all documents that have personal data."""
    def run(batches):
        for batch in slices(batches, "text"):
            seen = Counter()
            for t in batch.column("text").to_pylist():
                if known := pattern_spans(t):
                    spans, at = sorted((a, b, kind) for kind, a, b in known), 0
                    for a, b in _tokens(t):
                        while at < len(spans) - 1 and spans[at][1] <= a:
                            at += 1
                        if any(c in "0123456789@" for c in t[a:b]):
                            kind = spans[at][2] if spans[at][0] < b and a < spans[at][1] else "none"
                            seen[shape(t[a:b]), kind] += 1
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in seen], pa.string()) for i in (0, 1)] + [pa.array(seen.values(), pa.int64())], names=["shape", "kind", "n"])

    counts = docs.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(run, "shape string, kind string, n bigint")
    kinds = counts.groupBy("shape").agg(*(F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(k) for k in ("none", *KINDS)))
    return {r["shape"]: tuple(float(np.log((r[k] + 0.1) / (r["none"] + 1))) for k in KINDS) for r in kinds.collect()}  # under 1,000 shapes


def _order(span: Span) -> tuple[int, int, int]:
    return KINDS.index(span[0]), span[1], span[2]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind, a, b in sorted(spans, key=_order))


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first counts."""
    out, at = [], 0
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += [text[at:a], f"<{kind}>"]
        at = max(at, b)
    return "".join([*out, text[at:]])


def find(docs: DataFrame, text: str = "text", keep=None, redact: bool = False) -> DataFrame:
    """Documents with counts of well-formed personal data, their digest, and all spans found.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the pattern
    matches and ``base_sha256`` digests them; ``spans`` has these and what the
    random field adds, as kind:start:end in code points.  Texts are read
    whole, a null text as an empty one.  With ``redact`` the spans are also
    replaced in the text itself, and a null text stays null.  Repeated rows
    are handled each for itself, and an empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_potentials(docs, text))  # under 1,000 shapes

    def run(texts: pa.Array):
        base = [pattern_spans(t) for t in texts.to_pylist()]
        every = [known + field_spans(t.as_py(), known, shared.value) if known else [] for t, known in zip(texts, base)]
        counts = [[sum(s[0] == k for s in known) for known in base] for k in KINDS]
        digests = [hashlib.sha256(_written(known).encode()).hexdigest() for known in base]
        changed = [[redacted(t.as_py(), spans) if spans else t.as_py() for t, spans in zip(texts, every)]] if redact else []
        return [*counts, digests, [_written(s) for s in every], *changed]

    fields = [*((f"n_{k}", "bigint") for k in KINDS), ("base_sha256", "string"), ("spans", "string")]
    if not redact:
        return map_texts(docs, run, fields, text, keep)
    flagged = docs.withColumn("__null", F.col(text).isNull())
    keep = [c for c in (keep or docs.columns) if c != text]
    found = map_texts(flagged, run, [*fields, (text, "string")], text, [*keep, "__null"])
    return found.withColumn(text, F.when(~F.col("__null"), F.col(text))).drop("__null")
