"""Short codes for vectors: each part of a vector becomes the number of its nearest codebook entry.

The codebooks come from Lloyd's algorithm on whole numbers, so every run gives
the same codes.  In each round a task puts its vectors' parts and the entries
into two trees.  The distance between two nodes' boxes bounds that of all
parts and entries in them, so most combinations are ruled out together.  Where
one entry is left for a node, the node's cached sum goes to it as a whole.
Only what stays uncertain down to the leaves is compared one by one.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.tables import written
from tarmac.llm.vector_search import usable

#: Components beyond this count as this, so that squared distances fit 64 bits.
LARGEST = 2**26
#: Parts in a leaf of their tree, about.
_LEAF = 64


@dataclass
class Tree:
    """Points in tree order.  Node ``i`` of level ``l`` holds the points from ``starts[l][i]`` up to ``starts[l][i + 1]``."""

    order: np.ndarray
    starts: list[np.ndarray]
    low: list[np.ndarray]
    high: list[np.ndarray]


def tree(points: np.ndarray, leaf: int) -> Tree:
    """Halve the points along their widest component, again and again, until at most ``leaf`` are left in a node."""
    n = len(points)
    order, starts, low, high = np.arange(n), [np.array([0, n])], [], []
    while True:
        at = starts[-1]
        inside = points[order]
        low.append(np.minimum.reduceat(inside, at[:-1]))
        high.append(np.maximum.reduceat(inside, at[:-1]))
        if np.diff(at).max() <= leaf:
            return Tree(order, starts, low, high)
        node = np.repeat(np.arange(len(at) - 1), np.diff(at))
        widest = (high[-1] - low[-1]).argmax(1)
        order = order[np.lexsort((inside[np.arange(n), widest[node]], node))]
        # A node of one point is carried down as it is.
        starts.append(np.unique(np.concatenate([at, at[:-1] + (np.diff(at) + 1) // 2])))


def _children(parent: np.ndarray, child: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First child and number of children of each node of a level."""
    first = np.searchsorted(child, parent)
    return first[:-1], np.diff(first)


def _expand(first: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(which, value)``: the numbers from ``first[which]`` on, ``n[which]`` of them."""
    which = np.repeat(np.arange(len(n)), n)
    return which, first[which] + np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)


def assign(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Nearest entry of each point (ties: the first), the sum and number of points of each entry, and the comparisons made."""
    ours, theirs = tree(points, _LEAF), tree(entries, 1)
    inside = points[ours.order]
    running = np.concatenate([np.zeros_like(points[:1]), inside.cumsum(0)])  # the sum of a node is a difference of two of these
    nearest = np.zeros(len(points), np.int64)  # in tree order
    sums, counts = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    p = e = np.zeros(1, np.int64)  # pairs of a node of each tree
    reach = np.full(1, np.iinfo(np.int64).max)  # for each of our nodes: no point in it is farther from its nearest entry
    down = over = 0
    while True:
        a, b = ours.low[down][p], ours.high[down][p]
        c, d = theirs.low[over][e], theirs.high[over][e]
        least = (np.maximum(np.maximum(c - b, a - d), 0) ** 2).sum(1)
        np.minimum.at(reach, p, (np.maximum(d - a, b - c) ** 2).sum(1))
        stay = least <= reach[p]
        p, e = p[stay], e[stay]
        starts, last = ours.starts[down], over == len(theirs.starts) - 1
        if last:
            # A node with one entry left goes to it whole.
            sure = np.bincount(p, minlength=len(reach))[p] == 1
            node, entry = p[sure], theirs.order[e[sure]]
            which, at = _expand(starts[node], np.diff(starts)[node])
            nearest[at] = entry[which]
            np.add.at(sums, entry, running[starts[node + 1]] - running[starts[node]])
            np.add.at(counts, entry, np.diff(starts)[node])
            p, e = p[~sure], e[~sure]
        if not len(p) or last and down == len(ours.starts) - 1:
            break
        if down < len(ours.starts) - 1:
            first, n = _children(starts, ours.starts[down + 1])
            reach = np.repeat(reach, n)
            which, p = _expand(first[p], n[p])
            e = e[which]
            down += 1
        if not last:
            first, n = _children(theirs.starts[over], theirs.starts[over + 1])
            which, e = _expand(first[e], n[e])
            p = p[which]
            over += 1
    made = 0
    if len(p):
        # Whole numbers below 2**53 are exact as floating-point numbers, and multiply faster.
        small = 4 * points.shape[1] * max(np.abs(points).max(), np.abs(entries).max()) ** 2 < 2**53
        left, book = (x.astype(np.float64 if small else np.int64) for x in (inside, entries))
        norms = (book**2).sum(1)
        unsure = np.zeros(len(points), bool)
        order = np.lexsort((theirs.order[e], p))
        p, entry = p[order], theirs.order[e[order]]
        cuts = np.flatnonzero(np.diff(p, prepend=-1, append=-1)).tolist()
        for x, y in zip(cuts, cuts[1:]):
            start, end, candidates = starts[p[x]], starts[p[x] + 1], entry[x:y]
            far = norms[candidates] - 2 * (left[start:end] @ book[candidates].T)
            made += far.size
            nearest[start:end] = candidates[far.argmin(1)]
            unsure[start:end] = True
        at = np.flatnonzero(unsure)
        at = at[np.argsort(nearest[at], kind="stable")]
        first = np.flatnonzero(np.diff(nearest[at], prepend=-1))
        sums[nearest[at[first]]] += np.add.reduceat(inside[at], first)
        counts += np.bincount(nearest[at], minlength=len(entries))
    out = np.empty_like(nearest)
    out[ours.order] = nearest
    return out, sums, counts, made


def _parts(column: pa.Array, width: int, parts: int) -> np.ndarray:
    """The vectors cut into equal parts: part, vector, component."""
    starts, flat = column.offsets.to_numpy().astype(np.int64), column.flatten().to_numpy()
    out = np.zeros((len(column), parts * width), np.int64)
    which, at = _expand(np.zeros(len(column), np.int64), np.diff(starts))
    out[which, at] = flat
    return np.ascontiguousarray(out.reshape(len(column), parts, width).swapaxes(0, 1))


def learn(vectors: DataFrame, vector: str, first: DataFrame, parts: int, rounds: int) -> np.ndarray:
    """Codebooks (part, entry, component) after so many rounds over all whole-number vectors, starting from ``first``."""
    start = first.select(vector).toArrow().column(0).combine_chunks()  # as many rows as a codebook has entries
    longest = vectors.agg(F.max(F.size(vector))).first()[0] or 0
    width = -(-longest // parts)
    books = _parts(start, width, parts)
    if not books.size:
        return books
    for _ in range(rounds):
        shared = vectors.sparkSession.sparkContext.broadcast(books)

        def run(batches):
            sums, counts = np.zeros_like(shared.value), np.zeros(shared.value.shape[:2], np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, points in enumerate(_parts(batch.column(0), width, parts)):
                        _, s, n, _ = assign(points, shared.value[part])
                        sums[part] += s
                        counts[part] += n
            part, entry = np.nonzero(counts)
            made = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, sums[part, entry].ravel())
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), made], names=["part", "entry", "n", "total"])

        each = vectors.select(vector).mapInArrow(run, "part bigint, entry bigint, n bigint, total array<bigint>")
        added = each.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("total")[i]) for i in range(width))).alias("total"))
        found = added.toArrow().combine_chunks()  # one row for each entry
        if found.num_rows:
            part, entry, n = (found.column(c).to_numpy() for c in ("part", "entry", "n"))
            total = found.column("total").combine_chunks().flatten().to_numpy().reshape(-1, width)
            books = books.copy()
            books[part, entry] = total // n[:, None]
        shared.unpersist()
    return books


def encode(rows: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
           parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """``(codes, codebooks)``: all columns but the vector, with ``code``, ``error`` and ``label_error``.

    A component x counts as floor(``scale`` * x), at most ``LARGEST`` either
    way.  The codebooks begin as the vectors with the smallest ids.  ``code``
    has two hex digits for each part; ``error`` is the squared distance to
    what the code stands for, and ``label_error`` its sum over all rows with
    the same label, nulls together.  Rows whose vector is null or holds null or
    non-finite components are left out.  Shorter vectors count as filled up
    with zeros.  Repeated rows are rows of their own.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has two hex digits, so a codebook has 1 to 256 entries")
    whole = F.transform(F.col(f"`{vector}`"), lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("bigint"))
    keep = [c for c in rows.columns if c.lower() not in {vector.lower(), "code", "error", "label_error"}]
    kept = written(rows.where(usable(F.col(f"`{vector}`"))).select(*(F.col(f"`{c}`") for c in keep), whole.alias("__whole")), "whole_vectors")
    first = kept.orderBy(F.col(f"`{vec_id}`").asc_nulls_last(), "__whole").limit(entries)
    books = learn(kept, "__whole", first, parts, rounds)
    shared = rows.sparkSession.sparkContext.broadcast(books)  # parts * entries rows

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            codes, error = [], np.zeros(batch.num_rows, np.int64)
            for points, book in zip(_parts(batch.column(batch.num_columns - 1), shared.value.shape[2], parts), shared.value):
                nearest = assign(points, book)[0]
                codes.append(nearest.astype(np.uint8))
                error += ((points - book[nearest]) ** 2).sum(1)
            text = np.stack(codes, 1).tobytes().hex()
            code = [text[i:i + 2 * parts] for i in range(0, len(text), 2 * parts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(code, pa.string()), pa.array(error)], names=[*batch.schema.names[:-1], "code", "error"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields[:-1])
    coded = written(kept.mapInArrow(run, f"{fields}, code string, error bigint"), "codes")
    sums = coded.groupBy(F.col(f"`{label}`").alias("__label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col(f"`{label}`").eqNullSafe(F.col("__label"))).drop("__label"), books


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components by part, entry and place, as decimal numbers with commas between."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
