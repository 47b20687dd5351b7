"""Packing documents into token sequences of one length, with as few sequences as can be.

Only how many pieces there are of each length matters to a packing, and there
are at most as many lengths as a sequence has tokens.  So the plan is made
from that table of counts, whose size does not depend on the number of
documents, and the documents then look up their places in it:

1. Martello and Toth's dominance rules fix groups of pieces that no other
   content of a sequence could improve on, and take them out of the problem.
2. What is left is packed best-fit, from the longest pieces to the shortest.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.chunks import encode_texts, special_strings
from tarmac.llm.tables import slices, written

_PIECES = "doc_id bigint, piece int, start bigint, length int, ids_crc32 bigint"
_PIECES_ARROW = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int32()), ("ids_crc32", pa.int64())])


def _plain(texts: pa.Array, special: tuple[str, ...]) -> pa.Array:
    """Lower case, spaces only, and a space after each run of letters, so that fewer words differ.

    The vocabulary reads texts the same way with and without these changes.  A
    text stays as it is if it has a special string or would get one.
    """
    low = pc.replace_substring_regex(pc.ascii_lower(texts), r"[\t-\r]", " ")
    apart = pc.replace_substring_regex(low, r"([a-z])([!-/:-@\[-`{-~])", r"\1 \2")
    for s in special:
        apart = pc.if_else(pc.match_substring(low, s), texts, apart)
    return apart


def cut_pieces(docs: DataFrame, path: str, capacity: int, doc_id: str = "doc_id", text: str = "text", end: int = 0) -> DataFrame:
    """The documents' ids, each followed by ``end``, as pieces of at most ``capacity`` tokens.

    ``path`` is a vocabulary that ignores case and drops white space.  Only a document longer
    than ``capacity`` is cut.  A null text is an empty one, which is the
    closing id alone.
    """
    special = special_strings(path)

    def run(batches):
        for batch in slices(batches, "text"):
            ids, starts = encode_texts(_plain(batch.column("text"), special), path, spaces=False)
            rows = []
            for doc, a, b in zip(batch.column("doc_id").to_pylist(), starts.tolist(), starts[1:].tolist()):
                own = np.append(ids[a:b], np.uint32(end)).astype("<u4")
                for piece, s in enumerate(range(0, len(own), capacity)):
                    part = own[s:s + capacity]
                    rows.append((doc, piece, s, len(part), zlib.crc32(part.tobytes())))
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _PIECES_ARROW)], schema=_PIECES_ARROW)

    source = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    return source.mapInArrow(run, _PIECES)


class Plan:
    """Places for ``counts[length]`` pieces of each length.

    ``runs`` holds rows (length, first, sequence, count, offset): the pieces
    of that length numbered ``first`` and up go, one each, into ``count``
    sequences from ``sequence`` on, at ``offset``.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.left = {s: n for s, n in counts.items() if n}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self.fixed = 0
        self._dominance()
        self._best_fit()

    def _put(self, length: int, sequence: int, count: int, offset: int) -> None:
        self.runs.append((length, self.used[length], sequence, count, offset))
        self.used[length] += count
        self.left[length] -= count
        if not self.left[length]:
            del self.left[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def _fix(self, group: list[int]) -> None:
        """Close as many sequences with exactly these pieces as there are pieces for."""
        count = min(self.left[s] // group.count(s) for s in group)
        offset = 0
        for s in group:
            self._put(s, self.sequences, count, offset)
            offset += s
        self.sequences += count
        self.fixed += count

    def _dominance(self) -> None:
        changed = True
        while changed:
            changed = False
            for j in reversed(self.lengths.copy()):
                while j in self.left and (group := self._dominating(j)):
                    self._fix(group)
                    changed = True

    def _largest(self, room: int, taken: list[int]) -> int:
        """The longest piece besides those taken that fits into the room, or 0."""
        i = bisect_right(self.lengths, room) - 1
        while i >= 0 and self.left[self.lengths[i]] <= taken.count(self.lengths[i]):
            i -= 1
        return self.lengths[i] if i >= 0 else 0

    def _dominating(self, j: int) -> list[int] | None:
        """A group with ``j`` that dominates every other feasible group with ``j``, or None.

        A group dominates another if the other's pieces can be swapped for
        its own, each own piece being at least as long as those it replaces.
        """
        room = self.capacity - j
        k = self._largest(room, [j])
        if not k:
            return [j]
        if k == room:
            return [j, k]
        least = []  # the shortest three besides j
        for s in self.lengths[:4]:
            least += [s] * min(3, self.left[s] - (s == j))
        if len(least) < 2 or least[0] + least[1] > room:
            return [j, k]  # one more piece at most, and k is the longest
        if len(least) > 2 and sum(least[:3]) <= room:
            return None
        # Two more pieces at most: {k, b} dominates if b is as long as the shorter of any pair can be.
        b = self._largest(room - k, [j, k])
        shorter = 0
        for s in reversed(self.lengths[:bisect_right(self.lengths, room // 2)]):
            own = self.left[s] - (s == j)
            i = bisect_right(self.lengths, s)
            longer = next((x for x in self.lengths[i:i + 2] if self.left[x] > (x == j)), room)
            if own >= 2 or own == 1 and s + longer <= room:
                shorter = s
                break
        return [j, k, b] if b and b >= shorter else None

    def _best_fit(self) -> None:
        free: dict[int, list[tuple[int, int]]] = {}  # room -> runs of open sequences (first, count)
        rooms: list[int] = []

        def opened(room: int, first: int, count: int) -> None:
            if room and count:
                if room not in free:
                    free[room] = []
                    insort(rooms, room)
                free[room].append((first, count))

        for s in reversed(self.lengths.copy()):
            while n := self.left.get(s, 0):
                i = bisect_left(rooms, s)
                if i < len(rooms):
                    room = rooms[i]
                    first, count = free[room].pop()
                    if not free[room]:
                        del free[room]
                        rooms.pop(i)
                else:
                    room, first, count = self.capacity, self.sequences, -(-n // (self.capacity // s))
                    self.sequences += count
                each = room // s
                full = min(count, n // each)
                for layer in range(each if full else 0):
                    self._put(s, first, full, self.capacity - room + layer * s)
                opened(room - each * s, first, full)
                rest = min(n - full * each, each) if full < count else 0
                for layer in range(rest):
                    self._put(s, first + full, 1, self.capacity - room + layer * s)
                if rest:
                    opened(room - rest * s, first + full, 1)
                opened(room, first + full + (rest > 0), count - full - (rest > 0))


#: Pieces of one length that one window partition numbers, about.
_NUMBERED = 50_000


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, packed as few sequences as the plan finds.

    ``pieces`` has the columns of ``cut_pieces`` and is read more than once,
    so pass a written table.  Rows that are equal in every column may swap
    places.  An empty table gives an empty result.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    plan = Plan(counts, capacity)
    runs = np.array(sorted(plan.runs) or np.zeros((0, 5)), np.int64)
    keys = runs[:, 0] << 44 | runs[:, 1]
    # The pieces of one length are numbered in parts, each part from where the one before it ends.
    parts = max([1, *(-(-n // _NUMBERED) for n in counts.values())])
    split = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = split.groupBy("length", "part").agg(F.count("*").alias("n")).select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    numbered = split.withColumn("at", F.row_number().over(inside) - 1).join(first, ["length", "part"])
    numbered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("at")).alias("at"))
    shared = pieces.sparkSession.sparkContext.broadcast((keys, runs))

    def place(batches):
        keys, runs = shared.value
        for batch in batches:
            at = batch.column("at").to_numpy()
            run = runs[np.searchsorted(keys, batch.column("length").to_numpy().astype(np.int64) << 44 | at, "right") - 1]
            made = [pa.array(run[:, 2] + at - run[:, 1], pa.int64()), pa.array(run[:, 4], pa.int64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return numbered.mapInArrow(place, f"{_PIECES}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, path: str, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents as pieces with their places in sequences of at most ``capacity`` tokens."""
    return pack(written(cut_pieces(docs, path, capacity, doc_id, text), "pieces"), capacity)
