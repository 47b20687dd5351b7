"""Near-duplicate documents: all pairs with a high Jaccard similarity of word n-grams.

Signatures follow PartEnum.  Sets of nearly equal size that are similar enough
differ in at most k shingles.  The shingles' domain is cut into more than k
parts by a hash, so such sets agree on the whole of at least one part: what a
set holds in one part is one of its signatures.  Documents that share a
signature are compared exactly, in blocks of bounded size, and the links found
are joined into groups.

Copies are one set from the start, so they cost one row each, however many
there are.
"""

from __future__ import annotations

import math
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.chunks import split
from tarmac.llm.components import components
from tarmac.llm.tables import map_texts, slices, written

#: Shingles and documents compared with each other in one task, about.
_BLOCK_SHINGLES, _BLOCK_SETS = 1_000_000, 1_000


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64 bits that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, starts)``: the distinct shingles of each text as sorted 64-bit hashes.

    A shingle is ``size`` words after A-Z became lower case.  A text with
    fewer words has all of them as one shingle, and one without words has none.
    """
    codes, starts, words = split(pc.replace_substring_regex(pc.ascii_lower(texts), r"[\t-\r]", " "), spaces=False)
    real = np.fromiter(map(bool, words), bool, len(words))[codes]
    starts = np.concatenate([[0], np.cumsum(real)])[starts]
    word = np.fromiter((xxhash.xxh3_64_intdigest(w.encode()) for w in words), np.uint64, len(words))[codes[real]]
    lengths = np.diff(starts)
    owner = np.repeat(np.arange(len(texts)), lengths)
    rest = starts[1:][owner] - np.arange(len(word))  # words from here to the end of the text
    key = np.zeros(len(word), np.uint64)
    padded = np.concatenate([word, np.zeros(size, np.uint64)])
    for k in range(size):
        key = np.where(rest > k, _mix(key + padded[k:k + len(word)] + np.uint64(k + 1)), key)
    keep = (rest >= size) | ((lengths[owner] < size) & (rest == lengths[owner]))
    key, owner = key[keep], owner[keep]
    order = np.lexsort((key, owner))
    key, owner = key[order], owner[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    return key[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


@lru_cache
def _bands(percent: int) -> np.ndarray:
    """Least sizes of the bands; a set's possible partners lie in its own band or a neighbouring one."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent)))
    return np.array(edges, np.int64)


@lru_cache
def _cuts(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """For each band, by how many shingles two similar sets can differ, and into how many parts the domain is cut.

    One part more than the differences would do if a set had shingles in
    every part.  The rest makes up for parts that are empty by chance.
    """
    edges = _bands(percent)
    differ = 2 * (edges[1:] - 1) * (100 - percent) // (100 + percent)
    parts = []
    for least, most in zip([1, *edges.tolist()], differ.tolist()):
        n = most + 3
        while n < 64 * least:
            empty = n * math.exp(-least / n)
            want = most + 3 + math.ceil(empty + 3 * math.sqrt(empty))
            if want <= n:
                break
            n = want
        parts.append(n)
    return differ, np.array(parts, np.int64)


def _sums(values: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct groups in order, and the sums of their values modulo 2**64."""
    order = np.argsort(groups, kind="stable")
    groups = groups[order]
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, np.int64)
    return groups[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


def signatures(keys: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """``(owners, signatures)`` of the sets; two different sets similar by ``percent`` share one at least.

    Sets so small that only equal ones can be similar have none.  Below 60 %
    the signatures would say too little about a set.
    """
    if not 60 <= percent <= 100:
        raise ValueError(f"similarity must be from 60 to 100 %, not {percent}")
    edges, sizes = _bands(percent), np.diff(starts)
    own = np.searchsorted(edges, sizes, "right") - 1
    owners, found = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for step in (0, 1):  # under its own band, and under the next for larger partners
        band = own + step
        differ, parts = (x[band] for x in _cuts(percent))
        todo = (differ > 0) & (sizes > 0)
        # Two sets can miss each other only if neither has shingles in more parts than they differ in.
        # Such sets are cut once more in another way, until they do not.
        for turn in count():
            if not todo.any():
                break
            owner = np.repeat(np.arange(len(sizes)), sizes)
            chosen = todo[owner]
            owner, value = owner[chosen], _mix(keys[chosen] + np.uint64(turn + 1))
            begin = np.cumsum(parts) - parts
            part, total = _sums(_mix(value), begin[owner] + ((value >> np.uint64(11)) % parts[owner].astype(np.uint64)).astype(np.int64))
            holder = np.searchsorted(begin, part, "right") - 1
            salt = _mix((band[holder] * 64 + turn).astype(np.uint64) << np.uint64(32) | (part - begin[holder]).astype(np.uint64))
            owners.append(holder)
            found.append(_mix(total + salt))
            todo = todo & (np.bincount(holder, minlength=len(sizes)) <= np.minimum(differ, sizes * (100 - percent) // percent))
    return np.concatenate(owners), np.concatenate(found)


def set_ids(keys: np.ndarray, starts: np.ndarray) -> pa.Array:
    """A 64-bit id for each set, equal for equal sets; null for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_mix(keys + np.uint64(0x5E7)), dtype=np.uint64)])
    ids = _mix(sums[starts[1:]] - sums[starts[:-1]] + np.diff(starts).astype(np.uint64)).view(np.int64)
    return pa.array(ids, mask=np.diff(starts) == 0)


def _linked(size: int, percent: int):
    """Groups of similar sets within one block of documents."""
    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        texts = group.column("__text").chunk(0) if group.num_rows else pa.array([], pa.string())
        keys, starts = shingle_sets(texts, size)
        nodes = set_ids(keys, starts).to_numpy(zero_copy_only=False)
        # Rows found by a repeated document id may hold another text; copies are needed once.
        wanted = np.flatnonzero(nodes == group.column("node").to_numpy())
        wanted = wanted[np.unique(nodes[wanted], return_index=True)[1]]
        sizes = np.diff(starts)[wanted]
        begins = np.cumsum(sizes) - sizes
        _, codes = np.unique(np.concatenate([keys[starts[i]:starts[i + 1]] for i in wanted.tolist()] or [keys[:0]]), return_inverse=True)
        root = np.arange(len(wanted))
        mark = np.zeros(len(codes) + 1, np.int32)
        for i in range(len(wanted) - 1):
            own = codes[begins[i]:begins[i] + sizes[i]]
            mark[own] = 1
            common = np.add.reduceat(mark[codes[begins[i + 1]:]], begins[i + 1:] - begins[i + 1])
            mark[own] = 0
            near = i + 1 + np.flatnonzero(100 * common >= percent * (sizes[i] + sizes[i + 1:] - common))
            if len(near):
                joined = np.unique(root[np.append(near, i)])
                root[np.isin(root, joined)] = joined[0]
        other = np.flatnonzero(root != np.arange(len(root)))
        return pa.table({"a": pa.array(nodes[wanted][other].astype(np.int64)), "b": pa.array(nodes[wanted][root[other]].astype(np.int64))})

    return run


def _signed(size: int, percent: int):
    """Signatures of each text under its set's id."""
    def run(batches):
        last = None
        for batch in slices(batches, "__text"):
            # Repeated rows come one after the other, and one of them is enough.
            nodes = batch.column("node").to_numpy()
            new = np.concatenate([[nodes[0] != last], nodes[1:] != nodes[:-1]])
            last = nodes[-1]
            if not new.any():
                continue
            owners, found = signatures(*shingle_sets(batch.column("__text").filter(pa.array(new)), size), percent)
            yield pa.RecordBatch.from_arrays([pa.array(nodes[new][owners]), pa.array(found.view(np.int64))], names=["node", "signature"])

    return run


def _texts_of(source: DataFrame, chosen: DataFrame) -> DataFrame:
    """``chosen`` with the texts of its members, which are named by document id and content."""
    same = F.col("doc_id").eqNullSafe(F.col("member.doc_id")) & (F.col("content") == F.col("member.content"))
    return chosen.join(source, same).drop("member", "doc_id", "content")


def near_duplicates(docs: DataFrame, percent: int = 90, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``set_id``, ``group_id`` and ``component_id``.

    Two documents link when the intersection of their shingle sets is at
    least ``percent`` % of the union.  ``component_id`` is the smallest
    document id that links reach, ``group_id`` names the group itself.
    Documents without words link with nothing; their set and group are null.
    Repeated ids are allowed, and each row goes by its own text.  Shingles and
    sets are compared by 64-bit hashes.
    """
    def profile(texts: pa.Array):
        keys, starts = shingle_sets(texts, size)
        return np.diff(starts), set_ids(keys, starts)

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("__text")).withColumn("content", F.xxhash64("__text"))
    rows = written(map_texts(source, profile, [("n_shingles", "bigint"), ("set_id", "bigint")], "__text", ["doc_id", "content"]), "shingles")

    # One document stands for all that have its set.
    sets = rows.where("set_id is not null").groupBy(F.col("set_id").alias("node")).agg(
        F.min(F.struct("doc_id", "content")).alias("member"), F.min("doc_id").alias("least"), F.first("n_shingles").alias("n")
    )
    signed = _texts_of(source, sets.select("node", "member")).mapInArrow(_signed(size, percent), "node bigint, signature bigint")
    # All sets that share a signature meet under the smallest of them.
    together = Window.partitionBy("signature")
    met = signed.select("node", F.min("node").over(together).alias("first"), F.max("node").over(together).alias("last"))
    met = written(met.where("first != last").select("node", "first").distinct(), "met")

    # Each meeting is compared in blocks.  A large one is cut by a hash, and each pair of its parts is a block.
    members = met.join(sets.select("node", "member", "n"), "node")
    weight = F.col("n") / _BLOCK_SHINGLES + F.lit(1 / _BLOCK_SETS)
    parts = members.groupBy("first").agg(F.ceil(F.sum(weight)).cast("int").alias("parts"))
    members = members.join(parts, "first").withColumn("own", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    blocks = members.select(
        "node", "first", "member",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, "own").alias("low"), F.greatest(x, "own").alias("high")))).alias("block"),
    )
    links = _texts_of(source, blocks).groupBy("first", "block").applyInArrow(_linked(size, percent), "a bigint, b bigint")

    groups = sets.select("node", "least").join(components(links), "node", "left").withColumn("group_id", F.coalesce("root", "node"))
    named = groups.groupBy("group_id").agg(F.min("least").alias("component_id"))
    named = groups.join(named, "group_id").select(F.col("node").alias("set_id"), "group_id", "component_id")
    return rows.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left").select(
        F.col("doc_id").alias(doc_id), "n_shingles", "set_id", "group_id", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def one_of_each(docs: DataFrame, percent: int = 90, size: int = 3, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest id stays.

    Documents without words all stay.
    """
    found = near_duplicates(docs, percent, size, doc_id, text).where("set_id is not null")
    stays = found.groupBy("group_id").agg(F.min(F.struct(F.col(doc_id).alias("__id"), F.col("set_id").alias("__set"))).alias("stays")).select("stays.*")

    def own_set(texts: pa.Array):
        return [set_ids(*shingle_sets(texts, size))]

    rows = map_texts(docs, own_set, [("__own", "bigint")], text)
    same = F.col(f"`{doc_id}`").eqNullSafe(F.col("__id")) & (F.col("__own") == F.col("__set"))
    kept = rows.where("__own is not null").join(stays, same, "left_semi").dropDuplicates([doc_id, "__own"])
    return kept.unionByName(rows.where("__own is null")).select(*docs.columns)
