"""Encoding through a table of distinct words, and decoding through a table of pieces.

1. Tasks split the texts into words.  The word list of each block of texts is
   dealt out by a hash of the word, so that equal words of all blocks meet in
   one task, which encodes each of them once.
2. A block of texts itself is kept as positions in its word list.
3. The ids meet the positions of their block and are put in the words' places.

What moves between tasks are word lists and positions, not a row for each
occurrence, so a frequent word costs no more than one entry per block.
The texts are read twice, for words and for positions, because that costs
less than keeping both on disk.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.llm.chunks import BYTE_CHARACTERS, ChunkIds, load, special_strings, split, take
from tarmac.llm.tables import slices

#: Text of a block.  The larger it is, the fewer words are listed by more than one block.
_BLOCK_BYTES = 8 << 20
_BLOCKS = "block bigint, bucket int, payload binary, buckets binary"
_ARROW = pa.schema([("block", pa.int64()), ("bucket", pa.int32()), ("payload", pa.binary()), ("buckets", pa.binary())])


def _pack(**columns) -> bytes:
    batch = pa.record_batch(columns)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, batch.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as writer:
        writer.write_batch(batch)
    return out.getvalue().to_pybytes()


def _unpack(payload: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(payload).read_next_batch()


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values))


def _split_blocks(buckets: int, special: tuple[str, ...], positions: bool):
    """For each block, its texts as positions in the word list, or the word list by buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        for number, batch in enumerate(slices(batches, "text", _BLOCK_BYTES)):
            codes, starts, chunks = split(batch.column("text"), True, special)
            order = np.argsort(-np.bincount(codes, minlength=len(chunks)), kind="stable")  # frequent words get small numbers
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            codes = rank[codes]
            chunks = [chunks[i] for i in order.tolist()]
            bucket = np.fromiter((zlib.crc32(c.encode()) % buckets for c in chunks), np.uint16, len(chunks))
            # Named by place and content, so that both readings of the texts name a block alike.
            name = xxhash.xxh3_64(codes.tobytes(), seed=part << 32 | number)
            name.update(bucket.tobytes())
            block = name.intdigest() >> 1
            if positions:
                docs = _pack(doc_id=batch.column("doc_id"), low=_lists((codes & 0xFFFF).astype(np.uint16), starts), high=_lists((codes >> 16).astype(np.uint16), starts))
                rows = [(block, -1, docs, _pack(bucket=pa.array(bucket)))]
            else:
                words = pa.array(chunks, pa.string())
                rows = [(block, b, _pack(word=words.take(pa.array(np.flatnonzero(bucket == b)))), None) for b in np.unique(bucket).tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _ARROW)], schema=_ARROW)

    return run


def _encode_words(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ChunkIds(path)  # this task's share of the word table
        for batch in batches:
            coded = []
            for payload in batch.column("payload").to_pylist():
                ids, lengths = table(_unpack(payload).column("word").to_pylist())
                ids = ids if len(ids) and ids.max() > 0xFFFF else ids.astype(np.uint16)
                coded.append(_pack(ids=_lists(ids, np.concatenate([[0], np.cumsum(lengths)]))))
            yield batch.set_column(2, "payload", pa.array(coded, pa.binary()))

    return run


def _assemble(group: pa.Table) -> pa.Table:
    rows = {r["bucket"]: r for r in group.to_pylist()}
    bucket = _unpack(rows[-1]["buckets"]).column("bucket").to_numpy() if -1 in rows else np.zeros(0, np.uint16)
    if rows.keys() != {-1, *np.unique(bucket).tolist()}:
        raise RuntimeError("the documents came in another order when they were read again; write them to a table first")
    docs = _unpack(rows[-1]["payload"])
    order, flat, lengths = [], [], []
    for b in np.unique(bucket).tolist():
        ids = _unpack(rows[b]["payload"]).column("ids")
        order.append(np.flatnonzero(bucket == b))
        flat.append(ids.values.to_numpy())
        lengths.append(np.diff(ids.offsets.to_numpy()))
    place = np.empty(len(bucket), np.int32)
    place[np.concatenate(order)] = np.arange(len(bucket), dtype=np.int32)
    lengths = np.concatenate(lengths).astype(np.int64)
    low, high = docs.column("low"), docs.column("high")
    codes = place[low.values.to_numpy().astype(np.int32) | high.values.to_numpy().astype(np.int32) << 16]
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])[low.offsets.to_numpy()]
    ids = take(np.concatenate(flat).astype("<u4"), lengths, codes).tobytes()
    return pa.table({
        "doc_id": docs.column("doc_id"),
        "n_tokens": pa.array(np.diff(ends), pa.int64()),
        "ids": pa.array([ids[4 * a:4 * b] for a, b in zip(ends.tolist(), ends[1:].tolist())], pa.binary()),
    })


def encode(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    ``path`` is a byte-level vocabulary for the tokenizers library, readable
    on every executor.  Special strings inside a text become their special
    tokens, as that library does it.  A null text is encoded as an empty one,
    which has no ids.  Document ids may be null or repeated: rows are never
    joined by them.

    ``docs`` is read twice and must give its rows in the same order each time,
    as a table read from files does.  If it does not, the job fails.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(2 * parts, 60_000)
    source = docs.select(F.col(f"`{doc_id}`").cast("bigint").alias("doc_id"), F.col(f"`{text}`").cast("string").alias("text"))
    special = special_strings(path)
    words = source.mapInArrow(_split_blocks(buckets, special, False), _BLOCKS)
    coded = words.repartition(parts, "bucket").mapInArrow(_encode_words(path), _BLOCKS)
    both = source.mapInArrow(_split_blocks(buckets, special, True), _BLOCKS).unionByName(coded)
    return both.groupBy("block").applyInArrow(_assemble, "doc_id bigint, n_tokens bigint, ids binary").withColumnRenamed("doc_id", doc_id)


def pieces(path: str) -> list[bytes]:
    """The bytes each id stands for, at the id's place in the list."""
    byte = {chr(c): b for b, c in BYTE_CHARACTERS.items()}
    special = set(special_strings(path))
    vocabulary = load(path).get_vocab(with_added_tokens=True)
    out = [b""] * (max(vocabulary.values()) + 1)
    for piece, i in vocabulary.items():
        out[i] = piece.encode() if piece in special else bytes(byte[c] for c in piece)
    return out


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text``, joined from the pieces that its ``ids`` name."""
    table = encoded.sparkSession.sparkContext.broadcast(pieces(path))  # as long as the vocabulary
    columns = [c for c in encoded.columns if c != "text"]
    schema = T.StructType([*encoded.select(*columns).schema.fields, T.StructField("text", T.StringType())])

    def run(batches):
        piece = table.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(piece, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace") for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])

    return encoded.select(*columns).mapInArrow(run, schema)
