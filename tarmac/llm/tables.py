"""What the text operators share: row-wise Arrow functions and written tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import new_subdir

#: Text handled at once inside a task.  A longer single text is still taken whole.
SLICE_BYTES = 4 << 20


def written(df: DataFrame, name: str) -> DataFrame:
    """The frame as a table under the shared work folder.

    Later steps read that one result, so a lost executor cannot bring
    different rows into two branches of a job.
    """
    path = new_subdir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], text: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that each holds about ``limit`` bytes of text; null texts become empty."""
    for batch in batches:
        if not batch.num_rows:
            continue
        at = batch.schema.get_field_index(text)
        batch = batch.set_column(at, text, pc.fill_null(batch.column(at), ""))
        ends = np.cumsum(pc.binary_length(batch.column(at)).to_numpy(zero_copy_only=False), dtype=np.int64)
        part = ends // limit
        cuts = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
            pa.default_memory_pool().release_unused()


def map_texts(df: DataFrame, fn: Callable[[pa.Array], Sequence], fields: Sequence[tuple[str, str]],
              text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with columns computed from its text column.

    ``fn`` takes the texts of a slice (never null) and returns one sequence
    for each of ``fields`` (name, type).  ``keep`` names the columns that are
    carried along, by default all of them.  An existing column with a new
    column's name is replaced.
    """
    new = {name.lower() for name, _ in fields}
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    source = df.select(*(F.col(f"`{c}`") for c in keep), F.col(f"`{text}`").cast("string").alias("__text"))
    added = T.StructType([T.StructField(n, T._parse_datatype_string(t)) for n, t in fields])
    schema = T.StructType([*source.schema.fields[:-1], *added.fields])
    arrow = [pa.field(n, _ARROW[t]) for n, t in fields]

    def run(batches):
        for batch in slices(batches, "__text"):
            made = fn(batch.column(batch.num_columns - 1))
            columns = [*batch.columns[:-1], *(x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(made, arrow))]
            yield pa.RecordBatch.from_arrays(columns, schema=pa.schema([*list(batch.schema)[:-1], *arrow]))

    return source.mapInArrow(run, schema)


_ARROW = {
    "string": pa.string(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(),
    "boolean": pa.bool_(), "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string()),
    "array<struct<start:bigint,length:bigint,period:bigint>>": pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")])),
}
