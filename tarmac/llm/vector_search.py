"""Exact nearest neighbours by inner product, through distances to pivots.

A vector of norm n gets one more component, sqrt(M^2 - n^2), where M is the
largest norm.  The largest inner product then belongs to the smallest
Euclidean distance, and the triangle inequality holds.  Vectors are keyed by
their nearest pivot and cut into rings by their distance to it.  From a
query's distance to a pivot follows how near anything in a ring can be, so a
query opens its rings in that order and stops where no ring can hold a better
result.  Queries of one pivot are searched together, since they open much the
same rings, and a ring's vectors are sent only to blocks of queries that open it.

The rings are opened in two steps: the nearest ones that hold enough vectors
give a score to beat, and then all rings that may still beat it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.tables import written

PIVOTS, RINGS = 16, 8
#: Vectors and queries compared with each other in one task, about.
_BLOCK = 4096


def usable(vector: Column) -> Column:
    """True for vectors without null or non-finite components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _matrix(column, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    starts = column.offsets.to_numpy().astype(np.int64)
    sizes = np.diff(starts)
    out = np.zeros((len(column), width))
    out[np.repeat(np.arange(len(column)), sizes), np.arange(sizes.sum()) - np.repeat(starts[:-1] - starts[0], sizes)] = column.flatten().to_numpy()
    return out


def _extended(vectors: np.ndarray, most: float) -> np.ndarray:
    return np.column_stack([vectors, np.sqrt(np.maximum(most - (vectors**2).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0))


def _spread(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors of the sample, each as far as can be from those before it."""
    chosen = [0]
    near = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n, len(sample)) and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def _best(k: int, width: int):
    """The best ``k`` vectors of a block for each of its queries."""
    def run(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        empty = not queries.num_rows or not vectors.num_rows
        vectors = vectors.sort_by([("vec_id", "ascending"), ("row", "ascending")])
        ids, rows, own = (t.column(c).to_numpy() for t, c in ((vectors, "vec_id"), (vectors, "row"), (queries, "row")))
        if empty:
            at = score = np.zeros(0)
            q = c = np.zeros(0, np.int64)
        else:
            scores = _matrix(queries.column("vector"), width) @ _matrix(vectors.column("vector"), width).T
            scores[own[:, None] == rows] = -np.inf
            least = np.partition(scores, -min(k, len(rows)), axis=1)[:, -min(k, len(rows))]
            q, c = np.nonzero((scores >= least[:, None]) & np.isfinite(scores))
            order = np.lexsort((c, -scores[q, c], q))
            q, c = q[order], c[order]
            at = np.arange(len(q)) - np.searchsorted(q, q)
            q, c = q[at < k], c[at < k]
            score = scores[q, c]
        return pa.table({"row": pa.array(own[q], pa.int64()), "vec_id": pa.array(ids[c], pa.int64()), "other": pa.array(rows[c], pa.int64()), "score": pa.array(score.astype(np.int64), pa.int64())})

    return run


def search(vectors: DataFrame, is_query: Column, k: int = 5, vec_id: str = "vec_id", vector: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best other rows for each row where ``is_query`` holds.

    Components are taken as floor(``scale`` * x), so scores are whole numbers
    and exact as long as squared norms stay below 2**53.  Ties go to the
    smaller id.  Vectors that are null or hold null or non-finite components
    take no part, nor do rows without an id; shorter vectors count as filled
    up with zeros.  Repeated rows are rows of their own.  A query with fewer
    than ``k`` other rows gets them all.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(vec_id).cast("bigint").alias("vec_id"), is_query.alias("is_query"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"),
    )
    rows = written(rows, "vectors")
    norm = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    size, most = rows.agg(F.max(F.size("vector")), F.max(norm)).first()
    width, most = size or 0, most or 0.0
    sample = rows.orderBy(F.xxhash64("vec_id", "row")).limit(16 * PIVOTS).select("vector").toArrow()  # a bounded sample, only to choose pivots
    pivots = _spread(_extended(_matrix(sample.column("vector"), width), most), PIVOTS) if sample.num_rows else np.zeros((1, width + 1))

    def key(batches):
        for batch in batches:
            far = _distances(_extended(_matrix(batch.column("vector"), width), most), pivots)
            nearest = far.argmin(1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest, pa.int32()), pa.array(far[np.arange(len(far)), nearest])], names=[*batch.schema.names, "pivot", "distance"])

    keyed = written(rows.mapInArrow(key, "row bigint, vec_id bigint, is_query boolean, vector array<double>, pivot int, distance double"), "keyed")
    cuts = keyed.groupBy("pivot").agg(F.percentile_approx("distance", [i / RINGS for i in range(1, RINGS)], 1000).alias("cuts"))
    ringed = keyed.join(F.broadcast(cuts), "pivot").withColumn("cell", F.col("pivot") * RINGS + F.size(F.filter("cuts", lambda c: c < F.col("distance"))))  # PIVOTS rows
    counted = ringed.groupBy("cell").agg(F.min("distance").alias("low"), F.max("distance").alias("high"), F.count("*").alias("n")).withColumn("parts", F.ceil(F.col("n") / _BLOCK).cast("int"))
    cells = counted.orderBy("cell").toArrow()  # PIVOTS * RINGS rows at most
    cell, low, high, n, parts = (cells.column(c).to_numpy() for c in ("cell", "low", "high", "n", "parts"))
    blocks = ringed.join(F.broadcast(counted.select("cell", "parts")), "cell").select(
        "row", "vec_id", "vector", "cell", F.pmod(F.xxhash64("row"), F.col("parts")).cast("int").alias("part"),
    )
    # Queries are numbered by pivot, in any order within it, and cut into blocks.
    asked = keyed.where("is_query").groupBy("pivot").agg(F.count("*").alias("n"))  # PIVOTS rows at most
    asked = asked.withColumn("before", F.sum("n").over(Window.orderBy("pivot")) - F.col("n"))
    number = F.col("before") + F.pmod(F.xxhash64("row"), F.col("n"))
    queries = keyed.where("is_query").join(F.broadcast(asked), "pivot").select("row", "vector", F.floor(number / _BLOCK).cast("int").alias("queries"))

    def open_rings(first: bool):
        """Send each query to its nearest rings with over ``k`` vectors, or to all others that may beat its ``bar``."""
        def run(batches):
            for batch in batches:
                vector = _matrix(batch.column("vector"), width)
                far = _distances(np.column_stack([vector, np.zeros(len(vector))]), pivots)[:, cell // RINGS]
                nearest = np.maximum(np.maximum(far - high, low - far), 0)
                # The best score a ring can hold, with room for rounding.
                can = ((vector**2).sum(1)[:, None] + most - nearest**2) / 2 + 1e-6 * most + 1
                order = np.argsort(-can, axis=1, kind="stable")
                before = np.cumsum(n[order], axis=1) - n[order]
                home = np.zeros(can.shape, bool)
                np.put_along_axis(home, order, before <= k, axis=1)
                if first:
                    sent = home
                else:
                    bar = np.array([-np.inf if b is None else b for b in batch.column("bar").to_pylist()])
                    sent = ~home & (can >= bar[:, None])
                q, c = np.nonzero(sent)
                q, c = np.repeat(q, parts[c]), np.repeat(c, parts[c])
                part = np.arange(len(q)) - np.searchsorted(q * len(cell) + c, q * len(cell) + c)
                taken = batch.select(["row", "vector", "queries"]).take(pa.array(q))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(cell[c], pa.int32()), pa.array(part, pa.int32())], names=["row", "vector", "queries", "cell", "part"])

        return run

    def compare(queries: DataFrame, first: bool) -> DataFrame:
        sent = queries.mapInArrow(open_rings(first), "row bigint, vector array<double>, queries int, cell int, part int")
        keys = ["cell", "part", "queries"]
        opened = blocks.join(sent.select("cell", "part", F.col("queries").alias("queries")).distinct(), ["cell", "part"])
        return sent.groupBy(*keys).cogroup(opened.groupBy(*keys)).applyInArrow(_best(k, width), "row bigint, vec_id bigint, other bigint, score bigint")

    def top(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id", "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    near = written(top(compare(queries, True)), "nearest")
    bars = near.where(F.col("rank") == k).select("row", F.col("score").cast("double").alias("bar"))
    rest = compare(queries.join(bars, "row", "left"), False)
    best = top(near.drop("rank").unionByName(rest))
    names = rows.where("is_query").select("row", F.col("vec_id").alias("query_id"))
    return best.join(names, "row").select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
