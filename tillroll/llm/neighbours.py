"""Find nearest vectors by inner product with collision-counting hashing.

Each block of vectors keeps one sorted array for each of several random
projections. A query looks at a window around its own projection in each array.
A vector inside enough windows at once is a candidate and is verified with its
exact inner product. While there are too few candidates all windows grow by a
constant factor, which acts like hashing again with wider buckets, and only the
new parts are counted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved

PROJECTIONS = 80
#: Part of the windows that a candidate must be in.
THRESHOLD = 0.65
#: Half the width of the first windows. Lengths are scaled to one, so most projections lie between -2 and 2.
FIRST_WIDTH = 0.7
GROWTH = 1.2
#: Windows grow until this part of a block's vectors, and ten times the neighbours asked for, are candidates.
VERIFIED = 0.1
BLOCK_ROWS = 8192


class ProjectionIndex:
    """Sorted projections of one block of vectors.

    Inner products become distances when every vector is scaled by the largest
    length and gets one more coordinate that brings it to length one.
    """

    def __init__(self, vectors: np.ndarray, seed: int = 5):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        scaled = vectors / lengths.max()
        rest = np.sqrt(np.maximum(0, 1 - np.einsum("ij,ij->i", scaled, scaled)))
        self.axes = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, PROJECTIONS))
        values = np.column_stack([scaled, rest]) @ self.axes
        self.order = np.argsort(values, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(values.T, self.order, 1)

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, the rows inside enough windows."""
        centres = (queries / np.linalg.norm(queries, axis=1)[:, None]) @ self.axes[:-1]
        most, steps = len(self.vectors), 12
        widths = FIRST_WIDTH * GROWTH ** np.arange(steps)
        low = np.stack([np.searchsorted(v, c[:, None] - widths, "left") for v, c in zip(self.values, centres.T, strict=True)])
        high = np.stack([np.searchsorted(v, c[:, None] + widths, "right") for v, c in zip(self.values, centres.T, strict=True)])
        enough = int(np.ceil(THRESHOLD * PROJECTIONS))
        for q in range(len(queries)):
            counts = np.zeros(most, np.int64)
            a = b = low[:, q, 0]
            for step in range(steps + 1):
                # The last step takes whatever is left, so a query always finds enough.
                c, d = (low[:, q, step], high[:, q, step]) if step < steps else (np.zeros_like(a), np.full_like(a, most))
                new = [o[i:j] for o, l, r, x, y in zip(self.order, c, d, a, b, strict=True) for i, j in ((l, x), (y, r)) if j > i]
                if new:
                    counts += np.bincount(np.concatenate(new), minlength=most)
                a, b = c, d
                found = np.flatnonzero(counts >= enough)
                if len(found) >= min(most, wanted):
                    break
            yield found


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, without the query itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` says which rows
    ask. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the
    inner product in double precision), ties to the smaller id. Every row is
    indexed. With no more than ``k`` other vectors all are returned.

    Vectors that are NULL, zero, or hold NULL or non-finite numbers take no
    part, nor do rows without an id or with another length than most. Rows
    that repeat an id count once, with the smallest of their vectors.
    """
    usable = vectors.where(_usable(F.col("embedding")) & F.col("vec_id").isNotNull())
    usable = usable.groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max(is_query).alias("asks"))
    usable = saved(usable, "vectors")
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries"))
    length, rows, queries = lengths.orderBy(F.desc("rows"), "length").first() or (0, 0, 0)
    usable = usable.where(F.size("embedding") == length)
    blocks, query_blocks = max(1, -(-rows // block_rows)), max(1, -(-queries // block_rows))

    def part(column: str, count: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    rows_by_block = usable.select("vec_id", "embedding", part("vec_id", blocks).alias("block"), every(query_blocks).alias("query_block"))
    asking = usable.where("asks").select("vec_id", "embedding", part("vec_id", query_blocks).alias("query_block"), every(blocks).alias("block"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if left.num_rows and right.num_rows:
            left = left.sort_by("vec_id")
            ids, ask_ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            data, asks = (t["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64).reshape(-1, length) for t in (left, right))
            index = ProjectionIndex(data)
            for own, ask, found in zip(ask_ids, asks, index.candidates(asks, 10 * k + int(VERIFIED * len(ids))), strict=True):
                found = found[ids[found] != own]
                scores = np.einsum("ij,j->i", data[found], ask)
                best = np.lexsort((found, -scores))[:k]
                out["query_id"].append(np.full(len(best), own))
                out["vec_id"].append(ids[found[best]])
                out["score"].append(scores[best])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({name: np.concatenate([np.empty(0, kinds[name]), *parts]).astype(kinds[name]) for name, parts in out.items()})

    keys = ["block", "query_block"]
    found = rows_by_block.groupBy(*keys).cogroup(asking.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(best).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth of the ``embeddings`` among all of them."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding")
    return nearest(vectors, F.col("vec_id") % 20 == 0)
