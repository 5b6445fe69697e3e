"""Link vectors of one label whose directions are almost the same.

A vector's code holds the signs of its coordinates after random rotations. Two
parts of it have a use of their own:

- Bands of bits. Near vectors agree in most bits, so they share a whole band
  sooner or later. Only vectors that share one meet, which spares most pairs.
- The first rotation, with a correction factor for how well the signs stand for
  the vector. Signs and factor give an unbiased estimate of the inner product
  with any other vector, with a bound on its error. Where even the upper bound
  is too low, the pair is settled; all other pairs are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.components import connected_components
from tillroll.llm.scratch import saved

#: Chance that a pair just at the least cosine shares no band. Closer pairs are missed less.
MISSED = 1e-4
#: Standard errors between an estimate and its upper bound.
BOUND = 5.0
#: Vectors of a band that are compared with each other in one cell.
CELL_ROWS = 1024
#: Rows of cells that one task gets together.
TASK_ROWS = 20_000


def rotations(length: int, count: int, seed: int = 13) -> np.ndarray:
    """``count`` random rotations, one below the other."""
    rng = np.random.default_rng(seed)
    return np.concatenate([np.linalg.qr(rng.standard_normal((length, length)))[0] for _ in range(count)])


def band_plan(rows: int, cosine: float) -> tuple[int, int]:
    """Bits in a band, so that chance brings few vectors together, and the bands needed to miss almost no near pair."""
    bits = min(48, max(8, math.ceil(math.log2(max(rows, 2)))))
    shared = (1 - math.acos(cosine) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log1p(-shared))


def upper_bounds(signs: np.ndarray, factors: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The most that each cosine between coded vectors (rows) and rotated ``others`` (columns) can be.

    ``signs`` are 1 and -1. The estimate is the inner product with the signs,
    divided by ``factors``, the inner product of signs and their own vector.
    """
    length = signs.shape[1]
    estimate = signs @ others.T / (factors[:, None] * math.sqrt(length))
    error = np.sqrt(np.maximum(0, 1 - factors**2)) / (factors * math.sqrt(max(length - 1, 1)))
    return estimate + BOUND * error[:, None]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _encode(vectors: DataFrame, length: int, bits: int, bands: int) -> DataFrame:
    """Add the ``keys`` of each vector's bands, the ``signs`` of its first rotation as bits, and their ``factor``."""
    turn = rotations(length, 1 + -(-bits * bands // length))
    weights = (np.uint64(1) << np.arange(bits, dtype=np.uint64)).astype(np.uint64)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            data = _matrix(batch["embedding"], length)
            data /= np.linalg.norm(data, axis=1)[:, None]
            turned = data @ turn.T
            up = turned > 0
            keys = (up[:, length : length + bits * bands].reshape(-1, bands, bits) * weights).sum(2, dtype=np.uint64).view(np.int64)
            factor = np.abs(turned[:, :length]).sum(1) / math.sqrt(length)
            keys = pa.ListArray.from_arrays(pa.array(np.arange(len(data) + 1, dtype=np.int32) * bands), pa.array(keys.ravel()))
            signs = pa.array([row.tobytes() for row in np.packbits(up[:, :length], axis=1)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch["node"], batch["label"], batch["embedding"], keys, signs, pa.array(factor)], ["node", "label", "embedding", "keys", "signs", "factor"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    return vectors.select("node", "label", "embedding").mapInArrow(encode, f"node long, label {kinds['label']}, embedding {kinds['embedding']}, keys array<long>, signs binary, factor double")


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, length)


def _local_roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it reaches."""
    roots = np.full(len(linked), -1)
    for first in range(len(linked)):
        front = np.array([first]) if roots[first] < 0 else np.array([], int)
        while len(front):
            roots[front] = first
            front = np.flatnonzero(linked[front].any(0) & (roots < 0))
    return roots


def _compare(nodes, copies, data, turned, signs, factors, keys, band, block, cosine):
    """Links of the vectors in one cell: for each vector with links, their number and the first vector of its group."""
    near = np.zeros((len(nodes), len(nodes)), bool)
    own, others = (block == block.min(), block == block.max())
    for rows in np.array_split(np.flatnonzero(own), own.sum() // 256 + 1):
        a, b = np.nonzero((upper_bounds(signs[rows], factors[rows], turned) >= cosine) & others)
        a = rows[a]
        # Within one block each pair is met twice.
        once = a < b if block.min() == block.max() else np.ones(len(a), bool)
        a, b = a[once], b[once]
        for part in range(0, len(a), 65536):
            x, y = a[part : part + 65536], b[part : part + 65536]
            close = np.einsum("ij,ij->i", data[x], data[y]) >= cosine
            x, y = x[close], y[close]
            # A pair counts in the first band that it shares.
            first = (keys[x, :band] != keys[y, :band]).all(1)
            near[x[first], y[first]] = True
    near |= near.T
    some = np.flatnonzero(near.any(1))
    return nodes[some], near[some] @ copies, nodes[_local_roots(near)[some]]


def linked_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Number of links and the group of each vector; see :func:`mark_near_vectors`.

    Returns ``vec_id``, ``n_links`` and ``component_id`` for every id.
    """
    ids = vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct("label", "embedding")).alias("v"))
    ids = ids.select("vec_id", "v.label", F.when(F.col("v.label").isNotNull() & _usable(F.col("v.embedding")), F.col("v.embedding")).alias("embedding"))
    # Equal vectors are one node, so any number of copies is compared once.
    nodes = ids.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = saved(nodes, "distinct-vectors")
    length, rows = nodes.groupBy(F.size("embedding").alias("length")).agg(F.count("*").alias("rows")).orderBy(F.desc("rows"), "length").first() or (1, 0)
    usual = nodes.where(F.size("embedding") == length)
    bits, bands = band_plan(rows, cosine)
    coded = saved(_encode(usual, length, bits, bands), "vector-codes")

    # Only bands that several vectors share need the vectors themselves.
    shared = coded.select("node", "label", F.posexplode("keys").alias("band", "key"))
    sizes = shared.groupBy("label", "band", "key").agg(F.count("*").alias("members")).where("members > 1")
    meetings = shared.join(sizes.withColumn("blocks", F.ceil(F.col("members") / CELL_ROWS)), ["label", "band", "key"])
    meetings = meetings.withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("label", "band", "key", F.least("block", "other"), F.greatest("block", "other"))
    meetings = saved(meetings.select("node", "band", "block", cell.alias("cell")), "vector-meetings")
    tasks = meetings.count() // TASK_ROWS + 1
    turn = rotations(length, 1)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells, bands_of, blocks = (table[c].to_numpy() for c in ("cell", "band", "block"))
        cuts = np.append(np.flatnonzero(np.diff(cells, prepend=cells[0] - 1)), len(cells))
        out = [[], [], []]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if high - low < 2:
                continue
            own = table.slice(low, high - low)
            data = _matrix(own["embedding"], length)
            data /= np.linalg.norm(data, axis=1)[:, None]
            signs = np.unpackbits(np.frombuffer(b"".join(own["signs"].to_pylist()), np.uint8).reshape(len(data), -1), axis=1, count=length) * 2.0 - 1
            keys = own["keys"].combine_chunks().flatten().to_numpy().reshape(len(data), -1)
            found = _compare(own["node"].to_numpy(), own["copies"].to_numpy(), data, data @ turn.T, signs, own["factor"].to_numpy(), keys, bands_of[low], blocks[low:high], cosine)
            for column, values in zip(out, found, strict=True):
                column.append(values)
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *values]).astype(np.int64) for name, values in zip(("node", "links", "root"), out, strict=True)})

    members = meetings.join(coded.join(nodes.select("node", "copies"), "node"), "node")
    members = members.select(F.pmod("cell", F.lit(tasks)).alias("task"), "cell", "band", "block", "node", "copies", "embedding", "keys", "signs", "factor")
    met = saved(members.groupBy("task").applyInArrow(compare, "node long, links long, root long"), "vector-links")
    roots = connected_components(met.where("node <> root").select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = met.groupBy("node").agg(F.sum("links").alias("links"))
    groups = nodes.join(links, "node", "left").join(roots, "node", "left")
    groups = groups.select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "node").alias("component_id"))
    return ids.join(groups, ["label", "embedding"], "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def mark_near_vectors(vectors: DataFrame, cosine: float = 0.98) -> DataFrame:
    """Which vectors to keep so that one of each group of near ones stays.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``. Vectors of one
    label link when their cosine, in double precision, is at least ``cosine``.
    Returns a row for each ``vec_id`` with ``n_links``, the number of vectors it
    links to, ``component_id``, the smallest id that links reach, and ``kept``,
    true where that is its own. No pair below the cosine links. Of pairs just at
    it about one in 10,000 may be missed, of closer ones fewer.

    Vectors that are NULL or zero, or hold NULL or non-finite numbers, link to
    nothing, nor do those without a label or with another length than most,
    apart from exact copies. Rows that repeat an id count once, with the smallest
    label and vector. Rows without an id are left out. An empty table gives an
    empty table.
    """
    return linked_vectors(vectors, cosine).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``embeddings`` with one label and a cosine of 0.98 or more."""
    return mark_near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding", "label"))
