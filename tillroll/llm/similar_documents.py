"""Link documents whose sets of word shingles have a high Jaccard similarity.

A similar pair must share shingles at the front of both sets, whatever order
puts the shingles in a row. Two orders are used, and a pair must pass both:

1. by rarity. Only documents that share one of their rarest shingles meet.
   Shingles of passages that many documents quote come last.
2. by hash. Of these pairs only those stay that also share one of the shingles
   with the smallest hashes.

Before that, each document looks at its shingles in the first quarter of all
hash values. If too few of them occur elsewhere, it has no partner at all.

Pairs that pass are verified exactly. Equal sets are one node from the start.
In each group of candidates all are first compared with the most typical one;
only pairs that this leaves in different components are compared afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_text import LOWER, mixed, span_hashes, text_blocks, token_spans
from tillroll.llm.components import connected_components
from tillroll.llm.scratch import saved, with_outputs

#: Shingles that one task counts at once.
GROUP_SHINGLES = 250_000
#: Shared shingles that one task brings together for their sets.
RANGE_SHINGLES = 1_000_000
BLOCK_BYTES = 1 << 20
BROADCAST_ROWS = 1_000_000


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of each text, sorted within texts, and the text of each."""
    data = LOWER[data]
    starts, ends = token_spans(data, offsets)
    hashes = span_hashes(data, starts, ends)
    text = np.searchsorted(offsets, starts, "right") - 1
    count = np.bincount(text, minlength=len(offsets) - 1)
    # Shorter texts are one shingle of all their words.
    length = np.minimum(count, words)[text]
    last = np.concatenate([[0], np.cumsum(count)])[1:][text]
    place = np.arange(len(text))
    whole = place + length <= last
    total = mixed(length.astype(np.uint64))
    for i in range(words):
        used = whole & (i < length)
        total[used] = mixed(total[used] * np.uint64(5) + hashes[place[used] + i])
    shingles, text = total[whole], text[whole]
    order = np.lexsort((shingles, text))
    shingles, text = shingles[order], text[order]
    new = np.ones(len(text), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])
    return shingles[new], text[new]


def _sets(docs: DataFrame, words: int, part: int) -> DataFrame:
    """For each row ``n_shingles``, how many of them are ``in_range``, and ``node``, a 64-bit identity of the set."""

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                size, node, shingles, text = _nodes(data, offsets, words)
                in_range = np.bincount(text[shingles < _end(part)], minlength=len(size))
                own = batch.slice(first, len(size))
                yield pa.RecordBatch.from_arrays([own["doc_id"], own["text_hash"], pa.array(size), pa.array(in_range), pa.array(node)], ["doc_id", "text_hash", "n_shingles", "in_range", "node"])

    return docs.mapInArrow(identify, "doc_id long, text_hash long, n_shingles long, in_range long, node long")


def _end(part: int) -> np.uint64:
    """End of the first of ``part`` equal ranges of hash values."""
    return np.uint64((2**64 - 1) // part)


def _nodes(data: np.ndarray, offsets: np.ndarray, words: int):
    shingles, text = shingle_sets(data, offsets, words)
    size = np.bincount(text, minlength=len(offsets) - 1)
    ends = np.cumsum(size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(9)))])
    node = mixed(sums[ends] - sums[ends - size] + size.astype(np.uint64)).view(np.int64)
    return size.astype(np.int64), node, shingles, text


def _shared(docs: DataFrame, words: int, part: int, total: int) -> DataFrame:
    """Shingles that occur in two or more sets, with the number of sets as ``counts``.

    Only shingles in the first of ``part`` equal ranges of hash values count;
    there are about ``total`` of them. Each row packs many sets as NumPy bytes:
    their ``nodes`` and how many of the row's ``shingles`` each has (``sizes``).
    All rows of a set have the same ``range``.
    """
    groups, ranges = total // GROUP_SHINGLES + 1, total // RANGE_SHINGLES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                _, node, shingles, text = _nodes(data, offsets, words)
                kept = shingles <= _end(part) if part == 1 else shingles < _end(part)
                shingles, text = shingles[kept], text[kept].astype(np.uint16 if len(node) < 65536 else np.uint32)
                group = (shingles % np.uint64(groups)).astype(np.int32)
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                rows = []
                for g in np.flatnonzero(np.diff(cuts)).tolist():
                    own = order[cuts[g] : cuts[g + 1]]
                    used, place = np.unique(text[own], return_inverse=True)
                    rows.append((g, shingles[own].tobytes(), place.astype(text.dtype).tobytes(), node[used].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), [pa.int32(), pa.binary(), pa.binary(), pa.binary()], strict=True)], ["group", "shingles", "places", "nodes"])

    def count(table: pa.Table) -> pa.Table:
        shingles = np.concatenate([np.frombuffer(b, np.uint64) for b in table["shingles"].to_pylist()])
        nodes = []
        for places, own, body in zip(table["places"].to_pylist(), table["nodes"].to_pylist(), table["shingles"].to_pylist(), strict=True):
            own, kind = np.frombuffer(own, np.int64), np.uint16 if len(places) * 4 == len(body) else np.uint32
            nodes.append(own[np.frombuffer(places, kind)])
        nodes = np.concatenate(nodes)
        order = np.lexsort((nodes, shingles))
        shingles, nodes = shingles[order], nodes[order]
        new = np.ones(len(nodes), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (nodes[1:] != nodes[:-1])
        shingles, nodes = shingles[new], nodes[new]
        _, place, counts = np.unique(shingles, return_inverse=True, return_counts=True)
        counts = counts[place].astype(np.uint32)
        common = np.flatnonzero(counts > 1)
        shingles, nodes, counts = shingles[common], nodes[common], counts[common]
        place = nodes.view(np.uint64) % np.uint64(ranges)
        order = np.lexsort((nodes, place))
        shingles, nodes, counts, place = shingles[order], nodes[order], counts[order], place[order]
        rows = []
        for r in np.unique(place):
            a, b = np.searchsorted(place, r), np.searchsorted(place, r, "right")
            own, sizes = np.unique(nodes[a:b], return_counts=True)
            rows.append((int(r), own.tobytes(), sizes.astype(np.uint32).tobytes(), shingles[a:b].tobytes(), counts[a:b].tobytes()))
        kinds = {"range": pa.int64(), "nodes": pa.binary(), "sizes": pa.binary(), "shingles": pa.binary(), "counts": pa.binary()}
        return pa.table({name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(kinds.items())})

    dealt = docs.select("text").mapInArrow(deal, "group int, shingles binary, places binary, nodes binary")
    return dealt.groupBy("group").applyInArrow(count, "range long, nodes binary, sizes binary, shingles binary, counts binary")


def _unpacked(table: pa.Table, name: str, kind) -> np.ndarray:
    return np.concatenate([np.frombuffer(b, kind) for b in table[name].to_pylist()])


def _shared_numbers(shared: DataFrame) -> DataFrame:
    """How many shared shingles each ``node`` has, as ``seen``."""

    def add(table: pa.Table) -> pa.Table:
        nodes, place = np.unique(_unpacked(table, "nodes", np.int64), return_inverse=True)
        seen = np.bincount(place, _unpacked(table, "sizes", np.uint32), len(nodes))
        return pa.table({"node": nodes, "seen": seen.astype(np.int64)})

    return shared.select("range", "nodes", "sizes").groupBy("range").applyInArrow(add, "node long, seen long")


def _shared_bodies(shared: DataFrame) -> DataFrame:
    """One row for each ``node`` with its ``shared`` shingles: their number, ``shingles`` by hash and ``counts`` (NumPy bytes)."""

    def gather(table: pa.Table) -> pa.Table:
        nodes = np.repeat(_unpacked(table, "nodes", np.int64), _unpacked(table, "sizes", np.uint32))
        shingles = _unpacked(table, "shingles", np.uint64)
        order = np.lexsort((shingles, nodes))
        shingles, counts = shingles[order], _unpacked(table, "counts", np.uint32)[order]
        nodes, first, number = np.unique(nodes[order], return_index=True, return_counts=True)
        ends = first + number
        return pa.table({
            "node": nodes,
            "shared": number.astype(np.int64),
            "shingles": pa.array([shingles[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
            "counts": pa.array([counts[a:b].tobytes() for a, b in zip(first, ends, strict=True)], pa.binary()),
        })

    return shared.groupBy("range").applyInArrow(gather, "node long, shared long, shingles binary, counts binary")


def _front_length(size: int, shared: int, percent: int) -> int:
    """How many of a set's ``shared`` shingles stand at its front, in any order that begins with those no other set has.

    Similar sets have a common shingle there.
    """
    return max(0, shared - -(-percent * size // 100) + 1)


def _front(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of each set, of which a similar set has at least one."""

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                size = batch["n_shingles"][row].as_py()
                shingles, counts = np.frombuffer(batch["shingles"][row].as_py(), np.uint64), np.frombuffer(batch["counts"][row].as_py(), np.uint32)
                length = _front_length(size, len(shingles), percent)
                chosen = shingles[np.lexsort((shingles, counts))[:length]].view(np.int64)
                same = lambda value: pa.array(np.full(len(chosen), value, np.int64))
                yield pa.RecordBatch.from_arrays([pa.array(chosen), same(batch["node"][row].as_py()), same(size), same(len(shingles))], ["shingle", "node", "size", "shared"])

    return sets.mapInArrow(choose, "shingle long, node long, size long, shared long")


def _can_link(a: str, b: str, percent: int) -> Column:
    """Whether sizes and shared shingles allow the similarity: these bound the intersection from above."""
    most = F.least(f"{a}.shared", f"{b}.shared")
    return 100 * most >= percent * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def share_front(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int, percent: int) -> bool:
    """Whether two sets, given by their shared shingles in order, have a common one at the front."""
    a, b = a[: _front_length(size_a, len(a), percent)], b[: _front_length(size_b, len(b), percent)]
    return bool(np.intersect1d(a, b, assume_unique=True).size)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets are similar. They must share a shingle at the front by hash to be compared as a whole."""
    left = sets.select(F.col("node").alias("a"), F.col("n_shingles").alias("size_a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("n_shingles").alias("size_b"), F.col("shingles").alias("set_b"))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = np.zeros(batch.num_rows, bool)
            for row in range(batch.num_rows):
                a, b = (np.frombuffer(batch[c][row].as_py(), np.uint64) for c in ("set_a", "set_b"))
                size_a, size_b = batch["size_a"][row].as_py(), batch["size_b"][row].as_py()
                if share_front(a, b, size_a, size_b, percent):
                    both = len(np.intersect1d(a, b, assume_unique=True))
                    good[row] = 100 * both >= percent * (size_a + size_b - both)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(good))

    return pairs.join(left, "a").join(right, "b").select("a", "b", "size_a", "size_b", "set_a", "set_b").mapInArrow(verify, "a long, b long")


def similar_sets(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """What ``link_similar`` adds, and the ``root`` that names a group also without ids, keyed by ``doc_id`` and ``text_hash``."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    part = 4
    sets = saved(_sets(texts, words, part), "shingle-sets")
    total = sets.select(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    nodes = sets.where("n_shingles > 0").groupBy("node", "n_shingles", "in_range").agg(F.min(F.struct("doc_id", "text_hash")).alias("first"))

    # Order by hash: a partner lacks at most `misses` of a set's shingles, so the others in the range must occur elsewhere.
    seen = _shared_numbers(_shared(texts, words, part, total // part))
    misses = F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100)
    hopeful = nodes.join(seen, "node", "left").where(F.coalesce("seen", F.lit(0)) >= F.col("in_range") - misses)
    hopeful = saved(hopeful.select("node", "n_shingles", F.col("first.doc_id").alias("of_doc"), F.col("first.text_hash").alias("of_text")), "hopeful-sets")

    few = hopeful.count() <= BROADCAST_ROWS
    same = texts.doc_id.eqNullSafe(hopeful.of_doc) & (texts.text_hash == hopeful.of_text)
    rest = texts.join(F.broadcast(hopeful) if few else hopeful, same, "left_semi")
    left = hopeful.select(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    bodies = _shared_bodies(_shared(rest, words, 1, left))
    bodies = bodies.join(hopeful.select("node", "n_shingles"), "node").where(100 * F.col("shared") >= percent * F.col("n_shingles"))
    bodies = saved(bodies, "shared-shingles")

    # Order by rarity.
    front = saved(_front(bodies, percent), "rare-shingles")
    typical = front.groupBy("shingle").agg(F.min(F.struct((1 - F.col("shared") / F.col("size")).alias("own"), "node", "size", "shared")).alias("t"), F.count("*").alias("sets"))
    typical = typical.where("sets > 1").select("shingle", "t.*")
    pairs = front.alias("x").join(typical.alias("y"), "shingle").where("x.node <> y.node").where(_can_link("x", "y", percent))
    pairs = saved(pairs.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(), "typical-pairs")
    links = saved(_verified(pairs, bodies, percent), "typical-links")
    roots = connected_components(links)

    apart = front.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    mixed_groups = apart.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high").select("shingle")
    apart = saved(apart.join(mixed_groups, "shingle"), "mixed-groups")
    apart = apart.join(apart.groupBy("node").agg(F.collect_list("shingle").alias("own")), "node")
    # A pair meets in each group that it shares; only the first one counts.
    first_meeting = F.col("shingle") == F.array_min(F.array_intersect("x.own", "y.own"))
    rest = apart.alias("x").join(apart.alias("y"), "shingle").where("x.node < y.node and x.root <> y.root").where(_can_link("x", "y", percent)).where(first_meeting)
    rest = rest.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).join(pairs, ["a", "b"], "left_anti")
    more = saved(_verified(saved(rest, "remaining-pairs"), bodies, percent), "remaining-links")
    if not more.isEmpty():
        roots = connected_components(links.union(more))

    found = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = found.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    found = found.join(smallest, "root", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "text_hash", "n_shingles", component.alias("component_id"), "root")


def link_similar(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Add the set size ``n_shingles`` and the group ``component_id`` of each document.

    ``docs`` needs ``doc_id`` and ``text``; its other columns stay. Words are
    runs without ASCII white space, with A to Z in lower case. A set holds the
    distinct runs of ``words`` words, or all words as one if there are fewer.
    Two documents link when 100 times their sets' intersection is at least
    ``percent`` times the union. ``component_id`` is the smallest ``doc_id``
    that links reach, the document's own included.

    NULL texts and texts without words have no shingles and link to nothing.
    Rows without an id take part, and their groups are named after the ids
    that there are, else NULL. An empty table gives an empty table.
    """
    found = similar_sets(docs, words, percent).distinct().withColumnsRenamed({"doc_id": "of_doc", "text_hash": "of_text"})
    packed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("of_doc")) & (F.xxhash64("doc.text") == F.col("of_text"))
    both = packed.join(found, same, "left")
    return with_outputs(both, "doc", n_shingles=F.col("n_shingles"), component_id=F.col("component_id"))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of similar ones, that with the smallest id.

    Of rows that repeat both id and text one stays. Texts without words stay.
    """
    sets = similar_sets(docs, words, percent)
    # Rows without an id come last, so one of them stays only where no row of the group has an id.
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("first")
    firsts = sets.where("n_shingles > 0").groupBy("root").agg(first).select("first.doc_id", "first.text_hash")
    others = sets.where("n_shingles = 0").select("doc_id", "text_hash").distinct()
    kept = firsts.union(others).select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    same = F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_hash") == F.col("of_text"))
    return packed.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("doc.*")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the ``documents`` that share at least 85 % of their runs of four words."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return similar_sets(docs, words=4, percent=85).select("doc_id", "n_shingles", "component_id")
