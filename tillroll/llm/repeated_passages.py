"""Remove passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks triggers: in every string of the given length the 32 bytes
with the smallest hash. Strings with the same trigger position form a phrase,
so a text becomes a sequence of phrases, and repeated text repeats phrases.

A phrase holds each of its strings whole, so the parse needs to be sorted one
phrase deep only: all but the first occurrence of a phrase repeat as a whole.
The first occurrences make up the dictionary. Different phrases of it can share
strings if they have one trigger, such as the two ends of a quoted passage. For
these a suffix array of the dictionary, in which equal strings stand in the
order of the corpus, tells which strings occur earlier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.byte_text import span_hashes, text_blocks
from tillroll.llm.scratch import saved, with_outputs

TRIGGER_BYTES = 32
BLOCK_BYTES = 1 << 20
#: Text that one task sorts at once.
GROUP_BYTES = 32 << 20
#: Strings of the dictionary that one task sorts at once.
GROUP_STRINGS = 500_000
_OF = "doc_id long, text_hash long, start long, strings long"


def phrases(data: np.ndarray, offsets: np.ndarray, length: int):
    """Text, first start, number of strings, trigger hash and phrase hash of each phrase in a block of texts.

    A phrase stands for the strings of ``length`` bytes that begin at its
    consecutive starts and share a trigger.
    """
    n = len(data)
    if n < length:
        return (np.empty(0, np.int64),) * 3 + (np.empty(0, np.uint64),) * 2
    place = np.arange(n - TRIGGER_BYTES + 1)
    grams = span_hashes(data, place, place + TRIGGER_BYTES)
    bits = np.uint64(max(1, int(n).bit_length()))
    least = (grams >> bits << bits) | place.astype(np.uint64)  # of equal hashes the first
    reach, width = length - TRIGGER_BYTES + 1, 1
    while width * 2 <= reach:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if reach > width:
        least = np.minimum(least[: width - reach], least[reach - width :])
    trigger = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    starts = np.arange(n - length + 1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(starts)]
    inside = starts + length <= offsets[text + 1]
    starts, text, trigger = starts[inside], text[inside], trigger[inside]
    new = np.ones(len(starts), bool)
    new[1:] = (trigger[1:] != trigger[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    begin = starts[first]
    whole = span_hashes(data, begin, begin + count + length - 1)
    return text[first], begin - offsets[text[first]], count, grams[trigger[first]], whole


def string_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Alphabetical rank of the ``length`` bytes (8 or more) from each place in ``data``; equal strings rank equally.

    Ranks of short strings are paired to ranks of strings up to twice as long.
    """
    if len(data) < length:
        return np.empty(0, np.uint64)
    ranks, width = data.astype(np.uint64), 1
    while width < 4:
        ranks = ranks[:-width] << np.uint64(8 * width) | ranks[width:]
        width *= 2
    while width < length:
        step = min(width, length - width)
        ranks = np.unique(ranks[:-step] << np.uint64(32) | ranks[step:], return_inverse=True)[1].astype(np.uint64)
        width += step
    return ranks


def _later(keys: tuple, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort rows by ``keys`` and place. Gives the order, where new keys begin, and which rows have an earlier equal."""
    order = np.lexsort((start, doc, *keys))
    new = np.ones(len(order), bool)
    new[1:] = np.logical_or.reduce([k[order][1:] != k[order][:-1] for k in keys])
    first = np.flatnonzero(new)[np.cumsum(new) - 1]
    return order, new, (doc[order] != doc[order][first]) | (start[order] != start[order][first])


def repeated_strings(texts: DataFrame, length: int) -> DataFrame:
    """Runs of strings of ``length`` bytes that also start earlier: ``doc_id``, ``text_hash``, ``start``, ``strings``."""
    size = texts.select(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    groups = size // GROUP_BYTES + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"], BLOCK_BYTES):
                text, start, count, trigger, whole = phrases(data, offsets, length)
                own = batch.slice(first, len(offsets) - 1)
                ids, hashes = own["doc_id"].fill_null(-(2**63)).to_numpy(), own["text_hash"].to_numpy()
                # A phrase that stands earlier in the block is settled. It need not meet the others, so a common one fills no group.
                by_phrase, _, later = _later((whole, trigger), ids[text], start)
                settled = np.zeros(len(text), bool)
                settled[by_phrase] = later
                group = np.where(settled, hashes[0] % groups, (trigger % np.uint64(groups)).astype(np.int64))
                order = np.argsort(group, kind="stable")
                cuts = np.searchsorted(group[order], np.arange(groups + 1))
                rows = []
                for g in np.flatnonzero(np.diff(cuts)).tolist():
                    at = order[cuts[g] : cuts[g + 1]]
                    used, place = np.unique(text[at], return_inverse=True)
                    parts = (trigger[at], whole[at], start[at].astype(np.uint32), count[at].astype(np.uint32), place.astype(np.uint32), settled[at], ids[used], hashes[used])
                    rows.append((g, [p.tobytes() for p in parts]))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.list_(pa.binary()))], ["group", "parts"])

    def sort_phrases(table: pa.Table) -> pa.Table:
        columns = [[] for _ in range(7)]
        for parts in table["parts"].to_pylist():
            trigger, whole, start, count, place, known, ids, hashes = (np.frombuffer(p, k) for p, k in zip(parts, (np.uint64,) * 2 + (np.uint32,) * 3 + (bool,) + (np.int64,) * 2, strict=True))
            for column, values in zip(columns, (trigger, whole, start, count, known, ids[place], hashes[place]), strict=True):
                column.append(values)
        trigger, whole, start, count, known, doc, text = map(np.concatenate, columns)
        known, rest = np.flatnonzero(known), np.flatnonzero(~known)
        order, new, later = _later((whole[rest], trigger[rest]), doc[rest], start[rest])
        order = rest[order]
        border = np.ones(len(order), bool)
        border[1:] = trigger[order][1:] != trigger[order][:-1]
        of_trigger = np.cumsum(border) - 1
        kinds = np.bincount(of_trigger, new)[of_trigger]
        shown = later | (kinds > 1)
        at = np.concatenate([known, order[shown]])
        return pa.table({
            "doc_id": doc[at], "text_hash": text[at], "start": start[at].astype(np.int64), "strings": count[at].astype(np.int64),
            "trigger": trigger[at].view(np.int64), "settled": np.concatenate([np.ones(len(known), bool), later[shown]]),
        })

    dealt = texts.mapInArrow(deal, "group int, parts array<binary>")
    found = saved(dealt.groupBy("group").applyInArrow(sort_phrases, _OF + ", trigger long, settled boolean"), "repeated-phrases")
    settled, open_phrases = found.where("settled"), found.where("not settled")

    def dictionary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data, asked = batch["text"][row].as_py().encode(), batch["asked"][row].as_py()
                yield pa.RecordBatch.from_pydict({
                    "trigger": [a["trigger"] for a in asked], "doc_id": [batch["of_doc"][row].as_py()] * len(asked), "text_hash": [batch["of_text"][row].as_py()] * len(asked),
                    "start": [a["start"] for a in asked], "phrase": [data[a["start"] : a["start"] + a["strings"] + length - 1] for a in asked],
                })

    def sort_suffixes(table: pa.Table) -> pa.Table:
        texts_of = table["phrase"].to_pylist()
        sizes = np.array([len(p) for p in texts_of])
        strings = sizes - length + 1
        row = np.repeat(np.arange(len(sizes)), strings)
        step = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        ranks = string_ranks(np.frombuffer(b"".join(texts_of), np.uint8), length)[(np.cumsum(sizes) - sizes)[row] + step]
        doc, text, begin = (table[c].to_numpy()[row] for c in ("doc_id", "text_hash", "start"))
        order, _, later = _later((ranks,), doc, begin + step)
        repeated = np.zeros(len(order), bool)
        repeated[order] = later
        at = np.flatnonzero(repeated)
        first = at[np.concatenate([[True], (np.diff(at) > 1) | (np.diff(row[at]) > 0)])] if len(at) else at
        ends = np.searchsorted(at, np.append(first[1:], len(order)))
        return pa.table({"doc_id": doc[first], "text_hash": text[first], "start": (begin + step)[first].astype(np.int64), "strings": np.diff(np.append(0, ends)).astype(np.int64)})

    asked = open_phrases.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).agg(F.collect_set(F.struct("start", "strings", "trigger")).alias("asked"))
    entries = _with_text(texts, asked).select("of_doc", "of_text", "text", "asked").mapInArrow(dictionary, "trigger long, doc_id long, text_hash long, start long, phrase binary")
    strings = open_phrases.select(F.coalesce(F.sum("strings"), F.lit(0))).first()[0]
    entries = entries.withColumn("group", F.pmod("trigger", F.lit(strings // GROUP_STRINGS + 1)))
    return settled.select("doc_id", "text_hash", "start", "strings").union(entries.groupBy("group").applyInArrow(sort_suffixes, _OF))


def _with_text(texts: DataFrame, found: DataFrame, how: str = "inner") -> DataFrame:
    return texts.join(found, (F.coalesce("doc_id", F.lit(-(2**63))) == F.col("of_doc")) & (texts.text_hash == found.of_text), how)


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or in the same one
    before. Strings are compared as they stand in ``docs``, not in what is
    left, and none crosses from one document to the next. ``docs`` needs
    ``doc_id`` and ``text``; its other columns stay.

    Adds ``kept`` (the remaining bytes joined; binary, since a cut may fall
    inside a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (longest
    runs of removed bytes). NULL text counts as empty. Rows without an id come
    first. Rows with the same id and text are treated alike. An empty table
    gives an empty table.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    runs = repeated_strings(texts, length)
    runs = runs.groupBy(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text")).agg(F.collect_set(F.struct("start", "strings")).alias("runs"))
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    found = _with_text(packed, runs, "left").select("doc", F.coalesce(F.col("doc.text"), F.lit("")).alias("text"), "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes = [], []
            for text, found in zip(batch["text"], batch["runs"], strict=True):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                change = np.zeros(len(data) + 1, np.int64)
                for run in found.as_py() or []:
                    change[run["start"]] += 1
                    change[run["start"] + run["strings"] - 1 + length] -= 1
                gone = np.cumsum(change)[:-1] > 0
                spans = int(np.count_nonzero(np.diff(gone.astype(np.int8), prepend=0) == 1))
                kept.append(data[~gone].tobytes())
                sizes.append((len(data), int(gone.sum()), spans))
            counts = [pa.array([s[i] for s in sizes], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch["doc"], pa.array(kept, pa.binary()), *counts], names)

    names = ["doc", "kept", "n_bytes", "n_removed", "n_spans"]
    schema = found.select("doc", F.lit(b"").alias("kept"), *[F.lit(0).cast("long").alias(n) for n in names[2:]]).schema
    return with_outputs(found.mapInArrow(cut, schema), "doc", **{n: F.col(n) for n in names[1:]})


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes removed from each of the ``documents`` because 100 bytes around them occur earlier, and a digest of the rest."""
    cleaned = remove_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
