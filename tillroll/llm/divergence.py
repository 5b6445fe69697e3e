"""Audit how far the sources of one language differ in their vocabulary.

Every pair of sources has to be compared over every term. The comparisons form
a cube, with sources along two sides and terms along the third. It is cut into
cells of a block of sources, another block of sources and a block of terms. A
task gets the term shares that its cell needs, compares its pairs over its terms
and returns one partial sum for each pair. The partial sums are added up along
the terms. No task sees a whole vocabulary or all sources.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_text import LOWER, equal_runs, span_hashes, span_texts, text_blocks, token_spans
from tillroll.llm.scratch import saved

#: 1 for ASCII letters and all bytes of other characters; anything else parts terms.
TERM_BYTES = np.ones(256, np.uint8)
TERM_BYTES[[b for b in range(128) if not chr(b).isalpha()]] = 0
#: Shares are whole numbers of this unit, so sums are exact.
UNIT = 1_000_000_000
SMOOTHING = 5


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each group uses each term: ``lang``, ``source``, ``term``, ``uses``, and ``docs`` with the term.

    NULL text, language or source counts as empty. Every group has a row without
    a term, also if its documents have none. Texts are counted in blocks, which
    are added up before anything is shuffled.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                data = LOWER[data]
                starts, ends = token_spans(data, offsets, TERM_BYTES)
                text = np.searchsorted(offsets, starts, "right") - 1
                hashes = span_hashes(data, starts, ends)
                own = batch.slice(first, len(offsets) - 1)
                # First within each text, then within each group.
                order, runs = equal_runs(text, hashes)
                uses = np.diff(np.append(runs, len(order)))
                order = order[runs]
                group = own["group"].to_numpy()[text[order]]
                again, runs = equal_runs(group, hashes[order])
                one = order[again[runs]]
                docs_with = np.diff(np.append(runs, len(again)))
                uses = np.add.reduceat(uses[again], runs) if len(runs) else uses
                some = pa.array(text[one])
                yield pa.RecordBatch.from_arrays(
                    [own["lang"].take(some), own["source"].take(some), span_texts(data, starts[one], ends[one]), pa.array(uses.astype(np.int64)), pa.array(docs_with.astype(np.int64))],
                    ["lang", "source", "term", "uses", "docs"],
                )

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    found = named.withColumn("group", F.xxhash64("lang", "source")).mapInArrow(count, "lang string, source string, term string, uses long, docs long")
    bare = named.select("lang", "source", F.lit(None).cast("string").alias("term"), F.lit(0).cast("long").alias("uses"), F.lit(0).cast("long").alias("docs")).distinct()
    return found.union(bare).groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))


def _share(uses: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in whole units, from 1 upwards; 0 in a language without terms."""
    wide = "decimal(38,0)"
    above, below = ((uses + SMOOTHING).cast("decimal(19,0)") * UNIT).cast(wide), (total + terms * SMOOTHING).cast(wide)
    return F.when(terms > 0, F.call_function("div", above, below) + 1).otherwise(0).cast("long")


def term_shares(docs: DataFrame, min_docs: int = 30) -> tuple[DataFrame, DataFrame]:
    """Shares of the terms that at least ``min_docs`` documents of their language have, and the groups.

    The first table has ``share`` for each group and term in use there, and
    ``usual``, the term's share in the whole language. The second has one row
    for each group with ``terms``, the number of terms of its language, and
    ``least``, the share of terms that the group never uses.
    """
    counts = saved(count_terms(docs), "term-counts")
    terms = counts.where("term is not null").groupBy("lang", "term").agg(F.sum("uses").alias("lang_uses"), F.sum("docs").alias("docs"))
    terms = saved(terms.where(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_uses").alias("lang_total"))
    kept = saved(counts.join(terms, ["lang", "term"]), "kept-counts")
    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    groups = counts.where("term is null").select("lang", "source").join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = groups.select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total")])
    groups = saved(groups.withColumn("least", _share(F.lit(0), F.col("total"), F.col("terms"))), "groups")
    share, usual = _share(F.col("uses"), F.col("total"), F.col("terms")), _share(F.col("lang_uses"), F.col("lang_total"), F.col("terms"))
    return kept.join(groups, ["lang", "source"]).select("lang", "source", "term", share.alias("share"), usual.alias("usual")), groups


def _compare(cell: pa.Table) -> pa.Table:
    """Partial differences of all pairs of sources in a cell, over the cell's terms that either block uses."""
    marks = cell.filter(pc.is_null(cell["term"])).sort_by("source")
    rows = cell.filter(pc.is_valid(cell["term"]))
    terms = rows["term"].combine_chunks().dictionary_encode()
    terms = terms.combine_chunks() if isinstance(terms, pa.ChunkedArray) else terms
    least, block = marks["share"].to_numpy(), marks["block"].to_numpy()
    shares = np.repeat(least[:, None], len(terms.dictionary), 1)
    shares[pc.index_in(rows["source"], marks["source"].combine_chunks()).to_numpy(), terms.indices.to_numpy()] = rows["share"].to_numpy()
    a_block, b_block = cell["a_block"][0].as_py(), cell["b_block"][0].as_py()
    left, right, parts, rests = [], [], [], []
    for a in np.flatnonzero(block == a_block):
        others = np.flatnonzero(block == b_block)
        others = others[others > a] if a_block == b_block else others
        left.append(np.full(len(others), a))
        right.append(others)
        parts.append(np.abs(shares[others] - shares[a]).sum(1))
        rests.append(np.abs(least[others] - least[a]))
    left, right, parts, rests = (np.concatenate([np.empty(0, np.int64), *x]) for x in (left, right, parts, rests))
    same = lambda value: pa.array([value] * len(left), pa.string())
    covered = pa.array(np.full(len(left), len(terms.dictionary), np.int64))
    return pa.table({"lang": same(cell["lang"][0].as_py()), "a": marks["source"].take(pa.array(left)), "b": marks["source"].take(pa.array(right)), "part": parts, "covered": covered, "rest": rests})


def source_differences(shares: DataFrame, groups: DataFrame, block_sources: int = 32, block_terms: int = 50_000) -> DataFrame:
    """Sum of the absolute differences in term shares for each pair of sources ``a`` and ``b`` of a language."""
    sizes = groups.groupBy("lang").agg(F.ceil(F.count("*") / block_sources).alias("source_blocks"), F.ceil((F.max("terms") + 1) / block_terms).alias("term_blocks"))
    rows = shares.select("lang", "source", "term", "share").join(sizes, "lang").withColumn("term_block", F.pmod(F.xxhash64("term"), "term_blocks"))
    # Each cell must know its sources, also those that use none of its terms.
    marks = groups.join(sizes, "lang").withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
    marks = marks.select("lang", "source", F.lit(None).cast("string").alias("term"), F.col("least").alias("share"), "source_blocks", "term_blocks", "term_block")
    rows = rows.unionByName(marks).withColumn("block", F.pmod(F.xxhash64("source"), "source_blocks"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("source_blocks") - 1)))
    rows = rows.select("lang", "source", "term", "share", "block", F.least("block", "other").alias("a_block"), F.greatest("block", "other").alias("b_block"), "term_block")
    cells = rows.groupBy("lang", "a_block", "b_block", "term_block").applyInArrow(_compare, "lang string, a string, b string, part long, covered long, rest long")
    sums = cells.groupBy("lang", "a", "b").agg(F.sum("part").alias("part"), F.sum("covered").alias("covered"), F.max("rest").alias("rest"))
    # Terms that neither source uses differ by the same amount each.
    unused = F.col("terms") - F.col("covered")
    terms = groups.groupBy("lang").agg(F.max("terms").alias("terms"))
    return sums.join(terms, "lang").select("lang", "a", "b", (F.col("part") + unused * F.col("rest")).alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """How far each source is from the others of its language, and which terms set it apart.

    ``docs`` needs ``text``, ``lang`` and ``source``. Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` the
    item is another source and the value the sum of all differences in term
    shares, in billionths, the farthest first. In part ``term`` the items are
    the ``top_terms`` terms that the source uses most beyond their share in the
    language.

    Terms are runs of letters and non-ASCII characters, A to Z in lower case. Only
    those in at least ``min_docs`` documents of the language count. NULL text,
    language or source is empty. Repeated rows count as often as they occur. A
    source without terms is compared like any other; in a language without
    terms all values are 0. An empty table gives an empty table.
    """
    shares, groups = term_shares(docs, min_docs)
    pairs = source_differences(shares, groups)
    pairs = pairs.select("lang", F.explode(F.array(F.struct(F.col("a").alias("source"), F.col("b").alias("item")), F.struct(F.col("b").alias("source"), F.col("a").alias("item")))).alias("p"), "value")
    pairs = pairs.select("lang", "p.source", F.lit("pair").alias("part"), "p.item", "value")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = shares.where("share > usual").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    terms = terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(best)).unionByName(terms)


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between the sources of the ``documents``, language by language."""
    return audit_sources(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang", "source"))
