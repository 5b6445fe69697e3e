"""Remove boilerplate lines that many documents repeat.

Line hashes are kept in levelled sorted runs, as a log-structured table keeps
its keys. Documents arrive in batches from the largest ``doc_id`` to the
smallest. Each batch is anti-joined with the keys that the runs already know
to be repeated, and the rest becomes a new run. When a level is full its runs
are merged into one run of the next level. No text is stored, only hashes.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved, with_outputs
from tillroll.llm.text import ASCII_SPACE, ascii_lower

#: 128 bits of hash identify a line.
KEY = ["key_a", "key_b"]


class LineRuns:
    """Sorted runs of (line hash, number of documents, largest ``doc_id``), merged level by level."""

    def __init__(self, min_docs: int, fanout: int = 2):
        self.min_docs = min_docs
        self.fanout = fanout
        self.levels: dict[int, list[DataFrame]] = defaultdict(list)

    def merged(self) -> DataFrame | None:
        """All runs as one table with one row for each line hash."""
        runs = [run for level in self.levels.values() for run in level]
        return _merge(runs) if len(runs) > 1 else runs[0] if runs else None

    def repeated(self) -> DataFrame | None:
        """Line hashes found in at least ``min_docs`` documents."""
        merged = self.merged()
        return None if merged is None else merged.where(F.col("docs") >= self.min_docs)

    def add(self, batch: DataFrame) -> None:
        """Add the hashes of a batch of documents whose ids are at most those of earlier batches.

        Hashes that are already known to be repeated are left out: their
        largest ``doc_id`` is settled and their count can only grow.
        """
        own = batch.select(*KEY, "doc_id").distinct().groupBy(*KEY).agg(F.count("*").alias("docs"), F.max("doc_id").alias("last_doc"))
        settled = self.repeated()
        if settled is not None:
            own = own.join(settled.select(*KEY), KEY, "left_anti")
        self._store(own, 0)

    def _store(self, run: DataFrame, level: int) -> None:
        self.levels[level].append(saved(run.sortWithinPartitions(*KEY), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._store(_merge(full), level + 1)


def _merge(runs: list[DataFrame]) -> DataFrame:
    union = runs[0]
    for run in runs[1:]:
        union = union.unionByName(run)
    return union.groupBy(*KEY).agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5, batches: int = 4) -> DataFrame:
    """Drop lines that at least ``min_docs`` documents share, except in the document with the largest id.

    ``docs`` needs ``doc_id`` and ``text``; its other columns stay, whatever
    their names. Lines are compared without surrounding ASCII white space and
    with A to Z in lower case, and only if at least ``min_chars`` code points
    remain. Adds ``n_lines`` (before dropping) and ``n_dropped``.

    NULL or empty text is one empty line and stays as it is. Rows with the same
    ``doc_id`` count as one document, and so do all rows without an id, which
    rank lowest. A document that loses every line keeps its row, with empty
    text. An empty table gives an empty table.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"))
    trimmed = F.transform(F.split(F.coalesce("doc.text", F.lit("")), "\n", -1), lambda x: F.btrim(x, F.lit(ASCII_SPACE)))
    lines = packed.select("doc_id", "text_hash", F.posexplode(trimmed).alias("position", "line")).where(F.char_length("line") >= min_chars)
    key = ascii_lower(F.col("line"))
    cuts = [c for c in docs.select(F.percentile_approx("doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []]
    batch = sum(((F.coalesce("doc_id", F.lit(-(2**63))) <= c).cast("int") for c in cuts), F.lit(0))
    lines = lines.select("doc_id", "text_hash", "position", F.xxhash64(key).alias("key_a"), F.xxhash64(F.lit(1), key).alias("key_b"), batch.alias("batch"))
    lines = saved(lines, "lines")
    runs = LineRuns(min_docs)
    for number in range(len(cuts) + 1):
        runs.add(lines.where(F.col("batch") == number))

    doomed = (
        lines.join(runs.repeated(), KEY)
        .where(~F.col("doc_id").eqNullSafe(F.col("last_doc")))
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.collect_set("position")).alias("doomed"))
        .select(F.col("doc_id").alias("of_doc"), F.col("text_hash").alias("of_text"), "doomed")
    )
    found = packed.join(doomed, packed.doc_id.eqNullSafe(doomed.of_doc) & (packed.text_hash == doomed.of_text), "left")
    found = found.select("doc", "doomed", F.split(F.coalesce("doc.text", F.lit("")), "\n", -1).alias("lines"))
    return with_outputs(
        found,
        "doc",
        text=F.when(F.col("doomed").isNull(), F.col("doc.text")).otherwise(_without(F.col("lines"), F.col("doomed"))),
        n_lines=F.size("lines").cast("long"),
        n_dropped=F.coalesce(F.size("doomed"), F.lit(0)).cast("long"),
    ).select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])


def _without(lines, doomed):
    """Join the stretches of ``lines`` between the sorted positions in ``doomed``."""
    ends = F.concat(doomed, F.array(F.size(lines)))
    stretches = F.transform(ends, lambda end, i: F.slice(lines, _start(doomed, i) + 1, end - _start(doomed, i)))
    return F.array_join(F.flatten(stretches), "\n")


def _start(doomed, i):
    """First position after the ``i``-th cut."""
    return F.when(i == 0, 0).otherwise(F.get(doomed, i - 1) + 1)


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, dropped lines and a digest of what is left for each of the ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    kept = drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
