"""Find word sequences that occur far more often than their parts suggest.

Every word starts a suffix: the next few words up to the end of its clause.
Suffixes are sent to tasks by their two leading words. A task sorts pointers to
its suffixes with a three-way quicksort over words: each partition is split into
suffixes whose next word is smaller than, equal to or greater than a pivot's.
The equal ones share one more word, so their number is the count of a phrase.
A partition that is smaller than the least count can hold no frequent phrase and
is abandoned at once, which ends most of the work after two or three words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.byte_text import LOWER, equal_runs, mixed, span_hashes, span_texts, text_blocks, token_spans
from tillroll.llm.scratch import saved

#: Words of clauses are anything but space and tab; punctuation and line breaks end a clause.
PHRASE_BYTES = np.ones(256, np.uint8)
PHRASE_BYTES[[9, 32]] = 0
PHRASE_BYTES[[10, 11, 12, 13, *b".,;:!?"]] = 2
#: Suffixes that one task sorts.
ROUTE_SUFFIXES = 2_000_000
#: Leading pairs with more than this part of all suffixes are spread over tasks. At most twice as many exist as its inverse.
HOT_PART = 0.002
#: Frequent words whose 64-bit hashes are sent to every task, 8 bytes each.
BROADCAST_WORDS = 2_000_000


def _clauses(data: np.ndarray, offsets: np.ndarray, lang: np.ndarray):
    """Starts and ends of the words, their hashes within their language, the text of each, and the number of its clause."""
    data = LOWER[data]
    starts, ends = token_spans(data, offsets, PHRASE_BYTES)
    text = np.searchsorted(offsets, starts, "right") - 1
    is_word = PHRASE_BYTES[data[starts]] == 1
    clause = np.cumsum(~is_word) + text
    starts, ends, text, clause = (x[is_word] for x in (starts, ends, text, clause))
    words = mixed(span_hashes(data, starts, ends) + lang[text].view(np.uint64))
    # 0 stands for the end of a clause.
    return data, starts, ends, np.maximum(words, np.uint64(1)), text, clause


def count_words(docs: DataFrame) -> DataFrame:
    """``lang``, ``code``, ``word`` and its ``uses``; a ``code`` is a 64-bit hash of a word in its language.

    Rows without a word hold leading pairs that are common in some block of text.
    A pair with more than ``HOT_PART`` of all suffixes keeps at least half of them here.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                own = batch.slice(first, len(offsets) - 1)
                data, starts, ends, words, text, clause = _clauses(data, offsets, own["lang_code"].to_numpy())
                order, runs = equal_runs(words)
                one, uses = order[runs], np.diff(np.append(runs, len(order)))
                yield pa.RecordBatch.from_arrays(
                    [own["lang"].take(pa.array(text[one])), pa.array(words[one].view(np.int64)), span_texts(data, starts[one], ends[one]), pa.array(uses.astype(np.int64))],
                    ["lang", "code", "word", "uses"],
                )
                pairs = _leading_pair(words[:-1], words[1:])[clause[1:] == clause[:-1]]
                pairs, uses = np.unique(pairs, return_counts=True)
                hot = uses > HOT_PART / 2 * len(words)
                none = pa.nulls(int(hot.sum()), pa.string())
                yield pa.RecordBatch.from_arrays([none, pa.array(pairs[hot].view(np.int64)), none, pa.array(uses[hot].astype(np.int64))], ["lang", "code", "word", "uses"])

    found = docs.mapInArrow(count, "lang string, code long, word string, uses long")
    return found.groupBy("lang", "code", "word").agg(F.sum("uses").alias("uses"))


def _leading_pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mixed(first * np.uint64(3) + second)


def _deal(docs: DataFrame, most_words: int, routes: int, known: np.ndarray | None, hot: np.ndarray) -> DataFrame:
    """Suffixes packed by ``route``: NumPy bytes of their words, and how often each occurs in its block.

    With ``known`` codes, words are numbered by their place in it, and suffixes
    end before any other word. Suffixes of ``hot`` pairs get a route below 0, by
    all of their words.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch["text"]):
                _, _, _, words, _, clause = _clauses(data, offsets, batch.slice(first, len(offsets) - 1)["lang_code"].to_numpy())
                codes = words
                if known is not None:
                    place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                    codes = np.where(known[place] == words, place + 1, 0).astype(np.uint32) if len(known) else np.zeros(len(words), np.uint32)
                padded = np.concatenate([codes, np.zeros(most_words, codes.dtype)])
                in_clause = np.concatenate([clause, np.full(most_words, -1)])
                suffixes = np.zeros((len(codes), most_words), codes.dtype)
                going = np.ones(len(codes), bool)
                for i in range(most_words):
                    going &= (in_clause[i : i + len(codes)] == clause) & (padded[i : i + len(codes)] > 0)
                    suffixes[going, i] = padded[i : i + len(codes)][going]
                real = np.flatnonzero(suffixes[:, 1] > 0)
                pair = _leading_pair(words[real], words[np.minimum(real + 1, len(words) - 1)])
                suffixes = suffixes[real]
                whole = pair.copy()
                for i in range(2, most_words):
                    whole = mixed(whole * np.uint64(5) + suffixes[:, i])
                # Equal suffixes of a block travel once.
                _, one, uses = np.unique(whole, return_index=True, return_counts=True)
                route = (pair[one] % np.uint64(routes)).astype(np.int64)
                is_hot = np.isin(pair[one], hot)
                route[is_hot] = -1 - (whole[one][is_hot] % np.uint64(routes)).astype(np.int64)
                order = np.argsort(route, kind="stable")
                own, cuts = np.unique(route[order], return_index=True)
                suffixes, uses = suffixes[one[order]], uses[order].astype(np.uint32)
                cuts = np.append(cuts, len(order))
                packed = [[x[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for x in (suffixes, uses)]
                yield pa.RecordBatch.from_arrays([pa.array(own), *[pa.array(p, pa.binary()) for p in packed]], ["route", "suffixes", "uses"])

    return docs.mapInArrow(deal, "route long, suffixes binary, uses binary")


def frequent_prefixes(suffixes: np.ndarray, uses: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Sort the rows of ``suffixes`` and yield the prefixes of two or more words that occur ``least`` times.

    Yields a number of words, rows that begin with the prefixes, and their
    counts. All partitions are split in the same step, each around its own pivot.
    """
    most_words = suffixes.shape[1]
    pointers = np.arange(len(suffixes))
    sizes, depths = np.array([len(suffixes)]), np.array([0])
    while len(pointers):
        starts = np.cumsum(sizes) - sizes
        partition = np.repeat(np.arange(len(sizes)), sizes)
        word = suffixes[pointers, depths[partition]]
        pivot = word[starts + sizes // 2]
        side = 1 + (word > pivot[partition]).astype(np.int8) - (word < pivot[partition])
        # Three-way split: each pointer's new place is the start of its side and its rank among those on the same side.
        target = partition * 3 + side
        sizes = np.bincount(target, minlength=3 * len(sizes))
        sides = np.cumsum(sizes) - sizes
        place = np.empty(len(pointers), np.int64)
        for s in range(3):
            own = np.flatnonzero(side == s)
            before = np.cumsum(sizes[s::3]) - sizes[s::3]
            place[own] = np.arange(len(own)) - before[partition[own]] + sides[target[own]]
        moved = np.empty_like(pointers)
        moved[place] = pointers
        total = np.bincount(target, uses[pointers], len(sizes)).astype(np.int64)
        equal = np.arange(len(sizes)) % 3 == 1
        depths = np.repeat(depths, 3) + equal
        ended = equal & (np.repeat(pivot, 3) == 0)
        kept = (total >= least) & (sizes > 0) & ~ended
        for depth in range(2, most_words + 1):
            found = np.flatnonzero(kept & equal & (depths == depth))
            if len(found):
                yield depth, moved[sides[found]], total[found]
        kept &= depths < most_words
        pointers = moved[np.repeat(kept, sizes)]
        sizes, depths = sizes[kept], depths[kept]


def frequent_phrases(docs: DataFrame, words: DataFrame, most_words: int, least: int, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """Phrases of 2 to ``most_words`` words with at least ``least`` ``uses``, as arrays of word ``codes``."""
    total = words.select(F.coalesce(F.sum(F.when(F.col("word").isNotNull(), F.col("uses"))), F.lit(0))).first()[0]
    hot = words.where("word is null").where(F.col("uses") > HOT_PART / 2 * total).select("code").collect()
    hot = np.array([r.code for r in hot], np.int64).view(np.uint64)
    frequent = words.where("word is not null").where(F.col("uses") >= least).select("code")
    known = None
    if frequent.limit(broadcast_words + 1).count() <= broadcast_words:
        known = np.sort(frequent.toArrow()["code"].to_numpy().view(np.uint64))
    kind = np.uint64 if known is None else np.uint32

    def sort(table: pa.Table) -> pa.Table:
        suffixes = np.concatenate([np.frombuffer(b, kind) for b in table["suffixes"].to_pylist()]).reshape(-1, most_words)
        uses = np.concatenate([np.frombuffer(b, np.uint32) for b in table["uses"].to_pylist()])
        # A hot pair is spread over several tasks, so its phrases have only a part of their count here.
        limit = least if table["route"][0].as_py() >= 0 else 1
        codes, counts = [], []
        for length, rows, count in frequent_prefixes(suffixes, uses, limit):
            found = suffixes[rows, :length]
            found = found if known is None else known[found - 1]
            codes.append(pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * length), pa.array(found.ravel().view(np.int64))))
            counts.append(pa.array(count))
        return pa.table({"codes": pa.chunked_array(codes, pa.list_(pa.int64())), "uses": pa.chunked_array(counts, pa.int64())})

    dealt = _deal(docs, most_words, total // ROUTE_SUFFIXES + 1, known, hot)
    return dealt.groupBy("route").applyInArrow(sort, "codes array<long>, uses long").groupBy("codes").agg(F.sum("uses").alias("uses")).where(F.col("uses") >= least)


def _score(uses: Column, total: Column, left: Column, right: Column) -> Column:
    """1000 times the ratio of the phrase's count to the count that its two parts suggest, rounded down."""
    above = (uses.cast("decimal(15,0)") * 1000).cast("decimal(19,0)") * total.cast("decimal(19,0)")
    return F.call_function("div", above.cast("decimal(38,0)"), (left.cast("decimal(19,0)") * right.cast("decimal(19,0)")).cast("decimal(38,0)")).cast("long")


def mine_collocations(docs: DataFrame, most_words: int = 5, least: int = 100, top: int = 2000, covered_percent: int = 100, **options) -> DataFrame:
    """The phrases of each language whose words belong together most.

    ``docs`` needs ``text`` and ``lang``. Returns ``lang``, ``rank``, ``phrase``,
    its count ``a``, the counts ``l`` and ``r`` of its two parts, the number
    ``n`` of words in the language, and ``score``, 1000 a n / (l r) rounded down.
    A phrase is cut where that is lowest. Phrases have 2 to ``most_words`` words
    and occur at least ``least`` times. One that lies inside a longer phrase is
    left out if the longer one has ``covered_percent`` of its count.

    A to Z count in lower case. ``.,;:!?`` and line breaks end a clause, and no
    phrase crosses it. NULL text is empty, and a NULL language is ``und``.
    Repeated rows count as often as they occur. An empty table gives an empty table.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("lang_code", F.xxhash64("lang"))
    words = saved(count_words(texts), "phrase-words")
    phrases = saved(frequent_phrases(texts, words, most_words, least, **options), "frequent-phrases")
    # Single words are parts of phrases too.
    named = words.where("word is not null")
    parts = phrases.union(named.where(F.col("uses") >= least).select(F.array("code"), "uses"))

    cuts = phrases.select("codes", "uses", F.explode(F.sequence(F.lit(1), F.size("codes") - 1)).alias("k"))
    left = parts.select(F.col("codes").alias("left"), F.col("uses").alias("l"))
    right = parts.select(F.col("codes").alias("right"), F.col("uses").alias("r"))
    cuts = cuts.withColumns({"left": F.slice("codes", F.lit(1), F.col("k")), "right": F.slice("codes", F.col("k") + 1, F.size("codes") - F.col("k"))})
    cuts = cuts.join(left, "left").join(right, "right").join(named.select(F.col("code").alias("first"), "lang"), F.get("codes", F.lit(0)) == F.col("first"))
    totals = named.groupBy("lang").agg(F.sum("uses").alias("n"))
    scored = cuts.join(totals, "lang").withColumn("score", _score(F.col("uses"), F.col("n"), F.col("l"), F.col("r")))
    scored = scored.groupBy("lang", "codes", "uses", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    # Every shorter phrase inside a phrase, with the largest count among the longer ones.
    lengths = F.explode(F.sequence(F.lit(2), F.size("codes") - 1)).alias("length")
    inside = phrases.where(F.size("codes") > 2).select("codes", "uses", lengths).select("*", F.explode(F.sequence(F.lit(1), F.size("codes") - F.col("length") + 1)).alias("at"))
    inside = inside.groupBy(F.slice("codes", F.col("at"), F.col("length")).alias("codes")).agg(F.max("uses").alias("longer"))
    alone = scored.join(inside, "codes", "left").where(F.coalesce(100 * F.col("longer") < covered_percent * F.col("uses"), F.lit(True)))

    spelled = alone.select("*", F.posexplode("codes").alias("place", "code")).join(named.select("code", "word"), "code")
    spelled = spelled.groupBy("lang", "codes", "uses", "n", "cut").agg(F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    spelled = spelled.select("lang", F.array_join("words.word", " ").alias("phrase"), F.col("uses").alias("a"), "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return spelled.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations in each language of the ``documents``."""
    return mine_collocations(spark.read.parquet(f"{folder}/documents.parquet").select("text", "lang"))
