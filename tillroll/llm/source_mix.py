"""Mix documents from several sources to target weights.

Each source's words are laid end to end and cut into blocks of fixed length.
Output slots draw their source at random, which gives every output shard
multinomial counts per source. The n-th draw of a source takes the block at
place n of a pseudorandom permutation of that source's blocks, so a source is
used up evenly, and a block repeats only after all others were taken. Blocks
are then joined by index, and each slot gets the text of its block. Everything
is hashed from fixed seeds, so a rerun gives the same mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved, with_outputs
from tillroll.llm.text import ASCII_SPACE, WORD, word_count

#: Running totals of a source are taken in three levels, each of so many groups, so that no source is ordered in one task.
FANOUT = 256
#: Cells that cover the range of draws; a draw finds its source through its cell.
CELLS = 1024
SLOTS_PER_SHARD = 4096
PERMUTATION_ROUNDS = 12
#: A word with the white space after it; nothing is tried twice, so long runs are cut without recursion.
SPACED_WORD = rf"(?:{WORD}+[\x20\x09-\x0D]*+)"


def source_targets(sizes: DataFrame, weights: list[int], share: float, max_repeats: float) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has ``source`` and ``source_size``, one row for each source. The
    sources, in code point order with NULL last, weigh ``weights``, repeating,
    and share ``share`` times all words. A target stops at ``max_repeats`` times
    its source's size; what is over goes to the other sources by weight.
    """
    everything = Window.partitionBy()
    ordered = sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    ordered = ordered.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("source_no") - 1) % len(weights) + 1))
    ordered = ordered.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # The fuller a source's share for its weight, the later it reaches its limit.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    ordered = ordered.withColumn("rate", left / F.sum("weight").over(after))
    fits = F.col("rate") * F.col("weight") <= F.col("most")
    ordered = ordered.withColumn("rate", F.min(F.when(fits, F.struct(F.col("most") / F.col("weight"), "source_no", "rate"))).over(everything)["rate"])
    return ordered.select("source", "source_no", "source_size", F.coalesce(F.least("most", F.col("rate") * F.col("weight")), F.col("most")).alias("target"))


def permuted(index: Column, size: Column, key: Column, rounds: int = PERMUTATION_ROUNDS) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 to ``size`` - 1 chosen by ``key``.

    Each round pairs every index with another one and swaps the two or not, by
    a hash of the pair. This needs no memory and works for any size.
    """

    def swap_or_not(x: Column, r: Column) -> Column:
        partner = F.pmod(F.xxhash64(key, r) - x, size)
        return F.when(F.xxhash64(key, r, F.greatest(x, partner)) % 2 == 0, x).otherwise(partner)

    return F.aggregate(F.array(*[F.lit(r) for r in range(rounds)]), index, swap_or_not)


def draw_blocks(sources: DataFrame, seed: int) -> DataFrame:
    """One row for each output slot: ``shard``, ``source_no``, the ``block`` that fills it and its ``turn`` in the source.

    ``sources`` has ``source_no``, ``blocks`` and ``draws``. Where chance gives
    a source more slots than its draws, the last ones stay unused; where it
    gives fewer, the missing draws form one more shard.

    The slots are made from few rows, so the optimizer takes the result for
    small; joins to it ask for a sort-merge join, or the driver would collect it.
    """
    spark = sources.sparkSession
    total = sources.select(F.coalesce(F.sum("draws"), F.lit(0))).first()[0]
    cell = total // CELLS + 1
    end = F.sum("draws").over(Window.orderBy("source_no"))
    owners = sources.where("draws > 0").select("source_no", (end - F.col("draws")).alias("low"), end.alias("high"))
    owners = owners.select("*", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor((F.col("high") - 1) / cell))).alias("cell"))
    picks = spark.range(total).select((F.col("id") / SLOTS_PER_SHARD).cast("long").alias("shard"), F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(total)).alias("pick"))
    picks = picks.withColumn("cell", F.floor(F.col("pick") / cell))
    drawn = picks.join(saved(owners, "draw-owners"), "cell").where("pick >= low and pick < high").groupBy("source_no", "shard").agg(F.count("*").alias("slots"))

    by_shard = Window.partitionBy("source_no").orderBy("shard")
    drawn = drawn.withColumn("first", F.sum("slots").over(by_shard) - F.col("slots"))
    so_far = drawn.groupBy("source_no").agg(F.sum("slots").alias("had"))
    missing = sources.join(so_far, "source_no", "left").select(
        "source_no", F.lit(total // SLOTS_PER_SHARD + 1).alias("shard"), (F.col("draws") - F.coalesce("had", F.lit(0))).alias("slots"), F.coalesce("had", F.lit(0)).alias("first")
    )
    runs = drawn.unionByName(missing.where("slots > 0")).join(sources, "source_no").where("first < draws")
    last = F.least(F.col("first") + F.col("slots"), F.col("draws")) - 1
    # Few short rows become many slots here, so they are dealt out before.
    turns = runs.repartition(total // (16 * SLOTS_PER_SHARD) + 1, "shard", "source_no").select("source_no", "shard", "blocks", F.explode(F.sequence("first", last)).alias("turn"))
    key = F.xxhash64(F.lit(seed), F.col("source_no"), (F.col("turn") / F.col("blocks")).cast("long"))
    turns = turns.select("source_no", "shard", "blocks", "turn", (F.col("turn") % F.col("blocks")).alias("place"), key.alias("key"))
    return turns.select("shard", "source_no", "turn", permuted(F.col("place"), F.col("blocks"), F.col("key")).alias("block"))


def mixed_blocks(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0, block_words: int = 64, seed: int = 17
) -> DataFrame:
    """The mix itself: one row for each output slot, with the text of the block drawn for it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns ``shard``,
    ``slot`` (place in the shard), ``source``, ``doc_ids`` (documents that the
    block takes words from, in order) and ``text``. Each shard lies in one
    partition, in the order of its slots.

    NULL and empty texts give no words, and NULL is a source of its own. Each
    row is a document, also where rows repeat. An empty table gives no blocks.

    A block has ``block_words`` words, only the last one of a source may have
    fewer. White space between words stays; a blank line parts documents.
    """
    _, sources, pieces = _laid_out(docs, weights, share, max_repeats, block_words)
    drawn = draw_blocks(sources.select("source_no", "blocks", "draws"), seed)

    # Rows without text find their slots first, so that texts move only to their document's row and to their shard.
    # Plain columns without NULL let both sides keep the partitioning that they have.
    key = ["no_id", "id", "text_hash"]
    plain = [F.col("doc_id").isNull().alias("no_id"), F.coalesce("doc_id", F.lit(0)).cast("long").alias("id")]
    slots = pieces.drop("words").join(drawn.hint("merge"), ["source_no", "block"]).select(*plain, "text_hash", "copy", "start", "source_no", "shard", "turn", "block").repartition(*key)
    slots = slots.groupBy(*key, "copy").agg(F.first("start").alias("start"), F.first("source_no").alias("source_no"), F.collect_list(F.struct("shard", "turn", "block")).alias("slots"))
    texts = docs.select(*plain, F.xxhash64("text", "source").alias("text_hash"), "source", "text").repartition(*key).dropDuplicates(key)
    # The pieces are generated once, or the text would be cut anew for each slot.
    cut = F.explode(F.array(_cut(F.col("text"), block_words - F.col("start") % block_words, block_words)))
    texts = texts.join(slots.hint("merge"), key).select(F.when(~F.col("no_id"), F.col("id")).alias("doc_id"), "source", "source_no", "start", "slots", cut.alias("pieces"))
    first = F.floor(F.col("start") / block_words)
    filled = F.transform("slots", lambda s: F.struct(s["shard"].alias("shard"), s["turn"].alias("turn"), F.get("pieces", (s["block"] - first).cast("int")).alias("text")))
    filled = texts.select("doc_id", "source", "source_no", "start", F.explode(filled).alias("s")).select("s.shard", "source", "source_no", "s.turn", "start", "doc_id", "s.text")

    in_order = F.array_sort(F.collect_list(F.struct("start", "doc_id", "text"))).alias("pieces")
    blocks = filled.repartition("shard").groupBy("shard", "source", "source_no", "turn").agg(in_order)
    in_shard = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed), "source_no", "turn"), "source_no", "turn")
    blocks = blocks.withColumn("slot", F.row_number().over(in_shard) - 1)
    text = F.array_join(F.transform("pieces", lambda p: F.btrim(p["text"], F.lit(ASCII_SPACE))), "\n\n")
    return blocks.select("shard", "slot", "source", F.col("pieces.doc_id").alias("doc_ids"), text.alias("text")).sortWithinPartitions("shard", "slot")


def _cut(text: Column, first: Column, block_words: int) -> Column:
    """Pieces of ``block_words`` words, but of ``first`` words at the beginning."""
    text = F.ltrim(text, F.lit(ASCII_SPACE))
    head = F.regexp_substr(text, F.concat(F.lit(f"^{SPACED_WORD}{{1,"), first.cast("string"), F.lit("}+")))
    rest = F.substr(text, F.char_length(head) + 1)
    return F.concat(F.array(head), F.regexp_extract_all(rest, F.lit(f"{SPACED_WORD}{{1,{block_words}}}+"), F.lit(0)))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: float = 2.0,
    block_words: int = 64,
    seed: int = 17,
) -> DataFrame:
    """Decide how many words of each document the mix takes.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; its other columns stay.
    Adds ``size`` (words of the text), ``source_size``, ``target`` (words to
    take from the row's source), and ``taken`` (words that the drawn blocks
    take from this row, repeats counted, at most ``max_repeats`` times its size).

    NULL or empty texts have size 0 and nothing is taken from them. NULL is a
    source of its own. Each row is a document, also where ids or whole rows
    repeat. An empty table gives an empty table.
    """
    packed = docs.select(F.struct("*").alias("doc"), F.col("doc_id"), F.xxhash64("text", "source").alias("text_hash"))
    numbered = packed.withColumn("copy", F.row_number().over(_repeats()))
    words = words_taken(docs, weights, share, max_repeats, block_words, seed)
    both = numbered.alias("d").join(words.alias("t"), _same_row("d", "t"), "left").select("d.doc", "t.*")
    return with_outputs(both, "doc", **{c: F.col(c) for c in ("size", "source_size", "target", "taken")})


def words_taken(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: float = 2.0, block_words: int = 64, seed: int = 17
) -> DataFrame:
    """What ``mix_sources`` adds, keyed by ``doc_id``, ``text_hash`` and ``copy``, without moving any text."""
    sized, sources, pieces = _laid_out(docs, weights, share, max_repeats, block_words)
    drawn = draw_blocks(sources.select("source_no", "blocks", "draws"), seed).groupBy("source_no", "block").agg(F.count("*").alias("times"))
    taken = pieces.join(drawn.hint("merge"), ["source_no", "block"]).groupBy(*_ROW).agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    found = sized.alias("d").join(taken.alias("t"), _same_row("d", "t"), "left").select("d.*", F.coalesce("taken", F.lit(0)).alias("taken"))
    by_source = sources.select(F.col("source").alias("of"), "source_size", "target")
    return found.join(by_source, found.source.eqNullSafe(by_source.of), "left").drop("of", "source")


def _laid_out(docs: DataFrame, weights: tuple[int, ...], share: float, max_repeats: float, block_words: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sizes of the documents, the sources with their blocks and draws, and the pieces of documents in each block."""
    sized = docs.select("doc_id", F.xxhash64("text", "source").alias("text_hash"), "source", word_count(F.col("text")).alias("size"))
    sized = saved(sized.withColumn("copy", F.row_number().over(_repeats())), "document-sizes")

    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), list(weights), share, max_repeats)
    blocks = F.ceil(F.col("source_size") / block_words)
    draws = F.coalesce(F.round(F.col("target") * blocks / F.nullif("source_size", F.lit(0))).cast("long"), F.lit(0))
    sources = saved(sources.select("*", blocks.alias("blocks"), draws.alias("draws")), "source-targets")

    return sized, sources, _pieces(sized, sources, block_words)


#: What tells rows apart; ``copy`` numbers rows that repeat.
_ROW = ["doc_id", "text_hash", "copy"]
def _repeats():
    return Window.partitionBy("doc_id", "text_hash").orderBy(F.lit(0))


def _same_row(a: str, b: str) -> Column:
    first, *rest = [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in _ROW]
    for c in rest:
        first = first & c
    return first


def _pieces(sized: DataFrame, sources: DataFrame, block_words: int) -> DataFrame:
    """Cut each source's words into blocks: one row for each document and block with the words they share."""
    numbers = sources.select(F.col("source").alias("of"), "source_no")
    placed = sized.where("size > 0").join(F.broadcast(numbers) if _is_small(numbers) else numbers, F.col("source").eqNullSafe(F.col("of")))
    placed = placed.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(FANOUT * FANOUT)))
    in_bucket = Window.partitionBy("source_no", "bucket").orderBy("doc_id", "text_hash", "copy")
    placed = placed.withColumn("end", F.sum("size").over(in_bucket))
    buckets = placed.groupBy("source_no", "bucket").agg(F.sum("size").alias("amount")).withColumn("shelf", (F.col("bucket") / FANOUT).cast("int"))
    shelves = buckets.groupBy("source_no", "shelf").agg(F.sum("amount").alias("amount"))
    shelves = shelves.select("source_no", "shelf", _before("source_no", order="shelf").alias("shelf_start"))
    starts = buckets.select("source_no", "shelf", "bucket", _before("source_no", "shelf", order="bucket").alias("bucket_start"))
    placed = placed.join(starts.join(shelves, ["source_no", "shelf"]), ["source_no", "bucket"])
    end = F.col("shelf_start") + F.col("bucket_start") + F.col("end")
    placed = placed.select("doc_id", "text_hash", "copy", "source_no", (end - F.col("size")).alias("start"), end.alias("end"))
    first, last = (F.col("start") / block_words).cast("long"), ((F.col("end") - 1) / block_words).cast("long")
    placed = placed.withColumn("block", F.explode(F.sequence(first, last)))
    words = F.least("end", (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)
    return placed.select("doc_id", "text_hash", "copy", "source_no", "start", "block", words.alias("words"))


def _before(*group: str, order: str) -> Column:
    """The ``amount`` of all earlier rows of a group."""
    return F.sum("amount").over(Window.partitionBy(*group).orderBy(order)) - F.col("amount")


def _is_small(df: DataFrame, most: int = 100_000) -> bool:
    return df.limit(most + 1).count() <= most


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each of the ``documents`` the training mix takes."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source")
    return words_taken(docs).select("doc_id", "size", "source_size", "target", "taken")
