"""Find benchmark items in documents, also where numbers, names or units were exchanged.

Texts become templates: numbers, capitalised words and units turn into typed
placeholders, other words stay. Windows of template words are joined by hash.
A second template has all words in lower case and no names, so copies in other
letter case are found too.
What stood in the placeholders must then translate consistently: if an item
says ``7`` twice, a re-parameterised copy says another number twice. Windows
that are copied without any exchange count in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.scratch import saved

#: Words that measure something, beside a number.
UNITS = (
    "km kg cm mm mg ml mph kwh miles mile metres meters metre meter feet foot inches inch pounds pound grams gram litres liters "
    "tonnes tons degrees dollars dollar euros euro cents rupees percent hours hour minutes minute seconds second days day weeks week months month years year"
).split()
NUMBER, NAME, UNIT = "#", "@", "%"


def template_word(word: Column) -> Column:
    """The word itself, or the placeholder for a number, a name or a unit."""
    initial = F.substring(word, 1, 1)
    return F.when(word < ":", NUMBER).when(initial != F.lower(initial), NAME).when(word.isin(UNITS), UNIT).otherwise(word)


def _words(text: Column) -> Column:
    return F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _windows(texts: DataFrame, keys: list[str], window: int) -> DataFrame:
    """A row for each window and template: the window's place, its hash, and its ``own`` words.

    Where the template in lower case is the same, there is one row. The arrays
    of a text are made once, and each window takes only its part of them, so the
    time grows with the length of the text and not with its square.
    """
    texts = texts.select(*keys, _words(F.col("text")).alias("words"))
    typed = F.transform("words", lambda w: F.xxhash64(template_word(w)))
    lower = F.transform("words", lambda w: F.xxhash64(template_word(F.lower(w))))
    texts = texts.select(*keys, F.explode(F.array(F.struct("words", typed.alias("typed"), lower.alias("lower")))).alias("t"))
    texts = texts.select(*keys, "t.words", "t.typed", "t.lower").where(F.size("words") >= window)
    texts = texts.withColumn("place", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
    part = lambda c: F.slice(c, F.col("place") + 1, F.lit(window))
    texts = texts.select(*keys, "words", "place", F.xxhash64(part("typed")).alias("a"), F.xxhash64(part("lower")).alias("b"))
    hashes = F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))
    return texts.select(*keys, "words", "place", F.explode(hashes).alias("window_hash")).select(*keys, "place", "window_hash", part("words").alias("own"))


#: Where lines and sentences end.
UNIT_END = r"[\n\r]+|(?<=[.!?])\s+"


def _whole_items(texts: DataFrame, items: DataFrame, window: int, broadcast_items: int) -> DataFrame:
    """Texts that hold all words of an item in a row, in any letter case.

    Items of fewer than ``window`` words must fill a line or a sentence, since a
    word or two of them stand in many texts by chance.
    """
    hashed = lambda text: F.transform(_words(text), lambda w: F.xxhash64(F.lower(w)))
    items = items.select("item_id", hashed(F.col("text")).alias("hashed")).where(F.size("hashed") > 0)
    items = saved(items.select("item_id", F.size("hashed").alias("length"), F.xxhash64("hashed").alias("item_hash")), "whole-items")
    wanted = F.broadcast(items) if items.limit(broadcast_items + 1).count() <= broadcast_items else items

    lines, sentences = F.split("text", r"[\n\r]+"), F.split("text", UNIT_END)
    units = texts.select("doc_id", "text_hash", F.explode(F.array_distinct(F.concat(lines, sentences))).alias("unit")).select("doc_id", "text_hash", hashed(F.col("unit")).alias("hashed"))
    found = units.select("doc_id", "text_hash", F.size("hashed").alias("length"), F.xxhash64("hashed").alias("item_hash")).where(F.col("length") < window)

    lengths = [r.length for r in items.where(F.col("length") >= window).select("length").distinct().collect()]
    if lengths:
        runs = texts.select("doc_id", "text_hash", F.explode(F.array(hashed(F.col("text")))).alias("hashed"))
        runs = runs.withColumn("length", F.explode(F.array(*[F.lit(n) for n in sorted(lengths)]))).where(F.size("hashed") >= F.col("length"))
        runs = runs.withColumn("place", F.explode(F.sequence(F.lit(1), F.size("hashed") - F.col("length") + 1)))
        found = found.union(runs.select("doc_id", "text_hash", "length", F.xxhash64(F.slice("hashed", F.col("place"), F.col("length")))))
    return found.join(wanted, ["length", "item_hash"]).select("doc_id", "text_hash", "item_id", F.lit(1.0).alias("share"))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 8, min_share: float = 0.4, broadcast_windows: int = 100_000
) -> DataFrame:
    """Pairs of documents and the benchmark items they contain.

    Returns ``doc_id``, ``text_hash`` (``xxhash64`` of the text), ``item_id`` and
    ``share``, the part of the item's windows found in the document with
    consistent placeholders. Pairs under ``min_share`` are left out.

    A window needs plain words in at least half of its places. An item without
    such a window, because it is short or mostly numbers and names, is found
    where all its words follow each other unchanged; one of fewer than
    ``window`` words only where it fills a line or a sentence. NULL and empty texts match
    nothing. Rows with equal id and text give one pair. The
    benchmark's windows are broadcast if there are at most ``broadcast_windows``
    of them with no word over 100 characters; others are joined by shuffle.
    """
    benchmark = benchmark.select(F.col("item_id"), F.col("text")).where("text is not null").distinct()
    items = _windows(benchmark.withColumn("item_text", F.xxhash64("text")), ["item_id", "item_text"], window)
    plain = F.size(F.filter("own", lambda w: template_word(w) == w))
    items = saved(items.where(plain * 2 >= window).withColumnRenamed("place", "item_place"), "benchmark-windows")
    long_word = F.exists("own", lambda w: F.length(w) > 100)
    small = items.limit(broadcast_windows + 1).count() <= broadcast_windows and items.where(long_word).isEmpty()
    wanted = F.broadcast(items) if small else items

    texts = docs.select(F.col("doc_id"), F.xxhash64("text").alias("text_hash"), F.col("text")).where("text is not null")
    found = _windows(texts, ["doc_id", "text_hash"], window).withColumnRenamed("own", "other").join(wanted, "window_hash")
    found = saved(found.select("doc_id", "text_hash", "item_id", "item_place", (F.col("place") - F.col("item_place")).alias("shift"), "own", "other"), "benchmark-matches")
    pairs = F.arrays_zip(F.col("own").alias("a"), F.col("other").alias("b"))
    # What stood in the placeholders, in lower case.
    pairs = F.transform(F.filter(pairs, lambda s: template_word(s["a"]) != s["a"]), lambda s: F.struct(F.lower(s["a"]).alias("a"), F.lower(s["b"]).alias("b")))
    found = found.select("doc_id", "text_hash", "item_id", "item_place", "shift", pairs.alias("slots"))

    slots = F.array_distinct(F.flatten(F.collect_set("slots")))
    copy = ["doc_id", "text_hash", "item_id", "shift"]
    unchanged = F.when(F.forall("slots", lambda s: s["a"] == s["b"]), F.col("item_place"))
    copies = found.groupBy(*copy).agg(slots.alias("slots"), F.collect_set("item_place").alias("places"), F.collect_set(unchanged).alias("unchanged"))
    # Two values of the item may become the same one, but none becomes two.
    consistent = F.size("slots") == F.size(F.array_distinct(F.transform("slots", lambda s: s["a"])))
    sizes = items.groupBy("item_id").agg(F.count_distinct("item_place").alias("windows"))
    places = F.when(consistent, F.col("places")).otherwise(F.col("unchanged"))
    covered = copies.select("doc_id", "text_hash", "item_id", F.explode(places).alias("item_place")).distinct()
    covered = covered.groupBy("doc_id", "text_hash", "item_id").agg(F.count("*").alias("covered"))
    share = F.col("covered") / F.col("windows")
    matched = covered.join(sizes, covered.item_id.eqNullSafe(sizes.item_id)).select(*[covered[c] for c in copy[:3]], share.alias("share"))
    matched = matched.where(F.col("share") >= min_share)

    searched = items.select(F.col("item_id").alias("of_item"), F.col("item_text").alias("of_text")).distinct()
    same = F.col("item_id").eqNullSafe(F.col("of_item")) & (F.xxhash64("text") == F.col("of_text"))
    rest = saved(benchmark.join(searched, same, "left_anti"), "items-without-windows")
    if rest.isEmpty():
        return matched
    whole = _whole_items(texts, rest, window, broadcast_windows)
    return matched.unionByName(whole).groupBy(*copy[:3]).agg(F.max("share").alias("share"))


def remove_leaks(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item; see ``find_leaks``."""
    leaks = find_leaks(docs, benchmark, **options).select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_text")).distinct()
    packed = docs.select(F.struct("*").alias("doc"))
    same = F.col("doc.doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("doc.text") == F.col("leaked_text"))
    return packed.join(leaks, same, "left_anti").select("doc.*")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain an item of the ``benchmark``, with the share of the item found."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet")).select("doc_id", "item_id", "share")
