from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillroll.llm.source_mix import mix_sources, mixed_blocks, mixed_documents, permuted, source_targets, words_taken


def test_targets_stop_at_twice_the_source_and_reshare(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 900)], "source string, source_size long")
    got = {r.source: r.target for r in source_targets(sizes, [3, 1, 2], 1.5, 2.0).collect()}
    # 3000 words by 3:1:2 would give a 1500, but it stops at 200; b and NULL share 2800 by 1:2, and NULL stops at 1800.
    assert got == pytest.approx({"a": 200, "b": 1000, None: 1800})


def test_permutation_reaches_every_place_once(spark):
    for size in (1, 2, 7, 1000):
        df = spark.range(size).select(permuted(F.col("id"), F.lit(size), F.lit(5)).alias("p"))
        assert sorted(r.p for r in df.collect()) == list(range(size))


def test_mix_comes_near_its_targets_and_repeats(documents):
    docs = documents([(i, "word " * (i % 300), f"s{i % 4 if i % 3 else 0}") for i in range(1500)])
    rows = mix_sources(docs).collect()
    assert sorted(rows, key=lambda r: r.doc_id) == sorted(mix_sources(docs).collect(), key=lambda r: r.doc_id)
    assert all(r.size == r.doc_id % 300 and r.taken <= 2 * r.size for r in rows)
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02)
        assert sum(r.size for r in own) == own[0].source_size


def test_blocks_hold_the_words_that_the_mix_takes(documents):
    rows = [(i, "\n".join(f"d{i}w{k}" for k in range(i * 7 % 300)), f"s{i % 3}" if i % 4 else None) for i in range(300)]
    rows += [(None, " x1  x2\t", "s0"), (5, None, "s1"), (7, "same row", "s1"), (7, "same row", "s1")]
    docs = documents(rows)
    blocks = mixed_blocks(docs).collect()
    assert blocks == mixed_blocks(docs).collect()
    shards = defaultdict(list)
    for b in blocks:
        shards[b.shard].append(b.slot)
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    # All blocks are full but the last of each source.
    short = {(b.source, b.text) for b in blocks if len(b.text.split()) != 64}
    assert len(short) <= 4 and all(len(b.text.split()) <= 64 for b in blocks)
    got = Counter(word for b in blocks for word in b.text.split())
    taken = Counter()
    for r in mix_sources(docs).collect():
        taken[r.doc_id, r.text] += r.taken
    for (_, text), n in taken.items():
        assert sum(got[w] for w in set((text or "").split())) == n
    long = next(b for b in blocks if len(b.doc_ids) == 1 and len(b.text.split()) == 64)
    assert long.text in dict((i, t) for i, t, _ in rows[:300])[long.doc_ids[0]]
    assert mixed_blocks(documents([])).count() == mixed_blocks(documents([(1, None, "a")])).count() == 0


def test_odd_rows_have_defined_results(documents):
    rows = [(1, None, None), (2, "", "a"), (None, "x y", None), (3, "x y", "a"), (3, "x y", "a"), (4, "w " * 30_000, "b")]
    docs = documents(rows).withColumn("size", F.lit("old")).withColumn("block", F.lit(1))
    got = mix_sources(docs).collect()
    assert len(got) == 6 and all(r.block == 1 for r in got)
    assert {(r.doc_id, r["size"]) for r in got} == {(1, 0), (2, 0), (None, 2), (3, 2), (4, 30_000)}
    assert all(r.taken <= 2 * r["size"] for r in got)
    assert mix_sources(documents([])).count() == 0
    assert [r.taken for r in mix_sources(documents([(1, None, "a")])).collect()] == [0]


def test_mix_of_a_folder_has_a_row_for_each_document(spark, small_dir):
    got = mixed_documents(spark, small_dir)
    assert got.dtypes == [("doc_id", "bigint"), ("size", "bigint"), ("source_size", "bigint"), ("target", "double"), ("taken", "bigint")]
    docs = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    rows = got.collect()
    assert {r.doc_id: r["size"] for r in rows} == docs and len(rows) == len(docs) and all(r.taken <= 2 * r["size"] for r in rows)


def test_drawn_blocks_are_joined_without_a_broadcast(documents):
    docs = documents([(i, "word " * 500, f"s{i % 3}") for i in range(60)])
    for mix in (words_taken(docs), mixed_blocks(docs)):
        mix.collect()
        plan = mix._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"SortMergeJoin\S* \[source_no#\d+, block#", plan)
        assert not re.search(r"BroadcastHashJoin \[source_no#\d+, block#", plan)
