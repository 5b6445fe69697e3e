from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.neighbours import nearest
from tillroll.llm.scratch import scratch_path
from tillroll.llm.warc import payload_digest, read_warcs, write_warcs


def test_pages_survive_a_round_trip(spark):
    long = "<p>é long page</p>" * 20_000
    rows = [(i, f"http://example.org/{i}", f"<html>page {i % 40} of a made-up site</html>") for i in range(60)]
    rows += [(100, None, None), (101, "http://example.org/a b", ""), (102, "u", long), (103, "u", long), (103, "u", long), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("digest", F.lit(1))
    got = read_warcs(write_warcs(pages, scratch_path(spark, "warc"))).collect()
    assert len(got) == len(rows)
    html = {i: h or "" for i, _, h in rows}
    for r in got:
        payload = html[r.page_id]
        first = min(i for i, h in html.items() if i is not None and h == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload.encode()), payload_digest(payload.encode()))
        assert (r.record_type, r.refers_to, r.html) == (("response", None, payload) if r.page_id == first else ("revisit", first, None))
    assert read_warcs(write_warcs(pages.limit(0), scratch_path(spark, "warc"))).count() == 0


def test_neighbours_reach_the_promised_recall(spark):
    rng = np.random.default_rng(1)
    data = rng.standard_normal((1500, 24)) * rng.uniform(0.5, 2, (1500, 1))
    data[7] = data[8] = data[9]
    rows = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [None] * 24), (5003, [float("nan")] * 24), (5004, [float("inf")] * 24), (5005, [1.0]), (None, [1.0] * 24), rows[20]]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    got = nearest(table, F.col("vec_id") % 20 == 0, block_rows=600).collect()
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.einsum("ij,j->i", data, data[q])
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]
        own = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in own] == list(range(1, 21)) and all(r.score == scores[r.vec_id] for r in own)
        assert [(-r.score, r.vec_id) for r in own] == sorted((-r.score, r.vec_id) for r in own)
        hits += len({r.vec_id for r in own} & set(best))
    assert hits >= 0.9 * len(got) and len(got) == 75 * 20
    few = nearest(table.where("vec_id < 5"), F.col("vec_id") == 0).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3, 4]
    assert nearest(table.limit(0), F.col("vec_id") == 0).count() == 0
