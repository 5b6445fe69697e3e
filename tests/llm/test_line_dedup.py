from __future__ import annotations

from pyspark.sql import functions as F

from tillroll.llm.line_dedup import drop_repeated_lines

LINE = "Subscribe to our newsletter for weekly news and offers"


def texts(df):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in df.collect()}


def test_repeated_line_stays_only_in_the_largest_id(documents):
    docs = documents([(i, f"own {i}\n  {LINE.upper() if i % 2 else LINE}\t\nend\n{LINE}", "a") for i in range(5)])
    got = texts(drop_repeated_lines(docs))
    assert got[4] == (f"own 4\n  {LINE}\t\nend\n{LINE}", 4, 0)
    assert [got[i] for i in range(4)] == [(f"own {i}\nend", 4, 2) for i in range(4)]


def test_rare_and_short_lines_stay(documents):
    docs = documents([(i, f"{'x' * 39}\n{LINE if i < 4 else 'other'}", "a") for i in range(9)])
    assert all(n == 0 for _, _, n in texts(drop_repeated_lines(docs)).values())


def test_odd_rows_have_defined_results(documents, spark):
    rows = [(1, None, None), (2, "", "a"), (None, LINE, "a"), (None, LINE, "a"), (3, LINE, "a"), (3, LINE, "a"), (4, LINE, "a"), (5, LINE, "a"), (6, LINE, "a")]
    docs = documents(rows).withColumn("doomed", F.lit(7)).withColumn("n_lines", F.lit("old"))
    out = drop_repeated_lines(docs)
    assert out.columns == [*docs.columns, "n_dropped"]
    got = [(r.doc_id, r.text, r.n_lines, r.n_dropped, r.doomed) for r in out.collect()]
    expected = [(1, None, 1, 0, 7), (2, "", 1, 0, 7), (6, LINE, 1, 0, 7)] + [(i, "", 1, 1, 7) for i in (None, None, 3, 3, 4, 5)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert drop_repeated_lines(documents([]).withColumn("doomed", F.lit(7))).count() == 0


def test_very_long_text_keeps_its_own_lines(documents):
    own = "\n".join(f"line {i} of a long text that no other one has" for i in range(20_000))
    docs = documents([(0, f"{LINE}\n{own}\n{LINE}", "a"), *[(i, LINE, "a") for i in range(1, 5)]])
    assert texts(drop_repeated_lines(docs))[0] == (own, 20_002, 2)
