"""The streaming builds end with the batch builds' rows, also after a restart and with late files."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from tillroll.operators import reports
from tillroll.plans.silver import build_silver
from tillroll.sources.feeds import landed_in, landed_near, landing_spans
from tillroll.streaming import silver_stream as ss


def _rows(spark, drop: int):
    # Made-up sale lines: each drop repeats one line exactly and lands one line late.
    loaded = dt.datetime(2024, 1, drop + 1, 1, 0)
    base = [
        (f"T{drop}-1", 1, "laptop", "elec", "delhi", "online", f"a{drop}@example.com", "9000000001", 2, 100.0, 0.1, "03-04-2024", loaded),
        (f"T{drop}-1", 1, "laptop", "elec", "delhi", "online", f"a{drop}@example.com", "9000000001", 2, 100.0, 0.1, "03-04-2024", loaded),
        (f"T{drop}-2", 2, "sofa", None, "mumbai", None, None, None, 0, 250.0, 0.0, "2023-11-01", loaded),
        (f"T{drop}-3", 2, "sofa", "Furn", "MUMBAI", "offline", "b@example.com", None, 1, None, 0.0, "TBD", loaded),
    ]
    schema = ("transaction_id string, product_id bigint, product_name string, category string, city string, "
              "sales_channel string, email string, phone string, quantity bigint, price double, discount double, "
              "transaction_date string, loaded_at timestamp")
    return spark.createDataFrame(base, schema)


def _land(spark, root, drops):
    for d in drops:
        _rows(spark, d).coalesce(1).write.mode("append").parquet(f"{root}/feed/drop={d:03d}")


def _feeds(spark, root):
    products = spark.createDataFrame([(1, 100.0), (2, 250.0)], "product_id bigint, price double")
    return ss.LandingFeeds({"feed": f"{root}/feed"}, {"feed": _rows(spark, 0).schema}, products, max_files_per_trigger=1)


def _expected(spark, root, feeds):
    everything = spark.read.schema(feeds.schemas["feed"]).option("recursiveFileLookup", "true").parquet(f"{root}/feed")
    return build_silver({"feed": everything}, feeds.products)


def _sorted(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_restart_and_late_file_give_batch_rows(spark):
    root = f"{ss.checkpoint_root(spark)}/test-stream-{uuid.uuid4().hex[:8]}"
    feeds = _feeds(spark, root)
    # The drop of day 1 lands after all others, and day 2 lands in two files with the same rows.
    for landed, rows in (([0, 2, 3], 6), ([4, 1, 2], 10)):
        _land(spark, root, landed)
        ss.run_silver_stream(spark, feeds, f"{root}/silver", f"{root}/checkpoint").awaitTermination()
        expected = _expected(spark, root, feeds)
        got = ss.read_silver_output(spark, f"{root}/silver", expected.schema)
        assert got.count() == rows
        assert _sorted(got) == _sorted(expected)


@pytest.mark.parametrize(("table", "report"), [("gold_revenue_by_category", reports.revenue_by_category), ("gold_monthly_trend", reports.monthly_trend)])
def test_gold_follows_restart_and_late_file(spark, table, report):
    root = f"{ss.checkpoint_root(spark)}/test-gold-{uuid.uuid4().hex[:8]}"
    feeds = _feeds(spark, root)
    readers = []
    for landed in ([0, 2], [3, 1]):
        _land(spark, root, landed)
        ss.run_gold_stream(spark, feeds, table, "stream_test", f"{root}/parts", f"{root}/checkpoint").awaitTermination()
        expected = report(_expected(spark, root, feeds))
        readers.append((spark.table(f"stream_test.{table}").select(expected.columns), _sorted(expected)))
        # A reader that began before the second run still sees the first version.
        assert all(_sorted(reader) == rows for reader, rows in readers)
    assert readers[0][1] != readers[1][1]


def test_stop_during_a_run_then_restart(spark):
    root = f"{ss.checkpoint_root(spark)}/test-stop-{uuid.uuid4().hex[:8]}"
    feeds = _feeds(spark, root)
    _land(spark, root, range(0, 6))
    query = ss.run_silver_stream(spark, feeds, f"{root}/silver", f"{root}/checkpoint", available_now=False)
    # Stop as soon as the first micro-batch has committed, while drops are still waiting.
    while not query.recentProgress or query.recentProgress[-1]["numInputRows"] == 0:
        query.awaitTermination(0.2)
    query.stop()
    expected = _expected(spark, root, feeds)
    assert 0 < ss.read_silver_output(spark, f"{root}/silver", expected.schema).count() < 12
    ss.run_silver_stream(spark, feeds, f"{root}/silver", f"{root}/checkpoint").awaitTermination()
    assert _sorted(ss.read_silver_output(spark, f"{root}/silver", expected.schema)) == _sorted(expected)


def test_only_the_wanted_days_are_read(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/txn_feed_a.parquet")
    day = dt.datetime(2024, 1, 5, 1, 0)
    plan = landed_near(raw, day, day)._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(loaded_at" in plan


def test_days_far_apart_are_read_without_those_between(spark, small_dir):
    raw = spark.read.parquet(f"{small_dir}/txn_feed_a.parquet")
    days = [dt.datetime(2024, 9, 2), dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 6)]
    spans = landing_spans(days, 1)
    assert spans == [(dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 7)), (dt.datetime(2024, 9, 2), dt.datetime(2024, 9, 3))]
    found = landed_in(raw, spans)
    months = {r[0].month for r in found.select("loaded_at").distinct().collect()}
    assert months == {1, 9}
    assert "Or(And(GreaterThanOrEqual(loaded_at" in found._jdf.queryExecution().executedPlan().toString()
