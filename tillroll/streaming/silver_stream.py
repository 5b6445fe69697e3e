"""Build silver and keep gold current as nightly drops land, with Structured Streaming.

The feeds' landing folders are read as file streams, oldest files first. Each
micro-batch says which periods (a day, a week or a month of ``loaded_at``) have
new files. Those periods are built again from all their landed files by the
batch build's own rules and replace their partitions of the target. Exact
copies share their ``loaded_at``, so de-duplication never needs another period,
keeps no state between batches and loses no row, however late its file lands.

Progress lives in a checkpoint folder. Building a period twice gives the same
partition, so a job stopped at any point and restarted from its checkpoint
neither loses nor repeats rows. The gold aggregates keep sums per period, which
are replaced in the same way, and add them up after each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.config import DEFAULT_CONFIG, MONEY_TYPE, SILVER_COLUMNS, CleaningConfig
from tillroll.functions.money import exact_ratio
from tillroll.plans.silver import silver_of_drops
from tillroll.sources.feeds import conform_feed
from tillroll.sources.tables import PARQUET_CODEC, write_table


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def read_feed_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int = 30
) -> DataFrame:
    """A feed's landing folder as a stream of raw rows, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


@dataclass(frozen=True)
class LandingFeeds:
    """Landing folders of the feeds, with their raw schemas, and the static product table.

    ``period`` is what is built together: best the time that one landing file
    covers ("day", "week" or "month").
    """

    paths: Mapping[str, str]
    schemas: Mapping[str, T.StructType]
    products: DataFrame
    config: CleaningConfig = DEFAULT_CONFIG
    max_files_per_trigger: int = 30
    period: str = "day"

    def arrivals(self, spark: SparkSession) -> DataFrame:
        """The period in which each new row landed, as a stream."""
        times = None
        for name, path in self.paths.items():
            raw = read_feed_stream(spark, path, self.schemas[name], self.max_files_per_trigger)
            own = conform_feed(raw).select(F.date_trunc(self.period, "loaded_at").alias("landed"))
            times = own if times is None else times.union(own)
        return times

    def silver(self, spark: SparkSession, periods: Sequence) -> DataFrame:
        """Silver rows of the periods from everything that has landed in them."""
        landed = {
            name: spark.read.schema(self.schemas[name]).option("recursiveFileLookup", "true").parquet(path)
            for name, path in self.paths.items()
        }
        return silver_of_drops(landed, self.products, periods, self.config, self.period)


def _replace_periods(rows: DataFrame, path: str) -> None:
    """Replace the partitions of ``path`` for the periods in the column ``landed`` of ``rows``."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", PARQUET_CODEC)
    writer.partitionBy("landed").parquet(path)


def _start(spark: SparkSession, feeds: LandingFeeds, checkpoint: str, available_now: bool, update: Callable[[DataFrame], None]):
    def rebuild(batch: DataFrame, _batch_id: int) -> None:
        # One value for each period that has new files.
        periods = [r.landed for r in batch.distinct().collect()]
        if periods:
            update(feeds.silver(batch.sparkSession, periods).withColumn("landed", F.date_trunc(feeds.period, "loaded_at")))

    writer = feeds.arrivals(spark).writeStream.option("checkpointLocation", checkpoint).foreachBatch(rebuild)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_silver_stream(spark: SparkSession, feeds: LandingFeeds, target_path: str, checkpoint: str, available_now: bool = True):
    """Keep Parquet files at ``target_path`` holding silver, one partition for each period; returns the started query.

    With ``available_now`` the query processes everything that has landed, in
    micro-batches, and stops; a later run with the same checkpoint takes up
    only the periods with files that landed since.
    """
    return _start(spark, feeds, checkpoint, available_now, lambda silver: _replace_periods(silver, target_path))


def read_silver_output(spark: SparkSession, target_path: str, schema: T.StructType) -> DataFrame:
    """The rows a silver stream has written, in silver column order."""
    out = spark.read.schema(schema).parquet(target_path)
    return out.select(*[c for c in SILVER_COLUMNS if c in out.columns])


def gold_by_category(sums: DataFrame) -> DataFrame:
    """Revenue by category."""
    revenue, rows = F.col("revenue"), F.col("rows")
    return sums.select("category", revenue.alias("total_revenue"), rows.alias("transaction_count"), exact_ratio(revenue, rows).alias("avg_order_value"))


def gold_monthly(sums: DataFrame) -> DataFrame:
    """Revenue per transaction month."""
    return sums.select("year", "month_num", "month_name", F.col("revenue").alias("monthly_revenue"), F.col("rows").alias("transaction_count"))


#: The gold tables that a stream can keep: their group keys and final layout.
GOLD_STREAMS = {
    "gold_revenue_by_category": (("category",), gold_by_category),
    "gold_monthly_trend": (("year", "month_num", "month_name"), gold_monthly),
}


def run_gold_stream(spark: SparkSession, feeds: LandingFeeds, table: str, database: str, parts_path: str, checkpoint: str, available_now: bool = True):
    """Keep one of ``GOLD_STREAMS`` current as the table ``database.table``; returns the started query.

    Each micro-batch writes the whole small table to a new folder and then
    switches the catalog to it, so a reader never meets missing files and a
    stop leaves the earlier version. Other long-running sessions see the new one
    after ``REFRESH TABLE``. ``parts_path`` holds the sums of each period that
    the table is made of.
    """
    keys, finish = GOLD_STREAMS[table]

    def update(silver: DataFrame) -> None:
        sums = silver.groupBy("landed", *keys).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("rows"))
        _replace_periods(sums.hint("rebalance", "landed"), parts_path)
        parts = silver.sparkSession.read.schema(sums.schema).parquet(parts_path)
        total = parts.groupBy(*keys).agg(F.sum("revenue").cast(MONEY_TYPE).alias("revenue"), F.sum("rows").alias("rows"))
        write_table(finish(total), table, database)
        # Micro-batches run in a session of their own; the caller's would go on reading the version it knows.
        spark.catalog.refreshTable(f"{database}.{table}")

    return _start(spark, feeds, checkpoint, available_now, update)
