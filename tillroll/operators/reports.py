"""Gold aggregates, headline KPIs, period slices, shares, ranks and top-k reports.

All aggregates are exact: revenue sums are decimal, averages are exact
quotients rounded half away from zero. Group keys here have few values
(categories, cities, channels, months, product names), so partial aggregation
before the shuffle keeps even a key holding a third of the rows cheap. Windows
without a partition key are applied only to these small aggregates, never to
sale rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.config import MONEY_TYPE, UNKNOWN
from tillroll.functions.money import exact_ratio, money_sum, percent_change
from tillroll.functions.privacy import digest_bytes


def _revenue(df: DataFrame, keys: Sequence[str], *extra: Column, revenue_name: str = "total_revenue",
             with_avg: bool = False, with_customers: bool = False) -> DataFrame:
    aggs = [money_sum(F.col("revenue")).alias(revenue_name), F.count(F.lit(1)).alias("transaction_count")]
    if with_customers:
        aggs.append(F.count_distinct(digest_bytes(F.col("email_masked"))).alias("unique_customers"))
    aggs.extend(extra)
    out = df.groupBy(*keys).agg(*aggs)
    if with_avg:
        out = out.withColumn("avg_order_value", exact_ratio(F.col(revenue_name), F.col("transaction_count")))
    return out


def by_revenue(df: DataFrame, key: str, revenue: str = "total_revenue") -> DataFrame:
    """Order by revenue descending, ties by ``key`` ascending with NULL last."""
    return df.orderBy(F.col(revenue).desc(), F.col(key).asc_nulls_last())


def revenue_by_category(silver: DataFrame) -> DataFrame:
    """Per category: total revenue, transactions (rows) and exact average order value."""
    return by_revenue(_revenue(silver, ["category"], with_avg=True), "category")


def revenue_by_standard_category(sales: DataFrame) -> DataFrame:
    """Like ``revenue_by_category``, by the product table's ``standard_category``; NULL counts as ``Unknown``."""
    known = sales.withColumn("standard_category", F.coalesce("standard_category", F.lit(UNKNOWN)))
    return by_revenue(_revenue(known, ["standard_category"], with_avg=True), "standard_category")


def revenue_by_city(silver: DataFrame) -> DataFrame:
    """Per city: total revenue, transactions and exact distinct ``email_masked`` customers.

    The missing-contact sentinel counts as one customer in each city where it occurs.
    """
    return by_revenue(_revenue(silver, ["city"], with_customers=True), "city")


def product_sales(silver: DataFrame) -> DataFrame:
    """Per product name (not id): units sold and total revenue, for every product."""
    out = silver.groupBy("product_name").agg(
        F.sum("quantity").alias("units_sold"), money_sum(F.col("revenue")).alias("total_revenue")
    )
    return by_revenue(out, "product_name")


def monthly_trend(silver: DataFrame) -> DataFrame:
    """Per calendar month: revenue and transactions; undated rows form a NULL group, first."""
    out = silver.groupBy("year", "month_num", "month_name").agg(
        money_sum(F.col("revenue")).alias("monthly_revenue"), F.count(F.lit(1)).alias("transaction_count")
    )
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("month_num").asc_nulls_first())


def seen_by(silver: DataFrame, run_at: Column) -> DataFrame:
    """The rows that a run at ``run_at`` saw: those landed until then, that moment included."""
    return silver.where(F.col("loaded_at") <= run_at)


def closing_run(day: Column) -> Column:
    """When the month of ``day`` is first reported complete: at 01:00 on the first day of the next month."""
    return F.add_months(F.trunc(day, "month"), 1).cast("timestamp") + F.expr("INTERVAL 1 HOUR")


def monthly_restatement(silver: DataFrame) -> DataFrame:
    """How far each month's revenue moved after its closing run, because sales landed late.

    One row per month with dated rows. ``first_revenue`` is what the closing run
    saw, ``current_revenue`` what all rows say now, ``late_transactions`` the
    rows landed since. A row without a landing time counts as late. Undated rows
    belong to no month. One aggregation, whatever the number of months.
    """
    on_time = F.coalesce(F.col("loaded_at") <= closing_run(F.col("transaction_date")), F.lit(False))
    out = silver.where("transaction_date is not null").groupBy("year", "month_num").agg(
        F.coalesce(money_sum(F.when(on_time, F.col("revenue"))), F.lit(0).cast(MONEY_TYPE)).alias("first_revenue"),
        money_sum(F.col("revenue")).alias("current_revenue"),
        F.count_if(~on_time).alias("late_transactions"),
    )
    restated = (F.col("current_revenue") - F.col("first_revenue")).cast(MONEY_TYPE)
    return out.select("year", "month_num", "first_revenue", "current_revenue", restated.alias("restated_revenue"), "late_transactions").orderBy("year", "month_num")


def monthly_trend_as_of(silver: DataFrame, run_at: Column) -> DataFrame:
    """The monthly trend as a run at ``run_at`` published it."""
    return monthly_trend(seen_by(silver, run_at))


def revenue_by_channel(silver: DataFrame) -> DataFrame:
    """Per sales channel: revenue and transactions."""
    return by_revenue(_revenue(silver, ["sales_channel"]), "sales_channel")


def kpi_summary(silver: DataFrame) -> DataFrame:
    """One row: total revenue, transactions and average order value (NULLs on empty input)."""
    out = silver.agg(money_sum(F.col("revenue")).alias("total_revenue"), F.count(F.lit(1)).alias("total_transactions"))
    return out.withColumn("avg_order_value", exact_ratio(F.col("total_revenue"), F.col("total_transactions")))


def kpis_by_year(silver: DataFrame) -> DataFrame:
    """The headline figures for each transaction year; undated rows form the NULL year."""
    return _revenue(silver, ["year"], with_avg=True).orderBy(F.col("year").asc_nulls_first())


def slice_period(silver: DataFrame, year: int | None = None, quarter: int | None = None) -> DataFrame:
    """Rows of one year and/or quarter, for slicer-style reports; filters push into the scan."""
    out = silver
    if year is not None:
        out = out.where(F.col("year") == year)
    if quarter is not None:
        out = out.where(F.col("quarter") == quarter)
    return out


def channel_split_by_year(silver: DataFrame) -> DataFrame:
    """Revenue and transactions per (year, sales_channel)."""
    return _revenue(silver, ["year", "sales_channel"])


def category_revenue_by_quarter(silver: DataFrame) -> DataFrame:
    """Category revenue, transactions and average order value per calendar quarter (1-4)."""
    return _revenue(silver, ["quarter", "category"], with_avg=True)


def city_revenue_by_quarter(silver: DataFrame) -> DataFrame:
    """City revenue, transactions and distinct customers per calendar quarter (1-4)."""
    return _revenue(silver, ["quarter", "city"], with_customers=True)


def category_product_revenue(silver: DataFrame) -> DataFrame:
    """Revenue, units and transactions per (category, product_name)."""
    return silver.groupBy("category", "product_name").agg(
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.sum("quantity").alias("units_sold"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def revenue_by_payment_method(silver: DataFrame) -> DataFrame:
    """Per payment method: revenue, transactions and exact average order value."""
    return by_revenue(_revenue(silver, ["payment_method"], with_avg=True), "payment_method")


# Landing-delay buckets in days between the sale date and the day its row landed.
DELAY_BUCKETS = ((None, -1, "landed_before_sale"), (0, 1, "0-1"), (2, 7, "2-7"), (8, 30, "8-30"), (31, 120, "31-120"), (121, None, "over_120"))


def landing_delay_profile(silver: DataFrame) -> DataFrame:
    """How late rows land: rows, revenue and the largest delay per bucket of days after the sale.

    Late rows decide how long a month's figures keep changing after it ends,
    and so how far back an incremental or streaming update must reach.
    """
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("transaction_date"))
    bucket = F.lit("undated")
    for low, high, label in reversed(DELAY_BUCKETS):
        cond = F.lit(True)
        if low is not None:
            cond = cond & (delay >= low)
        if high is not None:
            cond = cond & (delay <= high)
        bucket = F.when(delay.isNotNull() & cond, F.lit(label)).otherwise(bucket)
    return (
        silver.withColumn("_delay", delay)
        .groupBy(bucket.alias("delay_bucket"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            money_sum(F.col("revenue")).alias("total_revenue"),
            F.max("_delay").alias("max_delay_days"),
        )
    )


def repeat_customers_by_city(silver: DataFrame, sentinel: str = "MASKED_NONE") -> DataFrame:
    """Per city: pseudonymised customers, those with two or more sale lines, and their share.

    Lines without a contact (the sentinel) are left out, since they cannot be
    told apart. Two aggregation levels: (city, customer), then city.
    """
    known = silver.where(F.col("email_masked") != sentinel)
    per_customer = known.groupBy("city", "email_masked").agg(F.count(F.lit(1)).alias("_lines"))
    out = per_customer.groupBy("city").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("_lines") >= 2).alias("repeat_customers")
    )
    return out.withColumn("repeat_rate", (F.col("repeat_customers") / F.col("customers")).cast("double"))


def approx_customers_by_city(silver: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per city: exact transactions and an HLL-sketch estimate of distinct ``email_masked`` customers.

    Each task keeps one fixed-size sketch per city instead of the set of
    customers, so memory stays constant however many customers a city has;
    small counts are kept exactly by the sketch's list mode. The relative
    standard error is about 1.04 / sqrt(2 ** lg_config_k), 1.6% at the default.
    """
    return silver.groupBy("city").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("email_masked"), lg_config_k)).alias("unique_customers_estimate"),
    )


def customer_sketches(silver: DataFrame, keys: Sequence[str] = ("city",), lg_config_k: int = 12) -> DataFrame:
    """Mergeable per-group customer sketches; combine them later with ``hll_union_agg``."""
    return silver.groupBy(*keys).agg(F.hll_sketch_agg(F.col("email_masked"), lg_config_k).alias("customer_sketch"))


def month_over_month(monthly: DataFrame) -> DataFrame:
    """Percentage change of revenue against the previous calendar month, for dated months.

    The previous month is found by its index, so a gap month yields NULL instead
    of a comparison with an older month. A window over the months does this, so
    the sales behind them are read once.
    """
    dated = monthly.where(F.col("year").isNotNull()).select(
        "year", "month_num", "monthly_revenue", (F.col("year") * 12 + F.col("month_num") - 1).alias("_idx")
    )
    month_before = Window.orderBy("_idx").rangeBetween(-1, -1)
    found = F.when(F.col("_idx").isNotNull(), F.collect_list(F.struct("monthly_revenue")).over(month_before))
    out = dated.withColumn("_prev", found).select("*", F.explode_outer("_prev").alias("_row")).withColumn("prev_month_revenue", F.col("_row.monthly_revenue"))
    return out.select(
        "year",
        "month_num",
        "monthly_revenue",
        "prev_month_revenue",
        percent_change(F.col("monthly_revenue"), F.col("prev_month_revenue")).alias("mom_pct"),
    ).orderBy("year", "month_num")


def rank_by(df: DataFrame, column: str = "total_revenue", output: str = "revenue_rank") -> DataFrame:
    """Competition rank by ``column`` descending: ties share a rank and the next is skipped."""
    return df.withColumn(output, F.rank().over(Window.orderBy(F.col(column).desc())))


def with_share(df: DataFrame, column: str = "total_revenue", output: str = "revenue_share") -> DataFrame:
    """Each row's fraction of the column total; NULL for every row when the total is zero."""
    total = F.sum(F.col(column)).over(Window.partitionBy())
    return df.withColumn(output, F.when(total != 0, (F.col(column) / total).cast("double")))


def top_n(df: DataFrame, key: str, n: int = 10, column: str = "total_revenue", position: str = "position") -> DataFrame:
    """The ``n`` rows with the greatest ``column``, ties by ``key`` ascending (NULL last), numbered 1..n.

    The sort with a limit plans as a top-k in every partition followed by one
    merge of at most ``n`` rows per partition; the numbering then runs over
    those ``n`` rows only.
    """
    order = [F.col(column).desc(), F.col(key).asc_nulls_last()]
    best = df.orderBy(*order).limit(n)
    numbered = best.withColumn(position, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(position, *df.columns).orderBy(position)


def sample_rows(df: DataFrame, columns: Sequence[str], n: int, order_by: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, projected to ``columns`` (a top-k, not a full sort)."""
    return df.orderBy(*order_by).limit(n).select(*columns)


REPORT_KEYS = {
    "category": "category",
    "city": "city",
    "product": "product_name",
    "channel": "sales_channel",
}


def ordered_reports(gold: dict[str, DataFrame]) -> DataFrame:
    """Display position of every row of every gold report, ties broken on the group key.

    ``gold`` maps report names (category, city, product, channel, month) to
    their gold tables. Each report is numbered in its own window partition.
    """
    parts = []
    for report, key in REPORT_KEYS.items():
        if report not in gold:
            continue
        g = gold[report]
        w = Window.orderBy(F.col("total_revenue").desc(), F.col(key).asc_nulls_last())
        parts.append(
            g.select(
                F.lit(report).alias("report"),
                F.col(key).cast("string").alias("group_key"),
                F.row_number().over(w).cast("int").alias("position"),
            )
        )
    if "month" in gold:
        m = gold["month"]
        w = Window.orderBy(F.col("year").asc_nulls_first(), F.col("month_num").asc_nulls_first())
        label = F.when(F.col("year").isNotNull(), F.format_string("%04d-%02d", F.col("year"), F.col("month_num")))
        parts.append(
            m.select(F.lit("month").alias("report"), label.alias("group_key"), F.row_number().over(w).cast("int").alias("position"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def product_returns(silver: DataFrame, returns: DataFrame) -> DataFrame:
    """Units and value sold and returned per product, with the share of units that came back.

    ``returns`` has the returned lines with positive ``quantity`` and ``revenue``.
    """
    sides = [df.select("product_id", F.col("quantity").alias(units), F.col("revenue").alias(value)) for df, units, value in ((silver, "units_sold", "revenue"), (returns, "units_returned", "returned_value"))]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True)
    none = F.lit(0)
    out = both.groupBy("product_id").agg(
        F.coalesce(F.sum("units_sold"), none).alias("units_sold"),
        F.coalesce(money_sum(F.col("revenue")), none.cast(MONEY_TYPE)).alias("revenue"),
        F.coalesce(F.sum("units_returned"), none).alias("units_returned"),
        F.coalesce(money_sum(F.col("returned_value")), none.cast(MONEY_TYPE)).alias("returned_value"),
    )
    return out.withColumn("return_rate", F.when(F.col("units_sold") != 0, F.col("units_returned").cast("double") / F.col("units_sold")))


def table_changes(before: DataFrame, after: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Which sales were added, removed or changed between two builds of one table, with their revenue in each.

    Equal rows cancel one for one, NULL being equal to NULL. Of the rows left
    over for a key, as many as both sides have count as changed. Keys without
    such rows are left out. Copies are counted before anything is compared.
    """
    columns = before.columns
    both = before.withColumn("_side", F.lit(-1)).unionByName(after.withColumn("_side", F.lit(1)))
    rows = both.groupBy(*columns).agg(F.sum("_side").alias("_left"), F.count_if(F.col("_side") < 0).alias("_before"), F.count_if(F.col("_side") > 0).alias("_after"))
    total = lambda copies: money_sum(F.col("revenue") * F.col(copies).cast("decimal(10,0)"))
    sums = rows.groupBy(key).agg(
        F.sum(F.greatest("_left", F.lit(0))).alias("_more"), F.sum(F.greatest(-F.col("_left"), F.lit(0))).alias("_less"), total("_before").alias("_was"), total("_after").alias("_is")
    )
    changed, none = F.least("_more", "_less"), F.lit(0).cast(MONEY_TYPE)
    return sums.where("_more + _less > 0").select(
        key, (F.col("_more") - changed).alias("added_rows"), (F.col("_less") - changed).alias("removed_rows"), changed.alias("changed_rows"),
        F.coalesce("_was", none).alias("revenue_before"), F.coalesce("_is", none).alias("revenue_after"),
    )
