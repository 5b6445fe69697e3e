"""Who the customers are: sale lines brought together by the contacts they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.checkpoints import settled
from tillroll.config import MASKED_NONE, MONEY_TYPE
from tillroll.functions.money import money_sum
from tillroll.functions.privacy import mask_contact, phone_digits
from tillroll.operators.linking import linked_groups


def customer_master(sales: DataFrame) -> DataFrame:
    """One row for each customer, with their purchase history and no raw contact.

    ``sales`` needs ``email``, ``phone``, ``revenue`` and ``transaction_date``.
    E-mails count in lower case without surrounding spaces, phones by their last
    ten digits. Rows that share either, directly or through other rows, are one
    customer. ``customer_id`` is the smallest SHA-256 digest among the
    customer's contacts, so it stays the same until a smaller one joins.

    Rows without any contact form the customer ``MASKED_NONE``. Repeated rows
    count as often as they occur. No sales give no customers.

    Sale lines are first added up for each pair of e-mail and phone; everything
    after that works on the pairs.
    """
    # As bytes, digests take half the room of their text and sort alike.
    email = F.unhex(F.nullif(mask_contact(F.col("email")), F.lit(MASKED_NONE)))
    phone = F.unhex(F.sha2(phone_digits(F.col("phone")), 256))
    pairs = settled(
        sales.groupBy(email.alias("email"), phone.alias("phone")).agg(
            F.count("*").alias("transactions"),
            money_sum(F.col("revenue")).alias("revenue"),
            F.min("transaction_date").alias("first_purchase"),
            F.max("transaction_date").alias("last_purchase"),
        )
    )
    groups = linked_groups(pairs.select(F.col("email").alias("a"), F.col("phone").alias("b")))
    contact = F.coalesce("email", "phone")
    named = pairs.withColumn("node", contact).join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    customers = named.groupBy("root").agg(
        F.count_distinct("email").alias("email_count"),
        F.count_distinct("phone").alias("phone_count"),
        F.sum("transactions").alias("transaction_count"),
        money_sum(F.col("revenue")).alias("total_revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
    )
    customer_id = F.coalesce(F.lower(F.hex("root")), F.lit(MASKED_NONE)).alias("customer_id")
    return customers.select(customer_id, *[c for c in customers.columns if c != "root"])


def customer_cohorts(silver: DataFrame) -> DataFrame:
    """How many customers of each first-purchase month come back in later months, and what they spend.

    A customer is an ``email_masked``; lines without one are left out. Each
    cohort has a row for every month from its own to the latest month of any
    line, also months without purchases. Customers without any dated line form
    one row with NULL months.
    """
    month = F.trunc(F.col("transaction_date"), "month").cast("date")
    lines = silver.where(F.col("email_masked") != MASKED_NONE).groupBy("email_masked", month.alias("activity_month")).agg(F.sum("revenue").alias("revenue"))
    lines = settled(lines)
    firsts = lines.groupBy("email_masked").agg(F.min("activity_month").alias("cohort_month"))
    joined = lines.join(firsts, "email_masked").where("activity_month is not null or cohort_month is null")
    active = joined.groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active_customers"), money_sum(F.col("revenue")).alias("revenue"))
    # In a cohort's own month all of its customers are active.
    sizes = active.where(F.col("cohort_month").eqNullSafe(F.col("activity_month"))).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    latest = lines.agg(F.max("activity_month").alias("latest"))
    grid = sizes.join(F.broadcast(latest)).select("cohort_month", "cohort_size", F.explode_outer(F.sequence("cohort_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("activity_month"))
    same = grid.cohort_month.eqNullSafe(active.cohort_month) & grid.activity_month.eqNullSafe(active.activity_month)
    return grid.join(active, same, "left").select(
        grid.cohort_month, grid.activity_month, "cohort_size", F.coalesce("active_customers", F.lit(0)).alias("active_customers"), F.coalesce("revenue", F.lit(0).cast(MONEY_TYPE)).alias("revenue")
    )


def products_bought_together(silver: DataFrame, min_percent: int = 1) -> DataFrame:
    """Pairs of products that at least ``min_percent`` of all customers have both bought.

    ``lift`` above 1 means more often together than by chance. Lines without a
    product or an ``email_masked`` are left out; quantities and repeats don't
    matter. A product that too few customers bought is in no such pair and is
    dropped first. Equal baskets are then counted once, with their number, so a
    customer with very many lines is one short basket like any other.
    """
    bought = settled(silver.where((F.col("email_masked") != MASKED_NONE) & F.col("product_id").isNotNull()).select("email_masked", "product_id").distinct())
    customers = bought.select("email_masked").distinct().count()
    enough = lambda c: F.col(c) * 100 >= F.lit(customers * min_percent)
    products = settled(bought.groupBy("product_id").agg(F.count("*").alias("customers")).where(enough("customers")))
    baskets = bought.join(products, "product_id", "left_semi").groupBy("email_masked").agg(F.array_sort(F.collect_list("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("times"))
    first = baskets.select("basket", "times", F.posexplode("basket").alias("place", "product_a"))
    pairs = first.select("product_a", "times", F.explode(F.slice("basket", F.col("place") + 2, F.size("basket"))).alias("product_b"))
    pairs = pairs.groupBy("product_a", "product_b").agg(F.sum("times").alias("customers_both")).where(enough("customers_both"))
    for side in ("a", "b"):
        pairs = pairs.join(products.select(F.col("product_id").alias(f"product_{side}"), F.col("customers").alias(f"customers_{side}")), f"product_{side}")
    lift = F.col("customers_both").cast("double") * customers / (F.col("customers_a").cast("double") * F.col("customers_b"))
    return pairs.select("product_a", "product_b", "customers_both", "customers_a", "customers_b", lift.alias("lift"))
