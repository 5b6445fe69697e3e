"""Customers recognised by shared contacts, and their erasure on request. All contacts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import re
import uuid
from collections import defaultdict
from decimal import Decimal as D

from pyspark.sql import functions as F

from tillroll import jobs
from tillroll.functions.privacy import phone_digits
from tillroll.operators.customers import customer_master
from tillroll.operators.linking import linked_groups
from tillroll.operators.privacy import erase_customers

SALES = "email string, phone string, revenue decimal(18,2), transaction_date date"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def contacts(email, phone) -> list[tuple[str, str]]:
    """The contacts of a row, read without Spark."""
    found = []
    text = (email or "").strip(" ").lower()
    if text not in ("", "not provided"):
        found.append(("email", text))
    number = (phone or "").strip(" ")
    if re.fullmatch(r"[0-9](\.[0-9]{0,9})?[eE]9", number):
        number = number[:-2].replace(".", "").ljust(10, "0")
    digits = re.sub("[^0-9]", "", number)
    return found + [("phone", digits[-10:])] * (len(digits) >= 10)


def customers_by_hand(rows) -> dict:
    parent: dict = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for email, phone, _, _ in rows:
        own = contacts(email, phone)
        for _, text in own:
            parent[root(text)] = root(own[0][1])
    groups = defaultdict(lambda: [set(), []])
    for row in rows:
        own = contacts(row[0], row[1])
        group = groups[root(own[0][1]) if own else None]
        group[0].update(own)
        group[1].append(row)
    out = {}
    for members, own in groups.values():
        days = [r[3] for r in own if r[3]]
        name = min((digest(text) for _, text in members), default="MASKED_NONE")
        kinds = [kind for kind, _ in members]
        out[name] = (kinds.count("email"), kinds.count("phone"), len(own), sum(r[2] for r in own), min(days, default=None), max(days, default=None))
    return out


def assert_customers(spark, rows):
    got = customer_master(spark.createDataFrame(rows, SALES)).collect()
    assert len(got) == len({r.customer_id for r in got})
    assert {r[0]: tuple(r[1:]) for r in got} == customers_by_hand(rows)


def test_phone_spellings_agree(spark):
    texts = {
        "9876543210": "9876543210", "+91 98765-43210": "9876543210", "9.87654321E9": "9876543210", " 9.87654321e9 ": "9876543210",
        "9E9": "9000000000", "98E9": None, "12345": None, "": None, "Not Provided": None, "٩٨٧٦٥٤٣٢١٠": None, None: None,
    }
    df = spark.createDataFrame([(t,) for t in texts], "phone string")
    assert {r.phone: r.digits for r in df.select("phone", phone_digits(F.col("phone")).alias("digits")).collect()} == texts


def test_shared_and_missing_contacts(spark):
    day = dt.date(2024, 1, 5)
    # The phone is also typed as an e-mail once.
    rows = [
        ("Asha@Example.com ", None, D("1.00"), day), ("asha@example.com", "+91 9876543210", D("2.50"), None), (None, "9.87654321E9", D("4.00"), dt.date(2023, 1, 1)),
        ("9876543210", None, D("8.00"), day), (None, None, D("0.25"), None), (" ", "123", D("0.50"), day), ("not provided", "", D("0.50"), day),
    ]
    assert_customers(spark, rows + rows[:1])
    assert customer_master(spark.createDataFrame([], SALES)).count() == 0


def test_long_chain_and_widely_shared_phone(spark):
    rng = random.Random(4)
    # Each link of the chain shares its e-mail with the one before and its phone with the next.
    chain = [(f"link{i // 2}@example.com", f"{7_000_000_000 + (i + 1) // 2}", D(1), None) for i in range(50)]
    shop = [(f"guest{i}@example.com", "9999999999", D(i), dt.date(2024, 1, 1 + i % 28)) for i in range(200)]
    others = [(f"c{rng.randrange(900)}@example.com" if rng.random() < 0.7 else None, str(8_000_000_000 + rng.randrange(900)) if rng.random() < 0.7 else None, D(3), None) for _ in range(1750)]
    rows = chain + shop + others
    rng.shuffle(rows)
    assert_customers(spark, rows)


def test_groups_of_links(spark):
    links = [(3, 2), (2, 1), (9, 9), (7, 8), (8, 7), (None, 4), (5, None)]
    got = linked_groups(spark.createDataFrame(links, "a int, b int")).collect()
    assert sorted(map(tuple, got)) == [(1, 1), (2, 1), (3, 1), (7, 7), (8, 7)]
    assert linked_groups(spark.createDataFrame([], "a int, b int")).count() == 0


def test_customers_add_up_to_silver(spark, odd_dir):
    total = jobs.silver(spark, odd_dir).agg(F.count("*"), F.sum("revenue")).first()
    assert jobs.customer_master_job(spark, odd_dir).agg(F.sum("transaction_count"), F.sum("total_revenue")).first() == total


def test_erasure_hides_the_customer_everywhere(spark):
    asha, ben = digest("asha@example.com"), digest("ben@example.com")
    rows = [
        ("Asha", "Other@example.com", "1", asha, "p1", 5), ("Ben", " ASHA@Example.com", "2", ben, "p2", 6),
        ("No Contact", "Not Provided", "3", "MASKED_NONE", "p3", 7), (None, None, None, None, None, 8),
    ]
    silver = spark.createDataFrame(rows, "customer_name string, customer_email string, customer_phone string, email_masked string, phone_masked string, revenue int")
    requests = spark.createDataFrame([(asha,), (asha,), ("MASKED_NONE",), (None,)], "email_masked string")
    hidden = ("Not Provided", "Not Provided", "Not Provided", "MASKED_NONE", "MASKED_NONE", 5)
    for most in (10, 0):
        once = erase_customers(silver, requests, broadcast_max_rows=most)
        assert {tuple(r) for r in once.collect()} == {hidden, ("Ben", "Not Provided", "2", ben, "p2", 6), rows[2], rows[3]}
        assert sorted(map(str, erase_customers(once, requests).collect())) == sorted(map(str, once.collect()))


def _some_customers(silver):
    return silver.select("email_masked").where("email_masked like 'a%'")
