"""Contact-detail pseudonymisation operator."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.config import MASKED_NONE, NOT_PROVIDED
from tillroll.functions.privacy import mask_contact
from tillroll.operators.pricing import fits_broadcast

DEFAULT_PII = (("email", "email_masked"), ("phone", "phone_masked"))


def mask_pii(df: DataFrame, columns: Iterable[tuple[str, str]] = DEFAULT_PII, sentinel: str = MASKED_NONE) -> DataFrame:
    """Replace each raw contact column with its SHA-256 digest column, added last.

    The raw column is dropped; a column that is absent is skipped.
    """
    for raw, masked in columns:
        if raw in df.columns:
            df = df.withColumn(masked, mask_contact(F.col(raw), sentinel)).drop(raw)
    return df


def flag_requested(silver: DataFrame, requests: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Add ``_is_requested`` and ``_shows_requested`` to silver rows.

    ``requests`` holds digests as ``email_masked``. The first flag says that the
    row's own customer asked for erasure, the second that its secondary e-mail
    belongs to someone who did. Requests are broadcast up to
    ``broadcast_max_rows``. Beyond that the joins are shuffled; lines without a
    contact carry no key there, and adaptive execution splits them.
    """
    wanted = requests.select("email_masked").where(F.col("email_masked") != MASKED_NONE).distinct()
    small = fits_broadcast(wanted, broadcast_max_rows)

    def flagged(df: DataFrame, digest, flag: str) -> DataFrame:
        right = wanted.select(F.col("email_masked").alias("_requested"))
        joined = df.withColumn("_digest", F.nullif(digest, F.lit(MASKED_NONE)))
        joined = joined.join(F.broadcast(right) if small else right, F.col("_digest") == F.col("_requested"), "left")
        return joined.withColumn(flag, F.col("_requested").isNotNull()).drop("_digest", "_requested")

    out = flagged(silver, F.col("email_masked"), "_is_requested")
    if "customer_email" not in silver.columns:
        return out.withColumn("_shows_requested", F.lit(False))
    return flagged(out, mask_contact(F.col("customer_email")), "_shows_requested")


def erase_customers(silver: DataFrame, requests: DataFrame, broadcast_max_rows: int = 1_000_000) -> DataFrame:
    """Silver without the personal data of the customers in ``requests``; every sale stays with its revenue.

    Their rows look like those of customers who gave no name or contact. Where
    their address is someone else's ``customer_email``, it is removed as well.
    Erasing the same customers again changes nothing. NULL digests and the
    sentinel for missing contacts are no requests.
    """
    flagged = flag_requested(silver, requests, broadcast_max_rows)
    own = F.col("_is_requested")
    blank = {c: F.lit(NOT_PROVIDED) for c in ("customer_name", "customer_email", "customer_phone")}
    blank |= {c: F.lit(MASKED_NONE) for c in ("email_masked", "phone_masked")}
    hidden = {c: F.when(own | F.col("_shows_requested") if c == "customer_email" else own, value).otherwise(F.col(c)) for c, value in blank.items() if c in silver.columns}
    return flagged.select(*[hidden[c].alias(c) if c in hidden else c for c in silver.columns])
