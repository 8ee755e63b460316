"""Fuzzy matching of orphaned payments to candidate bookings.

A match is 'normalised' if the references differ only in case and padding. It is 'one_character' if the normalized
references differ at exactly one position and a payment equals the booking's fare. To avoid pairwise comparison, each
reference gets one blocking key per character that could be mistyped, so the join only produces candidate matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    length,
    lit,
    sequence,
    when,
    xxhash64,
)

from fareledger.functions.text import normalize_reference, remove_char_at
from fareledger.operators.joins import join_lookup, find_orphans
from fareledger.plans.bookings import BOOKING_KEY
from fareledger.plans.models import Models
from fareledger.scratch import materialize


def match_orphans(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return one row per orphaned reference and candidate booking, with the reference's payment and match counts."""
    fares = materialize(
        bookings.dropna(subset="pnr").select(
            *BOOKING_KEY, "fare_amount", "fare_currency"
        ),
        "fares",
    )
    charges = payments.dropna(subset="booking_ref").select(
        "booking_ref", "amount", "currency"
    )
    orphans = (
        find_orphans(charges, fares, "booking_ref", "pnr")
        .groupBy(*charges.columns)
        .count()
    )

    # Materialize after the explode so that Spark picks the join strategy from the actual size.
    orphan_keys = materialize(
        _build_blocking_keys(orphans, "booking_ref", "amount", "currency"), "spellings"
    )
    # A one-character match requires a fare equal to an orphan's price, so all other bookings need only one key.
    orphan_prices = materialize(
        orphan_keys.filter(col("position") == 1)
        .select("amount", "currency")
        .distinct(),
        "prices",
    )
    enriched_fares = join_lookup(
        fares,
        orphan_prices,
        {"amount": "fare_amount", "currency": "fare_currency"},
        orphaned_amount="amount",
    )
    booking_keys = _build_blocking_keys(
        enriched_fares, "pnr", "orphaned_amount", "fare_currency"
    ).drop("position")
    match_kind = (
        when(col("position") == 0, "normalised")
        .otherwise("one_character")
        .alias("match_kind")
    )
    matches = (
        orphan_keys.join(booking_keys, "spelling")
        .filter(_is_match())
        .select("booking_ref", *BOOKING_KEY, match_kind)
        .distinct()
    )

    event_counts = (
        orphan_keys.filter(col("position") == 0)
        .groupBy("booking_ref")
        .agg(F.sum("count").alias("orphan_events"))
    )
    candidate_count = count("*").over(Window.partitionBy("booking_ref"))
    return matches.join(event_counts, "booking_ref").withColumn(
        "candidates", candidate_count
    )


def orphan_payment_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest bookings for payments whose reference was padded, lower-cased or mistyped in one character."""
    models = Models.open(spark, data_dir)
    return match_orphans(models.stage_payments, models.bookings_deduped)


def _build_blocking_keys(
    rows: DataFrame, reference: str, amount: str, currency: str
) -> DataFrame:
    """Explode into hash keys: the normalized reference at `position` 0, else the price and reference minus that character."""
    normalized_ref = col("_normal")
    price_hash = col("_price")
    position = col("position")
    price_hash_expr = when(
        isnotnull(amount) & isnotnull(currency), xxhash64(amount, currency)
    )
    positions = sequence(
        lit(0), when(price_hash.isNull(), 0).otherwise(length(normalized_ref))
    )
    masked_hash = xxhash64(
        price_hash, position, remove_char_at(normalized_ref, position)
    )
    return (
        rows.withColumns(
            {"_normal": normalize_reference(reference), "_price": price_hash_expr}
        )
        .withColumn("position", explode(positions))
        .withColumn(
            "spelling",
            when(position == 0, xxhash64(normalized_ref)).otherwise(masked_hash),
        )
        .drop("_normal", "_price")
    )


def _is_match() -> Column:
    """Verify a hash match against the actual references and prices."""
    payment_ref = normalize_reference("booking_ref")
    pnr = normalize_reference("pnr")
    position = col("position")
    same_price = (col("amount") == col("fare_amount")) & (
        col("currency") == col("fare_currency")
    )
    differs_by_one_char = (payment_ref != pnr) & (
        remove_char_at(payment_ref, position) == remove_char_at(pnr, position)
    )
    return when(position == 0, payment_ref == pnr).otherwise(
        differs_by_one_char & same_price
    )
