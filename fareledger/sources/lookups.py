"""Validate that lookup tables have unique join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import functions as F
from pyspark.sql.functions import struct, to_json

from fareledger.operators.checks import composite_unique
from fareledger.operators.frames import union_feeds
from fareledger.sources.schemas import LOOKUP_KEYS
from fareledger.sources.tables import Tables

# The build's data quality checks already cover the `airlines` and `airports` keys.
UNCHECKED_LOOKUPS = ("fx_rates", "status_codes")


class DuplicateLookupKeysError(ValueError):
    """Raised when a lookup table has duplicate keys, which would fan out joins and overcount bookings and revenue."""


def require_unique_keys(
    tables: Tables, lookup_names: Sequence[str] = UNCHECKED_LOOKUPS
) -> None:
    """Raise `DuplicateLookupKeysError` on duplicate keys. Keys containing a null never join, so they are ignored."""
    key_json = to_json(struct("*")).alias("key")
    key_dfs = {
        name: tables[name].select(*LOOKUP_KEYS[name]).dropna().select(key_json)
        for name in lookup_names
    }
    duplicates_df = composite_unique(union_feeds(key_dfs, "name"), ["name", "key"])
    summary = duplicates_df.groupBy("name").agg(F.count("*"), F.min("key")).collect()
    if errors := [
        f"{name} repeats {count} keys, such as {key}"
        for name, count, key in sorted(summary)
    ]:
        raise DuplicateLookupKeysError("; ".join(errors))
