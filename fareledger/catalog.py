"""Registry of named queries: public functions in `_MODULES` whose first parameters are `(spark, data_dir)`."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fareledger.incremental import (
    booking_state,
    net_bookings,
    reconciliation,
    revenue_journal,
)
from fareledger.jobs import (
    build,
    daily,
    ingest,
    lookback,
    quarantine,
    reference_data,
    text_files,
)
from fareledger.learning import cancellations, currency, demand, fare_ranges, fares
from fareledger.plans import queries
from fareledger.quality import audits, drift, estimates, profiles, suite, timeliness
from fareledger.reports import (
    cash,
    commercial,
    history,
    orphan_matches,
    resubmissions,
    variances,
)
from fareledger.streaming import bookings, landing, payments, unmatched

_MODULES = (
    queries,
    *(build, daily, ingest, lookback, quarantine, reference_data, text_files),
    *(suite, audits, drift, estimates, profiles, timeliness),
    *(commercial, variances, cash, history, orphan_matches, resubmissions),
    *(net_bookings, reconciliation, booking_state, revenue_journal),
    *(landing, bookings, payments, unmatched),
    *(currency, fares, fare_ranges, cancellations, demand),
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def get_query_description(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]
