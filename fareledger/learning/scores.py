"""Persist each model's holdout evaluation metrics."""

from __future__ import annotations

import logging

from pyspark.sql.functions import current_timestamp

from fareledger.incremental.tables import AppendOnlyTable
from fareledger.operators.frames import create_literal_df
from fareledger.sources.store import TableStore

log = logging.getLogger(__name__)

MODEL_QUALITY = "model_quality"


def record_quality(
    store: TableStore,
    model: str,
    metric: str,
    n_holdout: int,
    value: float | None,
    baseline: float | None,
) -> None:
    """Log a metric for a model and its naive baseline, and append both to the MODEL_QUALITY table."""
    log.info(
        "%s on %d held-out rows: %s %s, against %s for the baseline",
        model,
        n_holdout,
        metric,
        value,
        baseline,
    )
    schema = "model string, measure string, held_out_rows bigint, value double, baseline double"
    metrics_df = create_literal_df(
        store.spark, [(model, metric, n_holdout, value, baseline)], schema
    )
    revision = store.begin()
    AppendOnlyTable(MODEL_QUALITY).add(
        revision, metrics_df.withColumn("measured_at", current_timestamp())
    )
    revision.commit()
