"""The full build: run all models and checks, and publish the marts only if no error-level check fails."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from fareledger.jobs.warehouse import CHECK_RESULTS, Warehouse, get_failed_rows_store
from fareledger.operators.checks import (
    ERROR,
    PASS,
    WARN,
    CheckResult,
    run_checks,
    build_summary_table,
)
from fareledger.operators.frames import create_literal_df, union_all
from fareledger.plans.models import LAYERS, StoredModels
from fareledger.plans.vocabulary import REPORTING_CURRENCY
from fareledger.quality.offenders import normalize_failed_rows
from fareledger.quality.suite import build_checks
from fareledger.sources.lookups import require_unique_keys
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables, Tables, register_view

log = logging.getLogger(__name__)

_LOG_LEVELS = {PASS: logging.INFO, WARN: logging.WARNING, ERROR: logging.ERROR}


@dataclass(frozen=True)
class BuildResult:
    """A build's models, its check results, and the most severe of those results (`verdict`)."""

    models: StoredModels
    checks: DataFrame
    verdict: str

    @property
    def published(self) -> bool:
        return self.verdict != ERROR

    def model_report(self) -> DataFrame:
        """Return one row per model with its layer, row count and whether it was published."""
        layers = {name: layer for layer, names in LAYERS.items() for name in names}
        counts = self.models.row_counts()
        rows = [
            (
                name,
                layer,
                counts[name],
                self.verdict,
                self.published and layer == "mart",
            )
            for name, layer in layers.items()
        ]
        schema = "model string, layer string, row_count bigint, verdict string, published boolean"
        return create_literal_df(self.checks.sparkSession, rows, schema)


class ChecksFailed(Exception):
    """Raised when a build completes but an error-level check fails. Previously published marts are unchanged."""

    def __init__(self, failed_checks: list[str], result: BuildResult):
        super().__init__(f"Failed checks: {', '.join(failed_checks)}")
        self.result = result


def build(
    tables: Tables, store: TableStore, default_currency: str = REPORTING_CURRENCY
) -> BuildResult:
    """Build and check all models, then publish both marts atomically or raise `ChecksFailed`.

    Follows write-audit-publish, so the validated rows are exactly the ones published. Whether or not the checks
    pass, the staging and intermediate models are registered as SQL views, `check_results` is replaced, and failed
    rows are stored under the build number. Lookups with duplicate keys are rejected before anything is built.
    """
    require_unique_keys(tables)
    revision = store.begin()
    build_no = revision.notes.get("last_build", 0) + 1
    models = StoredModels(
        tables, write=revision.replace, default_currency=default_currency
    )
    for name in (*LAYERS["staging"], *LAYERS["intermediate"]):
        register_view(models[name], name)

    results = _run_and_store_checks(models, get_failed_rows_store(store, build_no))
    verdict = max((check.result for check in results), key=_LOG_LEVELS.get)
    if verdict == ERROR:
        revision = store.begin()
    else:
        revision.notes["published_build"] = build_no
    revision.notes["last_build"] = build_no
    result = BuildResult(
        models,
        revision.replace(build_summary_table(store.spark, results), CHECK_RESULTS),
        verdict,
    )
    revision.commit()

    if not result.published:
        raise ChecksFailed(
            [check.check_name for check in results if check.result == ERROR], result
        )
    for name in LAYERS["mart"]:
        register_view(models[name], name)
    return result


def warehouse_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the build and return its model report, even if failed checks blocked publishing."""
    return _build_allowing_failed_checks(
        ParquetTables(spark, data_dir), TableStore(spark, output_dir)
    ).model_report()


def failed_check_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the build and return the stored failed rows of every check, normalized to a common schema."""
    store = TableStore(spark, output_dir)
    checks = _build_allowing_failed_checks(
        ParquetTables(spark, data_dir), store
    ).checks.collect()
    warehouse = Warehouse(store)
    return union_all(
        normalize_failed_rows(warehouse.failed_rows(name), name, severity)
        for name, severity, *_ in checks
    )


def _run_and_store_checks(
    models: StoredModels, failed_rows_store: TableStore
) -> list[CheckResult]:
    """Run and log all checks, and commit their failed rows with metadata mapping each check to its table."""
    revision = failed_rows_store.begin()

    def write_failed_rows(failed_rows: DataFrame, check_names: list[str]) -> DataFrame:
        table = check_names[0].partition(".")[0].replace(":", "_")
        revision.notes.update(dict.fromkeys(check_names, table))
        return revision.replace(failed_rows, table)

    results = run_checks(build_checks(models), write_failed_rows)
    revision.commit()
    for check in results:
        log.log(
            _LOG_LEVELS[check.result],
            "Check %s: %d failures",
            check.check_name,
            check.failures,
        )
    return results


def _build_allowing_failed_checks(tables: Tables, store: TableStore) -> BuildResult:
    try:
        return build(tables, store)
    except ChecksFailed as error:
        return error.result
