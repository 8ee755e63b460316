"""Tests for the physical plan properties that determine scalability on a large cluster."""

import re

import pytest

from fareledger.jobs.ingest import filter_after_cursor
from fareledger.learning.currency import infer_currencies
from fareledger.plans.models import LAYERS, Models
from fareledger.quality.suite import check_cross_feed_double_count, double_counted
from fareledger.reports.variances import get_top_variances
from fareledger.sources.schemas import EVENT_LOGS, GDS, LCC
from fareledger.sources.tables import TIME_COLUMN
from tests.datasets import collect_sorted_rows, write_tables
from tests.rows import LOOKUPS, gds, lcc


@pytest.fixture
def models(spark, data_root, configured):
    """Return the models with automatic broadcast joins disabled, to simulate planning for large tables."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    return Models.open(spark, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("model", "shuffles"),
    [
        ("stage_gds_bookings", 0),
        ("bookings_fx_converted", 1),
        ("net_bookings_mart", 2),
        ("payment_reconciliation", 2),
    ],
)
def test_number_of_shuffles(models, plan_of, model, shuffles):
    assert len(re.findall(r"\bExchange ", plan_of(models[model]))) == shuffles


def test_partial_aggregation_precedes_every_event_log_shuffle(models, plan_of):
    exchange_children = re.findall(
        r"\bExchange .*\n(.*)", plan_of(models.payment_reconciliation)
    )
    assert exchange_children and all("partial_" in node for node in exchange_children)


def test_lookups_are_broadcast_and_ledger_uses_sort_merge_join(models, plan_of):
    plan = plan_of(models.payment_reconciliation)
    assert "BroadcastHashJoin" in plan and plan.count("SortMergeJoin") == 1


def test_models_avoid_python_udfs_windows_and_cross_joins(models, plan_of):
    for name in [name for names in LAYERS.values() for name in names]:
        assert not re.search(
            r"Python|Window|Cartesian|NestedLoop|SinglePartition", plan_of(models[name])
        ), name


def test_unused_columns_are_pruned(models, plan_of):
    schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of(models.payment_reconciliation))
    )
    assert "amount" in schemas and not re.search(
        r"channel|src|received_at|method|payment_id", schemas
    )


def test_orphan_and_double_count_queries_prune_fare_and_itinerary_columns(
    models, plan_of
):
    for result_df in (
        models.orphaned_payments.select("payment_id"),
        double_counted(models.booking_keys),
    ):
        schemas = " ".join(re.findall(r"ReadSchema: (.*)", plan_of(result_df)))
        assert "carrier" in schemas and not re.search(
            r"segments|fare|route|amount", schemas
        )


def test_double_count_check_hash_aggregates_only_references_in_both_feeds(
    spark, tmp_path, configured
):
    def flatten_plan(plan):
        return [
            plan,
            *[
                node
                for n in range(plan.children().size())
                for node in flatten_plan(plan.children().apply(n))
            ],
        ]

    event_logs = {
        GDS: [gds("twice"), gds("once"), gds(None), *[gds(f"G{i}") for i in range(50)]],
        LCC: [
            lcc("twice"),
            lcc("once", carrier="AA"),
            lcc(None),
            *[lcc(f"L{i}") for i in range(50)],
        ],
    }
    configured({"spark.sql.adaptive.enabled": "false"})
    duplicates_df = check_cross_feed_double_count(
        spark, write_tables(tmp_path, {**LOOKUPS, **event_logs})
    )
    assert {row.pnr for row in duplicates_df.collect()} == {"twice", None}
    hash_aggregates = [
        node
        for node in flatten_plan(duplicates_df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "HashAggregate"
    ]
    assert {
        node.metrics().apply("numOutputRows").value() for node in hash_aggregates
    } == {3}


def test_learned_tables_over_broadcast_limit_use_salted_joins(
    models, plan_of, monkeypatch
):
    expected = collect_sorted_rows(infer_currencies(models.tables))
    monkeypatch.setattr("fareledger.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    predictions_df = infer_currencies(models.tables)
    join_keys_coarsest_first = re.findall(
        r"SortMergeJoin (.*)", plan_of(predictions_df)
    )
    assert len(join_keys_coarsest_first) == 7 and all(
        "_salt" in keys for keys in join_keys_coarsest_first[:3]
    )
    assert collect_sorted_rows(predictions_df) == expected


@pytest.mark.parametrize("source", EVENT_LOGS)
def test_cursor_filter_is_pushed_down_to_parquet(models, plan_of, source):
    plan = plan_of(
        filter_after_cursor(models.tables[source], source, 1_765_000_000_000_000)
    )
    assert re.search(rf"PushedFilters: .*GreaterThan\({TIME_COLUMN[source]},", plan)


def test_top_variances_apply_partial_limit_before_shuffle_by_carrier(models, plan_of):
    plan = plan_of(get_top_variances(models.reconciled_bookings, 20))
    assert re.search(
        r"Exchange hashpartitioning\(carrier.*\n.*WindowGroupLimit.*Partial", plan
    )
