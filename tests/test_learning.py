"""The models beat their baselines on holdout bookings, have no target leakage and are deterministic."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import datetime, time, timezone

import pytest
from pyspark.sql.functions import col, isnotnull, lit, when

from fareledger.learning import cancellations, currency, demand, fare_ranges, fares
from fareledger.learning.scores import MODEL_QUALITY
from fareledger.plans.models import Models
from fareledger.scratch import materialize
from fareledger.sources.schemas import BOOKING_FEEDS, GDS, LCC
from fareledger.sources.store import TableStore
from fareledger.sources.tables import ParquetTables
from tests.datasets import make_input_dataframes, collect_sorted_rows, write_tables
from tests.rows import LOOKUPS, gds, lcc


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return dict(ParquetTables(spark, f"{data_root}/sf0.01"))


@pytest.fixture(scope="module")
def bookings(tables):
    return materialize(Models(tables).bookings_fx_converted, "bookings")


def test_currency_model_beats_baseline_without_leakage(tables):
    predictions = currency.infer_currencies(tables)
    rows = collect_sorted_rows(predictions)
    holdout = [
        (stated, predicted)
        for _, role, stated, predicted, _ in rows
        if role == "holdout"
    ]
    model_errors = sum(stated != predicted for stated, predicted in holdout)
    baseline_errors = sum(stated != "PKR" for stated, _ in holdout)
    assert len(holdout) > 1000 and model_errors <= 0.25 * baseline_errors
    assert currency.holdout_errors(predictions) == (
        len(holdout),
        model_errors,
        baseline_errors,
    )
    assert all(0 <= confidence <= 1 for *_, confidence in rows)

    is_predicted = col("booking_reference").isin([row[0] for row in rows]) & isnotnull(
        "currency"
    )
    masked = (
        tables[LCC]
        .withColumn("currency", when(is_predicted, "???").otherwise(col("currency")))
        .repartition(5)
    )
    masked_predictions = currency.infer_currencies({**tables, LCC: masked})
    assert collect_sorted_rows(
        masked_predictions.drop("stated_currency")
    ) == collect_sorted_rows(predictions.drop("stated_currency"))


def test_restatement_reprices_only_bookings_with_missing_currency(spark, tmp_path):
    history = [
        lcc(f"T{n}", "2026-01-01", amount=500 + n, currency="AED", route="DXB-KHI")
        for n in range(5)
    ]
    recent = [
        lcc("missing", carrier="MM", amount=400, currency=None, route="DXB-KHI"),
        lcc("stated", carrier="NN", amount=400, currency="PKR", route="DXB-KHI"),
    ]
    data_dir = write_tables(
        tmp_path, {**LOOKUPS, GDS: [gds("missing")], LCC: history + recent}
    )
    restated = currency.restate_with_inferred_currency(spark, data_dir)
    assert collect_sorted_rows(
        restated, "airline_code", "old_revenue_pkr", "new_revenue_pkr"
    ) == [("MM", 400, 30600)]


def test_cancellation_model_meets_auc_threshold_without_leakage(tables):
    scored = cancellations.score_cancellations(tables)
    outcomes = collect_sorted_rows(scored, "cancel_probability", "cancelled")
    negatives, positives = (
        [score for score, cancelled in outcomes if cancelled == label]
        for label in (False, True)
    )
    auc = sum(
        bisect_left(negatives, score) + bisect_right(negatives, score)
        for score in positives
    ) / (2 * len(negatives) * len(positives))
    assert len(outcomes) > 1000 and auc >= 0.65
    assert cancellations.area_under_roc(scored) == pytest.approx(auc, abs=0.002)

    # Every scored GDS booking gets a later event that cancels it and changes its details.
    overrides = {
        "record_created_utc": datetime(2027, 1, 1),
        "status": "XC",
        "pax_count": 50,
        "channel": "x",
    }
    later_events = tables[GDS].join(
        scored.filter(col("source_feed") == GDS), "pnr", "left_semi"
    )
    later_events = later_events.withColumns(
        {name: lit(value) for name, value in overrides.items()}
    )
    rescored = cancellations.score_cancellations(
        {**tables, GDS: tables[GDS].unionByName(later_events).repartition(5)}
    )
    joined = scored.alias("before").join(
        rescored.alias("after"), ["pnr", "source_feed"]
    )
    assert joined.filter("before.cancelled != after.cancelled").count() > 1000
    assert (
        joined.filter("before.cancel_probability != after.cancel_probability").count()
        == 0
    )


def test_fare_model_beats_baseline_without_leakage(bookings):
    estimates = fares.estimate_fares(bookings)
    rows = collect_sorted_rows(
        estimates,
        "role",
        col("fare_amount_pkr").cast("double"),
        "pax_count",
        "expected_pkr",
    )
    median_fare_per_pax = statistics.median(
        fare / pax for role, fare, pax, _ in rows if role == "training"
    )
    holdout = [row[1:] for row in rows if row[0] == "holdout"]
    model_error = statistics.median(
        abs(math.log(expected / fare)) for fare, _, expected in holdout
    )
    baseline_error = statistics.median(
        abs(math.log(median_fare_per_pax * pax / fare)) for fare, pax, _ in holdout
    )
    assert len(holdout) > 1000 and model_error <= 0.35 * baseline_error
    assert tuple(fares.holdout_errors(estimates)) == pytest.approx(
        (len(holdout), model_error, baseline_error), rel=0.01
    )
    assert all(0 < expected < math.inf for *_, expected in rows)

    is_unseen = (col("booking_made_at") >= fares.TRAINING_CUTOFF) | col(
        "currency_was_defaulted"
    )
    masked = bookings.withColumn(
        "fare_amount_pkr", when(~is_unseen, col("fare_amount_pkr"))
    ).repartition(5)
    assert collect_sorted_rows(
        fares.estimate_fares(masked), "pnr", "expected_pkr"
    ) == collect_sorted_rows(estimates, "pnr", "expected_pkr")


@pytest.mark.parametrize(("scale", "row_by_row"), [("sf0.01", False), ("sf0.1", True)])
def test_forecast_beats_booked_pax_baseline(spark, data_root, scale, row_by_row):
    model_errors = Counter()
    baseline_errors = Counter()
    for airline, day, booked, actual, forecast in collect_sorted_rows(
        demand.net_pax_forecast(spark, f"{data_root}/{scale}")
    ):
        assert 0 <= forecast < math.inf
        group_key = (airline, day) if row_by_row else airline
        model_errors[group_key] += forecast - actual
        baseline_errors[group_key] += booked - actual
    assert sum(map(abs, model_errors.values())) <= 0.6 * sum(
        map(abs, baseline_errors.values())
    )


def test_backtest_matches_mart_without_lookahead_bias(tables):
    cutoff = datetime.combine(demand.CUTOFF, time(), timezone.utc)
    tables_at_cutoff = {
        **tables,
        **{
            feed: tables[feed].filter(col("received_at") < cutoff)
            for feed in BOOKING_FEEDS
        },
    }
    backtest = demand.backtest_pickup(tables)
    assert collect_sorted_rows(
        demand.backtest_pickup(tables_at_cutoff).drop("actual_pax")
    ) == collect_sorted_rows(backtest.drop("actual_pax"))
    assert backtest.count() == tables["airlines"].count() * 28
    for column, inputs in [("booked_pax", tables_at_cutoff), ("actual_pax", tables)]:
        joined = backtest.join(
            Models(inputs).net_bookings_mart,
            ["airline_code", "departure_date_local"],
            "left",
        )
        assert joined.filter(f"{column} != coalesce(net_pax, 0)").count() == 0


def test_models_handle_null_features_and_empty_training_data(spark):
    null_fields = dict.fromkeys(
        ["carrier", "amount", "currency", "flight", "route", "departure_utc"]
    )
    tables = make_input_dataframes(spark, lcc_bookings=[lcc("L", **null_fields)])
    assert collect_sorted_rows(currency.infer_currencies(tables)) == [
        ("L", "missing", None, "PKR", 0)
    ]
    assert collect_sorted_rows(
        cancellations.score_cancellations(tables), "cancel_probability"
    ) == [(0.5,)]
    estimates = fares.estimate_fares(Models(tables).bookings_fx_converted)
    assert collect_sorted_rows(estimates, "role", "expected_pkr") == [("suspect", 1)]


def test_fare_ranges_match_pure_python_sigma_clipping(spark, bookings):
    fares_with_masked_outliers = [*range(1000, 1040), 1200, 3000, 10**5, 10**9]
    edge_cases = [
        gds(f"H{fare}", fare=(fare, 0, "PKR"))
        for fare in [*fares_with_masked_outliers, 0, -5]
    ]
    edge_cases += [
        gds(f"E{i}", origin="LHR", fare=("0.1", 0, "PKR"), pax_count=3)
        for i in range(30)
    ]
    edge_cases += [
        gds("alone", origin=""),
        gds("nowhere", origin=None),
        gds("nobody", pax_count=0),
    ]
    all_bookings = bookings.unionByName(
        Models(
            make_input_dataframes(spark, gds_bookings=edge_cases)
        ).bookings_fx_converted
    )

    fares_by_route, expected = defaultdict(list), []
    valid_bookings = all_bookings.filter(
        "canonical_status = 'CONFIRMED' AND fare_amount_pkr > 0 AND pax_count > 0"
    )
    for origin, destination, fare, pax in collect_sorted_rows(
        valid_bookings, "origin", "destination", "fare_amount_pkr", "pax_count"
    ):
        if None not in (origin, destination):
            fares_by_route[origin, destination].append(float(fare) / pax)
    for route, route_fares in sorted(fares_by_route.items()):
        remaining, iterations = route_fares, 0
        while True:
            log_fares = [math.log(fare) for fare in remaining]
            mean, threshold = (
                statistics.fmean(log_fares),
                3 * statistics.pstdev(log_fares) + 0.000001,
            )
            inliers = [
                fare
                for fare, x in zip(remaining, log_fares)
                if abs(x - mean) <= threshold
            ]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        fare_stats = map(
            pytest.approx,
            (min(remaining), statistics.geometric_mean(remaining), max(remaining)),
        )
        expected.append(
            (
                *route,
                len(route_fares),
                len(route_fares) - len(remaining),
                iterations,
                *fare_stats,
            )
        )
    assert max(row[4] for row in expected) >= 3
    assert collect_sorted_rows(fare_ranges.normal_fare_ranges(all_bookings)) == expected


def test_each_model_stores_holdout_metrics(spark, data_root, tmp_path):
    models = [cancellations.cancellation_risk, currency.infer_missing_currency]
    for model in [*models, demand.net_pax_forecast, fares.expected_fare_model]:
        model(spark, f"{data_root}/sf0.01", output_dir=str(tmp_path))
    metrics = (
        TableStore(spark, str(tmp_path)).read(MODEL_QUALITY).filter("held_out_rows > 0")
    )
    below_baseline = collect_sorted_rows(
        metrics, "model", col("value") < col("baseline")
    )
    assert below_baseline == [
        ("cancellation", False),
        ("currency", True),
        ("demand", True),
        ("fare", True),
    ]
