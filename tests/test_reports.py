"""Tests for report edge cases and the error bounds of approximate aggregations."""

import math
from collections import Counter, defaultdict
from itertools import combinations, product
from random import Random

from fareledger.plans.models import Models
from fareledger.quality import estimates
from fareledger.reports.commercial import commercial_rollup
from fareledger.reports.orphan_matches import orphan_payment_matches
from fareledger.reports.resubmissions import TRIP_KEY, cluster_resubmissions
from fareledger.sources.schemas import GDS, PAYMENTS
from fareledger.sql_definitions import get_sql
from tests.datasets import (
    make_input_dataframes,
    collect_sorted_rows,
    run_duckdb_query,
    write_tables,
)
from tests.rows import AGENCY, LOOKUPS, gds, lcc, payment


def test_rollup_and_mart_are_queryable_by_name(spark, tmp_path):
    commercial_rollup(spark, write_tables(tmp_path, AGENCY))
    totals_sql = "SELECT net_pax, (SELECT sum(net_pax) FROM net_bookings_mart) FROM commercial_rollup WHERE level = 'total'"
    assert collect_sorted_rows(spark.sql(totals_sql)) == [(6, 6)]


def test_orphans_match_on_normalised_reference_or_one_substitution_and_amount(
    spark, tmp_path
):
    refs_and_amounts = [
        (" abcd", 1),
        (" abcd", 2),
        ("ABCé", 5),
        ("ABCé", 1000),
        ("XBCD", 999),
        ("ABC", 1000),
        ("BACD", 1000),
    ]
    payments = [
        payment("p", reference, amount) for reference, amount in refs_and_amounts
    ]
    data_dir = write_tables(
        tmp_path, {**LOOKUPS, GDS: [gds("ABCD"), gds("abce")], PAYMENTS: payments}
    )
    assert collect_sorted_rows(
        orphan_payment_matches(spark, data_dir).drop("source_feed")
    ) == [
        (" abcd", "ABCD", "normalised", 2, 1),
        ("ABCé", "ABCD", "one_character", 2, 2),
        ("ABCé", "abce", "one_character", 2, 2),
    ]


def test_resubmission_clusters_match_brute_force_pairwise_comparison(spark):
    rng = Random(5)

    def make_timestamp():
        return f"2026-05-01 {rng.randrange(24):02d}:{rng.choice(['00:00', '15:00', '30:01', '44:59'])}"

    tables = make_input_dataframes(
        spark,
        gds_bookings=[
            gds(f"R{n}", make_timestamp(), pax_count=rng.choice([1, 1, 2, None]))
            for n in range(90)
        ],
        lcc_bookings=[
            lcc(
                f"R{n}",
                make_timestamp(),
                carrier="AA",
                flight=rng.choice(["AA1", "AA2"]),
            )
            for n in range(50, 130)
        ],
    )
    copies_df = Models(tables).booking_copies
    cluster_by_pnr = {}
    pairs = combinations(
        collect_sorted_rows(copies_df, "pnr", "booking_made_at", *TRIP_KEY), 2
    )
    for (left_pnr, left_ts, *left_trip), (right_pnr, right_ts, *right_trip) in pairs:
        if (
            left_pnr != right_pnr
            and left_trip == right_trip
            and None not in left_trip
            and abs(left_ts - right_ts).total_seconds() <= 900
        ):
            merged = cluster_by_pnr.get(left_pnr, {left_pnr}) | cluster_by_pnr.get(
                right_pnr, {right_pnr}
            )
            cluster_by_pnr.update(dict.fromkeys(merged, merged))
    assert max(map(len, cluster_by_pnr.values())) > 8
    expected = sorted(
        (pnr, min(cluster), len(cluster)) for pnr, cluster in cluster_by_pnr.items()
    )
    assert collect_sorted_rows(cluster_resubmissions(copies_df)) == expected


def test_distinct_references_are_estimated_within_two_percent(
    spark, data_root, dirty_dir
):
    for data_dir in (f"{data_root}/sf0.01", dirty_dir):
        refs_by_group = defaultdict(list)
        for source, reference, event_time, _ in run_duckdb_query(
            get_sql("event_index"), data_dir
        ):
            if reference is not None and event_time is not None:
                for group in product([source, "all"], [f"{event_time:%Y-%m}", "all"]):
                    refs_by_group[group].append(reference)
        actual = collect_sorted_rows(estimates.approx_feed_cardinality(spark, data_dir))
        assert [row[:3] for row in actual] == sorted(
            (*group, len(refs)) for group, refs in refs_by_group.items()
        )
        for source, period, _, estimate in actual:
            assert math.isclose(
                estimate, len(set(refs_by_group[source, period])), rel_tol=0.02
            )


def test_fare_quantile_rank_error_is_within_half_a_percent(spark, data_root, dirty_dir):
    for data_dir in (f"{data_root}/sf0.1", dirty_dir):
        fares = defaultdict(list)
        fares_sql = f"SELECT carrier, source_feed, fare_amount_pkr FROM ({get_sql('reconciled_bookings')})"
        for carrier, feed, fare in run_duckdb_query(fares_sql, data_dir):
            fares[carrier, feed].append(float(fare))
        actual = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(
                estimates.approx_fare_quantiles(spark, data_dir)
            )
        }
        assert actual.keys() == fares.keys()
        for group, (count, *quantiles) in actual.items():
            assert count == len(fares[group])
            for probability, estimate in zip(
                estimates.FARE_QUANTILES.values(), quantiles
            ):
                min_rank = max(math.floor((probability - 0.005) * count), 1)
                max_rank = math.ceil((probability + 0.005) * count)
                assert (
                    fares[group][min_rank - 1] <= estimate <= fares[group][max_rank - 1]
                )


def test_hot_references_include_all_heavy_hitters_and_no_rare_keys(
    spark, data_root, dirty_dir
):
    for data_dir in (f"{data_root}/sf0.1", dirty_dir):
        counts_sql = f"SELECT source_name, booking_ref, count(booking_ref) FROM ({get_sql('event_index')}) GROUP BY ALL"
        event_counts, source_totals = {}, Counter()
        for source, reference, count in run_duckdb_query(counts_sql, data_dir):
            event_counts[source, reference] = count
            source_totals[source] += count
        actual = {
            row[:2]: row[2:]
            for row in collect_sorted_rows(
                estimates.approx_hot_references(spark, data_dir)
            )
        }
        assert (
            actual.keys()
            >= {
                key
                for key, count in event_counts.items()
                if count >= source_totals[key[0]] / 100
            }
            != set()
        )
        for key, (source_rows, estimate) in actual.items():
            assert source_rows == source_totals[key[0]]
            assert (
                0.009 * source_rows
                <= event_counts[key]
                <= estimate
                <= event_counts[key] + 0.001 * source_rows
            )
