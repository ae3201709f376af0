"""Tests comparing approximate aggregates and samples with exact results."""

import math

import pytest

from cinderlake.plans import estimates
from cinderlake.plans.views import fire_surrogate_keys
from cinderlake.sources.dataset import load
from cinderlake.sources.tables import read_table
from tests.helpers import assert_matches_sql, query_duckdb, collect_row_counts, supplied


@pytest.fixture(params=["supplied", "awkward"])
def dataset(request, awkward_dataset):
    return supplied("sf0.1") if request.param == "supplied" else awkward_dataset


def test_approx_distinct_fire_counts_are_within_five_percent(spark, dataset):
    ids_by_date = dict(
        query_duckdb(
            dataset, "SELECT extraction_date, list(fod_id) FROM fire_reports GROUP BY 1"
        )
    )
    result = sorted(estimates.approx_distinct_fires(spark, dataset).collect())
    seen_ids = set()
    assert [row.extraction_date for row in result] == sorted(ids_by_date)
    for extraction_date, delivery_count, cumulative_count in result:
        delivery_ids = set(ids_by_date[extraction_date]) - {None, ""}
        seen_ids |= delivery_ids
        assert (delivery_count, cumulative_count) == pytest.approx(
            (len(delivery_ids), len(seen_ids)), rel=0.05, abs=2
        )


def test_delivery_without_ids_counts_zero_and_sketch_writes_are_idempotent(spark, lake):
    reports_df = spark.sql(
        "VALUES ('2023-01-01', ''), ('2023-01-01', NULL), ('2023-01-02', 'a') t(extraction_date, fod_id)"
    )
    estimates.store_id_sketches(reports_df, lake)
    result_df = estimates.estimate_distinct_fires(
        read_table(spark, estimates.store_id_sketches(reports_df, lake))
    )
    assert [row[1:] for row in sorted(result_df.collect())] == [(0, 0), (1, 1)]


def test_quantile_rank_error_is_within_half_a_percent(spark, dataset):
    sizes_by_state = dict(
        query_duckdb(
            dataset,
            "SELECT state_code, list(known_size) FROM fires WHERE known_size >= 0 GROUP BY 1",
        )
    )
    result = estimates.approx_size_quantiles(spark, dataset).collect()
    assert {row.state: row.fires for row in result} == {
        state: len(sizes) for state, sizes in sizes_by_state.items()
    }
    for state, count, *quantiles in result:
        sizes = sorted(sizes_by_state[state])
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((fraction - 0.005) * count)
            max_rank = math.ceil((fraction + 0.005) * count) + 1
            assert (
                sizes[max(min_rank, 1) - 1]
                <= estimate
                <= sizes[min(max_rank, count) - 1]
            )


def test_frequent_values_include_all_heavy_hitters_and_exclude_rare_values(
    spark, dataset
):
    result = estimates.approx_frequent_values(spark, dataset).collect()
    for field in estimates.MONITORED_FIELDS:
        exact_counts = dict(
            query_duckdb(
                dataset, f"SELECT {field}, count(*) FROM fire_reports GROUP BY 1"
            )
        )
        total_rows, approx_counts = sum(exact_counts.values()), {
            row[1]: row[2] for row in result if row.field_name == field
        }
        assert {
            value
            for value, count in exact_counts.items()
            if value and count >= 0.01 * total_rows
        } <= set(approx_counts)
        for value, estimate in approx_counts.items():
            assert value and exact_counts[value] >= 0.005 * total_rows
            assert estimate == pytest.approx(
                exact_counts[value], abs=0.005 * total_rows
            )


def test_map_sample_is_weighted_unbiased_and_deterministic(spark, dataset):
    points_sql = "SELECT DISTINCT fod_id, discovery_date AS day, latitude, longitude FROM located"
    stratum_expr = "(year(day), floor(latitude), floor(longitude))"
    stratum_sizes = query_duckdb(
        dataset, f"SELECT {stratum_expr}, count(*) FROM ({points_sql}) GROUP BY 1"
    )
    sample_df = estimates.map_point_sample(spark, dataset)
    sample_pdf = sample_df.toPandas()
    strata = sample_pdf.groupby(["discovery_year", "cell_lat", "cell_lon"])
    assert strata.weight.sum().to_dict() == pytest.approx(dict(stratum_sizes))
    assert strata.slot.agg(sorted).to_dict() == {
        key: list(range(1, min(size, 5) + 1)) for key, size in stratum_sizes
    }

    estimated_by_month = (
        sample_pdf.groupby(sample_pdf.discovery_date.map(lambda day: day.month))
        .weight.sum()
        .to_dict()
    )
    exact_by_month = dict(
        query_duckdb(
            dataset, f"SELECT month(day), count(*) FROM ({points_sql}) GROUP BY 1"
        )
    )
    assert estimated_by_month == pytest.approx(
        exact_by_month, abs=3 * math.sqrt((sample_pdf.weight**2).sum())
    )
    assert collect_row_counts(
        estimates.sample_stratified_points(
            load(spark, dataset, "fire_archive").repartition(5)
        )
    ) == collect_row_counts(sample_df)


def test_each_natural_key_gets_unique_surrogate_key(spark, dataset):
    keys = fire_surrogate_keys(spark, dataset).toArrow()
    assert len(set(keys["fire_key"].to_pylist()) - {None}) == keys.num_rows
    natural_keys_sql = "SELECT * EXCLUDE (fod_id), count(*) AS row_count FROM fire_archive GROUP BY ALL"
    assert_matches_sql(keys.drop_columns("fire_key"), natural_keys_sql, dataset)
