"""Tests for models on held-out years and for record linkage on synthetic duplicate reports."""

from collections import defaultdict
from datetime import date, timedelta
from itertools import pairwise, permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinderlake.operators.matching import assign_to_centres
from cinderlake.plans import linkage, models
from cinderlake.sources.dataset import load
from tests.helpers import query_duckdb, create_df, supplied

PROFILE_SCHEMA = (
    "fod_id string, unit_id string, fire_name string, day date, minute int, "
    "latitude double, longitude double, acres double, cause_code int"
)


@pytest.fixture(scope="module")
def dataset():
    return supplied("sf0.01")


def test_cause_classifier_beats_majority_class_baseline(spark, dataset):
    [(majority_class,)] = query_duckdb(
        dataset,
        "SELECT mode(cause_code) FROM fires WHERE year_no <= 2021 AND cause_code < 13",
    )
    labelled_pdf = models.cause_classifier(spark, dataset).toPandas().dropna()
    assert (labelled_pdf.predicted_cause == labelled_pdf.actual_cause).mean() >= (
        labelled_pdf.actual_cause == majority_class
    ).mean() + 0.08


def test_containment_days_regression_beats_mean_baseline(spark, dataset):
    train_durations_sql = "SELECT julian_end - julian_start FROM fires WHERE year_no <= 2021 AND julian_end >= julian_start"
    labelled_pdf = (
        models.containment_days_regression(spark, dataset).toPandas().dropna()
    )
    actual = np.log1p(labelled_pdf.actual_days)
    baseline = np.log1p(query_duckdb(dataset, train_durations_sql)).mean()
    assert np.linalg.norm(
        np.log1p(labelled_pdf.predicted_days) - actual
    ) <= 0.85 * np.linalg.norm(baseline - actual)


def test_large_fire_risk_meets_minimum_auc(spark, dataset):
    labelled_pdf = models.large_fire_risk(spark, dataset).toPandas().dropna()
    is_large = labelled_pdf.is_large.astype(bool)
    auc = (labelled_pdf.risk.rank()[is_large].mean() - (is_large.sum() + 1) / 2) / (
        ~is_large
    ).sum()
    assert auc >= 0.62


@pytest.mark.parametrize(
    ("predict", "outcome_fields", "lowest", "highest"),
    [
        (models.predict_causes, ["stat_cause_code", "stat_cause_descr"], 1, 12),
        (models.predict_burning_days, ["cont_date", "cont_doy", "cont_time"], 0, 1e12),
        (
            models.score_large_fire_risk,
            ["fire_size", "fire_size_class", "cont_date", "mtbs_id"],
            0,
            1,
        ),
    ],
)
def test_scores_all_held_out_fires_without_target_leakage(
    spark, awkward_dataset, predict, outcome_fields, lowest, highest
):
    held_out_ids = [
        fire_id
        for (fire_id,) in query_duckdb(
            awkward_dataset, "SELECT fod_id FROM fires WHERE year_no >= 2022"
        )
    ]
    reports_df = load(spark, awkward_dataset, "fire_reports")
    masked_df = reports_df.withColumns(
        {
            name: F.when(~F.col("fod_id").isin(held_out_ids), F.col(name))
            for name in outcome_fields
        }
    )
    predictions, masked_predictions = (
        {row[0]: row[2] for row in predict(df).collect()}
        for df in (reports_df, masked_df)
    )
    assert sorted(predictions) == sorted(held_out_ids)
    assert all(lowest <= value <= highest for value in predictions.values())
    assert masked_predictions == pytest.approx(predictions)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_zones_are_compact_and_points_are_assigned_to_nearest_centre(spark, scale):
    zones_pdf = models.ignition_zones(spark, supplied(scale)).toPandas()
    coords = zones_pdf[["latitude", "longitude"]].values
    assigned_centres = zones_pdf[["centre_latitude", "centre_longitude"]].values
    expected_coords = query_duckdb(
        supplied(scale), "SELECT DISTINCT latitude, longitude FROM located"
    )
    assert sorted(map(tuple, coords)) == sorted(expected_coords)
    centres = np.unique(assigned_centres, axis=0)
    distances = np.linalg.norm(coords - assigned_centres, axis=1)
    assert zones_pdf.zone_id.between(
        0, 19
    ).all() and zones_pdf.zone_id.nunique() == len(centres)
    assert (
        distances
        <= np.linalg.norm(coords[:, None] - centres, axis=2).min(axis=1) + 1e-9
    ).all()
    assert (distances**2).sum() <= 0.06 * ((coords - coords.mean(axis=0)) ** 2).sum()


def test_single_distinct_point_forms_its_own_zone(spark):
    points_df = create_df(
        spark,
        "latitude double, longitude double",
        [(40.5, -1e-7), (40.5, -1e-7), (None, 1.0)],
    )
    assert [
        tuple(row) for row in models.assign_planning_zones(points_df).collect()
    ] == [(40.5, -1e-7, 0, 40.5, -1e-7)]


def test_forecast_beats_monthly_mean_baseline_without_data_leakage(spark, dataset):
    counts_sql = """SELECT (floor(latitude / 8), floor(longitude / 8)) AS cell,
                       date_trunc('month', discovery_date)::DATE AS month, count(DISTINCT fod_id) AS n
                FROM located GROUP BY ALL"""
    actual_counts = {
        (*cell, month): fire_count
        for cell, month, fire_count in query_duckdb(dataset, counts_sql)
    }
    mean_by_cell = dict(
        query_duckdb(
            dataset,
            f"SELECT cell, sum(n) / 48 FROM ({counts_sql}) WHERE year(month) < 2019 GROUP BY 1",
        )
    )
    forecast = sorted(models.monthly_fire_forecast(spark, dataset).collect())
    months = [date(2019, month, 1) for month in range(1, 13)]
    assert [row[:3] for row in forecast] == [
        (*cell, month) for cell in sorted(mean_by_cell) for month in months
    ]
    assert all(row.actual_fires == actual_counts.get(row[:3], 0) for row in forecast)
    total_abs_error = sum(
        abs(row.predicted_fires - row.actual_fires) for row in forecast
    )
    assert total_abs_error <= 0.85 * sum(
        abs(mean_by_cell[row[:2]] - row.actual_fires) for row in forecast
    )

    train_only_forecast_df = models.forecast_months(
        load(spark, dataset, "fire_archive").where("year(discovery_date) < 2019")
    )
    assert [
        row.predicted_fires for row in sorted(train_only_forecast_df.collect())
    ] == [row.predicted_fires for row in forecast]


def test_linkage_merges_duplicate_reports_but_not_unrelated_neighbours(spark):
    # Synthetic fires, dense enough that each has unrelated neighbours reported by other units.
    rng = Random(0)
    reports = []
    expected_matches = set()
    for i in range(1500):
        name = rng.choice(["GRASS", None, "".join(rng.choices("ABCDEFGHIJ", k=7))])
        day = date(2022, 7, 1) + timedelta(rng.randrange(10))
        minute = rng.randrange(60, 1380)
        coord = (40 + rng.random() / 3, -120 + rng.random() / 3)
        acres = rng.choice([0.1, 1, 50 * rng.random()])
        units = rng.sample("ABCD", 2)
        cause = rng.randint(1, 12)
        reports.append((f"{i}a", units[0], name, day, minute, *coord, acres, cause))
        if i < 200:
            name = rng.choice([name, name and f"{name} CREEK", None])
            minute = minute + rng.choice([0, 0, 0, 20])
            coord = (coord[0] + rng.gauss(0, 0.002), coord[1])
            acres = acres * rng.choice([1, 1, 1.2])
            reports.append((f"{i}b", units[1], name, day, minute, *coord, acres, cause))
            expected_matches.add(f"{i}a,{i}b")
    reports.append(("unknown", *[None] * 8))
    reports.append(
        ("twin1", "A", "COTTONWOOD", date(2022, 8, 1), 718, 45.0, -110.0, 10.0, 1)
    )
    reports.append(
        ("twin2", "B", "COTONWOOD", date(2022, 8, 1), 723, 45.0001, -110.0, 11.0, 1)
    )
    expected_matches.add("twin1,twin2")
    merged = linkage.merge_reports(
        linkage.link_reports(create_df(spark, PROFILE_SCHEMA, reports))
    ).collect()
    predicted_matches = {row.fod_ids for row in merged if row.reports > 1}
    assert sum(row.reports for row in merged) == len(reports)
    assert len(predicted_matches & expected_matches) >= 0.95 * len(predicted_matches)
    assert len(predicted_matches & expected_matches) >= 0.9 * len(expected_matches)
    assert "twin1,twin2" in predicted_matches


def test_candidate_pairs_include_nearby_reports_at_similarity_thresholds(spark):
    # Synthetic duplicate reports, with each pair at a separate location.
    reports, day = [], date(2022, 8, 1)
    for i, (name, minute, acres) in enumerate(
        [("KOTTONWOOD", 670, 10.0), ("KOTTONFOOD", 720, 15.0)]
    ):
        reports.append(
            (f"{i}a", "A", "COTTONWOOD", day, 600, 45.0 + i, -110.0, 10.0, 1)
        )
        reports.append((f"{i}b", "B", name, day, minute, 45.0 + i, -110.0, acres, 13))
    comparisons_df = linkage.compare_candidate_pairs(
        create_df(spark, PROFILE_SCHEMA, reports)
    )
    levels_df = comparisons_df.select(
        "a.id", "b.id", "name_level", "time_level", "size_level", "cause_level", "count"
    )
    assert sorted(levels_df.collect()) == [
        ("0a", "0b", 1, 1, 2, 1, 1),
        ("1a", "1b", 1, 1, 1, 1, 1),
    ]


def test_match_clusters_are_independent_of_id_order(spark):
    def make_records(ids, sources="ABCDE"):
        return [
            dict(zip(("id", "source", "fingerprint"), record))
            for record in zip(ids, sources, range(5))
        ]

    triples = [
        make_records([f"{i}{suffix}" for suffix in order])
        for i, order in enumerate(permutations("123"))
    ]
    chain = make_records("vwxyz")
    conflicting_records = make_records("pqr", "ABA")
    matches = [(a, b, 0.99) for triple in triples for a, b in pairwise(triple)]
    matches += [
        (a, b, probability)
        for (a, b), probability in zip(pairwise(chain), (0.99, 0.99, 0.92, 0.91))
    ]
    matches += [
        (a, b, probability)
        for (a, b), probability in zip(pairwise(conflicting_records), (0.92, 0.99))
    ]
    record_type = "struct<id: string, source: string, fingerprint: long>"
    clusters = defaultdict(set)
    assignments_df = assign_to_centres(
        create_df(
            spark, f"a {record_type}, b {record_type}, probability double", matches
        )
    )
    for member, centre in assignments_df.collect():
        clusters[centre].add(member)
    triple_clusters = {
        triple[1]["id"]: {record["id"] for record in triple} for triple in triples
    }
    assert clusters == {
        **triple_clusters,
        "w": set("vwx"),
        "z": set("yz"),
        "q": set("qr"),
    }


@pytest.mark.parametrize("source", ["dataset", "awkward_dataset"])
def test_every_reported_fire_is_in_exactly_one_merged_record(spark, request, source):
    dataset_dir = request.getfixturevalue(source)
    merged = linkage.cross_agency_linkage(spark, dataset_dir).collect()
    fire_ids = {
        fire_id for (fire_id,) in query_duckdb(dataset_dir, "SELECT fod_id FROM fires")
    }
    assert sum(row.reports for row in merged) == len(fire_ids)
    assert sorted(",".join(row.fod_ids for row in merged).split(",")) == sorted(
        ",".join(fire_ids).split(",")
    )
    assert all(len(set(row.unit_ids.split(","))) >= row.reports for row in merged)
