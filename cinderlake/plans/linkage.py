"""Record linkage to deduplicate fires that neighbouring units report under different IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinderlake.functions.dates import minute_of_day
from cinderlake.functions.text import folded, integer
from cinderlake.operators.matching import assign_to_centres, with_match_probability
from cinderlake.operators.proximity import find_pairs_within
from cinderlake.operators.semantic import aggregate
from cinderlake.plans.cleansing import with_burning_dates
from cinderlake.plans.fires import (
    get_current_fires,
    valid_acres,
    with_valid_coordinates,
)
from cinderlake.sources.dataset import load
from cinderlake.storage.scratch import materialize

SEARCH_KM = 3
SEARCH_DAYS = 1
MATCH_PROBABILITY = 0.9

_MINUTES_APART = "abs(1440 * days_apart + b.minute - a.minute)"
# The (exact match, fuzzy match) SQL conditions for each comparison.
_COMPARISONS = {
    "name_level": (
        "a.fire_name = b.fire_name",
        "a.first_word = b.first_word OR levenshtein(a.fire_name, b.fire_name, 2) >= 0",
    ),
    "place_level": ("distance_km <= 0.5", "distance_km <= 1.5"),
    "time_level": (
        f"{_MINUTES_APART} = 0",
        f"days_apart = 0 AND {_MINUTES_APART} <= 120",
    ),
    "size_level": (
        "a.acres = b.acres",
        "a.acres <= 1.5 * b.acres AND b.acres <= 1.5 * a.acres",
    ),
    "cause_level": (
        "a.cause_code = b.cause_code",
        "a.cause_code = 13 OR b.cause_code = 13",
    ),
}


def build_fire_profiles(raw_reports: DataFrame) -> DataFrame:
    """Extract the attributes used for matching from the latest report for each ``fod_id``."""
    return get_current_fires(
        with_valid_coordinates(with_burning_dates(raw_reports)),
        unit_id=folded("nwcg_reporting_unit_id"),
        fire_name=folded("fire_name"),
        day="start_date",
        minute=minute_of_day("discovery_time"),
        latitude="latitude",
        longitude="longitude",
        acres=valid_acres(),
        cause_code=integer("stat_cause_code"),
    )


def compare_candidate_pairs(profiles: DataFrame) -> DataFrame:
    """Compute agreement levels for each candidate pair of nearby reports.

    Identical reports from one unit are deduplicated to the lowest ID, since only one can join a cluster.
    Coordinates (0, 0) are a placeholder and are excluded. Pairs from the same unit cannot
    match, so they are reduced to a count per combination of agreement levels.
    """
    valid_profiles = profiles.dropna(subset=["unit_id", "day", "latitude"]).filter(
        "latitude != 0 OR longitude != 0"
    )
    unique_profiles = aggregate(
        valid_profiles, valid_profiles.drop("fod_id").columns, {"id": F.min("fod_id")}
    )
    reports = materialize(
        unique_profiles.withColumn("first_word", F.substring_index("fire_name", " ", 1))
    )
    fingerprint = F.xxhash64(*unique_profiles.drop("id").columns).alias("fingerprint")
    record = F.struct("id", F.col("unit_id").alias("source"), fingerprint)
    comparisons = find_pairs_within(
        reports.withColumn("record", record), SEARCH_KM, SEARCH_DAYS
    ).selectExpr(
        *(
            f"if(a.unit_id != b.unit_id, {side}.record, NULL) AS {side}"
            for side in "ab"
        ),
        "a.unit_id != b.unit_id AS across_units",
        *(
            f"if({exact_match}, 2, CAST({fuzzy_match} AS INT)) AS {name}"
            for name, (exact_match, fuzzy_match) in _COMPARISONS.items()
        ),
    )
    return comparisons.groupBy(*comparisons.columns).count()


def link_reports(profiles: DataFrame) -> DataFrame:
    """Add ``fire_id``, the lowest ``fod_id`` in each cluster of matching reports.

    A unit reports each fire once, so nearby reports from the same unit serve as non-match training examples.
    """
    pairs = with_match_probability(
        materialize(compare_candidate_pairs(profiles)),
        list(_COMPARISONS),
        "across_units",
    )
    cluster_members = assign_to_centres(
        pairs.filter(F.col("probability") >= MATCH_PROBABILITY)
    )
    links = cluster_members.selectExpr(
        "member AS fod_id", "min(member) OVER (PARTITION BY centre) AS fire_id"
    )
    return profiles.join(links, "fod_id", "left").withColumn(
        "fire_id", F.coalesce("fire_id", "fod_id")
    )


def merge_reports(linked_reports: DataFrame) -> DataFrame:
    """Merge reports into one record per ``fire_id``, keeping the longest name, earliest discovery and largest size.

    The ``fod_ids`` and ``unit_ids`` lists are aligned by position and bounded in length by the number of units.
    """
    reports = F.sort_array(F.collect_list(F.struct("fod_id", "unit_id")))
    return aggregate(
        linked_reports,
        ["fire_id"],
        {
            "reports": F.count("*"),
            "fod_ids": F.array_join(reports["fod_id"], ","),
            "unit_ids": F.array_join(reports["unit_id"], ","),
            "fire_name": F.expr(
                "max_by(fire_name, struct(length(fire_name), fire_name))"
            ),
            "discovery_date": F.min("day"),
            "latitude": F.min_by("latitude", "fod_id"),
            "longitude": F.min_by("longitude", "fod_id"),
            "acres": F.max("acres"),
            "cause_code": F.min("cause_code"),
        },
    )


def cross_agency_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per fire, merging duplicate reports from different units."""
    return merge_reports(
        link_reports(
            materialize(build_fire_profiles(load(spark, data_dir, "fire_reports")))
        )
    )
