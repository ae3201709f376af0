"""Tests for projections, deduplication, joins, data quality checks, date ranges and the semantic layer."""

from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from cinderlake.operators import checks, semantic
from cinderlake.operators.columns import (
    cast_columns,
    compute_once,
    project,
    drop_null_or_empty,
)
from cinderlake.operators.days import covered_days, explode_days
from cinderlake.operators.dedupe import dedupe, select_new_rows
from cinderlake.operators.joins import null_safe_join, salted_join
from cinderlake.operators.lineage import with_path_part
from tests.helpers import assert_rows, get_executed_plan, create_df, collect_row_counts


def test_drop_null_or_empty_keeps_whitespace_values(spark):
    df = create_df(spark, "a string, b string", [("x", " "), ("x", ""), (None, "y")])
    assert_rows(drop_null_or_empty(df, ["a", "b"]), [("x", " ")])


def test_cast_and_project_keep_rows_with_invalid_values(spark):
    df = create_df(
        spark,
        "n string, x string, d string",
        [("12.0", "abc", "2022-01-31"), ("?", "40.50", "2022-02-31")],
    )
    typed_df = project(
        cast_columns(df, {"n": "int", "x": "double", "d": "date"}),
        {"day": "d", "n": "n", "x": "x"},
    )
    assert typed_df.columns == ["day", "n", "x"]
    assert_rows(typed_df, [(date(2022, 1, 31), 12, None), (None, None, 40.5)])


def test_compute_once_prevents_expression_duplication_in_filter(spark):
    hashed_df = compute_once(
        spark.range(9), {"id": F.crc32(F.col("id").cast("string"))}
    ).filter("id > 1 AND id != 5")
    assert hashed_df.columns == ["id"]
    assert (
        hashed_df._jdf.queryExecution().optimizedPlan().toString().count("crc32") == 1
    )


def test_with_path_part_indexes_from_end(spark):
    paths_df = create_df(
        spark, "path string", [("file:/raw/2022-01-01/in/a.csv",), ("a.csv",)]
    )
    assert_rows(
        with_path_part(paths_df, "day", 2, "path").select("day"),
        [("2022-01-01",), (None,)],
    )


def test_dedupe_treats_nulls_as_equal_and_reduces_hot_keys_before_shuffle(spark):
    df = spark.range(0, 100, 1, 4).selectExpr("if(id < 90, NULL, 1) AS key", "id")
    deduped_df = dedupe(df, ["key"], ["id"])
    assert_rows(deduped_df, [(None, 0), (1, 90)])
    assert "1, Partial" in get_executed_plan(deduped_df)


def test_select_new_rows_matches_null_keys(spark):
    batch_df = create_df(
        spark, "a int, b int, id string", [(1, None, "known"), (None, 1, "new")]
    )
    existing_df = create_df(
        spark, "a int, b int, id string", [(1, None, "old"), (1, None, "old")]
    )
    assert_rows(select_new_rows(batch_df, existing_df, ["a", "b"]), [(None, 1, "new")])


def test_full_join_keeps_keys_from_both_sides(spark):
    left_df = create_df(spark, "k int, a int", [(1, 1), (None, 2)])
    right_df = create_df(spark, "k int, b int", [(None, 3), (2, 4)])
    assert_rows(
        null_safe_join(left_df, right_df, ["k"], "full"),
        [(1, 1, None), (None, 2, 3), (2, None, 4)],
    )


def test_join_with_own_aggregate_uses_skew_join_optimization(spark, configured):
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(0, 20_000, 1, 8).selectExpr("if(id < 18000, 0, id) AS key", "id")
    assert "skew=true" in get_executed_plan(
        null_safe_join(df, df.groupBy("key").count(), ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_df = spark.range(300).selectExpr("if(id < 200, NULL, id) AS key", "id AS a")
    right_df = spark.range(150, 250).selectExpr(
        "if(id < 200, NULL, id) AS key", "id AS b"
    )
    join_condition = F.expr("abs(a - b) < 20")
    salted_df = salted_join(
        left_df, right_df, ["key"], how, join_condition, share_rows=16
    )
    assert "_share" in get_executed_plan(salted_df)
    assert collect_row_counts(salted_df) == collect_row_counts(
        null_safe_join(left_df, right_df, ["key"], how, join_condition)
    )


def test_salted_join_with_inequality_matches_filtered_join(spark):
    df = spark.range(300).selectExpr(
        "if(id < 200, 0, id div 4) AS key", "id", "if(id < 150, 7, nullif(id, 160))"
    )
    left_df = df.toDF("key", "a", "owner_a")
    right_df = df.toDF("key", "b", "owner_b")
    salted_df = salted_join(
        left_df,
        right_df,
        ["key"],
        unequal=(F.col("owner_a"), F.col("owner_b")),
        share_rows=16,
    )
    assert collect_row_counts(salted_df) == collect_row_counts(
        left_df.join(right_df, "key").filter("owner_a != owner_b")
    )


def test_each_check_reports_pass_and_failure(spark):
    df = create_df(spark, "a int, b int", [(1, None), (1, None), (2, 5)])
    report_df = checks.check_report(
        {
            "count": checks.check_row_count(df, 3),
            "other count": checks.check_row_count(df, df.distinct()),
            "unique": checks.check_unique(df.distinct(), ["b"]),
            "repeated": checks.check_unique(df),
            "filled": checks.check_not_null(df, ["a"]),
            "gaps": checks.check_not_null(df, ["a", "b"]),
            "grain": checks.check_grain(df.distinct(), df, "b"),
            "coarser": checks.check_grain(df, df, "b"),
        }
    )
    passing = [("count", 3, 3), ("unique", 2, 2), ("filled", 3, 3), ("grain", 2, 2)]
    failing = [
        ("other count", 2, 3),
        ("repeated", 3, 2),
        ("gaps", 3, 1),
        ("coarser", 3, 2),
    ]
    assert_rows(
        report_df,
        [(*row, True) for row in passing] + [(*row, False) for row in failing],
    )
    with pytest.raises(checks.CheckFailed, match="ids: expected 3, got 2"):
        checks.enforce({"ids": checks.check_unique(df, ["a"])})


def test_explode_days_returns_one_null_row_for_reversed_interval(spark):
    start, end = date(2022, 1, 1), date(2022, 1, 2)
    intervals_df = create_df(spark, "a date, b date", [(start, end), (end, start)])
    assert_rows(
        explode_days(intervals_df, "a", "b", "day").select("day"),
        [(start,), (end,), (None,)],
    )


def test_covered_days_match_distinct_interval_days(spark):
    rng = Random(0)
    starts = [date(1970, 1, 1) + timedelta(rng.randint(-200, 200)) for _ in range(150)]
    keys = [None, *range(40)]
    lengths = [-70, -1, 0, 1, 63, 130]
    rows = [
        (rng.choice(keys), day, day + timedelta(rng.choice(lengths))) for day in starts
    ]
    interval_days = {
        (key, start + timedelta(n))
        for key, start, end in rows
        for n in range((end - start).days + 1)
    }
    start_days = {(key, start) for key, start, _ in rows}
    intervals_df = create_df(spark, "key int, a date, b date", rows)
    covered_df = covered_days(
        intervals_df, ["key"], {"on": ("a", "b"), "first": ("a", "a")}, "day"
    )
    assert_rows(
        covered_df,
        [
            (*day, day in interval_days, day in start_days)
            for day in interval_days | start_days
        ],
    )


def test_splits_are_disjoint_and_exhaustive(spark):
    df = create_df(spark, "kind string", [("a",), ("b",), (None,)])
    open_df, closed_df = semantic.split_open_closed(df, F.col("kind") == "a")
    dfs_by_type = semantic.split_by_type(df, "kind", ["a"])
    for matched_df, unmatched_df in (
        (closed_df, open_df),
        (dfs_by_type["a"], dfs_by_type["other"]),
    ):
        assert_rows(matched_df, [("a",)])
        assert_rows(unmatched_df, [("b",), (None,)])


def test_surrogate_keys_depend_only_on_natural_key(spark):
    def collect_surrogate_keys(rows):
        keyed_df = semantic.with_surrogate_key(
            create_df(spark, "a double, b double", rows), ["a", "b"], "key"
        )
        return [row.key for row in keyed_df.collect()]

    natural_keys = [
        (1.0, None),
        (None, 1.0),
        (None, None),
        (float("nan"), None),
        (0.0, 11.0),
        (0.01, 1.0),
    ]
    surrogate_keys = collect_surrogate_keys(natural_keys)
    assert len(set(surrogate_keys) - {None}) == len(natural_keys)
    assert collect_surrogate_keys([(-0.0, 11.0), (1.0, None)]) == [
        surrogate_keys[4],
        surrogate_keys[0],
    ]


def test_star_schema_join_reconstructs_flat_table(spark):
    rows = [("a", None, 1), ("a", None, 1), (None, "a", 2), ("b", "c", 3)]
    semantic.create_star_views(
        create_df(spark, "x string, y string, n int", rows),
        "sale",
        {"shop": ["x", "y"]},
    )
    assert spark.table("fact_sale").columns == ["n", "shop_key"]
    assert_rows(
        spark.sql("SELECT x, y, n FROM fact_sale JOIN dim_shop USING (shop_key)"), rows
    )
