"""Tests for code paths specific to large or skewed inputs, and for query plan structure."""

from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from hearthledger import Survey, catalog
from hearthledger.operators import fitting, markets, ordered
from hearthledger.operators.joins import many_to_many_join, null_safe_join
from hearthledger.operators.revisions import (
    apply_latest_revisions,
    get_latest_revisions,
)
from hearthledger.plans import ingest
from hearthledger.schema import FOOD, KEY, payload_types
from hearthledger.sources import scratch
from hearthledger.sources.tables import read_table
from tests.comparing import assert_tables_equal, get_query_plan, rows_of
from tests.odd_survey import build_edge_case_survey


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return build_edge_case_survey(seed=11).write(tmp_path_factory.mktemp("large"))


def test_ordered_operators_handle_group_spanning_partitions(spark, as_if_large):
    df = spark.range(1000).selectExpr("IF(id < 990, NULL, 1) AS team", "id")
    totals_df = ordered.with_running_totals(df, ["team"], ["id"], ["id"]).filter(
        "team IS NULL"
    )
    expected = [(n, sum(range(n)), sum(range(990))) for n in range(990)]
    assert rows_of(totals_df, "id", "id_before", "id_total") == expected

    marked_df = ordered.with_nearest_marked_values(
        df, ["team"], "id", "id IN (10, 900)"
    )
    actual = rows_of(
        marked_df.filter("id IN (0, 10, 500, 989, 995)"),
        "id",
        "mark_below",
        "mark_above",
    )
    assert actual[:4] == [(0, None, 10), (10, 10, 10), (500, 10, 900), (989, 900, None)]
    assert actual[4:] == [(995, None, None)]

    successors = rows_of(
        ordered.with_successor(df, ["team"], ["id"]), "id", "successor.id"
    )
    assert successors == [(n, None if n in (989, 999) else n + 1) for n in range(1000)]


def test_null_safe_join_handles_hash_collisions_and_mixed_integer_widths(spark):
    left_df = spark.sql("VALUES (1, NULL), (NULL, 1), (NULL, NULL) AS t(a, b)")
    right_df = spark.sql(
        "VALUES (1L, NULL, 'x'), (NULL, NULL, 'y'), (4294967297L, 2, 'z') t(a, b, c)"
    )
    actual = rows_of(null_safe_join(left_df, right_df, ["a", "b"], "left"))
    assert actual == [(None, None, "y"), (None, 1, None), (1, None, "x")]
    assert rows_of(null_safe_join(left_df, right_df, ["a", "b"], "left_anti")) == [
        (None, 1)
    ]


@pytest.mark.parametrize("lefts, rights", [(400, 50), (400, 5), (5, 400)])
def test_hot_key_matches_are_complete_and_spread_across_partitions(
    spark, as_if_large, lefts, rights
):
    left_df = spark.range(600).selectExpr(f"IF(id < {lefts}, 0, id) AS key", "id AS a")
    right_df = spark.range(600).selectExpr(
        f"IF(id < {rights}, 0, id) AS key", "id AS b"
    )
    joined_df = many_to_many_join(left_df, right_df, ["key"], rows_per_block=10)
    actual = joined_df.withColumn("task", F.spark_partition_id()).toArrow()
    assert_tables_equal(
        actual.drop_columns("task"), left_df.join(right_df, "key").toArrow()
    )
    assert np.bincount(actual["task"]).max() < actual.num_rows / 3


@pytest.mark.parametrize("limit, is_broadcast", [(50, True), (49, False)])
def test_materialized_lookup_is_broadcast_only_if_small(
    spark, as_if_large, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(scratch, "SMALL_TABLE_ROWS", limit)
    joined_df = spark.range(100).join(scratch.materialize_lookup(spark.range(50)), "id")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
    assert joined_df.count() == 50


def make_skewed_level(df):
    """Return the level spread over multiple partitions and heavily skewed toward one household."""
    replicate_expr = "explode(sequence(1, IF(sample_hhld_no = 500, 300, 1))) AS copy"
    partitioned_df = df.selectExpr(
        "*", "explode(sequence(1, 16)) AS split"
    ).repartition(8, "split")
    skewed_df = partitioned_df.selectExpr("*", replicate_expr).filter(
        "sample_hhld_no = 500 OR split = 1"
    )
    noise = F.expr("1 + abs(hash(split, copy) % 1000000)")
    amounts = {
        name: noise for name in ("multiplier", "value_in_rs") if name in df.columns
    }
    return skewed_df.withColumns(amounts).drop("split", "copy")


@pytest.mark.parametrize("join", ["household list", "item lines", "revisions"])
def test_skewed_household_triggers_aqe_skew_join(
    spark, as_if_large, configure, odd_dir, join
):
    configure("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    survey = Survey.open(spark, odd_dir)
    if join == "household list":
        result_df = replace(
            survey, households=make_skewed_level(survey.households)
        ).master()
    elif join == "item lines":
        amount_columns = [
            name
            for name, data_type in payload_types(FOOD).items()
            if data_type == "double"
        ]
        food_df = make_skewed_level(survey.spend).withColumns(
            dict.fromkeys(amount_columns, F.col("value_in_rs"))
        )
        result_df = markets.summarize_food_consumption(
            survey.mart(*KEY, "final_weight", "household_size"), food_df
        )
    else:
        latest_df = get_latest_revisions(read_table(spark, odd_dir, "spend_revisions"))
        result_df = apply_latest_revisions(
            make_skewed_level(survey.spend), scratch.materialize(latest_df)
        )
    result_df.collect()
    assert "skew=true" in get_query_plan(result_df)


def test_factor_is_null_with_no_terms_or_zero_denominator(spark, as_if_large):
    amounts = {"target": [5.0, 1, 7, 2, None, 4], "weight": [1.0, 2, None, 0, 3, 8]}
    cells_df = spark.createDataFrame(
        pa.table({"area": [1, 1, 2, 3, 4, None]} | amounts)
    )
    fitted_df = fitting.fit_factors(
        cells_df, [fitting.Factor("f", ["area"], "target", "weight")], 2
    )
    expected = [(None, 0.5), (1, 2), (1, 2), (2, None), (3, None), (4, None)]
    assert rows_of(fitted_df, "area", "f") == expected


def test_prepared_lookup_is_broadcast_only_if_small(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(scratch, "SMALL_TABLE_ROWS", 10)
    for row_count in (10, 11):
        joined_df = spark.range(100).join(
            scratch.prepare_lookup(spark.range(row_count)), "id"
        )
        assert ("Broadcast" in get_query_plan(joined_df)) == (row_count == 10)
        assert joined_df.count() == row_count


def test_spend_is_column_pruned_and_partially_aggregated_before_single_shuffle(
    spark, tiny_dir
):
    survey = Survey.open(spark, tiny_dir)
    plan = get_query_plan(survey.expenditure())
    assert plan.count(") Exchange") == 1 and "partial_sum" in plan
    assert "survey_name" not in plan and "multiplier" not in plan
    assert "Broadcast" not in get_query_plan(survey.master())


def test_level_scan_pushes_down_file_filter_without_shuffle(spark, tiny_dir):
    plan = get_query_plan(ingest.level_scan(spark, tiny_dir))
    assert "EqualTo(file_id" in plan and "Exchange" not in plan


def test_item_aggregation_stays_sparse_with_high_cardinality_codes(spark, tiny_dir):
    survey = Survey.open(spark, tiny_dir)
    recoded_df = survey.spend.withColumn(
        "item_code", F.expr("int(1000 + pmod(xxhash64(*), 1000))")
    )
    items_df = markets.aggregate_item_spend(recoded_df)
    mart_df = survey.mart(*KEY, "final_weight")
    assert items_df.count() <= survey.spend.count()
    assert (
        markets.compare_tail_item_shares(mart_df, items_df)
        .select("item_code")
        .distinct()
        .count()
        > 900
    )
    assert (
        get_query_plan(markets.summarize_item_markets(mart_df, items_df)).count(
            "partial_sum"
        )
        < 10
    )


@pytest.mark.parametrize(
    "name",
    [
        "food_consumption_by_quintile",
        "durable_purchase_mix",
        "item_market_size",
        "top_tail_drivers",
    ],
)
def test_level_is_not_broadcast_despite_small_size_estimate(spark, tiny_dir, name):
    plan_nodes = get_query_plan(catalog.jobs()[name](spark, tiny_dir)).split("\n\n")
    (join_node,) = (node for node in plan_nodes if "Left keys [1]: [_hash" in node)
    assert "SortMergeJoin" in join_node


def test_key_audit_scans_each_level_once(spark, tiny_dir):
    plan = get_query_plan(catalog.jobs()["level_key_audit"](spark, tiny_dir))
    assert plan.count(") Scan parquet") == 7 and "Join" not in plan
