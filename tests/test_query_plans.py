"""Test the physical plan properties that keep the reports efficient on large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from farewatch.operators.membership import bloom_prefilter
from farewatch.plans.extract import findings, parsing
from farewatch.plans.history import queries as history
from farewatch.plans.ingest.ledger import find_pending_files
from farewatch.plans.market import queries as market
from farewatch.session import temporary_settings
from farewatch.sources.captures import CaptureTable
from farewatch.sources.tables import read_captures, read_table


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"(?m)^\(\d+\) {node_name}\b", plan))


@pytest.mark.parametrize(
    "step", [findings.ranked_offers, findings.capture_outcomes, parsing.paired_offers]
)
def test_extraction_parses_each_capture_once_without_shuffle_or_python_udfs(
    spark, odd_tables, plan_of, step
):
    plan = plan_of(step(read_table(spark, odd_tables, "captures")))
    assert count_plan_nodes(plan, "Scan") == 1 and plan.count("array_join(pages") == 1
    assert not re.search("Exchange|Python|Arrow|Join", plan)


def test_find_pending_files_prunes_pages_column(spark, odd_tables, plan_of):
    pending_df = find_pending_files(
        read_table(spark, odd_tables, "captures"),
        read_table(spark, odd_tables, "file_ledger"),
    )
    assert "pages" not in plan_of(pending_df.select("path", "signature"))


def test_loading_captures_pushes_down_pending_file_bounds(spark, odd_tables, plan_of):
    source = CaptureTable(read_table(spark, odd_tables, "captures"))
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = plan_of(source.load(source.listing().where("size_bytes < 9")))
    assert "GreaterThanOrEqual(modified_at," in plan and "LessThanOrEqual(path," in plan


def test_bloom_filter_drops_non_pending_captures_before_shuffle(
    spark, odd_tables, plan_of, as_if_large
):
    source = CaptureTable(read_table(spark, odd_tables, "captures"))
    pending_df = source.listing().where("pmod(hash(path), 2) = 0")
    plan_tree = plan_of(source.load(pending_df)).partition("\n\n")[0]
    assert re.search(
        r"(?s)SortMergeJoin LeftSemi.*Exchange.*BroadcastHashJoin LeftSemi", plan_tree
    )
    assert (
        bloom_prefilter(source.captures, pending_df, "path").count()
        == pending_df.count()
        < source.captures.count()
    )
    assert (
        pending_df.count()
        < bloom_prefilter(source.captures, pending_df, "path", words=1).count()
    )


def test_frequent_trips_are_counted_in_one_parallel_scan(spark, odd_tables, plan_of):
    plan = plan_of(market.approx_frequent_trips(spark, odd_tables))
    assert (
        count_plan_nodes(plan, "Scan") == 1
        and "Coalesce" not in plan
        and "TakeOrderedAndProject" in plan
    )


def test_read_captures_repartitions_only_scans_with_few_files(
    spark, odd_tables, plan_of, tmp_path
):
    single_file_df = read_captures(spark, odd_tables)
    single_file_df.write.parquet(str(tmp_path / "captures.parquet"))
    assert [
        count_plan_nodes(plan_of(df), "Exchange")
        for df in (single_file_df, read_captures(spark, tmp_path))
    ] == [1, 0]


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (history.dedupe_keep_last, 1),
        (history.reextraction_diff, 2),
        (history.monitoring_gaps, 2),
        (history.seller_presence_drift, 4),
        (history.top_category_sums, 2),
        (market.best_offer_per_search, 2),
        (market.seller_head_to_head, 3),
        (market.seller_rank_share, 4),
        (market.fare_periods, 2),
        (market.price_leadership, 4),
        (market.cheapest_round_trips, 2),
    ],
)
def test_reports_scan_once_aggregate_before_shuffle_and_avoid_joins(
    spark, odd_tables, plan_of, query, shuffles
):
    plan = plan_of(query(spark, odd_tables))
    assert (count_plan_nodes(plan, "Scan"), count_plan_nodes(plan, "Exchange")) == (
        1,
        shuffles,
    )
    assert "Join" not in plan and "SinglePartition" not in plan
    assert re.search(r"(?m)^\(\d+\) (\w*Aggregate|Exchange)", plan)[1].endswith(
        "Aggregate"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_tables, plan_of):
    plan = plan_of(market.approx_price_quantiles(spark, odd_tables))
    assert (
        "GreaterThan(price,0.0)" in plan
        and "ReadSchema: struct<airline:string,price:double,route:string>" in plan
    )


@pytest.mark.parametrize(
    "query", [history.top_category_counts, history.reextraction_diff]
)
def test_rank_limits_apply_before_shuffle(spark, odd_tables, plan_of, query):
    assert re.search(
        r"WindowGroupLimit\n.*\nArguments: .*, Partial\n",
        plan_of(query(spark, odd_tables)),
    )
