"""Test the generic operators against brute-force results on skewed data (one key has over a third of the rows)."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, desc, spark_partition_id, when

from farewatch.operators.asof import join_next_event
from farewatch.operators.categories import top_counts, top_sums
from farewatch.operators.conform import conform_to_schema, has_required_values
from farewatch.operators.contests import compute_pairwise_totals
from farewatch.operators.inference import infer_column_roles, cast_text_columns
from farewatch.operators.latest import keep_last
from farewatch.operators.ordering import (
    limit_sorted_rows,
    asc_nulls_last_keys,
    sort_for_writing,
    with_global_row_number,
    with_rank,
    with_running_total,
)
from farewatch.operators.quantiles import exact_quantiles
from farewatch.operators.skew import (
    BROADCAST_BYTES_SETTING,
    LookupTable,
    find_hot_keys,
    join_skew_aware,
)
from farewatch.schemas import DOUBLE, LONG, TEXT, table
from farewatch.session import temporary_settings
from tests.prints import NOON
from tests.support import assert_rows, collect_rows

_random = Random(3)
ROWS = [
    (
        row_id,
        _random.choice(["hot", "hot", None, f"k{row_id % 40}", f"k{row_id % 50}"]),
        float(_random.randrange(60)),
    )
    for row_id in range(600)
]


@pytest.fixture
def skewed(spark):
    return spark.createDataFrame(ROWS, "id long, key string, value double")


@pytest.fixture(params=["small", "large"])
def either_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


def values_by_key() -> dict:
    groups = defaultdict(list)
    for _, key, value in ROWS:
        groups[key].append(value)
    return groups


def test_find_hot_keys_returns_only_frequent_keys(skewed, as_if_large):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert {
        key for (key,) in collect_rows(skewed.where(hot_keys.matches()).select("key"))
    } == {"hot", None}


def test_salted_join_distributes_hot_key_and_preserves_rows(skewed, as_if_large):
    key_counts = Counter(key for _, key, _ in ROWS)
    joined_df = join_skew_aware(
        skewed, skewed.groupBy("key").count().where("count > 3"), ["key"], "left"
    )
    assert_rows(
        joined_df,
        [
            (*row, key_counts[row[1]] if key_counts[row[1]] > 3 else None)
            for row in ROWS
        ],
    )
    partition_counts = Counter(
        partition
        for key, partition in collect_rows(
            joined_df.select("key", spark_partition_id())
        )
        if key == "hot"
    )
    assert max(partition_counts.values()) < key_counts["hot"] / 2


def test_salted_join_distributes_duplicate_rows(spark, as_if_large):
    duplicates_df = spark.range(0, 640, numPartitions=16).select(
        (col("id") * 0).alias("key")
    )
    joined_df = join_skew_aware(
        duplicates_df, duplicates_df.groupBy("key").count(), ["key"]
    )
    assert len(set(collect_rows(joined_df.select("count", spark_partition_id())))) > 1


@pytest.mark.parametrize(("most_bytes", "is_broadcast"), [(10**6, True), (100, False)])
def test_lookup_table_is_broadcast_only_below_size_threshold(
    skewed, as_if_large, capsys, most_bytes, is_broadcast
):
    key_counts = Counter(key for _, key, _ in ROWS)
    with temporary_settings(
        skewed.sparkSession, {BROADCAST_BYTES_SETTING: str(most_bytes)}
    ):
        joined_df = LookupTable(skewed.groupBy("key").count(), ["key"]).join(skewed)
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    assert_rows(joined_df, [(*row, key_counts[row[1]]) for row in ROWS])


def test_running_totals(skewed, either_size):
    totals, expected = Counter(), []
    for row_id, key, value in ROWS:
        expected.append((row_id, key, value, totals[key]))
        totals[key] += int(value)
    result_df = with_running_total(skewed, ["key"], ["id"], col("value").cast("long"))
    assert_rows(result_df, [(*row, totals[row[1]]) for row in expected])


def test_rank_is_one_plus_count_of_smaller_values(skewed, either_size):
    groups = values_by_key()
    expected = [
        (row_id, key, value, 1 + sum(other < value for other in groups[key]))
        for row_id, key, value in ROWS
    ]
    assert_rows(with_rank(skewed, ["key"], "value", "rank"), expected)


def test_quantiles_are_exact(skewed, either_size):
    quantiles = {"least": 0, "tenth": 0.1, "median": 0.5, "most": 1}
    expected = [
        (
            key,
            len(values),
            *np.quantile(values, list(quantiles.values())).tolist(),
            sum(value < 30 for value in values),
        )
        for key, values in values_by_key().items()
    ]
    assert_rows(
        exact_quantiles(
            skewed, ["key"], "value", quantiles, {"low": col("value") < 30}
        ),
        expected,
    )


def test_global_row_numbers_are_consecutive_across_partitions(skewed, as_if_large):
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert_rows(
        with_global_row_number(skewed, [desc("value"), "id"]),
        [(*row, n) for n, row in enumerate(sorted_rows, 1)],
    )
    assert with_global_row_number(skewed.where("id < 0"), ["id"]).isEmpty()


@pytest.mark.parametrize("n", [0, 1, 333, 600, 601])
def test_limit_sorted_rows_spans_partitions(skewed, as_if_large, n):
    assert_rows(
        limit_sorted_rows(skewed, ["value", "id"], n),
        sorted(ROWS, key=lambda row: (row[2], row[0]))[:n],
    )


def test_part_files_are_globally_sorted_with_nan_treated_as_null(
    skewed, as_if_large, tmp_path
):
    value_with_missing = when(col("id") % 7 == 0, float("nan")).when(
        col("id") % 7 > 1, col("value")
    )
    df = skewed.withColumn("value", value_with_missing)
    sort_for_writing(df, asc_nulls_last_keys(df, ["value", "id"])).write.parquet(
        str(tmp_path / "sorted")
    )
    part_files = sorted((tmp_path / "sorted").glob("part-*"))
    written_ids = [
        row_id
        for part_file in part_files
        for row_id in pq.read_table(part_file)["id"].to_pylist()
    ]
    assert len(part_files) > 1
    assert written_ids == [
        row[0]
        for row in sorted(ROWS, key=lambda row: row[2] if row[0] % 7 > 1 else math.inf)
    ]


def test_keep_last_returns_entire_row_with_nulls_and_special_column_names(spark):
    df = spark.createDataFrame(
        [(None, 1, "x"), (None, 2, None), ("", 0, "y")], ["a.b", "order", "c`d"]
    )
    assert_rows(keep_last(df, ["a.b"], ["order"]), [(None, 2, None), ("", 0, "y")])


def test_asof_join_matches_next_event_per_key(spark, either_size):
    left_rows = [
        (row_id, key or "lonely", NOON + timedelta(minutes=value))
        for row_id, key, value in ROWS
    ]
    events = [
        (key, NOON + timedelta(minutes=value), row_id % 2)
        for row_id, key, value in ROWS[::9]
        if value // 10 != 2
    ]
    joined_df = join_next_event(
        spark.createDataFrame(left_rows, "id long, key string, at timestamp"),
        spark.createDataFrame(
            [*events, *events, ("hot", None, 0)],
            "key string, happened timestamp, tag long",
        ),
        key="key",
        row_time="at",
        event_time="happened",
    )
    expected = [
        (
            row_id,
            key,
            row_time,
            *min(
                (
                    event[1:]
                    for event in events
                    if event[0] == key and event[1] >= row_time
                ),
                default=(None, None),
            ),
        )
        for row_id, key, row_time in left_rows
    ]
    assert_rows(joined_df, expected)


@pytest.mark.parametrize("matrix_cells", [1, 40, 10**6])
def test_pairwise_totals_match_brute_force(spark, matrix_cells):
    rng = Random(5)
    players = ["", "A", "B", "a", "Á", "～", "🌱"]
    groups = [
        {name: float(rng.randrange(1, 5)) for name in rng.sample(players, 1 + n % 6)}
        for n in range(60)
    ]
    expected = defaultdict(lambda: np.zeros(6))
    for group in (group for group in groups if len(group) > 1):
        for a, b in combinations_with_replacement(sorted(group), 2):
            log_ratio = math.log(group[a] / group[b])
            expected[a, b] += [
                1,
                log_ratio < 0,
                log_ratio == 0,
                log_ratio,
                1 / len(group),
                log_ratio / len(group),
            ]
    scores_df = spark.createDataFrame(
        [(n, *entry) for n, group in enumerate(groups) for entry in group.items()],
        list("gps"),
    )
    result = {
        (a, b): sums
        for a, b, *sums in collect_rows(
            compute_pairwise_totals(scores_df, ["g"], "p", "s", matrix_cells)
        )
    }
    assert result.keys() == expected.keys()
    assert all(np.allclose(result[pair], expected[pair]) for pair in expected)


def test_null_is_a_category_and_missing_values_sum_to_zero(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", math.nan), (None, 1.0), ("", 1.0)],
        "name string, amount double",
    )
    assert_rows(top_counts(df, ["name"], 2), [("name", 1, "a", 2), ("name", 2, "", 1)])
    sums_df = top_sums(df, ["name"], ["amount"]).select("position", "category", "total")
    assert_rows(sums_df, [(1, "", 1.0), (2, None, 1.0), (3, "a", 0.0)])


def test_conforms_to_schema_and_checks_required_values(spark):
    df = spark.createDataFrame(
        [(1, "x", "extra"), (2, "\xa0\t", "extra")], ["b", "a", "z"]
    )
    assert_rows(
        conform_to_schema(df, table(a=TEXT, b=DOUBLE, c=LONG)),
        [("x", 1.0, None), ("\xa0\t", 2.0, None)],
    )
    assert_rows(
        df.where(has_required_values(df.schema, ["a", "b"])).select("b"), [(1,)]
    )
    assert df.where(has_required_values(df.schema, ["a", "c"])).isEmpty()


def test_type_inference_uses_all_column_values(spark):
    def make_column(*leading_values: str | None, fill: str | None) -> pa.Array:
        return pa.array(
            [*leading_values, *[fill] * (100 - len(leading_values))], pa.string()
        )

    columns = {
        "whole": (
            make_column("9007199254740993", "2,0", "", None, fill=" -3 "),
            "bigint",
        ),
        "huge": (make_column("9" * 20, fill="1"), "double"),
        "decimal": (make_column("1,5", fill="2"), "double"),
        "thousands": (make_column("1.234,56", fill="2"), "string"),
        "suffix": (make_column("1d", fill="2"), "string"),
        "ten_dates": (make_column(*["01/02/2025"] * 10, fill="word"), "timestamp_ntz"),
        "nine_dates": (
            make_column(*["2025-02-01"] * 9, "2025-02-30", fill=None),
            "string",
        ),
        "unfilled": (make_column("", fill=None), "string"),
    }
    text_df = spark.createDataFrame(
        pa.table({name: values for name, (values, _) in columns.items()})
    )
    typed_df = cast_text_columns(text_df, list(columns))
    assert typed_df.dtypes == [(name, dtype) for name, (_, dtype) in columns.items()]
    row = typed_df.first()
    assert (row.whole, row.decimal, row.ten_dates.isoformat()) == (
        9007199254740993,
        1.5,
        "2025-02-01T00:00:00",
    )
    assert infer_column_roles(typed_df, ["suffix"]) == (
        ["thousands", "nine_dates", "unfilled"],
        ["whole", "huge", "decimal"],
    )
