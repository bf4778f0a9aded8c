import json

import pytest
from pyspark.sql.functions import spark_partition_id

from farewatch.session import temporary_settings
from farewatch.sources.json_state import read_entries, read_list_values
from tests.support import assert_rows

NAMES = ["a, b", "{x}", "}", "]}", 'say "hi"', "back\\", "ação 🙂", "line\nbreak", ""]


def written(folder, text):
    (folder / "state.json").write_text(text, encoding="utf-8")
    return str(folder / "state.json")


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    "style", [{}, {"indent": 2, "ensure_ascii": False}, {"separators": (",", ":")}]
)
def test_json_object_is_split_across_partitions_regardless_of_formatting(
    spark, tmp_path, style
):
    entries = {f"inbox/{n}{name}": f"{n}-17{name}" for n in range(60) for name in NAMES}
    lists = {"none": [], "ids": list(entries), "more": NAMES, "last": []}
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        result_df = read_entries(
            spark, written(tmp_path, json.dumps(entries, **style) + "\n")
        )
        assert_rows(result_df, entries.items())
        assert largest_partition_fraction(result_df) < 0.2
        result_df = read_list_values(
            spark, written(tmp_path, json.dumps(lists, **style))
        )
        assert_rows(result_df, [(value,) for value in [*entries, *NAMES]])
        assert largest_partition_fraction(result_df) < 0.2


@pytest.mark.parametrize("odd", [",first", '",', 'a", "b": "c', '\\",', '"}",{"'])
def test_strings_containing_separator_are_preserved(spark, tmp_path, odd):
    entries = {"a": "1", odd: "2", "b": odd, "c": None}
    assert_rows(
        read_entries(spark, written(tmp_path, json.dumps(entries))), entries.items()
    )
    assert_rows(
        read_list_values(spark, written(tmp_path, json.dumps({"ids": list(entries)}))),
        zip(entries),
    )


def test_empty_object_returns_no_rows(spark, tmp_path):
    assert read_entries(spark, written(tmp_path, "{}")).isEmpty()
    assert read_list_values(spark, written(tmp_path, '{"ids": []}')).isEmpty()


# These inputs are synthetic and intentionally malformed.
@pytest.mark.parametrize(
    "text",
    [
        '{"a": "1", "b": "2',
        '{"a": "1", "b": "2",',
        '{"a": "1", "b" "2"}',
        '{"a": "1",}',
    ],
)
def test_malformed_file_raises_instead_of_loading_partially(spark, tmp_path, text):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_entries(spark, written(tmp_path, text)).collect()
