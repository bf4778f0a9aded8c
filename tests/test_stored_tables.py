"""Tests for journal commits, upserts and the shared checkpoint directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import DataFrame

from farewatch.schemas import DATE, LONG, TEXT, table
from farewatch.session import run_concurrently
from farewatch.sources.journal import (
    ConcurrentWriteError,
    Journal,
    get_compaction_start,
)
from farewatch.sources.location import Location
from farewatch.sources.upserts import DatePartitionedTable, KeyedTable
from farewatch.sources.workspace import materialize, scratch_space, get_checkpoint_dir
from tests.support import assert_rows

IDS_SCHEMA = table(id=LONG)


@pytest.fixture
def journal(spark, tmp_path) -> Journal:
    return Journal(spark, tmp_path / "a journal")


def test_readers_see_only_committed_transactions(spark, journal):
    assert journal.read("ids", IDS_SCHEMA).isEmpty() and journal.latest("ids") is None
    with journal.begin("first_run") as txn:
        txn.append("ids", spark.range(2))
    with pytest.raises(ZeroDivisionError), journal.begin("second_run") as txn:
        txn.append("ids", spark.range(10, 12))
        raise ZeroDivisionError
    assert not journal.has("second_run")
    with journal.begin("second_run") as txn:
        txn.append("ids", spark.range(5, 6))
    assert [commit.label for commit in journal.commits()] == ["first_run", "second_run"]
    assert_rows(journal.read("ids", IDS_SCHEMA), [(0,), (1,), (5,)])


def test_overwrite_supersedes_earlier_parts_without_deleting_them(
    spark, journal, tmp_path
):
    spark.range(3).write.parquet(str(tmp_path / "adopted"))
    with journal.begin("adopted") as txn:
        txn.link("ids", str(tmp_path / "adopted"))
    abandoned_txn = journal.begin("abandoned")
    abandoned_txn.overwrite("ids", spark.range(90, 91))
    with journal.begin("appended") as append_txn:
        appended_df = append_txn.append("ids", spark.range(3, 4))
    assert journal.read("ids", IDS_SCHEMA).count() == 4
    with journal.begin("overwritten") as txn:
        txn.overwrite("ids", spark.range(7, 8))
    journal.begin("under_way").append("ids", spark.range(1))

    assert_rows(journal.read("ids", IDS_SCHEMA), [(7,)])
    assert_rows(appended_df, [(3,)])
    assert journal.obsolete() == [
        abandoned_txn.location("ids"),
        append_txn.location("ids"),
    ]


def test_conflicting_commit_raises_concurrent_write_error(journal):
    stale_txn = journal.begin("a")
    journal.begin("b").commit()
    with pytest.raises(ConcurrentWriteError):
        stale_txn.commit()


def test_rejects_path_traversal_in_label(journal):
    with pytest.raises(ValueError):
        journal.begin("../elsewhere")


def commit_each_id(journal: Journal, *ids: int) -> None:
    for row_id in ids:
        with journal.begin(f"run-{row_id}") as txn:
            txn.append("ids", journal.spark.range(row_id, row_id + 1, numPartitions=1))


def test_compaction_preserves_concurrent_appends_and_is_invisible_until_finished(
    journal,
):
    commit_each_id(journal, 1, 1, 2)
    finish_stale_compaction, finish_compaction = (
        journal.begin_compaction("ids", IDS_SCHEMA) for _ in range(2)
    )
    pending_txn = journal.begin("run-3")
    pending_txn.append("ids", journal.spark.range(3, 4))
    assert len(journal.parts("ids")) == 3 and journal.obsolete() == []
    finish_compaction()
    pending_txn.commit()
    with pytest.raises(ConcurrentWriteError):
        finish_stale_compaction()
    assert [(part.first, part.last) for part in journal.parts("ids")] == [
        (1, 3),
        (4, 4),
    ]
    assert_rows(journal.read("ids", IDS_SCHEMA), [(1,), (1,), (2,), (3,)])
    assert len(journal.obsolete()) == 4


def test_incremental_read_returns_only_requested_commits_or_raises_if_expired(
    journal, monkeypatch
):
    commit_each_id(journal, 1, 2, 3)
    journal.begin_compaction("ids", IDS_SCHEMA)()
    later_commits = journal.commits()[1:]
    list_names = Location.names
    assert_rows(journal.read("ids", IDS_SCHEMA, later_commits), [(2,), (3,)])
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: [name for name in list_names(location) if "run" not in name],
    )
    with pytest.raises(FileNotFoundError):
        journal.read("ids", IDS_SCHEMA, later_commits)


def test_older_parts_are_compacted_less_frequently():
    assert [get_compaction_start(n, 3) for n in (0, 1, 3, 6, 8, 9, 12, 18, 27)] == [
        None,
        None,
        1,
        4,
        None,
        1,
        10,
        10,
        1,
    ]


def test_small_key_lookup_pushes_bucket_filter_down_to_scan(spark, journal, capsys):
    keyed_table = KeyedTable(journal, "board", IDS_SCHEMA, ["id"])
    with journal.begin("all") as txn:
        keyed_table.upsert(spark.range(5000), txn)
    matched_df = keyed_table.read(only=spark.range(4999, 5002))
    matched_df.explain()
    assert "In(_bucket" in capsys.readouterr().out
    assert_rows(matched_df, [(4999,)])


def test_upserts_give_the_same_rows_before_and_after_compaction(spark, journal):
    keyed_table = KeyedTable(
        journal, "board", table(key=TEXT, value=LONG), ["key"], fan_in=2
    )
    expected = {}
    for step, changes in enumerate(
        [{"a": 9, None: 1}, {"a": 2}, {"b": 3, None: None}, {"a": 0}, {"c": 1}]
    ):
        with journal.begin(f"step-{step}") as txn:
            keyed_table.upsert(
                spark.createDataFrame(list(changes.items()), keyed_table.schema), txn
            )
        expected |= changes
        assert_rows(keyed_table.read(), expected.items())
    assert (
        len({file.rpartition("/")[0] for file in keyed_table.read().inputFiles()}) == 2
    )


def test_merge_rewrites_only_affected_partitions(spark, journal):
    weekly_table = DatePartitionedTable(
        journal, "days", table(day=DATE), "day", period_days=7
    )
    week_end = (date(2025, 9, 3),)
    next_week_start = (date(2025, 9, 4),)
    for label, rows in (
        ("first", [week_end, next_week_start, (None,)]),
        ("second", [next_week_start]),
    ):
        weekly_table.merge(
            label,
            spark.createDataFrame(rows, weekly_table.schema),
            lambda old, new: new,
        )
    assert_rows(weekly_table.read(), [week_end, next_week_start, (None,)])
    file_origins = {
        ("second" in file, "2025-09-04" in file)
        for file in weekly_table.read().inputFiles()
    }
    assert file_origins == {(True, True), (False, False)}

    weekly_table.merge(
        "third",
        spark.createDataFrame([(None,)], weekly_table.schema),
        lambda old, new: old.union(new),
    )
    assert_rows(weekly_table.read(), [week_end, next_week_start, (None,), (None,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "x").inputFiles()
    assert all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_scratch_space_deletes_only_data_materialized_in_its_scope(spark, journal):
    def exists(df: DataFrame) -> bool:
        return Path(unquote(urlparse(df.inputFiles()[0]).path)).exists()

    earlier_df = materialize(spark.range(3), "earlier")
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        (threaded_df,) = run_concurrently(
            spark, [lambda: materialize(earlier_df, "threaded")]
        )
        with scratch_space(spark), journal.begin("result") as txn:
            inner_df = materialize(threaded_df, "inner")
            result_df = txn.append("ids", inner_df)
        assert exists(threaded_df) and not exists(inner_df)
        raise ZeroDivisionError
    assert exists(earlier_df) and exists(result_df) and not exists(threaded_df)


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(settings: dict) -> SimpleNamespace:
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        get_checkpoint_dir(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(make_cluster_session({}))
