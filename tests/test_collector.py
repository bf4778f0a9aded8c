"""Tests for collector runs against a fake remote store."""

import pytest

from farewatch.plans.collect.collector import FetchFailed, collect, copy_by_id
from farewatch.plans.collect.uploads import Watch
from farewatch.plans.store import Store
from farewatch.schemas import UPLOAD_MANIFEST_SCHEMA
from farewatch.sources.folders import Folder
from tests.prints import list_paths_recursively, make_df, make_upload, write_files
from tests.support import assert_rows

WATCH = Watch("prints", cutoff="2025-09-01 09:00:00")


def test_fetches_each_new_upload_once_and_rerun_is_noop(spark, tmp_path):
    eligible_uploads = [
        make_upload("at-cutoff", "a:b.pdf"),
        make_upload("later", "a?b.pdf", 5),
        make_upload("later", "renamed.pdf", 6),
    ]
    ineligible_uploads = [
        make_upload("early", "x.pdf", -0.01),
        make_upload("binned", "x.pdf", trashed=True),
        make_upload("image", "x.pdf", mime_type="image/png"),
        make_upload("orphan", "x.pdf", parents=None),
    ]
    manifest_df = make_df(
        spark, eligible_uploads + ineligible_uploads, UPLOAD_MANIFEST_SCHEMA
    )
    store = Store(spark, tmp_path / "store")
    remote = Folder.at(
        spark,
        write_files(tmp_path / "remote", {"at-cutoff": "older", "later": "newer"}),
    )

    first_run = collect(
        store,
        manifest_df,
        WATCH,
        "run-1",
        copy_by_id(remote, Folder.at(spark, tmp_path / "inbox")),
    )
    assert (first_run.n_found, first_run.n_new) == (3, 2)
    assert_rows(
        first_run.fetch_list.drop("created_at"),
        [("at-cutoff", "a_b.pdf", 1, False), ("later", "a_b.pdf", 2, True)],
    )
    assert {file.name: file.read_text() for file in (tmp_path / "inbox").iterdir()} == {
        "a_b.pdf": "newer"
    }

    paths_before = list_paths_recursively(tmp_path)
    second_run = collect(Store(spark, store.root), manifest_df, WATCH, "run-2")
    assert (
        (second_run.n_found, second_run.n_new) == (3, 0)
        and second_run.fetch_list.isEmpty()
        and list_paths_recursively(tmp_path) == paths_before
    )


@pytest.mark.parametrize("runs_per_part", [64, 2])
def test_failed_run_saves_progress_and_retry_keeps_latest_upload(
    spark, tmp_path, runs_per_part
):
    names_by_id = {"a": "one.pdf", "b": "twice.pdf", "c": "twice.pdf", "d": "other.pdf"}
    manifest_df = make_df(
        spark,
        [make_upload(*item, minutes=n) for n, item in enumerate(names_by_id.items())],
        UPLOAD_MANIFEST_SCHEMA,
    )

    def failing_fetch(upload: dict) -> None:
        if upload["file_id"] == "b":
            raise ConnectionError("made-up outage")

    with pytest.raises(FetchFailed, match="1 of 4"):
        collect(Store(spark, tmp_path), manifest_df, WATCH, "run-1", failing_fetch)
    resumed_run = collect(
        Store(spark, tmp_path, runs_per_part), manifest_df, WATCH, "run-2"
    )

    assert_rows(
        resumed_run.fetch_list.select("file_id", "kept"), [("b", False), ("c", True)]
    )
    ledger_df = Store(spark, tmp_path).id_ledger().select("file_id", "run_id")
    assert_rows(
        ledger_df, [("a", "run-1"), ("d", "run-1"), ("b", "run-2"), ("c", "run-2")]
    )
