"""Test range-partitioned file listing against fake object stores."""

import random
import sys
from bisect import bisect_right
from types import SimpleNamespace

from hypothesis import given
from hypothesis import strategies as st

from farewatch.sources.captures import CaptureFolder
from farewatch.sources.folders import ListingEntry
from farewatch.sources.name_ranges import (
    compute_split_points,
    list_by_ranges,
    make_s3_lister,
)
from tests.prints import NOON
from tests.support import assert_rows


def make_limited_lister(names: list[str], limit: int):
    """Return a fake lister that raises OverflowError once a single call's entry index exceeds `limit`."""
    names = sorted(names)

    def list_names_after(start_after: str):
        for index, name in enumerate(names[bisect_right(names, start_after) :]):
            if index > limit:
                raise OverflowError("one task lists too much")
            yield ListingEntry(name, len(name), 0)

    return list_names_after


@given(
    st.lists(
        st.text("09AZaz_é", min_size=1, max_size=6), min_size=3, max_size=3, unique=True
    ),
    st.booleans(),
)
def test_split_points_are_sorted_and_within_remaining_range(names, is_unbounded):
    first, last, upper_bound = sorted(names)
    bounds = [
        last,
        *compute_split_points(first, last, None if is_unbounded else upper_bound),
        "\U0010ffff" if is_unbounded else upper_bound,
    ]
    assert bounds == sorted(set(bounds))


def test_skewed_prefixes_are_listed_exactly_once_within_per_task_limit(spark):
    rng = random.Random(61)
    routes = rng.choices(["GRUREC", "GRUSSA", "bsbgru"], [6, 1, 1], k=3000)
    names = {f"{route}_{rng.randrange(10**4):04d}.pdf" for route in routes}
    names |= {"0", "A", "GRUREC_5", "GRUS", "_a.pdf", " ", "~", "é.pdf", "🌱"}
    listing_df = list_by_ranges(
        spark, "inbox", make_limited_lister(list(names), 150), entries_per_range=150
    )
    assert_rows(
        listing_df.drop("modified_at"), [(f"inbox/{name}", len(name)) for name in names]
    )


def test_capture_folder_supports_range_listing(spark, tmp_path):
    source = CaptureFolder(
        spark,
        str(tmp_path / "inbox"),
        names_after=make_limited_lister(["a.pdf", ".b.pdf", "c.txt"], 9),
    )
    assert_rows(source.listing().select("path"), [("inbox/a.pdf",)])
    assert list_by_ranges(spark, "inbox", make_limited_lister([], 9)).isEmpty()


def test_s3_lister_lists_non_recursively_after_start_key(monkeypatch):
    # boto3 is optional, so it is mocked. This only checks the request arguments and the response handling.
    def paginate(**request):
        assert request == {
            "Bucket": "fares",
            "Prefix": "a/inbox/",
            "Delimiter": "/",
            "StartAfter": "a/inbox/G",
        }
        return [
            {"CommonPrefixes": []},
            {"Contents": [{"Key": "a/inbox/GRU.pdf", "Size": 5, "LastModified": NOON}]},
        ]

    client = SimpleNamespace(
        get_paginator=lambda operation: SimpleNamespace(paginate=paginate)
    )
    monkeypatch.setitem(
        sys.modules, "boto3", SimpleNamespace(client=lambda service: client)
    )
    assert list(make_s3_lister("s3a://fares/a/inbox/")("G")) == [
        ("GRU.pdf", 5, NOON.timestamp() * 10**6)
    ]
