"""Shared similarity join utilities: bounded-size tiles, per-row link aggregation and connected components."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from farewatch.llm.workers import release_memory
from farewatch.operators.skew import LookupTable, join_skew_aware
from farewatch.sources.workspace import materialize

# Takes a tile, the number of leading build-side (host) rows and the index of the first probe row. Yields arrays of
# matching row indices (build, probe), with build < probe.
LinkFinder = Callable[[pa.Table, int, int], Iterable[tuple[np.ndarray, np.ndarray]]]


def self_join_cells(
    assignments: DataFrame, find_links: LinkFinder, cost_per_part: int
) -> DataFrame:
    """Compare each cell's home rows with each other and with its visitors (rows replicated from other cells).

    `assignments` has `cell`, `is_visitor`, `cost`, `id`, `copies` (the number of duplicates the row represents) and
    any columns `find_links` reads. Home rows and visitors are hashed separately into parts of about `cost_per_part`.
    Each tile holds two parts, which bounds its size even for skewed cells. For every linked row, a tile returns `id`,
    `n_links` and the smallest id reachable within the tile (`root`), so dense clusters never expand into pair lists.
    """
    part_counts = {
        name: greatest(
            ceil(F.sum(when(condition, col("cost"))) / cost_per_part), lit(1)
        ).cast("int")
        for name, condition in (
            ("home_parts", ~col("is_visitor")),
            ("guest_parts", col("is_visitor")),
        )
    }
    cell_parts = assignments.groupBy("cell").agg(
        *(count.alias(name) for name, count in part_counts.items())
    )
    with_counts = (
        LookupTable(cell_parts.where("home_parts + guest_parts > 2"), ["cell"])
        .join(assignments, "left")
        .fillna(1, list(part_counts))
    )
    n_home, n_guest, part, other_part = (
        col(name) for name in ("home_parts", "guest_parts", "part", "other")
    )
    row_hash = xxhash64("id", "cell")
    paired_parts = sequence(
        lit(0), when(col("is_visitor"), n_home).otherwise(n_home + n_guest) - 1
    )
    tiles = (
        with_counts.withColumn(
            "part",
            when(col("is_visitor"), n_home + pmod(row_hash, n_guest)).otherwise(
                pmod(row_hash, n_home)
            ),
        )
        .withColumn("other", explode(array_remove(paired_parts, part.cast("int"))))
        .withColumns(
            {
                "host_part": least(part, other_part),
                "probe_part": greatest(part, other_part),
                "is_host": part < other_part,
            }
        )
        # Each home part is self-joined in the tile it shares with the first visitor part.
        .withColumn("hosts_probe", col("probe_part") == n_home)
        .drop("is_visitor", "cost", "part", "other", *part_counts)
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("is_host", "descending"), ("id", "ascending")])
        n_build_rows = pc.sum(tile["is_host"]).as_py()
        links = (
            find_links(
                tile,
                n_build_rows,
                0 if tile["hosts_probe"][0].as_py() else n_build_rows,
            )
            if n_build_rows
            else ()
        )
        link_stats = _summarize_links(
            tile["id"].to_numpy(), tile["copies"].to_numpy(), links
        )
        release_memory()
        return link_stats

    return tiles.groupBy("cell", "host_part", "probe_part").applyInArrow(
        join_tile, "id long, n_links long, root long"
    )


def with_components(
    items: DataFrame, representatives: DataFrame, link_stats: DataFrame
) -> DataFrame:
    """Add `n_links`, `component_id` and `kept` to `items` (`id`, `digest`) and drop the digest.

    Items that share a digest are exact duplicates; items with a null digest have no links. `representatives` has one
    row per `digest` with its smallest `id` and number of `copies`. `link_stats` is the output of `self_join_cells`
    for those representatives.
    """
    link_stats = materialize(link_stats, "tallies")
    roots = connected_components(link_stats.select("id", "root"))
    counts_and_roots = link_stats.select("id", "n_links").unionByName(
        roots, allowMissingColumns=True
    )
    stats_by_id = counts_and_roots.groupBy("id").agg(
        F.sum("n_links").alias("n_links"), F.min("root").alias("root")
    )
    n_links = coalesce("n_links", lit(0)) + col("copies") - 1
    components = representatives.join(stats_by_id, "id", "left").select(
        "digest", n_links.alias("n_links"), coalesce("root", "id").alias("component_id")
    )
    return (
        join_skew_aware(items, components.where("n_links > 0"), ["digest"], "left")
        .withColumns(
            {
                "n_links": coalesce("n_links", lit(0)),
                "component_id": coalesce("component_id", "id"),
            }
        )
        .withColumn("kept", col("id") == col("component_id"))
        .drop("digest")
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `id` in a two-column edge list to the smallest id in its component (`root`), omitting the roots.

    In each iteration, a node takes its smallest neighbour as its parent and is relinked to its grandparent. All other
    edges move to the parents of their endpoints, so long chains shrink geometrically (Liu and Tarjan, 2019). Parents
    are computed by partial aggregation. Both sides of each join are materialized, so Spark can split skewed keys.
    """

    def orient_edges(pairs: DataFrame) -> DataFrame:
        endpoints = pairs.toDF("a", "b").where("a <> b")
        return endpoints.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        )

    edges = orient_edges(links)
    while True:
        min_neighbours = edges.groupBy("high").agg(
            F.min("low").alias("parent"), (F.min("low") < F.max("low")).alias("forks")
        )
        parents = materialize(min_neighbours, "parents")
        parent_lookup = parents.select(
            col("high").alias("low"), col("parent").alias("above")
        )
        non_root_parents = parents.select(col("parent").alias("low")).join(
            parent_lookup, "low", "left_semi"
        )
        if not parents.where("forks").count() and not non_root_parents.count():
            return parents.select(col("high").alias("id"), col("parent").alias("root"))
        new_endpoint = when(col("low") == col("parent"), col("high")).otherwise(
            col("parent")
        )
        pairs = (
            edges.join(parents, "high")
            .join(parent_lookup, "low", "left")
            .select(new_endpoint, coalesce("above", "low"))
        )
        edges = materialize(orient_edges(pairs).distinct(), "edges")


def _summarize_links(
    ids: np.ndarray, copies: np.ndarray, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for build_rows, probe_rows in links:
        np.add.at(n_links, build_rows, copies[probe_rows])
        np.add.at(n_links, probe_rows, copies[build_rows])
        roots = _union_pairs(roots, build_rows, probe_rows)
    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    return pa.table({"id": ids, "n_links": n_links, "root": min_ids[roots]}).filter(
        n_links > 0
    )


def _union_pairs(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each (left, right) pair and return every row's union-find root."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
