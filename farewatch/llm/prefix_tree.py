"""A trie of globally ordered sets for batched Jaccard similarity search."""

from collections.abc import Iterator
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

import numpy as np

from farewatch.llm.ragged import RaggedArray

_MAX_CELLS_PER_BATCH = 2**20


class OrderedSets(NamedTuple):
    """Sets stored as ascending element ids. Each element represents `weights[element]` members that always co-occur.

    `sizes` also counts members unique to a set, which are omitted from `elements`.
    """

    elements: RaggedArray
    weights: np.ndarray
    sizes: np.ndarray


class _Node(NamedTuple):
    path: np.ndarray
    ending: np.ndarray
    children: list
    smallest_size: int
    longest_rest: int


class PrefixTree:
    """A path-compressed trie over the first `n_indexed` sets.

    Each node stores the `path` of elements from its parent and the sets `ending` at it. For pruning, it also stores
    the minimum set size (`smallest_size`) and maximum suffix weight (`longest_rest`) in its subtree.
    """

    def __init__(self, sets: OrderedSets, n_indexed: int):
        self._sets = sets
        self._n_stored = n_indexed
        self._roots = []
        values, offsets = sets.elements
        paths = [
            values[offsets[row] : offsets[row + 1]].tolist() for row in range(n_indexed)
        ]
        total_weights = sets.elements.sums(sets.weights[values])
        stack = [(sorted(range(n_indexed), key=paths.__getitem__), 0, 0, self._roots)]
        while stack:
            rows, depth, parent_weight, siblings = stack.pop()
            for _, group in groupby(
                (row for row in rows if len(paths[row]) > depth),
                lambda row: paths[row][depth],
            ):
                group_rows = list(group)
                first, last = paths[group_rows[0]], paths[group_rows[-1]]
                prefix_len = next(
                    (i for i in range(depth, len(first)) if first[i] != last[i]),
                    len(first),
                )
                path = np.array(first[depth:prefix_len])
                prefix_weight = parent_weight + sets.weights[path].sum()
                terminal_rows = np.array(
                    [row for row in group_rows if len(paths[row]) == prefix_len],
                    np.int64,
                )
                siblings.append(
                    _Node(
                        path,
                        terminal_rows,
                        [],
                        sets.sizes[group_rows].min(),
                        total_weights[group_rows].max() - prefix_weight,
                    )
                )
                stack.append(
                    (group_rows, prefix_len, prefix_weight, siblings[-1].children)
                )

    def matches(
        self, first_probe: int, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield row arrays of (indexed set, later set from `first_probe` on) with Jaccard similarity >= `threshold`."""
        n_sets = len(self._sets.sizes)
        batch_size = max(
            1, _MAX_CELLS_PER_BATCH // max(len(self._sets.weights), self._n_stored)
        )
        for start in range(first_probe, n_sets, batch_size):
            pairs = list(
                self._descend(
                    np.arange(start, min(start + batch_size, n_sets)), threshold
                )
            )
            if pairs:
                yield tuple(np.concatenate(side) for side in zip(*pairs))

    def _descend(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield matches for a batch of probes, computing each prefix overlap once for all sets that share the prefix.

        A subtree is pruned for a probe when the overlap so far, plus the smaller of the probe's suffix weight and the
        subtree's maximum suffix weight, cannot meet the threshold even for the subtree's smallest set.
        """
        probe_sets = self._sets.elements.take(probes)
        probe_sizes = self._sets.sizes[probes]
        probe_weights = np.zeros((len(self._sets.weights), len(probes)), np.int32)
        probe_weights[probe_sets.values, probe_sets.rows()] = self._sets.weights[
            probe_sets.values
        ]
        suffix_weights = probe_weights.sum(
            axis=0, dtype=np.int32
        ) - probe_weights.cumsum(axis=0, dtype=np.int32)

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return threshold.denominator * overlap >= threshold.numerator * (
                size_sum - overlap
            )

        all_probes = np.arange(len(probes))
        zero_overlap = np.zeros(len(probes), np.int64)
        stack = [(root, all_probes, zero_overlap) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap + probe_weights[node.path].sum(axis=0, dtype=np.int32)[active]
            )
            max_overlap = overlap + np.minimum(
                suffix_weights[node.path[-1], active], node.longest_rest
            )
            is_candidate = meets_threshold(
                max_overlap, probe_sizes[active] + node.smallest_size
            )
            active, overlap = active[is_candidate], overlap[is_candidate]
            if not len(active):
                continue
            stack += [(child, active, overlap) for child in node.children]
            if len(node.ending):
                is_match = meets_threshold(
                    overlap, probe_sizes[active] + self._sets.sizes[node.ending, None]
                )
                terminal_idx, active_idx = np.nonzero(
                    is_match & (node.ending[:, None] < probes[active])
                )
                yield node.ending[terminal_idx], probes[active[active_idx]]
