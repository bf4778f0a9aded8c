"""A small causal self-attention network in NumPy, and the sliding windows it takes as input."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from farewatch.llm.ragged import RaggedArray

# Batch sizes, in windows and in token positions, that keep all intermediate arrays in the CPU cache.
_WINDOWS_AT_ONCE, _PLACES_AT_ONCE = 26, 560
# Number of windows whose positions are sorted together by target family during scoring.
_WINDOWS_PER_SORT = 10 * _WINDOWS_AT_ONCE
_CACHE_LINE_BYTES, _FLOATS_IN_LINE = 64, 16
_LN_2 = math.log(2)

_Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkConfig:
    """Network dimensions. A window has `overlap` context positions followed by `stride` scored positions.

    The `classes` are split into equal-sized `families` for the hierarchical softmax.
    """

    width: int = 24
    hidden: int = 48
    overlap: int = 8
    stride: int = 24
    input_rows: int = 4096
    classes: int = 128
    families: int = 8

    def __post_init__(self) -> None:
        if self.classes % self.families:
            raise ValueError("The families must divide the classes evenly")

    @property
    def window(self) -> int:
        return self.overlap + self.stride

    def weight_shapes(self) -> dict[str, tuple[int, ...]]:
        return {
            "embedding": (self.input_rows, self.width),
            "query_key": (self.width, self.width),
            "distance_bias": (self.window,),
            "value": (self.width, self.width),
            "expand": (self.width, self.hidden),
            "contract": (self.hidden, self.width),
            "output": (self.width, self.families + self.classes),
            "output_bias": (self.families + self.classes,),
        }


class Windows(NamedTuple):
    """Window `inputs`, the next-token `targets` of their last `stride` positions, and a non-padding mask (`real`)."""

    inputs: np.ndarray
    targets: np.ndarray
    real: np.ndarray

    def take(self, rows: np.ndarray | slice) -> Windows:
        return Windows(self.inputs[rows], self.targets[rows], self.real[rows])


def build_sliding_windows(
    texts: RaggedArray, config: NetworkConfig, filler: int
) -> tuple[Windows, np.ndarray]:
    """Return windows in which every token is an unmasked target exactly once, and the text index of each window.

    Each text is padded with `filler` on both sides so that no window spans two texts.
    """
    window_counts = -(-texts.lengths // config.stride)
    left_pad = config.overlap + 1
    right_pads = window_counts * config.stride - texts.lengths
    pad_lengths = np.append(0, right_pads) + left_pad
    padded = np.insert(texts.values, np.repeat(texts.offsets, pad_lengths), filler)
    text_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    spans = sliding_window_view(padded, config.window + 1)[
        np.arange(len(text_indices)) * config.stride + text_indices * left_pad
    ]
    target_mask = np.ones((len(text_indices), config.stride), bool)
    target_mask[np.cumsum(window_counts) - 1] = (
        np.arange(config.stride) < config.stride - right_pads[:, None]
    )
    return Windows(spans[:, :-1], spans[:, left_pad:], target_mask), text_indices


class AttentionNetwork:
    """One transformer block: causal single-head attention with a learned relative position bias, then a feed-forward layer.

    Both add to the residual stream. A hierarchical softmax then predicts the next target's family and its class
    within that family, so each position needs only about a fifth of the logits. All weights are views of `flat`.
    """

    def __init__(self, config: NetworkConfig, flat: np.ndarray):
        self.shape, self.flat = config, flat
        shapes = config.weight_shapes()
        bounds = pairwise(accumulate(map(math.prod, shapes.values()), initial=0))
        self.weights = {
            name: flat[start:end].reshape(shape)
            for (name, shape), (start, end) in zip(shapes.items(), bounds)
        }

    @classmethod
    def initial(
        cls, config: NetworkConfig, rng: np.random.Generator
    ) -> AttentionNetwork:
        n_params = sum(map(math.prod, config.weight_shapes().values()))
        network = cls(
            config,
            rng.normal(0, 0.5 / math.sqrt(config.width), n_params).astype(np.float32),
        )
        network.weights["distance_bias"][:] = -np.log1p(np.arange(config.window))
        return network

    def log_probabilities(self, windows: Windows) -> np.ndarray:
        """Return the natural log probability of each target, given the inputs up to its position."""
        attention, head = self._loaded_layers()
        log_probs = np.empty(windows.targets.shape, self.flat.dtype)
        with np.errstate(over="ignore", invalid="ignore"):
            for start in range(0, len(log_probs), _WINDOWS_PER_SORT):
                rows = slice(start, start + _WINDOWS_PER_SORT)
                residual = attention.forward(windows.inputs[rows].astype(np.intp))
                targets = _TargetLayout.of(windows.targets[rows], self.shape)
                log_probs[rows] = head.log_probabilities(residual, targets).reshape(
                    -1, self.shape.stride
                )
        return log_probs

    def gradient(self, windows: Windows) -> np.ndarray:
        """Return the gradient of the mean negative log-likelihood of non-padding targets, in the layout of `flat`."""
        (attention, head), inputs = self._loaded_layers(), windows.inputs.astype(
            np.intp
        )
        grads = AttentionNetwork(self.shape, np.zeros_like(self.flat))
        targets = _TargetLayout.of(windows.targets, self.shape)
        with np.errstate(over="ignore", invalid="ignore"):
            residual = attention.forward(inputs, keep=True)
            d_residual = head.backward(residual, targets, windows.real, grads.weights)
            attention.backward(
                inputs,
                d_residual,
                targets.ranks.reshape(windows.real.shape),
                grads.weights,
            )
        return grads.flat

    def _loaded_layers(self) -> tuple[_AttentionLayer, _PredictionHead]:
        for layer in self._layers:
            layer.load(self.weights)
        return self._layers

    @cached_property
    def _layers(self) -> tuple[_AttentionLayer, _PredictionHead]:
        # Weights deserialized in a task carry a copy of their dtype, which makes `ufunc.at` many times slower.
        dtype = np.dtype(self.flat.dtype.char)
        return _AttentionLayer(self.shape, dtype), _PredictionHead(self.shape, dtype)


class _TargetLayout(NamedTuple):
    """Positions sorted by target family (`order`), with each target's index within its family (`members`).

    Out-of-range positions pad each family to a whole number of cache lines. `ranks` is the inverse permutation of
    `order`, and `blocks` splits `order` into single-family slices.
    """

    order: np.ndarray
    members: np.ndarray
    ranks: np.ndarray
    blocks: list[tuple[int, slice]]

    @classmethod
    def of(cls, targets: np.ndarray, config: NetworkConfig) -> _TargetLayout:
        classes = targets.ravel().astype(np.min_scalar_type(config.classes))
        family_size = config.classes // config.families
        families = classes // family_size
        counts = np.bincount(families, minlength=config.families)
        padding = np.arange(config.families, dtype=families.dtype).repeat(
            _round_up_to_cache_line(counts) - counts
        )
        order = np.concatenate([families, padding]).argsort(kind="stable")
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order))
        blocks, start = [], 0
        for family, count in enumerate(counts.tolist()):
            end = start + _round_up_to_cache_line(count)
            blocks += [
                (family, slice(*bounds))
                for bounds in pairwise([*range(start, end, _PLACES_AT_ONCE), end])
            ]
            start = end
        members = (
            (classes - families * family_size).take(order, mode="clip").astype(np.intp)
        )
        return cls(order, members, ranks[: len(classes)], blocks)


class _AttentionLayer:
    """The attention layer, for one group of windows at a time. It gives the residual stream with a row per place.

    Logits are taken to base 2, whose powers are the fastest to compute.
    """

    def __init__(self, config: NetworkConfig, dtype: np.dtype):
        self.shape = config
        self._array = _BufferPool(dtype)
        self._group = cache(partial(_AttentionBuffers, config, _BufferPool(dtype)))
        distances = np.arange(config.overlap, config.window)[:, None] - np.arange(
            config.window
        )
        self.visible = distances >= 0
        self.distances = np.maximum(distances, 0)
        self.mask_factors = self._array(
            "mask_factors", _WINDOWS_AT_ONCE, *distances.shape
        )
        self.ones = np.ones(max(config.window, _WINDOWS_AT_ONCE), dtype)
        # Embedding gradients are scatter-added element by element, so a complex view adds two floats at a time.
        self.cell = dtype if config.width % 2 else np.result_type(dtype, np.complex64)

    def load(self, weights: _Weights) -> None:
        """Load the weights in the scale and memory layout used by the forward and backward passes."""
        self.embedding, query_key, value = (
            weights["embedding"],
            weights["query_key"],
            weights["value"],
        )
        self.to_keys, self.to_values = _pad_columns(query_key / _LN_2), _pad_columns(
            value.T
        )
        self.to_middle, self.to_own = np.asfortranarray(value), query_key.T
        self.to_seen = np.asfortranarray(np.concatenate([query_key, value.T]))
        self.mask = np.where(
            self.visible, weights["distance_bias"].take(self.distances) / _LN_2, -np.inf
        )
        self.mask_factors[:] = np.exp2(self.mask)

    def forward(self, inputs: np.ndarray, keep: bool = False) -> np.ndarray:
        """Apply causal attention within each window. Set `keep` to save the attention weights for `backward`."""
        config = self.shape
        residual = self._array("middle", len(inputs), config.stride, config.width)
        saved_attention = self._array(
            "attention",
            len(inputs) if keep else _WINDOWS_AT_ONCE,
            config.stride,
            config.window,
        )
        for rows, batch in self._read(inputs):
            attention = (
                saved_attention[rows] if keep else saved_attention[: len(batch.seen)]
            )
            output = residual[rows]
            scales = np.reciprocal(self._weigh(batch, attention))
            if keep:
                attention *= scales.repeat(config.window).reshape(attention.shape)
            np.matmul(batch.seen.mT, attention.mT, out=batch.gathered.by_window)
            if not keep:
                batch.gathered.whole *= scales
            np.matmul(
                batch.gathered.whole.T,
                self.to_middle,
                out=output.reshape(-1, config.width),
            )
            output += batch.own
        return residual.reshape(-1, config.width)

    def backward(
        self,
        inputs: np.ndarray,
        d_residual: np.ndarray,
        ranks: np.ndarray,
        grads: _Weights,
    ) -> None:
        """Accumulate the layer's gradients into `grads`. `ranks` maps each position to its row of `d_residual`."""
        config = self.shape
        saved_attention = self._array(
            "attention", len(inputs), config.stride, config.window
        )
        d_weights = 0
        d_mask = 0
        d_embedding = grads["embedding"].view(self.cell).ravel()
        for rows, batch in self._read(inputs):
            d_residual.take(ranks[rows], axis=0, out=batch.d_middle, mode="clip")
            self._back_through_softmax(batch, saved_attention[rows])
            self._back_to_embeddings(batch, saved_attention[rows])
            d_mask += self.ones[: len(batch.seen)].dot(
                batch.d_scores.reshape(len(batch.seen), -1)
            )
            d_weights += batch.d_keys_and_values.whole.dot(batch.seen_rows)
            flat_indices = self._cells.take(inputs[rows], axis=0, mode="clip")
            np.add.at(
                d_embedding, flat_indices.ravel(), batch.d_seen.view(self.cell).ravel()
            )
        grads["query_key"] += d_weights[: config.width]
        grads["value"] += d_weights[config.width :].T
        grads["distance_bias"] += np.bincount(
            self.distances.ravel(), d_mask, config.window
        )

    def _read(self, inputs: np.ndarray) -> Iterator[tuple[slice, _AttentionBuffers]]:
        for start in range(0, len(inputs), _WINDOWS_AT_ONCE):
            rows = slice(start, min(start + _WINDOWS_AT_ONCE, len(inputs)))
            batch = self._group(rows.stop - start)
            self.embedding.take(inputs[rows], axis=0, out=batch.seen, mode="clip")
            yield rows, batch

    def _weigh(self, batch: _AttentionBuffers, attention: np.ndarray) -> np.ndarray:
        """Write unnormalized weights to `attention` and return each position's softmax denominator."""
        keys = batch.offered
        np.matmul(self.to_keys, batch.seen_rows.T, out=keys.whole)
        np.exp2(np.matmul(batch.own, keys.by_window, out=attention), out=attention)
        attention *= self.mask_factors[: len(attention)]
        if not _in_safe_exp_range(exp_sums := self._totals(attention)):
            scores = batch.own @ keys.by_window + self.mask
            exp_sums = self._totals(
                np.exp2(scores - scores.max(axis=2, keepdims=True), out=attention)
            )
        return exp_sums

    def _back_through_softmax(
        self, batch: _AttentionBuffers, attention: np.ndarray
    ) -> None:
        values = batch.offered
        np.matmul(self.to_values, batch.seen_rows.T, out=values.whole)
        d_scores = np.matmul(batch.d_middle, values.by_window, out=batch.d_scores)
        d_scores *= attention
        expected_grad = (
            self._totals(d_scores).repeat(self.shape.window).reshape(attention.shape)
        )
        expected_grad *= attention
        d_scores -= expected_grad

    def _back_to_embeddings(
        self, batch: _AttentionBuffers, attention: np.ndarray
    ) -> None:
        """Backpropagate to the embeddings via keys and values and, at scored positions, via queries and the residual."""
        np.matmul(batch.own.mT, batch.d_scores, out=batch.d_keys)
        np.matmul(batch.d_middle.mT, attention, out=batch.d_values)
        np.matmul(batch.d_keys_and_values.whole.T, self.to_seen, out=batch.d_seen)
        d_queries = batch.gathered
        np.matmul(batch.seen.mT, batch.d_scores.mT, out=d_queries.by_window)
        batch.d_middle += np.matmul(
            d_queries.whole.T, self.to_own, out=batch.by_place
        ).reshape(batch.d_middle.shape)
        batch.d_own += batch.d_middle

    def _totals(self, by_window: np.ndarray) -> np.ndarray:
        return by_window.reshape(-1, self.shape.window).dot(
            self.ones[: self.shape.window]
        )

    @cached_property
    def _cells(self) -> np.ndarray:
        return np.arange(self.embedding.view(self.cell).size).reshape(
            self.shape.input_rows, -1
        )


class _PredictionHead:
    """The feed-forward layer and hierarchical softmax, applied to blocks of positions that share a target family.

    Each family's output weights are folded into the feed-forward weights in advance, so its logits take only two
    matrix multiplications. As in the attention layer, logits are in base 2.
    """

    def __init__(self, config: NetworkConfig, dtype: np.dtype):
        self.shape = config
        self._array = _BufferPool(dtype)
        self._block = cache(partial(_PredictionBuffers, config, _BufferPool(dtype)))
        self._block(_PLACES_AT_ONCE)
        n = config.families
        members = np.arange(config.classes).reshape(config.families, -1)
        self.logits_of_family = np.hstack([np.tile(np.arange(n), (n, 1)), n + members])
        self.levels = np.repeat(np.eye(2, dtype=dtype), members.shape, axis=1)
        self.from_middle = self._array(
            "from_middle", n, config.width, config.hidden + self.levels.shape[1]
        ).mT
        self.from_hidden = self._array(
            "from_hidden", n, self.levels.shape[1], 1 + config.hidden
        )

    def load(self, weights: _Weights) -> None:
        """Load the weights in the scale and memory layout used by the forward and backward passes."""
        self.contract, self.output = (
            weights["contract"],
            weights["output"].T[self.logits_of_family] / _LN_2,
        )
        self.from_middle[:, : self.shape.hidden] = weights["expand"].T
        self.from_middle[:, self.shape.hidden :] = self.output
        self.from_hidden[:, :, 0] = (
            weights["output_bias"][self.logits_of_family] / _LN_2
        )
        np.matmul(self.output, self.contract.T, out=self.from_hidden[:, :, 1:])

    def log_probabilities(
        self, residual: np.ndarray, targets: _TargetLayout
    ) -> np.ndarray:
        """Return the natural log probability of each position's target."""
        target_logits = self._array("chosen", len(targets.order))
        exp_sums = self._array("totals", 2, len(targets.order))
        for family, positions, block in self._read(residual, targets):
            exp_sums[:, positions] = self._forward(
                family, block, target_logits[positions]
            )
        return (target_logits * _LN_2 - np.log(exp_sums[0] * exp_sums[1])).take(
            targets.ranks
        )

    def backward(
        self,
        residual: np.ndarray,
        targets: _TargetLayout,
        target_mask: np.ndarray,
        grads: _Weights,
    ) -> np.ndarray:
        """Accumulate gradients of the masked mean loss into `grads`. Return the residual gradient in `targets.order`."""
        config = self.shape
        d_residual = self._array("d_middle", len(targets.order), self.shape.width)
        loss_weights = (
            np.append(target_mask, False)
            .take(targets.order, mode="clip")
            .astype(residual.dtype)
        )
        loss_weights *= _LN_2 / max(1, int(np.count_nonzero(target_mask)))
        d_from_middle, d_from_hidden = (
            np.zeros(weight.shape, weight.dtype)
            for weight in (self.from_middle, self.from_hidden)
        )
        for family, positions, block in self._read(residual, targets):
            exp_sums = self._forward(family, block)
            block.of_families[family] -= exp_sums[0]
            np.subtract.at(block.of_members.ravel(), block.cells, exp_sums[1])
            np.divide(loss_weights[positions], exp_sums, out=exp_sums)
            block.of_families *= exp_sums[0]
            block.of_members *= exp_sums[1]
            # From here on, gradients overwrite the block's activations in place.
            d_from_hidden[family] += block.odds.dot(block.one_and_hidden.T)
            relu_mask = block.hidden > 0
            np.matmul(self.from_hidden[family, :, 1:].T, block.odds, out=block.hidden)
            block.hidden *= relu_mask
            d_from_middle[family] += block.hidden_and_odds.dot(block.middle)
            np.matmul(
                block.hidden_and_odds.T,
                self.from_middle[family],
                out=d_residual[positions],
            )
        self._add_unfolded(d_from_middle, d_from_hidden, grads)
        return d_residual

    def _read(
        self, residual: np.ndarray, targets: _TargetLayout
    ) -> Iterator[tuple[int, slice, _PredictionBuffers]]:
        for family, positions in targets.blocks:
            block = self._block(positions.stop - positions.start)
            residual.take(
                targets.order[positions], axis=0, out=block.middle, mode="clip"
            )
            np.add(
                targets.members[positions] * len(block.cells),
                block.columns,
                out=block.cells,
            )
            yield family, positions, block

    def _forward(
        self,
        family: int,
        block: _PredictionBuffers,
        target_logits: np.ndarray | None = None,
        shift: bool = False,
    ) -> np.ndarray:
        """Return both softmax denominators. If given, `target_logits` receives the sum of each target's two logits."""
        np.matmul(self.from_middle[family], block.middle.T, out=block.hidden_and_odds)
        np.maximum(block.hidden, block.zeros, out=block.hidden)
        block.one.fill(1)
        block.odds += np.matmul(
            self.from_hidden[family], block.one_and_hidden, out=block.through_hidden
        )
        for logits in (block.of_families, block.of_members) if shift else ():
            logits -= logits.max(axis=0)
        if target_logits is not None:
            np.add(
                block.of_families[family],
                block.of_members.take(block.cells),
                out=target_logits,
            )
        exp_sums = self.levels.dot(np.exp2(block.odds, out=block.odds))
        return (
            exp_sums
            if shift or _in_safe_exp_range(exp_sums.ravel())
            else self._forward(family, block, target_logits, shift=True)
        )

    def _add_unfolded(
        self, d_from_middle: np.ndarray, d_from_hidden: np.ndarray, grads: _Weights
    ) -> None:
        n = self.shape.families
        hidden_size = self.shape.hidden
        d_product = d_from_hidden[:, :, 1:]
        grads["expand"] += d_from_middle[:, :hidden_size].sum(axis=0).T
        grads["contract"] += (d_product.mT @ self.output).sum(axis=0)
        d_output = d_from_middle[:, hidden_size:] + d_product @ self.contract
        for name, family_grads in (
            ("output", d_output),
            ("output_bias", d_from_hidden[:, :, 0]),
        ):
            grads[name] += (
                np.concatenate(
                    [family_grads[:, :n].sum(axis=0), *family_grads[:, n:]]
                ).T
                / _LN_2
            )


class _BufferPool:
    """A pool of named buffers, reused across calls so that they stay in the CPU cache."""

    def __init__(self, dtype: np.dtype):
        self._dtype, self._memory = dtype, {}

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self._memory or len(self._memory[name]) < size:
            self._memory[name] = _aligned_zeros((size,), self._dtype)
        return self._memory[name][:size].reshape(shape)


class _ColumnBuffer:
    """A buffer with one column per position, viewed as one matrix (`whole`) or per window (first `n_rows` rows only)."""

    def __init__(self, array: np.ndarray, n_rows: int | None = None):
        self.whole = array.reshape(len(array), -1)
        self.by_window = array[:n_rows].swapaxes(0, 1)


class _AttentionBuffers:
    """Scratch buffers for running attention on a batch of `n` windows."""

    def __init__(self, config: NetworkConfig, pool: _BufferPool, n: int):
        width = config.width
        window = config.window
        stride = config.stride
        # One buffer holds the keys, then the values, and finally the gradient of the input embeddings (`d_seen`).
        self.offered = _ColumnBuffer(
            pool("offered", _round_up_to_cache_line(width), n, window), width
        )
        self.seen = pool("seen", n, window, width)
        self.d_seen = pool("offered", n * window, width)
        self.seen_rows, self.own = (
            self.seen.reshape(-1, width),
            self.seen[:, config.overlap :],
        )
        self.d_own = self.d_seen.reshape(self.seen.shape)[:, config.overlap :]
        self.gathered = _ColumnBuffer(pool("gathered", width, n, stride))
        self.d_keys_and_values = _ColumnBuffer(
            pool("d_keys_and_values", 2 * width, n, window)
        )
        self.d_keys, self.d_values = np.split(
            self.d_keys_and_values.by_window, 2, axis=1
        )
        self.d_middle = pool("d_middle", n, stride, width)
        self.d_scores = pool("d_scores", n, stride, window)
        self.by_place = pool("by_place", n * stride, width)


class _PredictionBuffers:
    """Scratch buffers for predicting `n` positions. Most have one column per position to keep inner loops long."""

    def __init__(self, config: NetworkConfig, pool: _BufferPool, n: int):
        stacked = pool(
            "stacked",
            1 + config.hidden + config.families + config.classes // config.families,
            n,
        )
        self.one_and_hidden = stacked[: 1 + config.hidden]
        self.odds = stacked[1 + config.hidden :]
        self.one, self.hidden, self.hidden_and_odds = (
            stacked[0],
            self.one_and_hidden[1:],
            stacked[1:],
        )
        self.of_families, self.of_members = (
            self.odds[: config.families],
            self.odds[config.families :],
        )
        self.middle = pool("middle", n, config.width)
        self.zeros = pool("zeros", config.hidden, n)
        self.through_hidden = pool("through_hidden", *self.odds.shape)
        self.columns = np.arange(n)
        self.cells = np.empty(n, np.intp)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the network in place and stores the moments as decaying sums."""

    def __init__(self, network: AttentionNetwork):
        self._network, self.steps = network, 0
        self._sum = np.zeros_like(network.flat)
        self._squares = np.zeros_like(network.flat)

    def step(self, windows: Windows, learning_rate: float) -> None:
        update = self._network.gradient(windows)
        # The offset keeps the moments of unused embeddings from decaying into slow subnormal numbers.
        update += 1e-15
        self.steps += 1
        self._sum *= 0.9
        self._sum += update
        self._squares *= 0.99
        self._squares += np.square(update, out=update)
        np.sqrt(self._squares, out=update)
        update += 1e-7
        np.divide(self._sum, update, out=update)
        update *= (
            learning_rate * math.sqrt(1 - 0.99**self.steps) / (1 - 0.9**self.steps)
        )
        self._network.flat -= update


def _round_up_to_cache_line(n: int | np.ndarray) -> int | np.ndarray:
    return n + -n % _FLOATS_IN_LINE


def _pad_columns(matrix: np.ndarray) -> np.ndarray:
    """Return a column-major copy with columns zero-padded to whole cache lines, the fastest layout to multiply by."""
    padded = np.zeros(
        (_round_up_to_cache_line(len(matrix)), matrix.shape[1]), matrix.dtype, order="F"
    )
    padded[: len(matrix)] = matrix
    return padded


def _aligned_zeros(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate a zeroed array aligned to a cache line, so that no SIMD load spans two lines."""
    n_bytes = math.prod(shape) * dtype.itemsize
    raw = np.zeros(n_bytes + _CACHE_LINE_BYTES, np.uint8)
    return (
        raw[-raw.ctypes.data % _CACHE_LINE_BYTES :][:n_bytes].view(dtype).reshape(shape)
    )


def _in_safe_exp_range(exp_sums: np.ndarray) -> bool:
    """Return whether the softmax is numerically stable without the slow step of subtracting each position's max logit."""
    return 1e-15 < exp_sums[exp_sums.argmin()] and exp_sums[exp_sums.argmax()] < 1e15
