"""Count BPE tokens using a heap and a linked list, without producing token ids."""

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from farewatch.functions.columns import column
from farewatch.llm.subwords import SPACE_MARK, load_sentencepiece_model
from farewatch.llm.texts import TokenizedTexts, to_python_strings, with_text_columns

# Limits of the per-task token count cache. Units that are not cached are recomputed in each chunk.
_MAX_CACHED_UNITS = 400_000
_MAX_CACHED_UNIT_LENGTH = 32


def count_tokens(
    docs: DataFrame, model_path: str, *, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8 size) and `n_tokens` (token count of the full text under a SentencePiece BPE model).

    BOS and EOS tokens are not counted, and strings such as `<s>` are treated as plain text. No shuffle is needed.

    Null or empty text has 0 bytes and 0 tokens. Texts and words are never truncated, and counting takes O(n log n)
    time. Among pairs of equal rank, the leftmost is merged first. Every input row, including duplicates, produces
    one output row. Existing `n_bytes` and `n_tokens` columns are overwritten, and other columns are unchanged.
    Empty input produces empty output.
    """
    counter = BpeTokenCounter(model_path)
    n_bytes = coalesce(octet_length(column(text_col).cast("string")), lit(0)).cast(
        "long"
    )
    return with_text_columns(
        docs.withColumn("n_bytes", n_bytes),
        text_col,
        "n_tokens long",
        lambda t: [counter.count(t)],
    )


class BpeTokenCounter:
    """Count tokens using the merge ranks of a SentencePiece BPE model with byte fallback and no user-defined symbols.

    No piece contains a space marker after a non-marker character. Text can therefore be pre-tokenized into units
    (a run of space markers plus the following word) that are merged independently.
    """

    def __init__(self, model_path: str):
        self._model = model = load_sentencepiece_model(model_path)
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = range(model.get_piece_size())
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        rank_by_score = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        self._ranks = {
            piece: rank_by_score[score]
            for piece, score in scores.items()
            if len(piece) > 1
        }
        self._alphabet = frozenset(piece for piece in scores if len(piece) == 1)
        self._remembered: dict[str, int] = {}
        if not any(map(model.is_byte, ids)):
            raise ValueError(f"{model_path} has no byte fallback")
        if any(
            SPACE_MARK in piece.lstrip(SPACE_MARK)
            or not self._alphabet.issuperset(piece)
            for piece in self._ranks
        ):
            raise ValueError(
                f"{model_path} has pieces that span words or hold unknown characters"
            )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        normalized = (self._model.normalize(text) for text in to_python_strings(texts))
        delimited = [
            t.replace(SPACE_MARK, " " + SPACE_MARK).replace(
                SPACE_MARK + " ", SPACE_MARK
            )
            for t in normalized
        ]
        units = TokenizedTexts.of_lists(
            pc.split_pattern(pa.array(delimited, pa.large_string()), " ")
        )
        get_cached = self._remembered.get
        counts = np.array(
            [
                get_cached(unit) or self._count_unit(unit)
                for unit in to_python_strings(units.distinct)
            ],
            np.int64,
        )
        return units.codes.sums(counts[units.codes.values])

    def _count_unit(self, unit: str) -> int:
        n_symbols = len(unit)
        if not self._alphabet.issuperset(unit):
            n_symbols = sum(
                1 if character in self._alphabet else len(character.encode())
                for character in unit
            )
        count = n_symbols - count_merges(unit, self._ranks)
        if (
            len(self._remembered) < _MAX_CACHED_UNITS
            and len(unit) <= _MAX_CACHED_UNIT_LENGTH
        ):
            self._remembered[unit] = count
        return count


def count_merges(unit: str, ranks: dict[str, int]) -> int:
    """Count the BPE merges in a unit, starting from single characters and always merging the lowest-ranked pair.

    Symbols are identified by start offset and stored in a doubly linked list. A heap entry becomes stale once
    either of its symbols has taken part in another merge.
    """
    length, get_rank = len(unit), ranks.get
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(length - 1)
        if (rank := get_rank(unit[i : i + 2])) is not None
    ]
    heapify(heap)
    next_start = list(range(1, length + 1))
    prev_start = list(range(-1, length))
    n_merges = 0
    while heap:
        _, left, right, end = heappop(heap)
        if next_start[left] != right or next_start[right] != end:
            continue
        n_merges += 1
        next_start[left], next_start[right], prev_start[end] = end, -1, left
        if left and (rank := get_rank(unit[prev_start[left] : end])) is not None:
            heappush(heap, (rank, prev_start[left], left, end))
        if (
            end < length
            and (rank := get_rank(unit[left : next_start[end]])) is not None
        ):
            heappush(heap, (rank, left, end, next_start[end]))
    return n_merges
