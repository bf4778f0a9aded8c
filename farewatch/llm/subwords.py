"""Subword tokenization using the vocabulary files of public tokenizers.

Each file is loaded on the driver and serialized with the tasks, so executors do not need a local copy.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from farewatch.llm.ragged import RaggedArray
from farewatch.llm.texts import (
    WordCache,
    TokenizedTexts,
    slice_by_bytes,
    to_python_strings,
)

# The symbol SentencePiece uses to represent a space.
SPACE_MARK = "▁"

# The tokenizers library holds a few hundred bytes per token during a call, so its batches are kept small enough for
# the CPU cache. SentencePiece starts a thread on every call, so its batches are larger.
_BYTES_PER_CALL = 2**12
_BYTES_PER_PIECE_CALL = 2**18


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / filename)


def load_sentencepiece_model(path: str) -> SentencePieceProcessor:
    """Load a SentencePiece `.model` file."""
    return SentencePieceProcessor(model_proto=Path(path).read_bytes())


def piece_ids(model: SentencePieceProcessor, words: pa.Array) -> RaggedArray:
    """Encode each word independently and return its SentencePiece ids."""
    batches = (
        to_python_strings(words[batch_slice])
        for batch_slice in slice_by_bytes(words, _BYTES_PER_PIECE_CALL)
    )
    return RaggedArray.joined(
        RaggedArray.of_lists(model.encode(batch, num_threads=1), np.int32)
        for batch in batches
    )


class JsonTokenizer:
    """Wrapper for a `tokenizers` library `.json` file that encodes without added special tokens, truncation or padding.

    Set `wordwise` for tokenizers that discard whitespace and never merge across it. Each task then encodes every
    distinct word only once, which produces the same ids several times faster.
    """

    def __init__(self, path: str, wordwise: bool = False):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = WordCache(self._encode_words) if wordwise else None
        sample_texts = pa.array([" One word,\tthen\n\nit's 2 more "])
        if not np.array_equal(
            self.encode(sample_texts).values, self._encode_each(sample_texts).values
        ):
            raise ValueError(
                f"White space changes the ids of {path}, so it cannot be used word by word"
            )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text."""
        if not self._word_ids:
            return self._encode_each(texts)
        tokenized = TokenizedTexts.of_texts(texts)
        return tokenized.expand(self._word_ids(tokenized.distinct))

    def _encode_words(self, words: pa.Array) -> RaggedArray:
        return RaggedArray.joined(
            self._encode_as_one_text(words[batch_slice])
            for batch_slice in slice_by_bytes(words, _BYTES_PER_CALL)
        )

    def _encode_as_one_text(self, words: pa.Array) -> RaggedArray:
        encoding = self._tokenizer.encode(
            " ".join(to_python_strings(words)), add_special_tokens=False
        )
        token_starts = np.array([start for start, _ in encoding.offsets], np.int64)
        word_starts = np.append(0, np.cumsum(pc.utf8_length(words).to_numpy() + 1))
        return RaggedArray(
            np.array(encoding.ids, np.uint32),
            np.searchsorted(token_starts, word_starts),
        )

    def _encode_each(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.joined(
            self._encode_apart(to_python_strings(texts[batch_slice]))
            for batch_slice in slice_by_bytes(texts, _BYTES_PER_CALL)
        )

    def _encode_apart(self, texts: list[str]) -> RaggedArray:
        # Passing the texts as pre-tokenized input encodes each one independently, in a single call on one thread.
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(texts)
        )
        return RaggedArray.of_lengths(np.array(encoding.ids, np.uint32), lengths)
