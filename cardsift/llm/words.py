"""Vectorized tokenization in chunks of a few megabytes, without a Python object per token."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardsift.llm.arrays import lengths_to_offsets, split_by_weight, to_binary_array

# Target amount of text a task processes at once. A text longer than this is not split.
CHUNK_BYTES = 2 << 20

# Regex patterns for whitespace-delimited and alphanumeric tokens.
WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Equivalent UTF-8 byte lookup tables: a token is a run of one class, and class 0 is a separator.
WHITESPACE_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC_BYTE_CLASSES = bytes(
    byte > 0x7F or bytes([byte]).isalnum() for byte in range(256)
)
# Alphanumeric tokens, plus runs of ASCII symbols as separate tokens.
WORD_AND_SYMBOL_BYTE_CLASSES = bytes(
    non_space + alnum
    for non_space, alnum in zip(WHITESPACE_BYTE_CLASSES, ALPHANUMERIC_BYTE_CLASSES)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """The tokens of a batch of texts, flattened and dictionary-encoded.

    Attributes:
        vocabulary: The distinct tokens, as UTF-8 bytes.
        ids: Each token's index in ``vocabulary``.
        bounds: Offsets into ``ids``; text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``.
        starts: Each token's byte offset in its text.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across tasks."""
        unique_tokens = self.vocabulary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
        )
        return hashes[self.ids]


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Convert texts to ``bytes`` objects, treating nulls as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)


def split_words(
    texts: pa.Array, byte_classes: bytes, fold_case: bool = True
) -> TokenizedTexts:
    """Tokenize texts using ``byte_classes``, lowercasing A-Z if ``fold_case`` is set."""
    text_bytes = to_utf8_bytes(texts)
    joined = b" ".join([b"", *text_bytes, b""])
    if fold_case:
        joined = joined.lower()
    class_ids = np.frombuffer(joined.translate(byte_classes), np.uint8)
    run_starts = np.flatnonzero(class_ids[1:] != class_ids[:-1]) + 1
    is_token = class_ids[run_starts[:-1]] != 0
    starts = run_starts[:-1][is_token]
    sizes = np.diff(run_starts)[is_token]

    separators = bytes(
        byte for byte, class_id in enumerate(byte_classes) if not class_id
    )
    encoded = to_binary_array(
        sizes, joined.translate(None, separators)
    ).dictionary_encode()

    text_starts = lengths_to_offsets([len(text) + 1 for text in text_bytes]) + 1
    bounds = np.searchsorted(starts, text_starts)
    starts -= np.repeat(text_starts[:-1], np.diff(bounds))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), bounds, starts
    )


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> list[slice]:
    """Return slices that group whole texts into chunks of about ``chunk_bytes``."""
    return split_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], data_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` chunk by chunk, returning one value per text."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [func(texts[chunk]) for chunk in chunk_slices(texts, chunk_bytes)]
            )

    text_udf = arrow_udf(process_batches, data_type)
    # Prevent filter pushdown on the result, which would evaluate the UDF twice for every text.
    return text_udf.asNondeterministic()
