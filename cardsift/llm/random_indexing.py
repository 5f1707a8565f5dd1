"""Random-indexing word vectors (Kanerva et al., 2000), and their pooling into document vectors.

Every word has two fixed, sparse, random index vectors: one as a left neighbour and one as a right
neighbour. A word's vector is the sum of its neighbours' index vectors over the whole corpus. Case
is preserved and runs of symbols count as words, since both are strong quality signals. Words are
hashed to a fixed number of rows, so the table size does not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col

from cardsift.llm.arrays import from_list_array, segment_ids, hash64, to_list_array
from cardsift.llm.words import WORD_AND_SYMBOL_BYTE_CLASSES, chunk_slices, split_words

# Number of nonzero (+1 or -1) entries in an index vector.
_NONZEROS = 4
# Number of summary features appended after the mean and standard deviation.
_N_SUMMARY_FEATURES = 5
# Vector pairs per batch, sized to fit in the CPU cache.
_CACHED_PAIRS = 1024


@dataclass(frozen=True)
class WordVectorConfig:
    """The shape of the word vector table."""

    n_rows: int = 1 << 15
    dimensions: int = 64

    def rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the table row of every word, and the offsets delimiting each text's words."""
        words = split_words(texts, WORD_AND_SYMBOL_BYTE_CLASSES, fold_case=False)
        return (words.hashes() % self.n_rows).astype(np.int64), words.bounds

    def contexts(
        self, left: np.ndarray, right: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the flat table indices and signs that adjacent words add to each other's vector."""
        hashes = hash64(np.arange(2 * _NONZEROS * self.n_rows)).reshape(
            2, _NONZEROS, -1
        )
        for side, (word, neighbour) in enumerate([(left, right), (right, left)]):
            row_offset = word * self.dimensions
            for row_hashes in hashes[side]:
                columns = ((row_hashes >> 1) % self.dimensions).astype(np.int64)
                signs = (row_hashes & 1).astype(np.int64) * 2 - 1
                yield row_offset + columns[neighbour], signs[neighbour]


def _adjacent_word_pairs(
    rows: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, left row and right row of every pair of adjacent words."""
    text_ids = segment_ids(np.diff(offsets))
    is_same_text = text_ids[1:] == text_ids[:-1]
    return text_ids[1:][is_same_text], rows[:-1][is_same_text], rows[1:][is_same_text]


def compute_word_vectors(docs: DataFrame, config: WordVectorConfig) -> np.ndarray:
    """Compute a mean-centred, L2-normalized context vector for each table row from all texts.

    Sums are integers, so they do not depend on the partitioning. Each task emits one partial sum
    per table row it encounters.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((config.n_rows, config.dimensions), np.int64)
        counts = np.zeros(config.n_rows, np.int64)
        for batch in batches:
            for chunk in chunk_slices(batch["text"]):
                rows, offsets = config.rows(batch["text"][chunk])
                counts += np.bincount(rows, minlength=config.n_rows)
                for indices, signs in config.contexts(
                    *_adjacent_word_pairs(rows, offsets)[1:]
                ):
                    np.add.at(sums.reshape(-1), indices, signs)
        seen_rows = np.flatnonzero(counts)
        contexts = to_list_array(
            np.full(len(seen_rows), config.dimensions), sums[seen_rows].ravel()
        )
        yield pa.record_batch(
            {"row": seen_rows, "count": counts[seen_rows], "context": contexts}
        )

    context_sum = array(
        *(F.sum(col("context")[dim]) for dim in range(config.dimensions))
    )
    totals = (
        docs.select("text")
        .mapInArrow(aggregate_partition, "row long, count long, context array<long>")
        .repartition("row")
        .groupBy("row")
        .agg(F.sum("count").alias("count"), context_sum.alias("context"))
        .toArrow()
    )
    counts = totals["count"].to_numpy()
    sums = from_list_array(totals["context"])[1].reshape(-1, config.dimensions)
    centred = sums / counts[:, None] - sums.sum(axis=0) / max(counts.sum(), 1)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    vectors = np.zeros((config.n_rows, config.dimensions), np.float32)
    vectors[totals["row"].to_numpy()] = centred / np.maximum(norms, 1e-12)
    return vectors


def pooled_dimension(vectors: np.ndarray) -> int:
    """Return the dimension of a pooled document vector."""
    return 2 * vectors.shape[1] + _N_SUMMARY_FEATURES


def _cosine_similarity(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the cosine similarity between the unit vectors of each pair of rows."""
    similarities = np.empty(len(left), np.float32)
    for start in range(0, len(left), _CACHED_PAIRS):
        batch = slice(start, start + _CACHED_PAIRS)
        similarities[batch] = np.vecdot(
            vectors.take(left[batch], 0), vectors.take(right[batch], 0)
        )
    return similarities


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature vector per text, or zeros if the text has no words.

    The features are the mean and standard deviation of the word vectors, followed by the norm of
    the mean, the cosine similarity of adjacent vectors, how well the vectors predict their actual
    neighbours, the fraction of distinct vectors and the log of the word count.
    """
    config = WordVectorConfig(*vectors.shape)
    rows, offsets = config.rows(texts)
    means, mean_squares = np.zeros((2, len(texts), config.dimensions), np.float32)
    n_words = np.maximum(np.diff(offsets), 1)
    n_distinct = np.zeros(len(texts))
    for i in np.flatnonzero(np.diff(offsets)):
        distinct_rows, counts = np.unique(
            rows[offsets[i] : offsets[i + 1]], return_counts=True
        )
        weights = (counts / n_words[i]).astype(np.float32)
        word_vecs = vectors.take(distinct_rows, 0)
        means[i], mean_squares[i], n_distinct[i] = (
            weights @ word_vecs,
            weights @ word_vecs**2,
            len(word_vecs),
        )

    text_ids, left, right = _adjacent_word_pairs(rows, offsets)
    context_scores = sum(
        vectors.take(indices) * signs for indices, signs in config.contexts(left, right)
    )
    summary_features = [
        np.linalg.norm(means, axis=1),
        np.bincount(text_ids, _cosine_similarity(vectors, left, right), len(texts))
        / n_words,
        np.bincount(text_ids, context_scores, len(texts)) / n_words,
        n_distinct / n_words,
        np.log(n_words),
    ]
    stds = np.sqrt(np.maximum(mean_squares - means**2, 0))
    return np.column_stack([means, stds, *summary_features]).astype(np.float32)
