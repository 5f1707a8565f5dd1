"""Word n-gram shingle sets and their overlap with the rest of the corpus.

A shingle is the 64-bit hash of ``width`` consecutive words, after splitting on ASCII whitespace and
lowercasing A-Z. A text with fewer words yields one shingle, and a text with no words yields none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from cardsift.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_start_mask,
    hash64,
    to_binary_array,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from cardsift.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    chunk_slices,
    split_words,
    make_text_udf,
)

# Target number of postings per bucket, which a task sorts in one pass.
BUCKET_POSTINGS = 1 << 19
# Minimum bucket count, so that even a small job is balanced across tasks.
MIN_BUCKETS = 256


def _compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingles of each text."""
    words = split_words(texts, WHITESPACE_BYTE_CLASSES)
    # Zero-pad each text so that one shorter than the width still fills a window.
    offsets = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()
    windows = window_hashes(padded, width).view(np.int64)
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    sorted_shingles = (
        np.sort(windows[start : start + count]) for start, count in zip(offsets, counts)
    )
    return [shingles[run_start_mask(shingles)] for shingles in sorted_shingles]


def _flatten_sets(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(map(len, sets), np.int64), np.concatenate(
        [np.empty(0, np.int64), *sets]
    )


def shingle_set(text: Column | str, width: int, with_members: bool = False) -> Column:
    """Return a struct of ``n_shingles``, a 128-bit set ``digest`` and optionally ``shingles``."""

    def summarize_shingles(texts: pa.Array) -> pa.Array:
        sets = _compute_shingle_sets(texts, width)
        sizes, shingles = _flatten_sets(sets)
        digests = pa.array(
            [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()
        )
        extra_fields = (
            {"shingles": to_list_array(sizes, shingles)} if with_members else {}
        )
        return to_struct_array(n_shingles=sizes, digest=digests, **extra_fields)

    schema = "n_shingles long, digest binary" + (
        ", shingles array<long>" if with_members else ""
    )
    return make_text_udf(summarize_shingles, schema)(text)


def count_shared_shingles(docs: DataFrame, width: int, n_postings: int) -> DataFrame:
    """Return ``doc_id`` and ``n_shared``, the number of its shingles that occur in other rows.

    Documents with no shared shingles are omitted. The count is an upper bound: postings are packed
    by bucket and shuffled with only 32 more hash bits each, so collisions can inflate it slightly.
    ``n_postings``, the total size of all shingle sets, determines the number of buckets.
    """
    n_buckets = max(MIN_BUCKETS, n_postings // BUCKET_POSTINGS)

    def bucket_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(batch["text"]):
                sizes, shingles = _flatten_sets(
                    _compute_shingle_sets(batch["text"][chunk_slice], width)
                )
                if len(shingles):
                    doc_ids = np.repeat(batch["doc_id"][chunk_slice].to_numpy(), sizes)
                    yield _pack_postings(
                        doc_ids, _salt_frequent_shingles(hash64(shingles)), n_buckets
                    )

    # Sort so that a retried task produces the same chunks and salts the same postings.
    texts = docs.select(col("doc_id").cast("long"), "text").sortWithinPartitions(
        "doc_id", "text"
    )
    postings = texts.mapInArrow(
        bucket_postings, "bucket long, keys binary, doc_ids binary"
    )
    counts = postings.groupBy("bucket").applyInArrow(
        _count_shared_postings, "doc_id long, n_shared long"
    )
    return counts.groupBy("doc_id").agg(F.sum("n_shared").alias("n_shared"))


def _salt_frequent_shingles(shingles: np.ndarray) -> np.ndarray:
    """Reduce skew by salting all but two postings of each frequent shingle with a per-chunk salt.

    The salted postings still match each other, and the two unsalted ones match other chunks. Even a
    shingle found in a third of all documents adds at most three postings per chunk to its bucket.
    """
    order = np.argsort(shingles)
    counts = np.diff(np.flatnonzero(run_start_mask(shingles[order])), append=len(order))
    to_salt = order[
        (concat_ranges(0, counts) >= 2) & (counts >= 4)[segment_ids(counts)]
    ]
    shingles[to_salt] ^= np.uint64(xxhash.xxh3_64_intdigest(shingles.tobytes()))
    return shingles


def _pack_postings(
    doc_ids: np.ndarray, shingles: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Pack postings into one row per bucket, holding the shingles' low 32 bits and the doc ids."""
    buckets = ((shingles >> 32) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = np.flatnonzero(run_start_mask(buckets[order]))
    sizes = np.diff(starts, append=len(order))
    return pa.record_batch(
        {
            "bucket": buckets[order[starts]].astype(np.int64),
            "keys": to_binary_array(4 * sizes, shingles[order].astype(np.uint32)).cast(
                pa.binary()
            ),
            "doc_ids": to_binary_array(8 * sizes, doc_ids[order]).cast(pa.binary()),
        }
    )


def _unpack_postings(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the keys and doc ids of one bucket in chunks of bounded size."""
    keys, doc_ids = bytearray(), bytearray()
    for batch in parcels:
        for packed_keys, packed_ids in zip(
            batch["keys"].to_pylist(), batch["doc_ids"].to_pylist()
        ):
            if len(keys) // 4 > 2 * BUCKET_POSTINGS:
                yield np.frombuffer(keys, np.uint32), np.frombuffer(doc_ids, np.int64)
                keys, doc_ids = bytearray(), bytearray()
            keys += packed_keys
            doc_ids += packed_ids
    yield np.frombuffer(keys, np.uint32), np.frombuffer(doc_ids, np.int64)


def _count_shared_postings(
    parcels: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count, per document, the postings in one bucket whose key occurs more than once."""
    unmatched_keys = np.empty(0, np.uint32)
    unmatched_ids = np.empty(0, np.int64)
    shared_keys = []
    for keys, doc_ids in _unpack_postings(parcels):
        keys = np.concatenate([unmatched_keys, keys])
        doc_ids = np.concatenate([unmatched_ids, doc_ids])
        distinct_keys, inverse, counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )
        is_shared = ((counts > 1) | np.isin(distinct_keys, shared_keys))[inverse]
        shared_keys = np.union1d(shared_keys, distinct_keys[counts > 1])
        unmatched_keys = keys[~is_shared]
        unmatched_ids = doc_ids[~is_shared]
        matched_ids, n_shared = np.unique(doc_ids[is_shared], return_counts=True)
        yield pa.record_batch({"doc_id": matched_ids, "n_shared": n_shared})
