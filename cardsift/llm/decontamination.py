"""Detect benchmark contamination in training documents and remove the spans or the documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
benchmark item yields its n-grams of ``width`` words, or a single shorter n-gram if it has fewer.
The n-grams are broadcast as a hash index. Tasks hash every n-gram in their documents and verify
each hit word by word, so results are exact and no text is shuffled. A benchmark too large for one
broadcast is split into chunks, and the corpus is scanned once per chunk.

Null texts and texts without words have no n-grams and no matches. Each input row produces its own
result, including duplicate rows. Item ids are deduplicated; an item with a null id still matches
words but is omitted from the reported ids.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_prepend,
    col,
    concat,
    concat_ws,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from cardsift.llm.arrays import (
    lengths_to_offsets,
    covered,
    segment_ids,
    concat_ranges,
    hash64,
    to_list_array,
    to_struct_array,
    window_hashes,
)
from cardsift.llm.words import (
    ALPHANUMERIC_BYTE_CLASSES,
    TokenizedTexts,
    split_words,
    make_text_udf,
)
from cardsift.sources.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast; the resulting index is about 12 times larger.
BENCHMARK_CHUNK_BYTES = 8 << 20

_SPANS_SCHEMA = (
    "array<struct<first_word: long, end_word: long, first_byte: long, end_byte: long>>"
)
_MATCHES_SCHEMA = f"n_words long, spans {_SPANS_SCHEMA}, item_ids array<string>"


@dataclass(frozen=True)
class _NgramIndex:
    """Distinct n-grams of a single width, sorted by hash, with the items that contain each."""

    hashes: np.ndarray
    word_ids: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray
    # Bitmap of the hashes' leading bits. Rejects most misses without a binary search.
    leading: np.ndarray
    shift: int

    @classmethod
    def of(
        cls, word_ids: np.ndarray, starts: np.ndarray, items: np.ndarray, width: int
    ) -> _NgramIndex:
        hashes = window_hashes(hash64(word_ids), width)[starts]
        ngrams = word_ids[starts[:, None] + np.arange(width)]
        order = np.lexsort((items, *ngrams.T, hashes))
        hashes = hashes[order]
        ngrams = ngrams[order]
        items = items[order]
        is_new_ngram = np.concatenate([[True], (ngrams[1:] != ngrams[:-1]).any(axis=1)])
        is_new_item = is_new_ngram | (np.diff(items, prepend=-1) != 0)
        item_offsets = lengths_to_offsets(
            np.bincount(np.cumsum(is_new_ngram)[is_new_item] - 1)
        )
        shift = 64 - (8 * len(hashes)).bit_length()
        bitmap = np.zeros(1 << (64 - shift), bool)
        bitmap[hashes >> shift] = True
        return cls(
            hashes[is_new_ngram],
            ngrams[is_new_ngram],
            item_offsets,
            items[is_new_item],
            bitmap,
            shift,
        )

    def find(
        self, word_ids: np.ndarray, text_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and n-gram id of every match."""
        width = self.word_ids.shape[1]
        hashes = window_hashes(hash64(word_ids), width)
        starts = np.flatnonzero(self.leading[hashes >> self.shift])
        first = np.searchsorted(self.hashes, hashes[starts])
        counts = np.searchsorted(self.hashes, hashes[starts], side="right") - first
        starts = np.repeat(starts, counts)
        ngram_ids = concat_ranges(first, counts)
        verified = text_idx[starts] == text_idx[starts + width - 1]
        for offset in range(width):
            verified &= word_ids[starts + offset] == self.word_ids[ngram_ids, offset]
        return starts[verified], ngram_ids[verified]


def _build_index(items: pa.Table, width: int) -> dict:
    """Build the n-gram index for ``items`` as plain values that any worker can deserialize."""
    words = split_words(items["text"].combine_chunks(), ALPHANUMERIC_BYTE_CLASSES)
    widths = np.minimum(words.lengths, width)
    by_width = []
    for size in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == size)
        counts = words.lengths[rows] - size + 1
        starts = concat_ranges(words.bounds[rows], counts)
        by_width.append(
            vars(_NgramIndex.of(words.ids, starts, np.repeat(rows, counts), size))
        )
    item_ids = items["item_id"].combine_chunks()
    return {"vocabulary": words.vocabulary, "item_ids": item_ids, "by_width": by_width}


def _scan_texts(
    texts: pa.Array, vocabulary: pa.Array, item_ids: pa.Array, by_width: list[dict]
) -> pa.Array:
    words = split_words(texts, ALPHANUMERIC_BYTE_CLASSES)
    word_ids = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy()[words.ids]
    )
    text_idx = segment_ids(words.lengths)
    is_hit = np.zeros(len(word_ids), bool)
    n_items = max(len(item_ids), 1)
    text_item_keys = [np.empty(0, np.int64)]
    for index in (_NgramIndex(**fields) for fields in by_width):
        n_ngrams, width = index.word_ids.shape
        starts, ngram_ids = index.find(word_ids, text_idx)
        is_hit |= covered(len(word_ids), starts, starts + width)
        hit_rows, ngram_ids = np.divmod(
            np.unique(text_idx[starts] * n_ngrams + ngram_ids), n_ngrams
        )
        counts = index.item_bounds[ngram_ids + 1] - index.item_bounds[ngram_ids]
        items = index.items[concat_ranges(index.item_bounds[ngram_ids], counts)]
        text_item_keys.append(np.repeat(hit_rows, counts) * n_items + items)
    hit_rows, items = np.divmod(np.unique(np.concatenate(text_item_keys)), n_items)
    return to_struct_array(
        n_words=words.lengths,
        spans=_find_hit_spans(words, text_idx, is_hit),
        item_ids=to_list_array(
            np.bincount(hit_rows, minlength=len(texts)), item_ids.take(items)
        ),
    )


def _find_hit_spans(
    words: TokenizedTexts, text_idx: np.ndarray, is_hit: np.ndarray
) -> pa.Array:
    """Return the maximal runs of matched words in each text."""
    continues = np.zeros(len(is_hit) + 1, bool)
    continues[1:-1] = is_hit[1:] & is_hit[:-1] & (text_idx[1:] == text_idx[:-1])
    first = np.flatnonzero(is_hit & ~continues[:-1])
    last = np.flatnonzero(is_hit & ~continues[1:])
    span_rows = text_idx[first]
    last_word_sizes = pc.binary_length(
        words.vocabulary.take(words.ids[last])
    ).to_numpy()
    spans = to_struct_array(
        first_word=first - words.bounds[span_rows],
        end_word=last + 1 - words.bounds[span_rows],
        first_byte=words.starts[first],
        end_byte=words.starts[last] + last_word_sizes,
    )
    return to_list_array(np.bincount(span_rows, minlength=len(words.lengths)), spans)


def _parts(benchmark: DataFrame, part_bytes: int) -> Iterator[pa.Table]:
    """Hash-partition the distinct items into one or more chunks of about ``part_bytes``."""
    items = materialize(
        benchmark.select(col("item_id").cast("string"), "text").distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_chunks = ceil((total_bytes or 1) / part_bytes)
    for chunk in range(n_chunks):
        yield items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_chunks)) == chunk
        ).toArrow()


def _merge_matches(left: Column, right: Column) -> Column:
    """Combine the matches from two benchmark chunks, merging overlapping or adjacent spans."""

    def merge_span(spans: Column, span: Column) -> Column:
        last = try_element_at(spans, lit(-1))
        extended = last
        for field in ("end_word", "end_byte"):
            extended = extended.withField(field, greatest(last[field], span[field]))
        merged = array_append(F.slice(spans, 1, F.size(spans) - 1), extended)
        return when(span.first_word <= last.end_word, merged).otherwise(
            array_append(spans, span)
        )

    sorted_spans = sort_array(concat(left.spans, right.spans))
    spans = aggregate(sorted_spans, array().cast(_SPANS_SCHEMA), merge_span)
    item_ids = concat(left.item_ids, right.item_ids)
    return left.withField("spans", spans).withField("item_ids", item_ids)


def _match_benchmark(
    docs: DataFrame, benchmark: DataFrame, width: int, part_bytes: int
) -> DataFrame:
    """Return each row of ``docs`` as a ``row`` struct, with its benchmark matches in ``found``."""
    if width < 1:
        raise ValueError("a window needs at least one word")

    def scan(items: pa.Table, text_col: str) -> Column:
        index = docs.sparkSession.sparkContext.broadcast(_build_index(items, width))
        return make_text_udf(
            lambda texts: _scan_texts(texts, **index.value), _MATCHES_SCHEMA
        )(text_col)

    chunks = _parts(benchmark, part_bytes)
    scanned = docs.select(
        struct("*").alias("row"), scan(next(chunks), "text").alias("found")
    )
    for items in chunks:
        # Materialize between scans so that an executor holds only one chunk at a time.
        scanned = materialize(scanned).withColumn("more", scan(items, "row.text"))
        scanned = scanned.select(
            "row", _merge_matches(col("found"), col("more")).alias("found")
        )
    return scanned


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and matched ``spans`` per row.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A span is a maximal run of matched
    words, given as zero-based, half-open ranges of both words and UTF-8 bytes.
    """
    matches = col("found")
    n_hit = aggregate(
        matches.spans,
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return _match_benchmark(
        docs.select("doc_id", "text"), benchmark, width, part_bytes
    ).select(
        "row.doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        sort_array(array_distinct(array_compact(matches.item_ids))).alias("item_ids"),
        "found.spans",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs`` that contain no benchmark n-gram, unchanged."""
    scanned = _match_benchmark(docs, benchmark, width, part_bytes)
    return scanned.filter(F.size("found.spans") == 0).select("row.*")


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    part_bytes: int = BENCHMARK_CHUNK_BYTES,
) -> DataFrame:
    """Remove matched spans from ``text``, keeping all rows and leaving other columns unchanged."""
    spans = col("found.spans")
    text_bytes = col("row.text").cast("binary")
    clean_segments = zip_with(
        array_prepend(spans.end_byte, lit(0).cast("long")),
        array_append(spans.first_byte, length(text_bytes).cast("long")),
        lambda start, end: text_bytes.substr(start + 1, end - start).cast("string"),
    )
    clean_text = when(F.size(spans) > 0, array_join(clean_segments, "")).otherwise(
        col("row.text")
    )
    scanned = _match_benchmark(docs, benchmark, width, part_bytes)
    return scanned.select(col("row").withField("text", clean_text).alias("row")).select(
        "row.*"
    )
