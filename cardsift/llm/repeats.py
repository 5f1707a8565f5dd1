"""Detect template boilerplate blocks across the distinct pages of a host.

Each page is converted to a token stream in which every block's words are wrapped in a pair of
markers identifying its layout slot. A host's streams are concatenated, and a suffix array finds
long substrings shared by distinct pages. A block covered by such repeats is boilerplate if

* nearly all the text in its slot is covered too, as with menus, footers and rotating adverts, or
* the repeats occur on most of the host's pages, as with a notice between paragraphs.

Only the second rule applies to article prose, so a quotation or story that merely appears twice
is kept.

Large hosts are sharded, with one suffix array per shard. Token windows that cannot be resolved
within a shard are emitted as 64-bit hashes and counted across all of the host's pages. The rules
are applied to the host-level totals, so the result matches that of an unsharded suffix array.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_or,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    octet_length,
    struct,
)
from pyspark.sql.types import StructType

from cardsift.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    segment_ids,
    concat_ranges,
    hash64,
    to_list_array,
    window_hashes,
)
from cardsift.llm.joins import prepare_lookup
from cardsift.llm.page_layout import Page
from cardsift.llm.suffix_array import count_sharing_streams
from cardsift.llm.words import (
    WHITESPACE_BYTE_CLASSES,
    chunk_slices,
    split_words,
    make_text_udf,
    to_utf8_bytes,
)
from cardsift.sources.scratch import materialize

# Minimum fraction of a block's words, or of a slot's blocks, that must be repeated.
_MIN_COVERAGE = 0.7
# A repeat is site-wide if it occurs on this fraction of pages. Prose also needs a minimum count.
_SITE_WIDE_MIN_SHARE = 0.7
_SITE_WIDE_MIN_PAGES = 5
# Maximum Bloom filter size in 64-bit cells. False positives only cause extra windows to be counted.
_FILTER_CELLS = 1 << 21
# Offsets of the 6-bit fields in a window hash that select which bits to set within a cell.
_BLOOM_HASH_SHIFTS = (40, 46, 52, 58)


def build_block_columns(pages: list[Page]) -> dict[str, pa.Array]:
    """Build the ``texts``, ``slots`` and ``is_prose`` list columns, with one row per page."""

    def build_column(getter: Callable, dtype: pa.DataType) -> pa.Array:
        return pa.array(
            [[getter(page, b) for b in page.blocks] for page in pages], pa.list_(dtype)
        )

    return {
        "texts": build_column(lambda _, block: block.text, pa.string()),
        "slots": build_column(lambda _, block: block.element.slot, pa.int64()),
        "is_prose": build_column(Page.is_prose, pa.bool_()),
    }


def _flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


class _TokenStreams:
    """Token streams for pages with the columns from ``build_block_columns``.

    Each sliding window of ``width`` tokens is identified by its first token.
    """

    def __init__(self, pages: pa.RecordBatch, width: int) -> None:
        self.n_blocks, self.slots = from_list_array(pages["slots"])
        self.is_prose = _flatten_lists(pages["is_prose"])
        self._width = width
        self._words = split_words(pages["texts"].flatten(), WHITESPACE_BYTE_CLASSES)
        offsets = lengths_to_offsets(self._words.lengths + 2)
        self._size, self._places = offsets[-1], concat_ranges(
            offsets[:-1] + 1, self._words.lengths
        )
        self._lengths = np.diff(offsets[lengths_to_offsets(self.n_blocks)])
        self.n_windows = np.maximum(self._lengths - width + 1, 0)

    @cached_property
    def _starts(self) -> np.ndarray:
        return concat_ranges(lengths_to_offsets(self._lengths)[:-1], self.n_windows)

    def _tokens(self, markers: np.ndarray, words: np.ndarray) -> np.ndarray:
        tokens = np.repeat(markers, self._words.lengths + 2)
        tokens[self._places] = words
        return tokens

    def sharing(self) -> np.ndarray:
        """Return, per token, the maximum number of pages that share a window containing it."""
        markers = (
            len(self._words.vocabulary) + np.unique(self.slots, return_inverse=True)[1]
        )
        return count_sharing_streams(
            self._tokens(markers, self._words.ids), self._lengths, self._width
        )

    def sharing_from(self, window_idx: np.ndarray, n_pages: np.ndarray) -> np.ndarray:
        """Like ``sharing``, but from precomputed page counts. Unlisted windows default to 1."""
        page_counts = np.ones(self._size, np.int64)
        starts = self._starts[window_idx]
        for offset in range(self._width):
            page_counts[starts + offset] = np.maximum(
                page_counts[starts + offset], n_pages
            )
        return page_counts

    def hashes(self, hosts: np.ndarray) -> np.ndarray:
        """Hash each window together with its page's host, deterministically across tasks."""
        tokens = self._tokens(hash64(self.slots), self._words.hashes())
        hashes = window_hashes(tokens, self._width)[self._starts]
        return hashes.view(np.int64) ^ np.repeat(hosts, self.n_windows)

    def words_of(self, block_mask: np.ndarray) -> np.ndarray:
        """Return a token mask that selects the words of the blocks in ``block_mask``."""
        return self._tokens(
            np.zeros_like(block_mask), np.repeat(block_mask, self._words.lengths)
        )

    def touching(self, token_mask: np.ndarray) -> np.ndarray:
        """Return a mask of the windows that contain any token in ``token_mask``."""
        prefix_sums = lengths_to_offsets(token_mask)
        return prefix_sums[self._starts + self._width] > prefix_sums[self._starts]

    def covered(
        self, page_counts: np.ndarray, min_pages: np.ndarray | float
    ) -> np.ndarray:
        """Return a mask of the blocks mostly covered by repeats on at least ``min_pages`` pages."""
        lengths = self._words.lengths
        thresholds = np.repeat(np.broadcast_to(min_pages, len(lengths)), lengths)
        n_repeated = np.diff(
            lengths_to_offsets(page_counts[self._places] >= thresholds)[
                self._words.bounds
            ]
        )
        return n_repeated >= _MIN_COVERAGE * lengths

    def site_wide(
        self, page_counts: np.ndarray, host_pages: np.ndarray | int
    ) -> np.ndarray:
        """Return a mask of the blocks covered by repeats that occur on most of the host's pages."""
        min_pages = np.where(self.is_prose, _SITE_WIDE_MIN_PAGES, 2)
        return self.covered(
            page_counts, np.maximum(_SITE_WIDE_MIN_SHARE * host_pages, min_pages)
        )


def find_host_boilerplate(pages: list[Page], min_tokens: int) -> list[np.ndarray]:
    """Return each page's boilerplate block indices, given all distinct pages of one host."""
    streams = _TokenStreams(pa.record_batch(build_block_columns(pages)), min_tokens)
    page_counts = streams.sharing()
    covered = streams.covered(page_counts, 2) & ~streams.is_prose
    slot_ids = np.unique(streams.slots, return_inverse=True)[1]
    n_covered = np.bincount(slot_ids, covered)
    n_blocks = np.bincount(slot_ids, ~streams.is_prose)
    in_template = covered & (n_covered >= _MIN_COVERAGE * n_blocks)[slot_ids]
    is_boilerplate = in_template | streams.site_wide(
        page_counts, np.count_nonzero(streams.n_blocks)
    )
    return [
        np.flatnonzero(mask)
        for mask in np.split(is_boilerplate, lengths_to_offsets(streams.n_blocks)[1:-1])
    ]


def map_pages(
    pages: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to ``pages`` in Arrow chunks holding a few megabytes of ``texts`` each."""

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in chunk_slices(pc.binary_join(batch["texts"], "")):
                yield func(batch[chunk_slice])

    return pages.mapInArrow(map_chunks, schema)


def _compress_texts(texts: pa.Array) -> pa.Array:
    codec = pa.Codec("zstd")
    return pa.array(
        [codec.compress(text, asbytes=True) for text in to_utf8_bytes(texts)],
        pa.binary(),
    )


def _search_shard(shard: pa.Table, min_tokens: int) -> pa.Table:
    """Find the repeats within one shard.

    Returns one row per page: ``covered`` flags the blocks covered within the shard, and ``asked``
    lists the hashes of the candidate windows that need a host-level count.
    """
    codec = pa.Codec("zstd")
    compressed = zip(shard["packed"].to_pylist(), shard["n_bytes"].to_pylist())
    page_texts = pa.array(
        [codec.decompress(*page, asbytes=True) for page in compressed], pa.string()
    )
    pages = shard.append_column(
        "texts", pc.split_pattern(page_texts, "\n")
    ).combine_chunks()
    streams = _TokenStreams(pages.to_batches()[0], min_tokens)
    page_counts = streams.sharing()
    hashes = streams.hashes(shard["host"].to_numpy())
    covered = streams.covered(page_counts, 2)
    is_candidate = streams.touching(streams.words_of(~covered & ~streams.is_prose))
    # A window that occurs on most of a host's pages must do so in at least one of its shards.
    frequent = np.flatnonzero(
        ~streams.touching(page_counts < int(_SITE_WIDE_MIN_SHARE * len(shard)))
    )
    is_candidate[frequent[np.unique(hashes[frequent], return_index=True)[1]]] = True
    n_candidates = np.diff(
        np.searchsorted(
            np.flatnonzero(is_candidate), lengths_to_offsets(streams.n_windows)
        )
    )
    return pa.table(
        {
            "row": shard["row"],
            "host": shard["host"],
            "covered": to_list_array(streams.n_blocks, covered),
            "asked": to_list_array(n_candidates, hashes[is_candidate]),
        }
    )


def _build_bloom_filter(windows: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter in which each ``window`` sets a few bits of one 64-bit cell."""
    n_cells = min(1 << (windows.count() // 4).bit_length(), _FILTER_CELLS)
    bit_masks = (
        expr(f"shiftleft(1L, int(shiftright(window, {shift}) & 63))")
        for shift in _BLOOM_HASH_SHIFTS
    )
    nonzero_cells = (
        windows.groupBy(col("window").bitwiseAND(n_cells - 1).alias("cell"))
        .agg(bit_or(reduce(Column.bitwiseOR, bit_masks)).alias("bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_cells, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return bloom_filter


def _count_windows(
    pages: pa.RecordBatch, bloom_filter: np.ndarray, min_tokens: int
) -> pa.RecordBatch:
    """Count the pages that contain each window, for windows that pass ``bloom_filter``."""
    streams = _TokenStreams(pages, min_tokens)
    hosts = pages["host"].to_numpy()
    hashes = streams.hashes(hosts)
    bits = bloom_filter[hashes & (len(bloom_filter) - 1)]
    matches = np.arange(len(hashes))
    for shift in _BLOOM_HASH_SHIFTS:
        matches = matches[(bits[matches] >> ((hashes[matches] >> shift) & 63)) & 1 == 1]
    page_idx = (
        np.searchsorted(lengths_to_offsets(streams.n_windows), matches, "right") - 1
    )
    windows, first_idx, window_ids = np.unique(
        hashes[matches], return_index=True, return_inverse=True
    )
    n_pages = np.bincount(np.unique(window_ids * len(pages) + page_idx) // len(pages))
    return pa.record_batch(
        {"host": hosts[page_idx[first_idx]], "window": windows, "n_pages": n_pages}
    )


def _flag_boilerplate_blocks(pages: pa.RecordBatch, min_tokens: int) -> pa.RecordBatch:
    """Return one row per non-prose or site-wide block, flagged using host-level window counts."""
    streams = _TokenStreams(pages, min_tokens)
    window_counts = pa.concat_arrays(
        [pages["answers"].flatten(), pages["common"].flatten()]
    )
    match_idx = pc.index_in(
        streams.hashes(pages["host"].to_numpy()), window_counts.field("window")
    )
    page_counts = streams.sharing_from(
        pc.indices_nonzero(match_idx.is_valid()).to_numpy(),
        window_counts.field("n_pages").take(match_idx.drop_null()).to_numpy(),
    )
    page_idx = segment_ids(streams.n_blocks)
    site_wide = streams.site_wide(page_counts, pages["host_pages"].to_numpy()[page_idx])
    blocks = {
        "host": pages["host"].take(page_idx),
        "row": pages["row"].take(page_idx),
        "number": concat_ranges(0, streams.n_blocks),
        "slot": streams.slots,
        "is_prose": streams.is_prose,
        "covered": _flatten_lists(pages["covered"]) | streams.covered(page_counts, 2),
        "site_wide": site_wide,
    }
    return pa.record_batch(blocks).filter(site_wide | ~streams.is_prose)


def find_boilerplate_across_shards(pages: DataFrame, min_tokens: int) -> DataFrame:
    """Return ``row`` and ``boilerplate`` (block indices) for each page that has boilerplate.

    ``pages`` must be deduplicated and have text. Each needs a unique ``row``, a ``host``, a
    ``shard`` and the columns from ``build_block_columns``. The input is scanned three times. The
    result does not depend on how pages are assigned to shards.
    """
    page_text = array_join("texts", "\n")
    # Compress with zstd first: the shuffle codec alone leaves prose about 50% larger.
    compressed = make_text_udf(_compress_texts, "binary")(page_text).alias("packed")
    n_bytes = octet_length(page_text).alias("n_bytes")
    shard_results = materialize(
        pages.select("host", "shard", "row", "slots", "is_prose", compressed, n_bytes)
        .groupBy("host", "shard")
        .applyInArrow(
            lambda shard: _search_shard(shard, min_tokens),
            "row long, host long, covered array<boolean>, asked array<long>",
        )
    )
    candidates = shard_results.select("host", "row", explode("asked").alias("window"))
    bloom_filter = pages.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(candidates)
    )
    page_blocks = pages.select("host", "row", "texts", "slots", "is_prose")
    window_counts = materialize(
        map_pages(
            page_blocks,
            lambda chunk: _count_windows(chunk, bloom_filter.value, min_tokens),
            "host long, window long, n_pages long",
        )
        .groupBy("host", "window")
        .agg(F.sum("n_pages").alias("n_pages"))
        .filter(col("n_pages") > 1)
    )

    collect_counts = collect_list(struct("window", "n_pages"))
    host_sizes = materialize(
        shard_results.groupBy("host").agg(count("*").alias("host_pages"))
    )
    site_wide_windows = (
        window_counts.join(host_sizes, "host")
        .filter(col("n_pages") >= _SITE_WIDE_MIN_SHARE * col("host_pages"))
        .groupBy("host")
        .agg(collect_counts.alias("common"))
    )
    candidate_counts = candidates.join(
        prepare_lookup(window_counts), ["host", "window"]
    )
    counts_by_page = candidate_counts.groupBy("row").agg(
        collect_counts.alias("answers")
    )
    page_lookup = prepare_lookup(
        shard_results.select("row", "covered").join(counts_by_page, "row", "left")
    )
    host_lookup = prepare_lookup(host_sizes.join(site_wide_windows, "host", "left"))
    blocks = materialize(
        map_pages(
            page_blocks.join(page_lookup, "row").join(host_lookup, "host"),
            lambda chunk: _flag_boilerplate_blocks(chunk, min_tokens),
            "host long, row long, number long, slot long, "
            "is_prose boolean, covered boolean, site_wide boolean",
        )
    )

    in_template = count_if("covered") >= _MIN_COVERAGE * count("*")
    slot_groups = blocks.filter(~col("is_prose")).groupBy("host", "slot")
    slot_lookup = prepare_lookup(slot_groups.agg(in_template.alias("in_template")))
    return (
        blocks.join(slot_lookup, ["host", "slot"], "left")
        .filter(col("site_wide") | (col("covered") & col("in_template")))
        .groupBy("row")
        .agg(collect_list("number").alias("boilerplate"))
    )
