"""Extract the main text of web pages by removing boilerplate repeated across a host's pages.

``repeats`` detects boilerplate using suffix arrays. The remaining unique text is narrowed to the
article using the page's own markup and the article's location on the host's other pages.

A small host is processed in a single task. A large host is parsed into an intermediate table and
hash-partitioned into shards of bounded size. Duplicates, repeats and votes are still counted across
the whole host, so both code paths produce the same text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    lower,
    make_valid_utf8,
    map_from_entries,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract,
    size,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from cardsift.llm.html_blocks import Block
from cardsift.llm.joins import prepare_lookup
from cardsift.llm.page_layout import Page
from cardsift.llm.repeats import (
    build_block_columns,
    find_boilerplate_across_shards,
    find_host_boilerplate,
    map_pages,
)
from cardsift.llm.words import chunk_slices
from cardsift.sources.scratch import materialize

# Minimum repeat length: a one-word block plus its own marker tokens and those of its neighbours.
MIN_TOKENS = 5
# Each suffix array holds about SHARD_PAGES pages, or fewer if their HTML exceeds SHARD_BYTES.
SHARD_PAGES = 256
SHARD_BYTES = 8 << 20

# If at most this fraction of the text in an article's slots is unique, keep it whole as a duplicate.
_DUPLICATE_THRESHOLD = 0.2
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)"
_PARSED_SCHEMA = (
    "host long, n_shards long, digest binary, outline string, "
    "texts array<string>, slots array<long>, is_prose array<boolean>"
)

# A page and its boilerplate blocks.
_AnnotatedPage = tuple[Page, set[Block]]


def _content_digest(page: Page) -> bytes:
    """Hash the page's visible content."""
    lines = (
        f"{block.element.slot} {block.n_linked} {block.text}" for block in page.blocks
    )
    return xxhash.xxh3_128_digest("\n".join(lines).encode())


def _annotate_page(page: Page, boilerplate_indices: Iterable[int]) -> _AnnotatedPage:
    return page, {page.blocks[index] for index in boilerplate_indices}


def _select_article_blocks(
    page: Page, boilerplate: set[Block], votes: Counter | None = None
) -> list[Block]:
    unique_blocks = [block for block in page.unmarked if block not in boilerplate]
    return page.without_boxes(page.main_blocks(unique_blocks, votes), boilerplate)


def _vote_for_content_slot(page: Page, boilerplate: set[Block]) -> int | None:
    """Return the slot of the article's longest block, or None if the page has no article."""
    longest = max(
        _select_article_blocks(page, boilerplate),
        key=lambda block: len(block.text),
        default=None,
    )
    return longest and longest.element.slot


def _extract_page_text(page: Page, boilerplate: set[Block], votes: Counter) -> str:
    article_blocks = _select_article_blocks(page, boilerplate, votes)
    slots = {block.element.slot for block in article_blocks}
    n_slot_chars = sum(
        len(block.text) for block in page.unmarked if block.element.slot in slots
    )
    if (
        sum(len(block.text) for block in article_blocks)
        <= _DUPLICATE_THRESHOLD * n_slot_chars
    ):
        article_blocks = page.main_blocks(page.unmarked, votes)
    return " ".join(block.text for block in article_blocks)


def _build_result_columns(
    rows: pa.Table | pa.RecordBatch,
    pages: Iterable[_AnnotatedPage],
    votes: Iterable[Counter],
) -> dict[str, pa.Array]:
    texts, boilerplate_lengths = [], []
    for (page, boilerplate), slot_votes in zip(pages, votes):
        texts.append(_extract_page_text(page, boilerplate, slot_votes))
        boilerplate_lengths.append(sum(len(block.text) for block in boilerplate))
    return {
        "page_id": rows["page_id"],
        "url": rows["url"],
        "text": pa.array(texts, pa.string()),
        "n_chars": pa.array(map(len, texts), pa.int64()),
        "n_boilerplate_chars": pa.array(boilerplate_lengths, pa.int64()),
    }


def _extract_host(rows: pa.Table, min_tokens: int) -> pa.Table:
    pages = [Page(html) for html in rows["html"].to_pylist()]
    digests = [_content_digest(page) for page in pages]
    # Deduplicate by content, keeping the smallest outline so votes do not depend on row order.
    distinct: dict[bytes, Page] = {}
    for digest, page in zip(digests, pages):
        existing = distinct.get(digest)
        distinct[digest] = min(existing, page, key=Page.outline) if existing else page
    boilerplate = dict(
        zip(distinct, find_host_boilerplate(list(distinct.values()), min_tokens))
    )
    votes = Counter(
        _vote_for_content_slot(*_annotate_page(distinct[key], boilerplate[key]))
        for key in distinct
    )
    annotated = (
        _annotate_page(page, boilerplate[digest])
        for digest, page in zip(digests, pages)
    )
    return pa.table(_build_result_columns(rows, annotated, [votes] * len(pages)))


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["html"]):
            pages = [Page(html) for html in batch["html"][chunk].to_pylist()]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name][chunk]
                        for name in ("page_id", "url", "host", "n_shards")
                    },
                    "digest": pa.array(map(_content_digest, pages), pa.binary()),
                    "outline": pa.array(map(Page.outline, pages), pa.string()),
                    **build_block_columns(pages),
                }
            )


def _deserialize_pages(rows: pa.RecordBatch) -> Iterator[_AnnotatedPage]:
    columns = (rows[name].to_pylist() for name in ("outline", "texts", "boilerplate"))
    for outline, texts, boilerplate_indices in zip(*columns):
        yield _annotate_page(Page.restored(outline, texts), boilerplate_indices or ())


def _compute_slot_votes(rows: pa.RecordBatch) -> pa.RecordBatch:
    slots = pa.array(
        [_vote_for_content_slot(*page) for page in _deserialize_pages(rows)], pa.int64()
    )
    return pa.record_batch({"host": rows["host"], "slot": slots})


def _extract_parsed(rows: pa.RecordBatch) -> pa.RecordBatch:
    votes = (
        Counter(dict(slot_votes or ())) for slot_votes in rows["votes"].to_pylist()
    )
    return pa.record_batch(_build_result_columns(rows, _deserialize_pages(rows), votes))


def _extract_large_hosts(
    rows: DataFrame, min_tokens: int, result_schema: StructType
) -> DataFrame:
    schema = StructType(
        [*rows.select("page_id", "url").schema, *StructType.fromDDL(_PARSED_SCHEMA)]
    )
    with_row_id = rows.mapInArrow(_parse_pages, schema).withColumn(
        "row", monotonically_increasing_id()
    )
    parsed = materialize(with_row_id, compression="zstd")
    by_content = parsed.filter(size("slots") > 0).groupBy("host", "digest")
    first_rows = by_content.agg(F.min(struct("outline", "row")).alias("first")).select(
        "first.row"
    )
    distinct = parsed.join(prepare_lookup(first_rows), "row")

    sharded = distinct.withColumn("shard", pmod(xxhash64("digest"), col("n_shards")))
    annotated = distinct.join(
        prepare_lookup(find_boilerplate_across_shards(sharded, min_tokens)),
        "row",
        "left",
    )
    page_cols = ["outline", "texts", "boilerplate"]
    page_votes = map_pages(
        annotated.select("host", *page_cols),
        _compute_slot_votes,
        "host long, slot long",
    )
    # Join each page only to the votes for its own slots, since a host's slot count is unbounded.
    votes = (
        distinct.select("host", "row", explode(array_distinct("slots")).alias("slot"))
        .join(
            prepare_lookup(page_votes.groupBy("host", "slot").count()), ["host", "slot"]
        )
        .groupBy("row")
        .agg(map_from_entries(collect_list(struct("slot", "count"))).alias("votes"))
    )
    annotations = annotated.select("host", "digest", "row", "boilerplate").join(
        votes, "row", "left"
    )
    enriched = parsed.join(
        prepare_lookup(annotations.drop("row")), ["host", "digest"], "left"
    )
    return map_pages(
        enriched.select("page_id", "url", "votes", *page_cols),
        _extract_parsed,
        result_schema,
    )


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = MIN_TOKENS,
    shard_pages: int = SHARD_PAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text``, ``n_chars`` and ``n_boilerplate_chars`` per page.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a single
    space in document order. ``n_boilerplate_chars`` counts the characters flagged as repeated.

    Null HTML or HTML without text yields an empty string. Pages with no parseable host are grouped
    as one host. Each input row produces one output row; rows with the same visible content count as
    one page during boilerplate detection. Other columns are never read.
    """
    host = regexp_extract(lower(coalesce("url", lit(""))), _HOST_PATTERN, 1)
    with_host = pages.select(
        "page_id",
        "url",
        make_valid_utf8(coalesce("html", lit(""))).alias("html"),
        xxhash64(host).alias("host"),
    )
    weight = greatest(octet_length("html"), lit(shard_bytes // shard_pages))
    large_hosts = prepare_lookup(
        with_host.groupBy("host")
        .agg(ceil(F.sum(weight) / shard_bytes).alias("n_shards"))
        .filter(col("n_shards") > 1)
    )
    with_shards = with_host.join(large_hosts, "host", "left")
    is_small = col("n_shards").isNull()
    text_fields = StructType.fromDDL(
        "text string, n_chars long, n_boilerplate_chars long"
    )
    result_schema = StructType(
        [*with_host.select("page_id", "url").schema, *text_fields]
    )
    texts = (
        with_shards.filter(is_small)
        .groupBy("host")
        .applyInArrow(lambda rows: _extract_host(rows, min_tokens), result_schema)
    )
    if large_hosts.isEmpty():
        return texts
    return texts.unionByName(
        _extract_large_hosts(with_shards.filter(~is_small), min_tokens, result_schema)
    )
