"""Exact similarity self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with identical shingle sets are deduplicated; the smallest id is the representative.
2. Shingles are sorted by ascending frequency. Two sets can be similar only if their prefixes in
   that order overlap, so any set whose entire prefix is unique in the corpus is pruned. This
   removes most sets. The remaining shingles are ranked by their frequency among the candidate sets.
3. Each prefix shingle is grouped by its anchor, the smallest id whose prefix contains it. A set is
   sent to the groups of its prefix shingles, so it is shuffled a few times, not once per shingle.
4. Groups are split into blocks of bounded size. Each task joins a pair of blocks (a tile) on their
   prefix shingles and applies the length, positional and suffix filters. A pair is verified exactly
   once, in the group of its rarest common shingle. That shingle must be in the smaller set's
   shorter index prefix, so texts that only share a long template are never compared.

"Twins" are sets of equal size that differ only in shingles unique to each, such as copies of a form
with different serial numbers. They have the same overlap with any other set, so links are counted
for only one of them.

Null texts and texts without words match nothing. Rows with the same ``doc_id`` are treated as one
document; if their texts differ, the largest shingle set is used. Rows with a null id are ignored.
Other columns are never read.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cardsift.llm.components import connected_components
from cardsift.llm.joins import filter_by_id, prepare_lookup
from cardsift.llm.prefix_filters import Tile
from cardsift.llm.shingles import count_shared_shingles, shingle_set
from cardsift.sources.scratch import materialize

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.75
# Target number of sets per block. Blocks hold fewer if the sets exceed the typical size below.
SETS_PER_BLOCK = 192
_TYPICAL_SHINGLE_COUNT = 256

# A member's kind is a bitmask of these flags. Members that share a flag need not be compared.
_BEYOND_INDEX_PREFIX = 1
_IN_MAIN_COMPONENT = 2
_N_KINDS = 4


class JaccardJoin:
    """A prepared self-join of ``docs``, with results in ``pairs``, ``classes`` and ``components``.

    Two documents are linked when their similarity is at least ``threshold``. The comparison uses
    integer arithmetic.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = SIMILARITY_THRESHOLD,
        width: int = SHINGLE_WORDS,
        block_sets: int = SETS_PER_BLOCK,
    ) -> None:
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must lie in (0, 1] and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._width = width
        self._block_weight = block_sets * _TYPICAL_SHINGLE_COUNT
        self._texts = docs.select(col("doc_id").cast("long"), "text").dropna(
            subset="doc_id"
        )
        #: One row per document: ``doc_id``, ``n_rows``, ``n_shingles``, ``digest``, its set's
        #: ``representative`` id, and ``n_copies``, the number of documents with that set.
        self.membership = self._find_copies()
        self._sets = self._rarest_first(self._contenders())

    def pairs(self) -> DataFrame:
        """Return all linked pairs of representatives: ``left_id``, ``right_id``, ``similarity``."""
        schema = "left_id long, right_id long, similarity double"
        tiles = self._all_tiles(self._group_by_anchor(self._sets))
        return self._compare(self._sets, tiles, Tile.pairs, schema)

    def classes(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``, including duplicates.

        ``component_id`` is the smallest id in the connected component. Counting links requires
        verifying every link between non-twin sets, but the links themselves are never shuffled.
        """
        twins = prepare_lookup(self._twins())
        leaders = materialize(
            self._sets.join(twins, "doc_id", "left")
            .filter(coalesce("leader", "doc_id") == col("doc_id"))
            .withColumn("n_copies", coalesce("n_led", "n_copies"))
            .select(self._sets.columns)
        )
        summaries = self._summaries(
            leaders, self._all_tiles(self._group_by_anchor(leaders))
        )
        roots = connected_components(summaries.select("doc_id", "root")).toDF(
            "leader", "root"
        )
        link_counts = summaries.groupBy(col("doc_id").alias("leader")).agg(
            F.sum("n_links").alias("n_outer_links")
        )
        n_near_dups = zeroifnull("n_outer_links") + zeroifnull("n_twin_links")
        root = when(n_near_dups > 0, coalesce("root", "leader")).otherwise(
            col("representative")
        )
        return (
            self.membership.join(
                twins.withColumnRenamed("doc_id", "representative"),
                "representative",
                "left",
            )
            .withColumn("leader", coalesce("leader", "representative"))
            .join(
                prepare_lookup(link_counts.join(roots, "leader", "left")),
                "leader",
                "left",
            )
            .withColumns(
                {"component_id": root, "n_links": n_near_dups + col("n_copies") - 1}
            )
            .select("doc_id", "n_shingles", "component_id", "n_links")
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_rows`` and ``component_id`` for each document.

        Runs in linear time on a large cluster of near-duplicates. Each block is first compared only
        with its neighbours in a binary tree, which connects most of the cluster. Sets outside their
        group's largest component are then compared with all the others.
        """
        members = self._group_by_anchor(self._sets)
        blocked = self._in_blocks(members.withColumn("kind", lit(0)))
        idx = expr(f"block div {_N_KINDS}")
        neighbours = array_distinct(
            array(idx, shiftright(idx, 1), 2 * idx, 2 * idx + 1)
        )
        valid_neighbours = F.filter(
            neighbours, lambda neighbour: neighbour < col("n_blocks")[0]
        )
        partners = transform(valid_neighbours, lambda neighbour: neighbour * _N_KINDS)
        summaries = self._summaries(
            self._sets, blocked.withColumn("partners", partners)
        )
        roots = connected_components(summaries.select("doc_id", "root"))

        large_groups = materialize(
            blocked.filter(col("n_blocks")[0] > 2).select("anchor").distinct()
        )
        if not large_groups.isEmpty():
            flagged_members = _mark_main_component(
                members.join(large_groups, "anchor"), roots
            )
            summaries = self._summaries(self._sets, self._all_tiles(flagged_members))
            roots = connected_components(
                roots.union(summaries.select("doc_id", "root"))
            )
        roots = prepare_lookup(roots.withColumnRenamed("node", "representative"))
        return self.membership.join(roots, "representative", "left").select(
            "doc_id", "n_rows", coalesce("root", "representative").alias("component_id")
        )

    def _find_copies(self) -> DataFrame:
        shingled = self._texts.select(
            "doc_id", shingle_set("text", self._width).alias("set")
        )
        profiles = materialize(
            shingled.groupBy("doc_id")
            .agg(F.count("*").alias("n_rows"), F.max("set").alias("set"))
            .select("doc_id", "n_rows", "set.*")
        )
        duplicates = (
            profiles.filter(col("n_shingles") > 0)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("representative"), F.count("*").alias("n_copies")
            )
            .filter(col("n_copies") > 1)
        )
        defaults = {
            "representative": coalesce("representative", "doc_id"),
            "n_copies": coalesce("n_copies", lit(1)),
        }
        return materialize(
            profiles.join(prepare_lookup(duplicates), "digest", "left").withColumns(
                defaults
            )
        )

    def _least_overlap(self) -> Column:
        """Return the minimum number of shingles a set must share with another to be linked."""
        numer, denom = self._threshold.as_integer_ratio()
        return expr(f"(n_shingles * {numer} + {denom - 1}) div {denom}")

    def _contenders(self) -> DataFrame:
        """Return the candidate sets: representatives whose prefix is not unique in the corpus."""
        n_postings = self.membership.agg(F.sum("n_shingles")).first()[0] or 0
        shared_counts = count_shared_shingles(self._texts, self._width, n_postings)
        candidates = (
            self.membership.filter(col("doc_id") == col("representative"))
            .join(shared_counts, "doc_id")
            .filter(col("n_shared") >= self._least_overlap())
            .select("doc_id", "n_rows", "n_copies", "digest")
        )
        shingled = self._texts.join(prepare_lookup(candidates), "doc_id").withColumn(
            "set", shingle_set("text", self._width, with_members=True)
        )
        sets = materialize(
            shingled.filter(col("set.digest") == col("digest")).select(
                "doc_id", "n_rows", "n_copies", "set.n_shingles", "set.shingles"
            )
        )
        has_duplicate_id = col("n_rows") > 1
        return sets.filter(~has_duplicate_id).union(
            sets.filter(has_duplicate_id).distinct()
        )

    def _rarest_first(self, sets: DataFrame) -> DataFrame:
        """Sort each set's shared shingles by frequency; ``n_prefix`` counts those in its prefix."""
        keys = ["doc_id", "n_shingles", "n_copies"]
        postings = sets.select(*keys, explode("shingles").alias("shingle"))
        frequencies = postings.groupBy("shingle").agg(F.count("*").alias("frequency"))
        sorted_sets = (
            postings.join(
                materialize(frequencies.filter(col("frequency") > 1)), "shingle"
            )
            .repartition("doc_id")
            .groupBy(*keys)
            .agg(
                sort_array(collect_list(struct("frequency", "shingle"))).alias(
                    "ordered"
                )
            )
            .select(
                *keys,
                col("ordered.shingle").alias("shingles"),
                col("ordered.frequency").alias("frequencies"),
                (size("ordered") - self._least_overlap() + 1)
                .cast("int")
                .alias("n_prefix"),
            )
        )
        return materialize(sorted_sets.filter(col("n_prefix") > 0))

    def _twins(self) -> DataFrame:
        """Map each set that has twins to its ``leader``, the smallest id in the twin group.

        ``n_led`` counts the documents in the whole group. ``n_twin_links`` counts the documents of
        the other twins if they meet the similarity threshold, and is null otherwise.
        """
        numer, denom = self._threshold.as_integer_ratio()
        hashes = (xxhash64(lit(salt), "shingles") for salt in range(2))
        signature = struct(
            "n_shingles",
            size("shingles").alias("n_shared"),
            array(*hashes).alias("digest"),
        )
        signatures = self._sets.select("doc_id", "n_copies", signature.alias("shape"))
        twin_groups = (
            signatures.groupBy("shape")
            .agg(
                F.min("doc_id").alias("leader"),
                F.sum("n_copies").alias("n_led"),
                F.count("*").alias("n_sets"),
            )
            .filter(col("n_sets") > 1)
        )
        overlap = col("shape.n_shared").cast("long")
        are_similar = denom * overlap >= numer * (2 * col("shape.n_shingles") - overlap)
        n_links = when(are_similar, col("n_led") - col("n_copies"))
        return signatures.join(prepare_lookup(twin_groups), "shape").select(
            "doc_id", "leader", "n_led", n_links.alias("n_twin_links")
        )

    def _group_by_anchor(self, sets: DataFrame) -> DataFrame:
        """Return ``weight``, ``kind`` and ``owned`` prefix positions per (anchor, doc_id) pair."""
        numer, denom = self._threshold.as_integer_ratio()
        weight = least(
            greatest(size("shingles"), lit(_TYPICAL_SHINGLE_COUNT)),
            lit(max(self._block_weight // 8, _TYPICAL_SHINGLE_COUNT)),
        )
        # Minimum overlap needed to link with a set of equal or larger size.
        min_overlap = expr(
            f"(n_shingles * {2 * numer} + {numer + denom - 1}) div {numer + denom}"
        )
        prefixes = sets.select(
            "doc_id",
            weight.alias("weight"),
            (size("shingles") - min_overlap + 1).alias("n_indexed"),
            posexplode(F.slice("shingles", 1, col("n_prefix"))).alias(
                "place", "shingle"
            ),
        )
        prefixes = prefixes.withColumn("is_indexed", col("place") < col("n_indexed"))
        anchors = (
            prefixes.groupBy("shingle")
            .agg(
                F.min("doc_id").alias("anchor"),
                ((F.count("*") > 1) & bool_or("is_indexed")).alias("joins"),
            )
            .filter("joins")
        )
        kind = when(bool_or("is_indexed"), 0).otherwise(_BEYOND_INDEX_PREFIX)
        return materialize(
            prefixes.join(materialize(anchors), "shingle")
            .groupBy("anchor", "doc_id", "weight")
            .agg(kind.alias("kind"), collect_list("place").alias("owned"))
        )

    def _in_blocks(self, members: DataFrame) -> DataFrame:
        """Add the group's ``n_blocks`` per kind and a ``block`` id (block % _N_KINDS == kind)."""
        kind = col("kind")
        weights = (
            F.sum(col("weight") * (kind == k).cast("int")) for k in range(_N_KINDS)
        )
        block_counts = members.groupBy("anchor").agg(
            array(*(ceil(weight / self._block_weight) for weight in weights)).alias(
                "n_blocks"
            )
        )
        block = pmod(xxhash64("doc_id"), col("n_blocks")[kind]) * _N_KINDS + kind
        return members.join(prepare_lookup(block_counts), "anchor").withColumn(
            "block", block
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Pair all blocks within each group, except those whose kinds share a flag."""

        def get_partner_blocks(count: Column, kind: Column) -> Column:
            should_compare = (count > 0) & (kind.bitwiseAND(col("kind")) == 0)
            blocks = sequence(kind, count * _N_KINDS - 1, lit(_N_KINDS))
            return when(should_compare, blocks).otherwise(array())

        partners = flatten(transform("n_blocks", get_partner_blocks))
        return self._in_blocks(members).withColumn("partners", partners)

    def _compare(
        self,
        sets: DataFrame,
        members: DataFrame,
        tile_fn: Callable[[Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Replicate each member's set to one tile per partner block and apply ``tile_fn``."""
        threshold = self._threshold
        tiles = (
            members.select("anchor", "doc_id", "owned", "block", "partners")
            .join(sets, "doc_id")
            .withColumn("partner", explode("partners"))
            .withColumn("low", least("block", "partner"))
            .withColumn("high", greatest("block", "partner"))
            .drop("partners", "partner")
            .groupBy("anchor", "low", "high")
        )
        return tiles.applyInArrow(lambda rows: tile_fn(Tile(rows, threshold)), schema)

    def _summaries(self, sets: DataFrame, members: DataFrame) -> DataFrame:
        schema = "doc_id long, root long, n_links long"
        return materialize(self._compare(sets, members, Tile.summary, schema))


def _mark_main_component(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Flag the members that belong to the largest component within their group."""
    labelled = materialize(
        members.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        ).withColumn("root", coalesce("root", "doc_id"))
    )
    component_sizes = labelled.groupBy("anchor", "root").count()
    main_roots = component_sizes.groupBy("anchor").agg(
        max_by("root", "count").alias("main")
    )
    flag = when(col("root") == col("main"), _IN_MAIN_COMPONENT).otherwise(0)
    flagged = labelled.join(prepare_lookup(main_roots), "anchor").withColumn(
        "kind", col("kind") + flag
    )
    return flagged.select(members.columns)


def drop_near_duplicates(
    docs: DataFrame, threshold: float = SIMILARITY_THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep one row per connected component of near-duplicates, choosing the smallest id.

    All columns are preserved. Each text without words forms its own component, and rows with a
    null id are always kept.
    """
    components = JaccardJoin(docs, threshold, width).components()
    is_root = col("doc_id") == col("component_id")
    ids_to_dedupe = prepare_lookup(
        components.filter(~is_root | (col("n_rows") > 1)).select(
            "doc_id", is_root.alias("stays")
        )
    )
    unique_docs = filter_by_id(docs, ids_to_dedupe, "left_anti")
    repeated_ids = ids_to_dedupe.filter("stays")
    if repeated_ids.isEmpty():
        return unique_docs
    versions = filter_by_id(docs, repeated_ids, "left_semi").select(
        "doc_id", struct("*").alias("row"), shingle_set("text", width).alias("set")
    )
    best_row = max_by("row", struct("set", xxhash64(col("row").cast("string"))))
    return unique_docs.union(
        versions.groupBy("doc_id").agg(best_row.alias("row")).select("row.*")
    )
