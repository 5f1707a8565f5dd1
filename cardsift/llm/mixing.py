"""Mix sources to target weights, in fixed-length blocks of tokens.

1. The token budget is allocated to sources by weight. Each source is capped at ``max_epochs`` times
   its size, and any excess is redistributed among the others.
2. Each source's documents are concatenated in a seeded order and split into blocks.
3. A source is sampled for every output slot, giving each shard multinomial source counts. Sampling
   is conditioned on the per-source totals, since independent draws would miss small targets and
   exceed the cap.
4. Each source's slots are numbered across shards, mapped to block indexes by a pseudorandom
   permutation (a new one per epoch), and joined with the blocks on that index.

A source's last sampled block is truncated to meet its target to the nearest token. Tokens are split
on ASCII whitespace. Null texts and texts without tokens have size 0 and are never sampled. A null
source is treated as its own source, duplicate rows are packed separately, and other columns are
ignored. The result depends on the rows and the seed, but not on the input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from cardsift.llm.joins import prepare_lookup, row_key, with_rows
from cardsift.llm.sequences import (
    spread_across_partitions,
    explode_range,
    permute_index,
)
from cardsift.llm.words import WHITESPACE_WORD_PATTERN
from cardsift.operators.ordered import (
    RunningAggregates,
    preceding_totals,
    spread_preceding_totals,
)
from cardsift.operators.skew import HEAVY_ROWS
from cardsift.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for a data mixture.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get 0; or a list of weights
            cycled over the sources in code point order, nulls last.
        budget: The target token count, as a multiple of the total input tokens.
        max_epochs: The maximum number of times a token may be sampled.
        block_tokens: The number of tokens per block.
        shard_blocks: The number of blocks per output shard.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    block_tokens: int = 512
    shard_blocks: int = 4096
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget) < 0:
            raise ValueError(
                "weights are needed, and neither they nor the budget may be negative"
            )
        if min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1:
            raise ValueError(
                "max_epochs, block_tokens and shard_blocks must be at least 1"
            )

    def weight(self, source: Column, number: Column) -> Column:
        """Return a source's weight, given its name and its index ``number`` in sort order."""
        if not isinstance(self.weights, Mapping):
            weight_array = lit([float(weight) for weight in self.weights])
            return get(weight_array, (number % len(self.weights)).cast("int"))
        weight = when(source.isNull(), float(self.weights.get(None, 0)))
        for name, value in self.weights.items():
            weight = weight.when(source == name, float(value))
        return weight.otherwise(0.0)


class Mixture:
    """A sampling plan for ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    Planning shuffles only token counts and indexes. Each output method joins the text back in.
    """

    def __init__(self, docs: DataFrame, config: MixtureConfig) -> None:
        self._docs, self._recipe = docs, config
        token_count = coalesce(
            regexp_count("text", lit(WHITESPACE_WORD_PATTERN)), lit(0)
        ).cast("long")
        doc_sizes = materialize(
            docs.select(
                row_key(docs).alias("row_key"),
                struct("source").alias("origin"),
                token_count.alias("size"),
            )
        )
        self._sources = prepare_lookup(self._quotas(self._targets(doc_sizes)))
        order_by = [xxhash64(lit(config.seed), "row_key.doc_id"), "row_key"]
        doc_offsets = spread_preceding_totals(
            doc_sizes, ["origin"], order_by, {"start": (F.sum, "size")}
        )
        self._packed = materialize(doc_offsets.fillna({"start": 0}))
        self._draws = materialize(self._blocks_drawn(self._shard_counts()))

    def usage(self) -> DataFrame:
        """Return token usage for each input row.

        The columns are ``doc_id``, ``size``, ``source_size``, ``target``, ``taken`` and ``source``.
        ``taken`` counts the row's tokens in the packed blocks, including repeats.
        """
        zero_usage_df = self._packed.select(
            "row_key.doc_id", "origin", "start", "size", lit(0).alias("length")
        )
        segments = self._filled_slots().select("origin", inline("pieces"))
        n_spaces = octet_length("run") - octet_length(replace("run", lit(" ")))
        usage_df = (
            zero_usage_df.unionByName(
                segments.withColumn("length", n_spaces + 1).select(
                    *zero_usage_df.columns
                )
            )
            .filter(col("size") > 0)
            .groupBy("doc_id", "origin", "start", "size")
            .agg(F.sum("length").alias("length"))
            .unionByName(zero_usage_df.filter(col("size") == 0))
        )
        return usage_df.join(self._sources, "origin").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            col("length").alias("taken"),
            "origin.source",
        )

    def blocks(self) -> DataFrame:
        """Return the packed blocks: ``shard``, ``slot``, ``source``, ``tokens`` and ``doc_ids``.

        Only the last block of a source's epoch can be shorter than ``block_tokens``.
        """
        return self._filled_slots().select(
            "shard",
            "slot",
            "origin.source",
            split(array_join("pieces.run", " "), " ").alias("tokens"),
            col("pieces.doc_id").alias("doc_ids"),
        )

    def documents(self) -> DataFrame:
        """Return the mixture as unchanged input rows, once per time the middle token is sampled."""
        midpoint = expr("start + size div 2")
        contains_midpoint = midpoint.between(
            col("first"), col("first") + col("length") - 1
        )
        return with_rows(
            self._pieces().filter(contains_midpoint).select("row_key"), self._docs
        )

    def _targets(self, doc_sizes: DataFrame) -> DataFrame:
        """Compute each source's size and target token count by water-filling.

        If the first k sources to saturate are capped, the others split the remaining budget at some
        level of tokens per unit of weight. No k overestimates the true level and the correct k
        attains it, so the true level is the maximum over all k.
        """
        config = self._recipe
        sources = doc_sizes.groupBy("origin").agg(
            F.sum("size").alias("source_size"), lit(1).alias("one")
        )
        source_name = col("origin.source")
        sources = _prefix_sums(
            sources, ["one"], [source_name.asc_nulls_last()], {"number": (F.sum, "one")}
        )
        weight = config.weight(source_name, col("number"))
        cap = when(weight > 0, col("source_size") * config.max_epochs).otherwise(0)
        sources = materialize(sources.withColumns({"weight": weight, "cap": cap}))
        total_tokens, total_cap = sources.agg(
            F.sum("source_size"), F.sum("cap")
        ).first()

        # Start from the last source to saturate, so uncapped totals are summed, not subtracted.
        order_by = [try_divide("cap", "weight").desc_nulls_last(), "number"]
        aggregates = {"open_cap": (F.sum, "cap"), "open_weight": (F.sum, "weight")}
        capped_tokens = lit(total_cap or 0) - col("open_cap") - col("cap")
        levels = _prefix_sums(sources, ["one"], order_by, aggregates).select(
            try_divide(
                config.budget * (total_tokens or 0) - capped_tokens,
                col("open_weight") + col("weight"),
            ).alias("level")
        )
        tokens_per_weight = levels.agg(F.max("level")).first()[0] or 0.0
        return sources.withColumn(
            "target", least("cap", col("weight") * tokens_per_weight)
        )

    def _quotas(self, targets: DataFrame) -> DataFrame:
        """Compute each source's token ``quota``, number of block draws and global draw offset."""
        block_size = self._recipe.block_tokens
        quotas = targets.withColumns(
            {
                "quota": F.round("target").cast("long"),
                "epoch_tokens": greatest("source_size", lit(1)),
                "epoch_draws": expr(
                    f"(source_size + {block_size - 1}) div {block_size}"
                ),
            }
        )
        n_draws = expr(
            "quota div epoch_tokens * epoch_draws"
            f" + (quota % epoch_tokens + {block_size - 1}) div {block_size}"
        )
        aggregates = {"first_ticket": (F.sum, "n_draws")}
        return _prefix_sums(
            quotas.withColumn("n_draws", n_draws), ["one"], ["number"], aggregates
        )

    def _shard_counts(self) -> DataFrame:
        """Compute each source's ``slots`` in each shard, and its draw count in earlier shards.

        Every draw has a global index, which a permutation maps to an output position. This samples
        the slots without replacement.
        """
        blocks_per_shard = self._recipe.shard_blocks
        n_slots = self._sources.agg(F.sum("n_draws")).first()[0] or 1
        quotas = self._sources.select("origin", "first_ticket", "n_draws")
        draw_index = col("first_ticket") + col("ticket")
        position = permute_index(
            draw_index, lit(n_slots).cast("long"), lit(self._recipe.seed)
        )
        shard_counts = (
            explode_range(quotas, col("n_draws"), "ticket")
            .select("origin", position.alias("place"))
            .groupBy("origin", expr(f"place div {blocks_per_shard}").alias("shard"))
            .agg(
                count("*").alias("count"),
                sort_array(collect_list(col("place") % blocks_per_shard)).alias(
                    "slots"
                ),
            )
        )
        return _prefix_sums(
            shard_counts, ["origin"], ["shard"], {"earlier": (F.sum, "count")}
        )

    def _blocks_drawn(self, shard_counts: DataFrame) -> DataFrame:
        """Assign each slot a ``block`` and ``n_tokens``, the number of tokens to take from it."""
        block_size = self._recipe.block_tokens
        slots = (
            spread_across_partitions(shard_counts)
            .select(
                "origin", "shard", "earlier", posexplode("slots").alias("nth", "slot")
            )
            .join(self._sources, "origin")
            .withColumn("epoch", expr("(earlier + nth) div epoch_draws"))
            .withColumn("turn", expr("(earlier + nth) % epoch_draws"))
            .withColumn("n_full", expr(f"source_size div {block_size}"))
            .withColumn("key", xxhash64(lit(self._recipe.seed), "origin", "epoch"))
        )
        index_in_epoch = col("turn")
        n_full_blocks = col("n_full")
        # A source's trailing partial block is not permuted, so it comes last in every epoch.
        block = when(
            index_in_epoch < n_full_blocks,
            permute_index(index_in_epoch, n_full_blocks, col("key")),
        ).otherwise(index_in_epoch)
        epoch_quota = least(
            "source_size", col("quota") - col("epoch") * col("source_size")
        )
        n_tokens = least(lit(block_size), epoch_quota - index_in_epoch * block_size)
        return slots.select(
            "origin", block.alias("block"), "shard", "slot", n_tokens.alias("n_tokens")
        )

    def _filled_slots(self) -> DataFrame:
        """Return each slot with the ordered document segments (``pieces``) in its block.

        A segment's tokens are stored as one space-delimited string (``run``), which is much smaller
        to shuffle than an array.
        """
        doc_offsets = self._packed.select(
            "row_key", struct("origin", "start", "size").alias("place")
        )
        tokens = regexp_extract_all("text", lit(WHITESPACE_WORD_PATTERN), 0)
        tokenized_docs = with_rows(doc_offsets, self._docs, "place").select(
            "doc_id", "place.*", tokens.alias("tokens")
        )

        def slice_segment(block: Column) -> Column:
            start, end = self._overlap(block, self._recipe.block_tokens)
            segment_text = array_join(
                F.slice("tokens", start - col("start") + 1, end - start), " "
            )
            return struct(
                block.alias("block"),
                start.alias("first"),
                end.alias("end"),
                segment_text.alias("run"),
            )

        segments = tokenized_docs.filter(col("size") > 0).select(
            "doc_id",
            "origin",
            "start",
            "size",
            inline(transform(self._block_range(), slice_segment)),
        )
        remaining_tokens = (
            col("block") * self._recipe.block_tokens + col("n_tokens") - col("first")
        )
        truncated_text = array_join(
            F.slice(split("run", " "), 1, remaining_tokens), " "
        )
        segment_text = when(
            remaining_tokens < col("end") - col("first"), truncated_text
        ).otherwise(col("run"))
        segment = struct("start", "size", "doc_id", segment_text.alias("run"))
        return (
            segments.join(self._draws, ["origin", "block"])
            .filter(remaining_tokens > 0)
            .groupBy("origin", "block", "shard", "slot")
            .agg(sort_array(collect_list(segment)).alias("pieces"))
        )

    def _block_range(self) -> Column:
        block_size = self._recipe.block_tokens
        return expr(
            f"sequence(start div {block_size}, (start + size - 1) div {block_size})"
        )

    def _overlap(self, block: Column, n_tokens: Column | int) -> tuple[Column, Column]:
        """Return the source token range where a document overlaps a block's first ``n_tokens``."""
        block_start = block * self._recipe.block_tokens
        end = least(col("start") + col("size"), block_start + n_tokens)
        return greatest(col("start"), block_start), end

    def _pieces(self) -> DataFrame:
        """Return a row per draw of a document segment, with its ``first`` offset and ``length``."""
        start, end = self._overlap(col("block"), col("n_tokens"))
        return (
            self._packed.filter(col("size") > 0)
            .withColumn("block", explode(self._block_range()))
            .join(self._draws, ["origin", "block"])
            .withColumns({"first": start, "length": end - start})
            .filter(col("length") > 0)
        )


def _prefix_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: RunningAggregates,
) -> DataFrame:
    """Compute exclusive prefix sums from 0, using one window for small inputs and slices otherwise."""
    df = materialize(df)
    prefix_sum_fn = (
        preceding_totals if df.count() <= HEAVY_ROWS else spread_preceding_totals
    )
    return prefix_sum_fn(df, keys, order_by, aggregates).fillna(0, list(aggregates))
