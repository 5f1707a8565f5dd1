"""Helpers for joining decisions computed on narrow rows back to the full document rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, struct, xxhash64

from cardsift.operators.skew import HEAVY_ROWS, apply_by_group_size
from cardsift.sources.filesystem import Folder
from cardsift.sources.scratch import materialize, save_table, create_scratch_folder

# Session config key for the broadcast row limit, and its default (about 50 MB of narrow rows).
BROADCAST_ROWS_SETTING = "spark.cardsift.llm.broadcastRows"
BROADCAST_ROWS = 1_000_000
# Tables whose Parquet size exceeds this are never broadcast, regardless of row count.
_BROADCAST_BYTES = 32 << 20


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table, with a broadcast hint if it is within the size limits.

    Larger tables use a shuffle join. Both sides are then plain scans, which lets adaptive query
    execution split skewed keys.
    """
    spark = df.sparkSession
    folder = Folder(spark, create_scratch_folder(spark))
    lookup_df = save_table(df, f"{folder.path}/rows")
    max_rows = int(spark.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))
    is_small = folder.size() <= _BROADCAST_BYTES and lookup_df.count() <= max_rows
    return broadcast(lookup_df) if is_small else lookup_df


def filter_by_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Filter ``docs`` with a null-safe ``left_semi`` or ``left_anti`` join on ``doc_id``."""
    ids_df = ids.select("doc_id").alias("listed")
    return docs.alias("docs").join(
        ids_df, F.col("docs.doc_id").eqNullSafe(F.col("listed.doc_id")), how
    )


def row_key(docs: DataFrame) -> Column:
    """Build a join key from ``doc_id`` and a row hash, to distinguish rows that share an id."""
    cols = [F.col("`" + name.replace("`", "``") + "`") for name in docs.columns]
    hash_inputs = [part for col in cols for part in (col.isNull(), col.cast("string"))]
    # Make the fields nullable to match a stored key; otherwise the join needs a cast and a shuffle.
    return struct("doc_id", xxhash64(*hash_inputs)).cast(
        "struct<doc_id: long, content: long>"
    )


def with_rows(decisions: DataFrame, docs: DataFrame, *columns: str) -> DataFrame:
    """Join each decision to one row of ``docs`` on ``row_key``, adding the decision's ``columns``.

    These replace document columns of the same name. The text is shuffled once, after exact
    duplicate rows are dropped. For skewed keys, the document row is sent to its decisions instead.
    """
    keyed_docs = docs.select(row_key(docs).alias("row_key"), struct("*").alias("row"))

    def join_regular_keys(decisions_df: DataFrame) -> DataFrame:
        return decisions_df.join(keyed_docs.dropDuplicates(["row_key"]), "row_key")

    def join_skewed_keys(decisions_df: DataFrame) -> DataFrame:
        matched_docs = keyed_docs.join(
            prepare_lookup(decisions_df.select("row_key").distinct()), "row_key"
        )
        return decisions_df.join(
            materialize(matched_docs.dropDuplicates(["row_key"])), "row_key"
        )

    joined_df = apply_by_group_size(
        materialize(decisions),
        ["row_key"],
        join_regular_keys,
        join_skewed_keys,
        HEAVY_ROWS,
    )
    replaced_columns = {name.lower() for name in columns}
    doc_columns = [
        name for name in docs.columns if name.lower() not in replaced_columns
    ]
    return joined_df.select(
        *(F.col("row")[name].alias(name) for name in doc_columns), *columns
    )
