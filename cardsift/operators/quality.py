"""Data quality reports on raw rows: what cleaning would drop or repair, and feed inconsistencies.

Every report takes raw string rows with a ``source_file`` column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    expr,
    isnotnull,
    lit,
    unix_seconds,
    when,
)

from cardsift.functions import utc
from cardsift.functions.casts import parse_field
from cardsift.functions.filenames import file_month, month_index
from cardsift.functions.validity import (
    IMPUTED_FIELD_VALIDATORS,
    is_valid_amount,
    is_valid_terminal,
)
from cardsift.operators.prepare import (
    RAW_TIME_PARTS,
    cast_fields,
    with_pushdown_barrier,
    repair_timestamps,
    prepare_training_rows,
    with_time_parts,
)
from cardsift.schema import FIELDS
from cardsift.sources.scratch import materialize

# Reference date for the feed's tx_time_seconds and tx_time_days counters.
COUNTER_EPOCH = "2023-01-01"

_CELL_STATES = ("missing", "unreadable", "invalid", "valid")
# Maps each field required for training to the drop reason when it is null, in order of precedence.
_DROP_REASONS = {
    "tx_datetime": "no_time",
    "customer_id": "no_customer",
    "tx_fraud": "no_label",
    "tx_fraud_scenario": "no_scenario",
}


def _drop_reason(typed_cols: dict[str, Column]) -> Column:
    return coalesce(
        *(
            when(typed_cols[name].isNull(), reason)
            for name, reason in _DROP_REASONS.items()
        )
    )


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that training drops or cannot assign to a month.

    ``reason`` identifies the first missing field, or is ``bad_time`` if the timestamp cannot be
    repaired. ``dropped`` is false for ``bad_time`` rows.
    """
    typed_cols = {name: parse_field(name) for name in _DROP_REASONS}
    reason = coalesce(
        _drop_reason(typed_cols), when(col("repaired").isNull(), "bad_time")
    )
    flagged_df = with_pushdown_barrier(
        repair_timestamps(raw_df, into="repaired"), "reason", reason
    )
    return flagged_df.filter(col("reason").isNotNull()).select(
        *raw_df.columns, "reason", (col("reason") != "bad_time").alias("dropped")
    )


def cleaning_funnel(raw_df: DataFrame) -> DataFrame:
    """Count duplicate, dropped and kept rows per file, including kept rows with invalid values.

    Among duplicates, the row in the first file by name counts as the original.
    """
    deduplicated_df = (
        cast_fields(raw_df)
        .groupBy(*FIELDS)
        .agg(F.min("source_file").alias("source_file"))
    )
    flagged_df = repair_timestamps(deduplicated_df, into="repaired").withColumn(
        "reason", _drop_reason({name: col(name) for name in _DROP_REASONS})
    )
    reason = col("reason")
    is_kept = reason.isNull()
    count_conditions = {
        "n_no_time": reason == "no_time",
        "n_no_customer": reason == "no_customer",
        "n_no_label": reason.isin("no_label", "no_scenario"),
        "n_kept": is_kept,
        "n_bad_time": is_kept & col("repaired").isNull(),
        "n_bad_terminal": is_kept & ~is_valid_terminal(),
        "n_bad_amount": is_kept & ~is_valid_amount(),
    }
    counts_df = flagged_df.groupBy("source_file").agg(
        count("*").alias("n_originals"),
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
    )
    duplicate_count = (col("n_raw") - col("n_originals")).alias("n_copies")
    return (
        raw_df.groupBy("source_file")
        .agg(count("*").alias("n_raw"))
        .join(counts_df, "source_file", "left")
        .fillna(0)
        .select("source_file", "n_raw", duplicate_count, *count_conditions)
    )


def column_profile(raw_df: DataFrame) -> DataFrame:
    """Count missing, unreadable, invalid and valid cells per file and field.

    Rows are first aggregated by their combination of cell states. There are few combinations, so
    the unpivot runs on a small input.
    """
    parsed_cols = {
        f"{name}_value": parse_field(name) for name in FIELDS if name != "tx_datetime"
    }

    def classify_cell(name: str) -> Column:
        """Return the cell's state as an index into ``_CELL_STATES``."""
        is_valid = IMPUTED_FIELD_VALIDATORS.get(name, isnotnull)(f"{name}_value")
        error_state_sql = f"CASE WHEN {name}_value IS NOT NULL THEN 2 WHEN {name} != '' THEN 1 ELSE 0 END"
        return when(is_valid, 3).otherwise(expr(error_state_sql))

    state_counts_df = (
        repair_timestamps(raw_df.withColumns(parsed_cols), into="tx_datetime_value")
        .withColumns({name: classify_cell(name) for name in FIELDS})
        .groupBy("source_file", *FIELDS)
        .count()
    )
    unpivoted_df = state_counts_df.unpivot(
        ["source_file", "count"], list(FIELDS), "column_name", "state"
    )
    agg_exprs = [
        F.sum(when(col("state") == index, col("count")).otherwise(0)).alias(
            f"n_{state}"
        )
        for index, state in enumerate(_CELL_STATES)
    ]
    return unpivoted_df.groupBy("source_file", "column_name").agg(*agg_exprs)


def datetime_profile(raw_df: DataFrame) -> DataFrame:
    """Count rows per file and timestamp repair ``outcome``.

    ``outcome`` is ``missing``, ``unreadable``, ``sound`` (already in range), ``carried`` (overflow
    repaired) or ``lost`` (not repairable). ``n_next_day`` counts rows moved to a later date.
    """
    parsed_df = with_time_parts(raw_df).select(
        "source_file",
        parse_field("tx_datetime").isNull().alias("is_missing"),
        RAW_TIME_PARTS.date().alias("written_date"),
        RAW_TIME_PARTS.is_in_range().alias("is_in_range"),
        utc.to_date(RAW_TIME_PARTS.single_carry()).alias("repaired_date"),
    )
    outcome = (
        when(col("is_missing"), "missing")
        .when(col("written_date").isNull(), "unreadable")
        .when(col("is_in_range"), "sound")
        .when(col("repaired_date").isNotNull(), "carried")
        .otherwise("lost")
    )
    return parsed_df.groupBy("source_file", outcome.alias("outcome")).agg(
        count("*").alias("n_rows"),
        count_if(col("repaired_date") > col("written_date")).alias("n_next_day"),
    )


def _has_multiple_values(name: str) -> Column:
    """Check in constant memory whether a group has multiple distinct values, including null."""
    partly_null_sql = f"count({name}) > 0 AND count({name}) < count(*)"
    return expr(f"{partly_null_sql} OR min({name}) IS DISTINCT FROM max({name})")


def find_id_conflicts(raw_df: DataFrame) -> DataFrame:
    """Find transaction IDs with conflicting training rows and list the fields that differ.

    ``same_after_repair`` flags versions that differ only in how the same instant is represented.
    IDs are counted first, so only rows with a duplicate ID are cast and compared.
    """
    compared_fields = [name for name in FIELDS if name != "transaction_id"]
    differing_fields = concat_ws(
        ",", *(when(_has_multiple_values(name), name) for name in compared_fields)
    )
    same_after_repair = (differing_fields == "tx_datetime") & ~_has_multiple_values(
        "repaired"
    )
    keyed_df = with_pushdown_barrier(raw_df, "id", parse_field("transaction_id"))
    duplicate_ids_df = materialize(
        keyed_df.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    versions_df = prepare_training_rows(
        keyed_df.join(duplicate_ids_df, "id", "left_semi")
    )
    return (
        repair_timestamps(versions_df, into="repaired")
        .groupBy("transaction_id")
        .agg(
            count("*").alias("n_versions"),
            differing_fields.alias("differing_fields"),
            same_after_repair.alias("same_after_repair"),
        )
        .filter(col("n_versions") > 1)
    )


def find_counter_mismatches(raw_df: DataFrame, epoch: str = COUNTER_EPOCH) -> DataFrame:
    """Find rows whose second or day counter differs from the repaired timestamp, with offsets."""
    epoch_date = lit(epoch).cast("date")
    expected_seconds = unix_seconds("tx_datetime") - unix_seconds(
        utc.start_of_day(epoch_date)
    )
    expected_days = datediff(utc.to_date("tx_datetime"), epoch_date).cast("long")
    offsets_df = repair_timestamps(cast_fields(raw_df)).select(
        "source_file",
        "transaction_id",
        "tx_datetime",
        (col("tx_time_seconds") - expected_seconds).alias("seconds_off"),
        (col("tx_time_days") - expected_days).alias("days_off"),
    )
    return offsets_df.filter((col("seconds_off") != 0) | (col("days_off") != 0))


def month_spillover(raw_df: DataFrame) -> DataFrame:
    """Count rows per file and transaction month, with how many months later the file is dated."""
    return (
        repair_timestamps(raw_df, into="repaired")
        .groupBy("source_file", utc.month_label("repaired").alias("tx_month"))
        .agg(count("*").alias("n_rows"))
        .withColumn("file_month", file_month())
        .withColumn("months_late", month_index("file_month") - month_index("tx_month"))
        .select("source_file", "tx_month", "file_month", "months_late", "n_rows")
    )
