"""The training job: clean the full history and save the statistics that later runs impute from."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from cardsift.functions.validity import terminal_or_null
from cardsift.jobs.rules import STANDARD_RULES, CleaningRules
from cardsift.operators.impute import impute_from_history
from cardsift.operators.prepare import (
    repair_timestamps,
    prepare_training_rows,
    with_month_partition,
)
from cardsift.operators.statistics import SUMMARIZED_FIELDS, Statistics
from cardsift.sources.raw_files import (
    DEFAULT_LAYOUT,
    RawLayout,
    collect_file_names,
    list_deliveries,
    read_csv,
)
from cardsift.sources.scratch import materialize, save_table, scratch_scope
from cardsift.sources.store import PartitionedStore

log = logging.getLogger(__name__)


def prepare_statistics_input(raw: DataFrame) -> DataFrame:
    """Materialize the three columns of the training rows needed to compute statistics."""
    return materialize(prepare_training_rows(raw).select(*SUMMARIZED_FIELDS))


@scratch_scope()
def save_training_statistics(raw: DataFrame, statistics_path: str) -> Statistics:
    """Refresh the saved statistics from raw history without rewriting the cleaned store."""
    return Statistics.build(prepare_statistics_input(raw), statistics_path)


def _prepare(
    raw: DataFrame, rules: CleaningRules, quarantine_path: str | None
) -> DataFrame:
    """Parse, deduplicate and repair timestamps once, materializing the result for later steps."""
    training_df = prepare_training_rows(raw)
    if quarantine_path is None:
        return materialize(
            repair_timestamps(training_df, rules.full_carry), compression="zstd"
        )
    is_null_timestamp = col("tx_datetime").isNull()
    repaired = repair_timestamps(
        training_df.withColumn("raw_datetime", col("tx_datetime")), rules.full_carry
    )
    repaired = materialize(
        repaired.withColumn(
            "raw_datetime", when(is_null_timestamp, col("raw_datetime"))
        ),
        compression="zstd",
    )
    save_table(repaired.filter(is_null_timestamp).drop("tx_datetime"), quarantine_path)
    return repaired.filter(~is_null_timestamp).drop("raw_datetime")


@scratch_scope()
def clean_history(
    raw: DataFrame,
    output_path: str,
    statistics_path: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Clean raw string rows, overwrite the store with them, and return its contents.

    Drops duplicate and incomplete rows, repairs timestamps, and imputes invalid terminals and
    amounts from statistics of the same rows, which are also saved. The label columns are optional.

    Rows with an unrepairable timestamp are kept in the null month partition. If ``quarantine_path``
    is set, they are written there instead, with the original text, and excluded from statistics.
    """
    store = PartitionedStore(raw.sparkSession, output_path)
    store.check_replaceable()
    prepared = _prepare(raw, rules, quarantine_path)
    statistics_input = prepared
    if rules.ignore_placeholders:
        statistics_input = prepared.withColumn("terminal_id", terminal_or_null())
    statistics = Statistics.build(
        statistics_input, statistics_path, exact=rules.exact_medians
    )
    rules.save(raw.sparkSession, statistics_path)

    cleaned = with_month_partition(impute_from_history(prepared, statistics))
    store.replace(cleaned)
    return store.read(cleaned.schema)


def run_training(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    statistics_path: str,
    *,
    rules: CleaningRules = STANDARD_RULES,
    quarantine_path: str | None = None,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Run ``clean_history`` on all raw CSV files under ``raw_path``.

    The store records the files as loaded, so that the monthly job skips them.
    """
    file_names = collect_file_names(
        list_deliveries(spark, raw_path, layout), "object_key"
    )
    log.info("training on %d raw files from %s", len(file_names), raw_path)
    store = PartitionedStore(spark, output_path)
    if not file_names and store.partitions():
        raise ValueError(f"no raw files below {raw_path}; the store is left as it is")
    raw = read_csv(spark, raw_path, file_names, schema=rules.raw_schema, layout=layout)
    cleaned = clean_history(
        raw, output_path, statistics_path, rules=rules, quarantine_path=quarantine_path
    )
    store.record_full_load(file_names)
    return cleaned
