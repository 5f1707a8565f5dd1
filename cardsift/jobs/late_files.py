"""Late-file job: append late-arriving files to loaded months, deduplicating resent rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StringType

from cardsift.functions import utc
from cardsift.functions.filenames import file_month
from cardsift.jobs.rules import CleaningRules
from cardsift.operators.impute import Batch
from cardsift.operators.prepare import (
    REQUIRED_FOR_TRAINING,
    cast_fields,
    repair_timestamps,
    with_month_partition,
)
from cardsift.operators.statistics import Statistics
from cardsift.schema import FIELDS, TYPED_SCHEMA, with_fields
from cardsift.sources.raw_files import (
    DEFAULT_LAYOUT,
    RawLayout,
    collect_file_names,
    list_deliveries,
    read_csv,
)
from cardsift.sources.scratch import materialize, scratch_scope
from cardsift.sources.store import NULL_PARTITION, PartitionedStore

log = logging.getLogger(__name__)

# Holds the store's rows as ingested, before repair and imputation, with the same partitioning.
_INGESTED_FOLDER = "_as_sent"
_INGESTED_SCHEMA = with_fields(TYPED_SCHEMA, month_year=StringType())


def _to_ingested_rows(typed_df: DataFrame) -> DataFrame:
    repaired_df = repair_timestamps(typed_df, into="time")
    return repaired_df.select(*FIELDS, utc.month_partition("time").alias("month_year"))


def _load_ingested_rows(
    spark: SparkSession,
    raw_path: str,
    store: PartitionedStore,
    rules: CleaningRules,
    layout: RawLayout,
) -> DataFrame:
    """Return the rows ingested from the store's raw files, parsing and caching any uncached files."""
    ingested_store = PartitionedStore(spark, f"{store.path}/{_INGESTED_FOLDER}")
    ingested_store.finish_loads()
    if missing_files := set(
        collect_file_names(store.source_files().subtract(ingested_store.source_files()))
    ):
        training_files = missing_files.intersection(
            collect_file_names(store.full_load_files())
        )
        history_df, incremental_df = (
            cast_fields(read_csv(spark, raw_path, sorted(file_names), layout=layout))
            for file_names in (training_files, missing_files - training_files)
        )
        required_cols = [
            name for name in REQUIRED_FOR_TRAINING if name in rules.raw_schema.names
        ]
        ingested_store.append_files(
            _to_ingested_rows(
                history_df.dropna(subset=required_cols).union(incremental_df)
            ),
            sorted(missing_files),
        )
    return ingested_store.read(_INGESTED_SCHEMA)


def _find_new_rows(late_df: DataFrame, ingested_df: DataFrame) -> DataFrame:
    """Return the distinct typed rows of ``late_df`` not in ``ingested_df``, using null-safe equality.

    Only partitions that the late rows belong to are read. A semi join first reduces them to matching
    rows, which avoids shuffling them as long as the late rows are small enough to broadcast.
    """
    candidates_df = materialize(_to_ingested_rows(late_df).distinct())
    partition = coalesce("month_year", lit(NULL_PARTITION))
    affected_partitions = [
        value for (value,) in candidates_df.select(partition).distinct().collect()
    ]
    join_key = struct(*FIELDS).alias("row")
    candidates_df, existing_df = candidates_df.select(join_key), ingested_df.filter(
        partition.isin(affected_partitions)
    ).select(join_key)
    duplicates_df = existing_df.join(candidates_df, "row", "left_semi").distinct()
    return candidates_df.join(duplicates_df, "row", "left_anti").select("row.*")


@scratch_scope()
def run_late_files(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    statistics_path: str,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> list[str]:
    """Append new files under ``raw_path`` whose month is already loaded, and return their names.

    A row is a duplicate if all nine typed fields match a previously ingested row, so a row with a
    corrected amount counts as new. New rows are deduplicated and cleaned as a single batch, as in
    the monthly job. Existing rows and the saved statistics are never modified, and the job is
    idempotent, even after an interrupted run.

    Previously loaded raw files are cached by the next run that finds a late file, so they must be
    retained until then.
    """
    store = PartitionedStore(spark, output_path)
    store.finish_loads()
    loaded_months_df = store.source_files().select(file_month().alias("month"))
    new_files_df = store.unseen_files(list_deliveries(spark, raw_path, layout))
    late_files = collect_file_names(
        new_files_df.join(loaded_months_df, file_month() == col("month"), "left_semi")
    )
    log.info("%d late raw files in %s", len(late_files), raw_path)
    if late_files:
        rules = CleaningRules.load(spark, statistics_path)
        late_df = cast_fields(read_csv(spark, raw_path, late_files, layout=layout))
        new_rows_df = _find_new_rows(
            late_df, _load_ingested_rows(spark, raw_path, store, rules, layout)
        )
        imputed_df = Batch.of_typed(new_rows_df).filled(
            Statistics.load(spark, statistics_path)
        )
        store.append_files(with_month_partition(imputed_df), late_files)
    return late_files
