"""The monthly job: clean the raw files of unprocessed months and append them to the store."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr

from cardsift.functions.filenames import file_month
from cardsift.operators.discovery import (
    CLEANED_PREFIX,
    RAW_PREFIX,
    find_unprocessed_files,
)
from cardsift.operators.impute import Batch
from cardsift.operators.prepare import with_month_partition
from cardsift.operators.statistics import Statistics
from cardsift.schema import FIELDS
from cardsift.sources.raw_files import (
    DEFAULT_LAYOUT,
    RawLayout,
    collect_file_names,
    list_deliveries,
    list_files,
    read_csv,
)
from cardsift.sources.scratch import scratch_scope
from cardsift.sources.store import PartitionedStore, is_appended_file
from cardsift.sources.tables import create_local_table

log = logging.getLogger(__name__)


def clean_batch(
    raw: DataFrame, history: Statistics, by: Sequence[str] = ()
) -> DataFrame:
    """Clean new raw rows for the store, imputing from batch statistics first, then ``history``.

    If ``by`` is given, such as ``["source_file"]``, each group is cleaned as a separate batch.
    """
    return with_month_partition(Batch.prepare(raw, by).filled(history))


def _add_key_prefix(prefix: str, listing: DataFrame) -> DataFrame:
    return listing.withColumn("object_key", concat(lit(prefix), "object_key"))


def _list_current_files(
    spark: SparkSession, raw_path: str, store: PartitionedStore, layout: RawLayout
) -> DataFrame:
    listing = _add_key_prefix(RAW_PREFIX, list_deliveries(spark, raw_path, layout))
    if store.knows_all_sources() or not store.exists():
        return listing
    return listing.unionByName(
        _add_key_prefix(CLEANED_PREFIX, list_files(spark, store.path))
    )


def _raw_file_name() -> Column:
    return substr("object_key", lit(len(RAW_PREFIX) + 1))


def find_pending_files(listing: DataFrame, store: PartitionedStore) -> list[str]:
    """Return the names of the raw files that the next run must load.

    An existing partition does not prove that its month was processed, since late-arriving rows and
    hour rollover put rows into other months. A month counts as processed once the store has
    recorded a source file for it. Partitions are checked only for output with no recorded source.
    """
    is_raw = col("object_key").startswith(RAW_PREFIX)
    is_untracked = lit(not store.knows_all_sources()) & ~is_appended_file("object_key")
    candidates = find_unprocessed_files(listing.filter(is_raw | is_untracked)).select(
        _raw_file_name().alias("source_file"), "file_month"
    )
    processed_months = store.source_files().select(file_month().alias("file_month"))
    return collect_file_names(
        candidates.join(processed_months, "file_month", "left_anti")
    )


def _find_untracked_files(
    listing: DataFrame, store: PartitionedStore
) -> list[tuple[str, str | None]]:
    """Return the name and month, if any, of each raw file that the store has not recorded."""
    raw_listing = listing.filter(col("object_key").startswith(RAW_PREFIX))
    untracked_files = store.unseen_files(
        raw_listing.select(_raw_file_name().alias("object_key"))
    )
    return untracked_files.select("source_file", file_month()).collect()


def _filter_pending_files(
    file_names: Sequence[str], listing: DataFrame, store: PartitionedStore
) -> list[str]:
    """Return the pending subset of ``file_names``. Reads ``listing`` only for untracked output."""
    if not file_names:
        return []
    key_rows = ({"object_key": RAW_PREFIX + name} for name in file_names)
    files = create_local_table(listing.sparkSession, key_rows, "object_key string")
    if not store.knows_all_sources():
        cleaned_listing = listing.filter(col("object_key").startswith(CLEANED_PREFIX))
        files = files.unionByName(cleaned_listing.select("object_key"))
    return find_pending_files(files, store)


@scratch_scope()
def load_due_files(
    raw_path: str,
    store: PartitionedStore,
    history: Statistics,
    *,
    listing: DataFrame | None = None,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> list[str]:
    """Append the pending files to ``store`` as one batch and return their names.

    Any interrupted load is completed first. ``listing`` is an optional object store inventory to
    use instead of listing the directories.
    """
    spark = history.customers.sparkSession
    store.finish_loads()
    if listing is None:
        listing = _list_current_files(spark, raw_path, store, layout)
    untracked_files = _find_untracked_files(listing, store)
    pending_files = _filter_pending_files(
        [name for name, month in untracked_files if month], listing, store
    )
    log.info("%d new raw files in %s", len(pending_files), raw_path)
    month_by_file = dict(untracked_files)
    for name in sorted(month_by_file.keys() - pending_files):
        if month_by_file[name]:
            log.warning(
                "%s is left to the backfill job, as %s is cleaned",
                name,
                month_by_file[name],
            )
        else:
            log.warning("%s is skipped, as its name gives no month", name)
    if pending_files:
        raw = read_csv(spark, raw_path, pending_files, layout=layout).select(*FIELDS)
        store.append_files(clean_batch(raw, history), pending_files)
    return pending_files


def run_monthly(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    statistics_path: str,
    *,
    listing: DataFrame | None = None,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> list[str]:
    """Load the new raw files under ``raw_path`` into the store and return their names.

    Existing rows and saved statistics are not modified, and nothing is written if there are no new
    files. A run can be interrupted at any point and restarted: each file is loaded exactly once.
    A warning is logged for every skipped file.
    """
    return load_due_files(
        raw_path,
        PartitionedStore(spark, output_path),
        Statistics.load(spark, statistics_path),
        listing=listing,
        layout=layout,
    )
