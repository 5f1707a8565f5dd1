"""The upload job: validate external CSV files line by line and load them into the cleaned store."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.monthly import clean_batch
from cardsift.operators.statistics import Statistics
from cardsift.operators.uploads import parse_uploads
from cardsift.schema import FIELDS
from cardsift.sources.manifests import make_load_name
from cardsift.sources.raw_files import (
    DEFAULT_LAYOUT,
    RawLayout,
    collect_file_names,
    list_deliveries,
    read_lines_and_headers,
)
from cardsift.sources.scratch import save_table, scratch_scope
from cardsift.sources.store import PartitionedStore

log = logging.getLogger(__name__)

_ORIGIN = "upload"


def ingest_uploads(
    spark: SparkSession,
    upload_path: str,
    file_names: Sequence[str],
    quarantine_path: str,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Read the named CSV files under ``upload_path`` as ``file_path`` and the nine string fields.

    Malformed lines and files with an invalid header are excluded from the result. They are written
    with their rejection reason to a per-load partition under ``quarantine_path``.
    """
    parsed = parse_uploads(
        *read_lines_and_headers(spark, upload_path, file_names, layout)
    )
    save_table(parsed.rejected, f"{quarantine_path}/load={make_load_name(file_names)}")
    return parsed.rows


@scratch_scope()
def run_uploads(
    spark: SparkSession,
    upload_path: str,
    output_path: str,
    statistics_path: str,
    quarantine_path: str,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> list[str]:
    """Clean new uploads as one batch, append them to the store, and return their file names.

    Values are imputed as in the monthly job. Quarantined data does not affect any statistics, and
    reruns leave the store unchanged.
    """
    store = PartitionedStore(spark, output_path)
    store.finish_loads()
    file_names = collect_file_names(
        store.unseen_files(list_deliveries(spark, upload_path, layout), _ORIGIN)
    )
    log.info("%d new uploads in %s", len(file_names), upload_path)
    if file_names:
        raw = ingest_uploads(spark, upload_path, file_names, quarantine_path, layout)
        cleaned = clean_batch(
            raw.select(*FIELDS), Statistics.load(spark, statistics_path)
        )
        store.append_files(cleaned, file_names, _ORIGIN)
    return file_names
