"""Backfill job: merge late-arriving or resent files into months that are already cleaned."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.concurrency import run_concurrently
from cardsift.functions import utc
from cardsift.functions.filenames import file_month
from cardsift.jobs.late_files import run_late_files
from cardsift.jobs.rules import CleaningRules
from cardsift.operators.impute import impute_from_history
from cardsift.operators.prepare import (
    repair_timestamps,
    prepare_training_rows,
    with_month_partition,
)
from cardsift.operators.statistics import Statistics
from cardsift.sources.manifests import make_load_name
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


def find_late_months(history: DataFrame, arrivals: DataFrame) -> list[str]:
    """Return the ``yyyy-MM`` months that have a ``source_file`` in both inputs (at most 1,200)."""

    def get_file_months(df: DataFrame) -> DataFrame:
        return df.select("source_file").distinct().select(file_month().alias("month"))

    common_months = (
        get_file_months(history).intersect(get_file_months(arrivals)).collect()
    )
    return sorted(row.month for row in common_months if row.month)


def _with_tx_month(raw_df: DataFrame, rules: CleaningRules) -> DataFrame:
    repaired_df = repair_timestamps(raw_df, rules.full_carry, into="tx_month")
    return repaired_df.withColumn("tx_month", utc.month_label("tx_month"))


@scratch_scope()
def rebuild_months(
    months: Sequence[str],
    history: DataFrame,
    arrivals: DataFrame,
    store: PartitionedStore,
    statistics_path: str,
    set_aside_path: str,
) -> DataFrame:
    """Rebuild the partitions for the given ``yyyy-MM`` months and return their new contents.

    ``history`` contains the raw rows from the training run and ``arrivals`` those received since.
    Both must include ``source_file``. The months are rebuilt from the history and their late files
    using the training run's rules, so resent rows are deduplicated. Rows in those files that belong
    to other months are quarantined in ``set_aside_path``.

    Other partitions and rows from monthly loads are not modified. The operation is idempotent.
    """
    spark = history.sparkSession
    rules = CleaningRules.load(spark, statistics_path)
    late_df = _with_tx_month(arrivals.filter(file_month().isin(*months)), rules)
    in_target_months = col("tx_month").isin(*months)
    partitions = [month.replace("-0", "-") for month in months]

    def rebuild() -> None:
        combined_df = (
            _with_tx_month(history, rules).unionByName(late_df).filter(in_target_months)
        )
        prepared_df = materialize(
            repair_timestamps(prepare_training_rows(combined_df), rules.full_carry)
        )
        imputed_df = impute_from_history(
            prepared_df, Statistics.load(spark, statistics_path)
        )
        store.rebuild_partitions(with_month_partition(imputed_df), partitions)

    if months:
        run_concurrently(
            spark,
            rebuild,
            lambda: save_table(late_df.filter(~in_target_months), set_aside_path),
        )
    return store.read().filter(col("month_year").isin(partitions))


def run_backfill(
    spark: SparkSession,
    raw_path: str,
    output_path: str,
    statistics_path: str,
    set_aside_path: str,
    layout: RawLayout = DEFAULT_LAYOUT,
) -> list[str]:
    """Merge all late files under ``raw_path`` into the store and return their names.

    A file is late if it has not been loaded but another file for the same month has. Months written
    by the training job are rebuilt using its rules. For months written by the monthly job, new rows
    are appended by ``run_late_files``. The saved statistics are not modified.
    """
    store = PartitionedStore(spark, output_path)
    store.finish_loads()
    training_files_df = store.full_load_files()
    new_files_df = store.unseen_files(list_deliveries(spark, raw_path, layout))
    late_files = []
    if months := find_late_months(training_files_df, new_files_df):
        log.info("rebuilding months %s", months)
        late_files = collect_file_names(new_files_df.filter(file_month().isin(months)))
        schema = CleaningRules.load(spark, statistics_path).raw_schema
        rebuild_months(
            months,
            read_csv(
                spark,
                raw_path,
                collect_file_names(training_files_df),
                schema=schema,
                layout=layout,
            ),
            read_csv(spark, raw_path, late_files, schema=schema, layout=layout),
            store,
            statistics_path,
            f"{set_aside_path}/load={make_load_name(late_files)}",
        )
        store.record_full_load(late_files)
    return late_files + run_late_files(
        spark, raw_path, output_path, statistics_path, layout
    )
