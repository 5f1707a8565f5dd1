"""Tests for the partitioned store, keyed tables and scratch directories."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrame

from cardsift.concurrency import run_concurrently
from cardsift.jobs.labels import LabelStore
from cardsift.jobs.latest_versions import LatestVersionStore
from cardsift.jobs.running_statistics import AmountSummaries, CustomerAggregates
from cardsift.plans import cleaning_sql, features_sql
from cardsift.plans.inputs import read_all_raw_rows
from cardsift.sources.filesystem import Folder
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import (
    materialize,
    create_scratch_folder,
    get_scratch_root,
    scratch_scope,
)
from cardsift.sources.store import PartitionedStore
from cardsift.sources.tables import read_table
from tests.builders import get_file_mtimes, make_df, raw_row, table
from tests.compare import assert_matches_sql, assert_rows_equal

ROWS_SCHEMA = "number int, month_year string"
COUNTS_SCHEMA = "key int, total bigint, latest int"


@pytest.fixture
def store(spark, tmp_path) -> PartitionedStore:
    store = PartitionedStore(spark, str(tmp_path / "store"))
    store.replace(make_df(spark, ROWS_SCHEMA, [(1, "2023-1"), (2, "2023-2")]))
    return store


@pytest.fixture
def failing(spark) -> DataFrame:
    """Return a DataFrame that raises an error when written."""
    return spark.range(1).selectExpr(
        "int(raise_error('lost')) AS number", "'2023-2' AS month_year"
    )


def test_append_files_is_idempotent_and_preserves_existing_rows(spark, store):
    for _ in range(2):
        store.append_files(
            make_df(spark, ROWS_SCHEMA, [(3, "2023-2"), (4, None)]), ["march.csv"]
        )
    assert_rows_equal(
        store.read(ROWS_SCHEMA),
        [(1, "2023-1"), (2, "2023-2"), (3, "2023-2"), (4, None)],
    )
    assert_rows_equal(store.source_files(), [("march.csv",)])


def test_failed_append_leaves_store_unchanged(store, failing):
    with pytest.raises(Exception, match="lost"):
        store.append_files(failing, ["march.csv"])
    store.finish_loads()
    assert store.read(ROWS_SCHEMA).count() == 2
    assert store.source_files().isEmpty()


def test_partition_rebuild_preserves_appended_rows_after_failure(spark, store, failing):
    store.append(make_df(spark, ROWS_SCHEMA, [(3, "2023-2")]), "a-part-b")
    with pytest.raises(Exception, match="lost"):
        store.rebuild_partitions(failing, ["2023-2"])
    store.rebuild_partitions(make_df(spark, ROWS_SCHEMA, [(20, "2023-2")]), ["2023-2"])
    assert_rows_equal(
        store.read(ROWS_SCHEMA), [(1, "2023-1"), (20, "2023-2"), (3, "2023-2")]
    )


def test_replace_clears_all_partitions_and_load_history(spark, store, configure):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.append_files(make_df(spark, ROWS_SCHEMA, [(3, "2023-3")]), ["march.csv"])
    store.replace(make_df(spark, ROWS_SCHEMA, [(9, "2023-9")]))
    assert_rows_equal(store.read(ROWS_SCHEMA), [(9, "2023-9")])
    assert store.source_files().isEmpty()


def test_replace_rejects_non_store_directory(spark, tmp_path):
    (tmp_path / "2023-01.csv").touch()
    with pytest.raises(ValueError, match="not a store"):
        PartitionedStore(spark, str(tmp_path)).replace(make_df(spark, ROWS_SCHEMA, []))
    assert (tmp_path / "2023-01.csv").exists()


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_append_rejects_path_unsafe_batch_names(spark, tmp_path, name):
    with pytest.raises(ValueError, match="batch name"):
        PartitionedStore(spark, str(tmp_path)).append(
            make_df(spark, ROWS_SCHEMA, []), name
        )


def test_keyed_table_upsert_is_idempotent_across_compactions(spark, tmp_path):
    counts = KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, ["key"], summed=["total"], combine_every=2
    )
    assert_rows_equal(counts.read(), [])
    for batch_id in (0, 1, 2, 0, 3, 4, 4):
        counts.upsert(
            make_df(spark, COUNTS_SCHEMA, [(batch_id % 2, 1, batch_id), (None, 10, 0)]),
            str(batch_id),
        )
    assert_rows_equal(counts.read(), [(0, 3, 4), (1, 2, 3), (None, 50, 0)])
    active_dirs = {Path(file).parent.name for file in counts.read().inputFiles()}
    assert len(active_dirs) == 2
    superseded_dirs = {Path(path).name for path in counts.superseded()}
    assert (
        superseded_dirs == {path.name for path in tmp_path.glob("[0-9]*")} - active_dirs
    )


def test_keyed_table_directory_listing_stays_bounded(spark, tmp_path, monkeypatch):
    counts = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], summed=["total"])
    df = make_df(spark, COUNTS_SCHEMA, [(1, 1, 1)]).coalesce(1)
    listings = []
    original_glob = Folder.glob

    def spy_glob(folder: Folder, pattern: str) -> list[str]:
        listings.append(original_glob(folder, pattern))
        return listings[-1]

    monkeypatch.setattr(Folder, "glob", spy_glob)
    for batch_id in [*range(100), 0, 99]:
        counts.upsert(df, str(batch_id))
    assert_rows_equal(counts.read(), [(1, 100, 1)])
    assert max(map(len, listings)) < 25


def test_upsert_with_summed_columns_requires_batch_name(spark, tmp_path):
    counts = KeyedTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], summed=["total"])
    with pytest.raises(ValueError, match="needs a name"):
        counts.upsert(make_df(spark, COUNTS_SCHEMA, []))


def test_label_store_handles_out_of_order_and_duplicate_reports(
    spark, odd_dir, tmp_path
):
    reports_df = read_table(spark, odd_dir, "feedback_reports")
    label_store = LabelStore(spark, str(tmp_path))
    label_store.add_reports(reports_df.filter("feedback_id >= 80"))
    label_store.add_transactions(read_table(spark, odd_dir, "tx_online"))
    label_store.add_reports(reports_df.filter("feedback_id < 120"))
    assert_matches_sql(label_store.read(), features_sql.CORRECTED_LABELS, odd_dir)


def test_latest_versions_are_independent_of_merge_order(spark, odd_dir, tmp_path):
    version_store = LatestVersionStore(
        spark, f"{tmp_path}/table", f"{tmp_path}/without_id"
    )
    for table_name in ("tx_arrivals", "tx_history", "tx_arrivals"):
        version_store.merge(read_table(spark, odd_dir, table_name), table_name)
    assert_matches_sql(version_store.read(), cleaning_sql.LATEST_VERSIONS, odd_dir)
    n_input = read_all_raw_rows(spark, odd_dir).count()
    n_quarantined = spark.read.parquet(f"{tmp_path}/without_id").count()
    assert_rows_equal(
        version_store.read().groupBy().sum("n_rows"), [(n_input - n_quarantined,)]
    )


def test_customer_aggregates_count_each_file_once_and_include_late_files(
    spark, tmp_path
):
    first_batch = [
        raw_row(1, tx_amount=2),
        raw_row(2, tx_amount=0, source_file="undated.csv"),
    ]
    second_batch = [
        raw_row(3, tx_amount=4, terminal_id=6, source_file="2023-02.csv"),
        raw_row(4, tx_amount=9, source_file="2023-01_late.csv"),
    ]
    aggregates = CustomerAggregates(spark, str(tmp_path))
    for rows in (first_batch, first_batch + second_batch, second_batch):
        aggregates.merge_by_file_month(table(spark, "tx_arrivals", rows))
    assert_rows_equal(aggregates.read(), [(1, 4, 5.0, 5)])


def test_late_file_is_added_to_monthly_summary_once(spark, tmp_path):
    summaries = AmountSummaries(spark, str(tmp_path))

    def save_summaries(amount_by_file: dict[str, int]) -> None:
        rows = [
            raw_row(tx_amount=amount, source_file=name)
            for name, amount in amount_by_file.items()
        ]
        summaries.save(table(spark, "tx_arrivals", rows))

    save_summaries({"2023-01.csv": 99, "2023-02.csv": 5})
    save_summaries({"2023-01.csv": 99, "2023-01_late.csv": 1, "undated.csv": 7})
    mtimes_before = get_file_mtimes(tmp_path)
    save_summaries({"2023-01_late.csv": 1})
    assert get_file_mtimes(tmp_path) == mtimes_before
    expected = [("2023-01", 2, 50.0, 1.0), ("2023-02", 3, 35.0, 5.0)]
    assert_rows_equal(summaries.running_statistics(), expected)


def test_scratch_scope_deletes_only_directories_created_inside_it(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_paths = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Folder(spark, path).exists() for path in scoped_paths)
    assert not any(Folder(spark, path).exists() for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_scratch_root_is_session_checkpoint_directory(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert get_scratch_root(spark) == checkpoint_dir
    assert Path(urlparse(create_scratch_folder(spark)).path).parent == Path(
        urlparse(checkpoint_dir).path
    )
