"""End-to-end tests for the batch jobs, from raw CSV files to the cleaned store."""

import shutil
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.backfill import run_backfill
from cardsift.jobs.late_files import run_late_files
from cardsift.jobs.monthly import run_monthly
from cardsift.jobs.privacy import AnonymizedStore
from cardsift.jobs.rules import STRICT_RULES, CleaningRules
from cardsift.jobs.training import clean_history, run_training
from cardsift.jobs.uploads import ingest_uploads, run_uploads
from cardsift.operators.statistics import Statistics
from cardsift.schema import FIELDS, UNLABELED_FIELDS
from cardsift.sources.filesystem import Folder
from cardsift.sources.raw_files import RawLayout, read_csv
from cardsift.sources.store import PartitionedStore
from tests.builders import CSV_HEADER, get_file_mtimes, make_df, raw_row, write_csv
from tests.compare import assert_rows_equal, collect_tuples
from tests.metering import metered

HISTORY_ROWS = [
    raw_row(1, tx_amount=10),
    raw_row(1, tx_amount="10.00"),
    raw_row(2, tx_amount=30, tx_datetime="2023-01-31 24:10:00"),
    raw_row(3, tx_amount=0, terminal_id=-1, tx_datetime="2023-01-05 23:60:00"),
    raw_row(4, customer_id=None),
]


@dataclass(frozen=True)
class Deployment:
    """Directory layout of a test deployment."""

    spark: SparkSession
    root: Path

    @property
    def paths(self) -> tuple[str, str, str]:
        return f"{self.root}/raw", f"{self.root}/cleaned", f"{self.root}/statistics"

    def land(self, name: str, *rows: dict) -> None:
        write_csv(self.root / "raw" / name, rows)

    def stored(self, *columns: str) -> DataFrame:
        df = PartitionedStore(self.spark, f"{self.root}/cleaned").read()
        return df.select("transaction_id", *columns)


def create_deployment_with_history(spark: SparkSession, root: Path) -> Deployment:
    deployment = Deployment(spark, root)
    deployment.land("2023-01.csv", *HISTORY_ROWS)
    return deployment


@pytest.fixture
def site(spark, tmp_path) -> Deployment:
    return create_deployment_with_history(spark, tmp_path)


@pytest.fixture(scope="module")
def trained_once(spark, tmp_path_factory) -> Deployment:
    deployment = create_deployment_with_history(
        spark, tmp_path_factory.mktemp("trained")
    )
    run_training(spark, *deployment.paths)
    return deployment


@pytest.fixture
def trained(spark, trained_once, tmp_path) -> Deployment:
    return Deployment(spark, shutil.copytree(trained_once.root, tmp_path / "site"))


def test_read_csv_preserves_raw_text(spark, tmp_path):
    row_by_file = {
        "a b+c%41[1].csv": raw_row(1, tx_amount="12,50", tx_datetime=' say "when"\\ '),
        "deep/2023-01.txt": raw_row(None, terminal_id="5\t", tx_fraud=None),
    }
    for name, row in row_by_file.items():
        write_csv(tmp_path / name, [row])
    write_csv(tmp_path / "not asked for.csv", [raw_row()])
    expected = [
        (*(row[field] for field in FIELDS), name) for name, row in row_by_file.items()
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path), list(row_by_file)), expected)


def test_training_writes_month_partitions_and_statistics(spark, trained):
    expected = [
        (1, datetime(2023, 1, 5, 10), 5, 10.0, "2023-1"),
        (2, datetime(2023, 2, 1, 0, 10), 5, 30.0, "2023-2"),
        (3, None, 5, 10.0, None),
    ]
    assert_rows_equal(
        trained.stored("tx_datetime", "terminal_id", "tx_amount", "month_year"),
        expected,
    )
    assert (trained.root / "cleaned" / "month_year=2023-2").is_dir()
    statistics = Statistics.load(spark, f"{trained.root}/statistics")
    assert_rows_equal(statistics.customers, [(1, 20.0, 10.0, 5)])
    assert_rows_equal(statistics.overall, [(5, 20.0, 10.0)])


def test_training_without_raw_files_raises_and_preserves_store(spark, trained):
    (trained.root / "nothing").mkdir()
    with pytest.raises(ValueError, match="no raw files"):
        run_training(spark, f"{trained.root}/nothing", *trained.paths[1:])
    assert trained.stored().count() == 3


def test_training_rejects_raw_folder_as_output_before_writing(spark, site):
    raw_path, _, statistics_path = site.paths
    mtimes_before = get_file_mtimes(site.root)
    with pytest.raises(ValueError, match="not a store"):
        run_training(spark, raw_path, raw_path, statistics_path)
    assert get_file_mtimes(site.root) == mtimes_before


def test_strict_training_repairs_or_quarantines_invalid_timestamps(spark, site):
    invalid_terminal_rows = [
        raw_row(tx_id, customer_id=2, terminal_id=-1) for tx_id in (6, 7, 8)
    ]
    site.land("2023-01b.csv", raw_row(5, tx_datetime="soon"), *invalid_terminal_rows)
    run_training(
        spark,
        *site.paths,
        rules=STRICT_RULES,
        quarantine_path=f"{site.root}/quarantine",
    )
    valid_df = site.stored("terminal_id", "tx_datetime").dropna().drop("tx_datetime")
    assert_rows_equal(valid_df, [(tx_id, 5) for tx_id in (1, 2, 3, 6, 7, 8)])
    quarantined_df = spark.read.parquet(f"{site.root}/quarantine")
    assert_rows_equal(
        quarantined_df.select("transaction_id", "raw_datetime"), [(5, "soon")]
    )


def test_training_supports_unlabeled_files(spark, site):
    write_csv(site.root / "raw" / "2023-01.csv", HISTORY_ROWS, UNLABELED_FIELDS)
    cleaned_df = run_training(spark, *site.paths, rules=CleaningRules(labeled=False))
    assert cleaned_df.columns == [*UNLABELED_FIELDS, "month_year"]
    assert cleaned_df.count() == 3


def test_monthly_job_loads_month_with_existing_spillover_partition(spark, trained):
    statistics_mtimes = get_file_mtimes(trained.root / "statistics")
    unlabeled_row = raw_row(
        10, tx_datetime="2023-02-03", tx_fraud=None, terminal_id=-1, tx_amount=7
    )
    trained.land("2023-02_a.csv", unlabeled_row, unlabeled_row)
    trained.land(
        "export_2023-2.txt", raw_row(11, customer_id=None, terminal_id="", tx_amount=0)
    )
    trained.land("notes.txt", raw_row(12))

    assert run_monthly(spark, *trained.paths) == ["2023-02_a.csv", "export_2023-2.txt"]
    added_df = trained.stored("terminal_id", "tx_amount").where("transaction_id >= 10")
    assert_rows_equal(added_df, [(10, 5, 7.0), (10, 5, 7.0), (11, 5, 7.0)])
    assert trained.stored().count() == 6
    assert get_file_mtimes(trained.root / "statistics") == statistics_mtimes

    mtimes_before_rerun = get_file_mtimes(trained.root)
    assert run_monthly(spark, *trained.paths) == []
    assert get_file_mtimes(trained.root) == mtimes_before_rerun


def test_monthly_job_scans_listing_once_per_run(spark, trained):
    trained.land("2023-03.csv", raw_row(10))
    scan_count = spark.sparkContext.accumulator(0)

    def scan_listing(_):
        scan_count.add(1)
        return [("raw/2023-01.csv",), ("raw/2023-03.csv",)]

    listing_df = (
        spark.sparkContext.parallelize([0], 1)
        .flatMap(scan_listing)
        .toDF("object_key string")
    )
    for run_count, expected_files in enumerate([["2023-03.csv"], []], start=1):
        assert run_monthly(spark, *trained.paths, listing=listing_df) == expected_files
        assert scan_count.value == run_count


def test_monthly_job_handles_empty_inventory_and_null_or_duplicate_keys(spark, trained):
    trained.land("2023-03.csv", raw_row(10))
    raw_path, _, statistics_path = trained.paths
    paths = raw_path, f"{trained.root}/new_store", statistics_path
    processed_keys = ["raw/2023-01.csv", "cleaned/month_year=2023-1/part-0.parquet"]
    keys = [
        None,
        "",
        "raw/",
        "raw/notes.txt",
        *processed_keys,
        "raw/2023-03.csv",
        "raw/2023-03.csv",
    ]
    inventory_df = make_df(spark, "object_key string", zip(keys))
    assert run_monthly(spark, *paths, listing=inventory_df.limit(0)) == []
    assert run_monthly(spark, *paths, listing=inventory_df) == ["2023-03.csv"] * 2


def test_monthly_job_warns_about_files_skipped_by_name(spark, trained, caplog):
    skipped_files = [
        "_2023-04.csv",
        "bank/.2023-05.csv",
        "2023-01_late.csv",
        "notes.csv",
    ]
    for tx_id, name in enumerate(
        ["bank/part-00001-2023-03.csv", *skipped_files], start=10
    ):
        trained.land(name, raw_row(tx_id))
    trained.land("_held/2023-06.csv", raw_row(20))
    (trained.root / "raw" / "_SUCCESS").touch()

    assert run_monthly(spark, *trained.paths) == ["bank/part-00001-2023-03.csv"]
    assert_rows_equal(trained.stored(), zip([1, 2, 3, 10]))
    warned_paths = [
        record.args[0] for record in caplog.records if record.levelname == "WARNING"
    ]
    assert sorted(warned_paths) == sorted([*skipped_files, "_held"])


def test_read_csv_groups_part_files_by_folder_only_when_enabled(spark, tmp_path):
    names = ["2023-03/part-00000.csv", "2023-03/part-00001.csv"]
    for name in names:
        write_csv(tmp_path / name, [raw_row()])
    assert_rows_equal(read_csv(spark, str(tmp_path)).select("source_file"), zip(names))
    grouped_df = read_csv(spark, str(tmp_path), layout=RawLayout(part_folders=True))
    assert_rows_equal(grouped_df.select("source_file"), [("2023-03",)] * 2)


def test_late_files_append_new_rows_once_regardless_of_file_name(spark, trained):
    def make_march_row(tx_id: int, **overrides: object) -> dict:
        return raw_row(tx_id, tx_datetime="2023-03-01", tx_fraud=None, **overrides)

    trained.land("2023-03_a.csv", make_march_row(10), make_march_row(11, tx_amount=0))
    run_monthly(spark, *trained.paths)
    resent_rows = [
        make_march_row(10, tx_amount="10.0"),
        make_march_row(11, tx_amount=0),
        HISTORY_ROWS[2],
    ]
    new_rows = [
        make_march_row(11, tx_amount=8),
        make_march_row(12),
        make_march_row(12),
        HISTORY_ROWS[4],
    ]
    trained.land("2023-03_b.csv", *resent_rows, *new_rows)
    trained.land("2023-04_not_late.csv", raw_row(40))
    mtimes_before = get_file_mtimes(trained.root)
    february_mtimes = get_file_mtimes(trained.root / "cleaned" / "month_year=2023-2")

    assert run_late_files(spark, *trained.paths) == ["2023-03_b.csv"]
    trained.land("2023-03_again.csv", *new_rows)
    with metered(spark) as row_counts:
        assert run_late_files(spark, *trained.paths) == ["2023-03_again.csv"]
    assert row_counts["Scan csv"] == len(resent_rows) + 2 * len(new_rows)
    assert run_late_files(spark, *trained.paths) == []
    assert_rows_equal(trained.stored(), zip([1, 2, 3, 4, 10, 11, 11, 12]))
    assert mtimes_before.items() <= get_file_mtimes(trained.root).items()
    assert (
        get_file_mtimes(trained.root / "cleaned" / "month_year=2023-2")
        == february_mtimes
    )


def test_monthly_job_falls_back_to_partitions_without_load_history(spark, site):
    clean_history(read_csv(spark, site.paths[0]), *site.paths[1:])
    site.land("2023-03.csv", raw_row(10, tx_datetime="2023-03-31 24:00"))
    assert run_monthly(spark, *site.paths) == ["2023-03.csv"]
    site.land("2023-04.csv", raw_row(11, tx_datetime="2023-04-02"))
    assert run_monthly(spark, *site.paths) == ["2023-04.csv"]


def test_next_run_completes_interrupted_publish(spark, trained, monkeypatch):
    trained.land("2023-03.csv", raw_row(10, tx_datetime="2023-03-01"), raw_row(11))
    original_move = Folder.move

    def fail_on_march_partition(folder: Folder, name: str, new_name: str) -> None:
        if new_name.startswith("month_year=2023-3"):
            raise OSError("stopped")
        original_move(folder, name, new_name)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_on_march_partition)
        run_monthly(spark, *trained.paths)
    assert_rows_equal(trained.stored(), zip([1, 2, 3, 11]))
    trained.land("2023-04.csv", raw_row(12))
    assert run_monthly(spark, *trained.paths) == ["2023-04.csv"]
    assert_rows_equal(trained.stored(), zip([1, 2, 3, 10, 11, 12]))


def test_backfill_deduplicates_resent_rows_and_preserves_monthly_loads(spark, trained):
    trained.land("2023-03.csv", raw_row(10, tx_fraud=None))
    run_monthly(spark, *trained.paths)
    other_month_row = raw_row(21, tx_datetime="2022-12-31")
    trained.land(
        "2023-01_resent.csv",
        HISTORY_ROWS[0],
        raw_row(20, tx_amount=None),
        other_month_row,
    )
    trained.land("2023-03_late.csv", raw_row(10, tx_fraud=None), raw_row(30))
    february_mtimes = get_file_mtimes(trained.root / "cleaned" / "month_year=2023-2")
    quarantine_path = f"{trained.root}/set_aside"

    late_files = ["2023-01_resent.csv", "2023-03_late.csv"]
    assert run_backfill(spark, *trained.paths, quarantine_path) == late_files
    assert run_backfill(spark, *trained.paths, quarantine_path) == []
    expected_amounts = {1: 10.0, 2: 30.0, 3: 10.0, 10: 10.0, 20: 10.0, 30: 10.0}
    assert_rows_equal(trained.stored("tx_amount"), expected_amounts.items())
    assert_rows_equal(
        spark.read.parquet(quarantine_path).select("transaction_id"), [("21",)]
    )
    assert (
        get_file_mtimes(trained.root / "cleaned" / "month_year=2023-2")
        == february_mtimes
    )


def test_backfill_reuses_cleaning_rules_from_training(spark, site):
    write_csv(site.root / "raw" / "2023-01.csv", HISTORY_ROWS, UNLABELED_FIELDS)
    run_training(
        spark, *site.paths, rules=CleaningRules(full_carry=True, labeled=False)
    )
    write_csv(site.root / "raw" / "2023-01_late.csv", [raw_row(20)], UNLABELED_FIELDS)
    run_backfill(spark, *site.paths, f"{site.root}/set_aside")
    expected = [(1, "2023-1"), (2, "2023-2"), (3, "2023-1"), (20, "2023-1")]
    assert_rows_equal(site.stored("month_year"), expected)


def test_uploads_are_validated_and_loaded_once(spark, trained):
    # The malformed lines and the reordered header are synthetic test data.
    lines_by_file = {
        "ok.csv": [
            CSV_HEADER,
            '10,2024-04-01,1,-1,"2",,,0,0',
            "",
            CSV_HEADER,
            "11,2024-04-01,1",
            '12,"x',
        ],
        "swapped.csv": [",".join(reversed(FIELDS)), "13,2024-04-01,1,9,1"],
    }
    uploads_dir = trained.root / "uploads"
    quarantine_path = f"{trained.root}/quarantine"
    uploads_dir.mkdir()
    for name, lines in lines_by_file.items():
        (uploads_dir / name).write_text("\r\n".join(lines), encoding="utf-8-sig")

    assert run_uploads(
        spark, str(uploads_dir), *trained.paths[1:], quarantine_path
    ) == list(lines_by_file)
    assert (
        run_uploads(spark, str(uploads_dir), *trained.paths[1:], quarantine_path) == []
    )
    added_df = trained.stored("terminal_id", "tx_amount").where("transaction_id >= 10")
    assert_rows_equal(added_df, [(10, 5, 2.0), (11, 5, 2.0)])
    reasons_df = (
        spark.read.parquet(quarantine_path).groupBy("file_path", "reason").count()
    )
    assert_rows_equal(
        reasons_df,
        [("ok.csv", "malformed_line", 1), ("swapped.csv", "reordered_header", 2)],
    )


def test_upload_does_not_mark_raw_file_with_same_name_as_loaded(spark, trained):
    write_csv(trained.root / "uploads" / "2023-03.csv", [raw_row(10)])
    run_uploads(
        spark,
        f"{trained.root}/uploads",
        *trained.paths[1:],
        f"{trained.root}/quarantine",
    )
    trained.land("2023-03.csv", raw_row(11))
    assert run_monthly(spark, *trained.paths) == ["2023-03.csv"]
    assert_rows_equal(trained.stored(), zip([1, 2, 3, 10, 11]))


def test_upload_split_across_tasks_is_scanned_once(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 2000)
    write_csv(tmp_path / "uploads" / "large.csv", map(raw_row, range(300)))
    with metered(spark) as row_counts:
        df = ingest_uploads(
            spark, f"{tmp_path}/uploads", ["large.csv"], f"{tmp_path}/refused"
        )
        assert_rows_equal(df.select("transaction_id"), zip(map(str, range(300))))
    assert row_counts["Scan text"] == 301


def test_upload_headers_are_detected_without_collecting_to_driver(
    spark, tmp_path, monkeypatch
):
    names = [f"{i}.csv" for i in range(40)]
    for tx_id, name in enumerate(names):
        write_csv(tmp_path / "uploads" / name, [raw_row(tx_id)])
    with monkeypatch.context() as patch:
        for action in ("collect", "toLocalIterator", "toArrow", "toPandas"):
            patch.setattr(
                type(spark.range(0)), action, lambda *_: pytest.fail("rows left Spark")
            )
        df = ingest_uploads(spark, f"{tmp_path}/uploads", names, f"{tmp_path}/refused")
    assert_rows_equal(
        df.select("file_path", "transaction_id"), zip(names, map(str, range(40)))
    )


def test_anonymized_store_syncs_source_changes_and_salt_rotation(spark, trained):
    output_dir = trained.root / "anonymized"
    anonymized_store = AnonymizedStore(spark, str(output_dir))
    # The salts are dummy test values.
    anonymized_store.update(*trained.paths[1:], "first salt")
    initial_mtimes = get_file_mtimes(output_dir / "transactions") | get_file_mtimes(
        output_dir / "customer_stats"
    )
    trained.land(
        "2023-03.csv",
        raw_row(10, tx_datetime="2023-03-01"),
        raw_row(11, tx_datetime=""),
    )
    run_monthly(spark, *trained.paths)
    anonymized_store.update(*trained.paths[1:], "first salt")
    updated_mtimes = get_file_mtimes(output_dir)
    rewritten_partitions = {
        path.parent.name for path, _ in initial_mtimes.items() - updated_mtimes.items()
    }
    assert rewritten_partitions == {"month_year=__HIVE_DEFAULT_PARTITION__"}
    assert anonymized_store.transactions().count() == 5

    anonymized_store.update(*trained.paths[1:], "first salt")
    assert get_file_mtimes(output_dir) == updated_mtimes
    assert not any(b"first salt" in path.read_bytes() for path in updated_mtimes)
    old_token = collect_tuples(anonymized_store.customers().select("customer_token"))
    anonymized_store.update(*trained.paths[1:], "second salt")
    new_token = collect_tuples(anonymized_store.customers().select("customer_token"))
    assert_rows_equal(
        anonymized_store.transactions().select("customer_token"), new_token * 5
    )
    assert new_token != old_token

    write_csv(
        trained.root / "other" / "2022-06.csv", [raw_row(1, tx_datetime="2022-06-01")]
    )
    run_training(spark, f"{trained.root}/other", *trained.paths[1:])
    anonymized_store.update(*trained.paths[1:], "second salt")
    assert_rows_equal(
        anonymized_store.transactions().select("month_year"), [("2022-6",)]
    )
