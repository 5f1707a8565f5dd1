"""Tests for casts, timestamp repair and file month parsing. Malformed values are synthetic."""

import math
from datetime import datetime, timedelta
from itertools import product

import numpy as np
import pytest

from cardsift.functions.casts import parse_amount, parse_integer
from cardsift.functions.filenames import file_month, partition_month
from cardsift.operators.prepare import (
    repair_timestamps,
    prepare_training_rows,
    with_month_partition,
)
from cardsift.schema import LABEL_FIELDS
from tests.builders import make_df, raw_row, table
from tests.compare import assert_rows_equal

pytestmark = pytest.mark.usefixtures("either_ansi_mode")


def assert_parses_to(spark, parse_fn, expected: dict) -> None:
    input_df = make_df(spark, "text string", zip(expected))
    assert_rows_equal(input_df.select("text", parse_fn("text")), expected.items())


def test_parse_integer_accepts_optional_sign_and_ascii_digits(spark):
    valid = {
        "0": 0,
        "7": 7,
        "10": 10,
        "-1": -1,
        "+7": 7,
        "007": 7,
        " 7\t\r\n": 7,
        "-0": 0,
    }
    boundary_values = {str(n): n for n in (2**63 - 1, -(2**63), 10**18, 10**18 - 1)}
    invalid = (
        None,
        "",
        " ",
        "+",
        "12.7",
        "12.",
        "1e3",
        "1 2",
        "7L",
        "１２",
        str(2**63),
    )
    invalid_padding = (
        "7\x00",
        "\x017",
        "7\x7f",
        "7\N{NO-BREAK SPACE}",
        f"{10**18 - 1}\x00",
    )
    expected = valid | boundary_values | dict.fromkeys(invalid + invalid_padding)
    assert_parses_to(spark, parse_integer, expected)


def test_parse_integer_returns_null_on_overflow(spark):
    expected = {"2147483647": 2**31 - 1, "2147483648": None}
    assert_parses_to(spark, lambda text: parse_integer(text, "int"), expected)


def test_parse_amount_accepts_decimal_numbers_and_nan(spark):
    valid = {"12.5": 12.5, "5.": 5.0, ".5": 0.5, "-3": -3.0, "+1E2": 100.0, " 2 ": 2.0}
    special_values = {
        "NaN": math.nan,
        " nAN": math.nan,
        "1e-60": 0.0,
        "0.1": float(np.float32(0.1)),
    }
    invalid = (
        None,
        "",
        ".",
        "12,50",
        "1d",
        "1f",
        "0x1p3",
        "inf",
        "-Infinity",
        "1e39",
        "-nan",
    )
    assert_parses_to(
        spark, parse_amount, valid | special_values | dict.fromkeys(invalid)
    )


def test_parse_amount_normalizes_negative_zero(spark):
    assert_parses_to(
        spark, lambda text: parse_amount(text).cast("string"), {"-0.0": "0.0"}
    )


def test_timestamps_are_parsed_strictly(spark):
    valid = {
        "2023-01-31 24:10:00": (datetime(2023, 2, 1, 0, 10), "2023-2"),
        "2023-12-31 24:00": (datetime(2024, 1, 1), "2024-1"),
        "2023-1-2 7:5:3  ": (datetime(2023, 1, 2, 7, 5, 3), "2023-1"),
        "2024-02-29": (datetime(2024, 2, 29), "2024-2"),
        "2023-10-01 02:30:00": (datetime(2023, 10, 1, 2, 30), "2023-10"),
        "1582-10-10 0001:0:0": (datetime(1582, 10, 10, 1), "1582-10"),
    }
    invalid = (
        *(None, "", "10:15:00", "2023-02-29", "2023-13-01", "23-01-01", " 2023-01-01"),
        *(
            "2023-01-01 10",
            "2023-01-01  10:15",
            "2023-01-01T10:15",
            "2023-01-01 10:15:00.5",
        ),
        *(
            "2023-01-01 xx:10:15",
            "2023-01-01 10:15\n",
            "2023-01-01 00001:00",
            "2023-01-01 -1:00",
        ),
    )
    expected = valid | dict.fromkeys(invalid, (None, None))
    input_df = make_df(
        spark, "text string, tx_datetime string", zip(expected, expected)
    )
    repaired_df = with_month_partition(repair_timestamps(input_df))
    assert_rows_equal(
        repaired_df, [(text, *result) for text, result in expected.items()]
    )


def reference_time_rollover(
    day: datetime, hours: int, minutes: int, seconds: int
) -> datetime | None:
    if hours > 23:
        day, hours = day + timedelta(days=1), hours - 24
    if minutes > 59:
        hours, minutes = hours + 1, minutes - 60
    if seconds > 59:
        minutes, seconds = minutes + 1, seconds - 60
    is_valid = hours < 24 and minutes < 60 and seconds < 60
    return day.replace(hour=hours, minute=minutes, second=seconds) if is_valid else None


def test_single_and_full_carry_at_rollover_boundaries(spark):
    day = datetime(2023, 12, 31)
    boundary_values = (0, 58, 59, 60, 118, 119, 120, 9999)
    expected = [
        (
            f"2023-12-31 {hours}:{minutes}:{seconds}",
            reference_time_rollover(day, hours, minutes, seconds),
            day + timedelta(hours=hours, minutes=minutes, seconds=seconds),
        )
        for hours, minutes, seconds in product(
            (0, 22, 23, 24, 46, 47, 48), boundary_values, boundary_values
        )
    ]
    input_df = make_df(spark, "tx_datetime string", expected)
    repaired_df = repair_timestamps(
        repair_timestamps(input_df, into="single"), full_carry=True, into="full"
    )
    assert_rows_equal(repaired_df, expected)


def test_file_month_extracts_first_month_from_basename(spark):
    dated_paths = {
        "raw/2019-08-22.txt": "2019-08",
        "a_2019-3_2020-04": "2019-03",
        "2019-123": "2019-12",
    }
    undated_paths = (
        "2019-18_2019-01",
        "2019-0.csv",
        "2019-01/notes.txt",
        "1999-01.csv",
        "",
    )
    assert_parses_to(spark, file_month, dated_paths | dict.fromkeys(undated_paths))


def test_partition_month_ignores_non_data_files(spark):
    non_data_files = ("", "_SUCCESS", "_temporary/a.parquet", "a.parquet.crc")
    expected = dict.fromkeys(f"month_year=2024-3/{name}" for name in non_data_files)
    assert_parses_to(
        spark, partition_month, expected | {"month_year=2024-3/a.parquet": "2024-03"}
    )


def test_deduplicates_after_casting_and_before_timestamp_repair(spark):
    rows = [
        *(raw_row(1, tx_amount=amount) for amount in ("5.0", "5.00")),
        *(raw_row(2, tx_amount=amount, terminal_id=None) for amount in ("NaN", "nan")),
        *(
            raw_row(3, tx_datetime=timestamp)
            for timestamp in ("2023-01-05", "2023-1-5")
        ),
        *(raw_row(4, source_file=name) for name in "ab"),
    ]
    deduplicated_df = prepare_training_rows(table(spark, "tx_history", rows))
    assert_rows_equal(deduplicated_df.select("transaction_id"), zip([1, 2, 3, 3, 4]))


def test_training_requires_labels_only_when_label_columns_exist(spark):
    rows = [
        raw_row(1, tx_datetime=""),
        raw_row(2, customer_id="someone"),
        raw_row(3, tx_fraud=None),
        raw_row(4, tx_fraud_scenario=None),
        raw_row(None, tx_datetime="soon", terminal_id=None, tx_amount=None, tx_fraud=2),
    ]
    raw_df = table(spark, "tx_history", rows)
    assert_rows_equal(
        prepare_training_rows(raw_df).select("transaction_id"), zip([None])
    )
    assert_rows_equal(
        prepare_training_rows(raw_df.drop(*LABEL_FIELDS)).select("transaction_id"),
        zip([3, 4, None]),
    )
