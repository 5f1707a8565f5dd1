"""Builders for small test rows, files and tables. Rows are valid unless a test overrides a field."""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.schema import FIELDS, as_struct
from cardsift.sources.tables import SCHEMAS, create_local_table

CSV_HEADER = ",".join(FIELDS)


def raw_row(number: int | None = 1, **cells: object) -> dict:
    """Build a raw row of string values with transaction id ``number``."""
    row = {
        "transaction_id": number,
        "tx_datetime": "2023-01-05 10:00:00",
        "customer_id": 1,
        "terminal_id": 5,
        "tx_amount": 10,
        "tx_time_seconds": 381600,
        "tx_time_days": 4,
        "tx_fraud": 0,
        "tx_fraud_scenario": 0,
        "source_file": "raw/2023-01.csv",
    }
    return {
        name: None if value is None else str(value)
        for name, value in (row | cells).items()
    }


def make_online_row(number: int, **cells: object) -> dict:
    """Build a typed online feed row whose ``received_at`` defaults to its event time."""
    event_time = cells.get("tx_datetime") or datetime(2024, 4, 2, 12)
    row = {
        "transaction_id": number,
        "tx_datetime": event_time,
        "customer_id": 1,
        "terminal_id": 5,
        "tx_amount": 10.0,
        "tx_fraud": 0,
        "tx_fraud_scenario": 0,
        "received_at": event_time,
    }
    return row | cells


def make_message(number: int, **payload_fields: object) -> dict:
    """Build a broker message with ``payload_fields`` serialized as its JSON payload."""
    metadata = {
        "message_id": number,
        "partition_no": 0,
        "appended_at": datetime(2024, 10, 1),
    }
    return metadata | {"payload": json.dumps(payload_fields)}


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples."""
    column_names = as_struct(schema).fieldNames()
    return create_local_table(
        spark, [dict(zip(column_names, row)) for row in rows], schema
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of the named service table."""
    return create_local_table(spark, rows, SCHEMAS[name])


def write_parquet(path: Path, name: str, rows: Iterable[dict]) -> None:
    """Write rows of the named service table to one Parquet file with timezone-naive timestamps."""
    schema = to_arrow_schema(as_struct(SCHEMAS[name]), timestamp_utc=False)
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the given tables to ``folder`` as Parquet and return its path."""
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", name, rows)
    return str(folder)


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows from ``data_dir`` without Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def write_csv(path: Path, rows: Iterable[dict], fields: Sequence[str] = FIELDS) -> None:
    """Write raw rows as a CSV file with a header."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, fields, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)


def get_file_mtimes(folder: Path | str) -> dict[Path, int]:
    """Return the modification time of each file under ``folder``, to assert that none changed."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }
