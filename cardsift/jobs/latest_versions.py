"""A table of the latest version of each transaction, with order-independent batch upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, struct

from cardsift.concurrency import run_concurrently
from cardsift.functions.casts import parse_field
from cardsift.functions.filenames import file_month
from cardsift.operators.prepare import cast_fields
from cardsift.schema import FIELD_TYPES
from cardsift.sources.filesystem import validate_name
from cardsift.sources.keyed_table import KeyedTable
from cardsift.sources.scratch import save_table

_VALUE_FIELDS = [name for name in FIELD_TYPES if name != "transaction_id"]
_VALUE_TYPES = ", ".join(
    f"{name} {FIELD_TYPES[name].simpleString()}" for name in _VALUE_FIELDS
)
_SCHEMA = f"transaction_id bigint, version struct<file_month string, {_VALUE_TYPES}>, n_rows bigint"


class LatestVersionStore:
    """Keeps each transaction's row from the latest file month, with ties broken by greatest values."""

    def __init__(self, spark: SparkSession, path: str, quarantine_path: str) -> None:
        self._table = KeyedTable(
            spark, path, _SCHEMA, keys=["transaction_id"], summed=["n_rows"]
        )
        self._set_aside_path = quarantine_path

    def merge(self, raw: DataFrame, batch_name: str) -> None:
        """Upsert raw rows, which must include ``source_file``. Idempotent per batch name.

        Rows without a parseable id have no merge key and are quarantined as their original text.
        """
        has_id = parse_field("transaction_id").isNotNull()
        versions = cast_fields(raw.filter(has_id)).select(
            "transaction_id",
            struct(file_month().alias("file_month"), *_VALUE_FIELDS).alias("version"),
            lit(1).alias("n_rows"),
        )
        quarantine_path = f"{self._set_aside_path}/batch={validate_name(batch_name)}"
        run_concurrently(
            raw.sparkSession,
            lambda: self._table.upsert(versions, batch_name),
            lambda: save_table(raw.filter(~has_id), quarantine_path),
        )

    def read(self) -> DataFrame:
        """Return the latest typed row per transaction, with its occurrence count as ``n_rows``."""
        fields = [f"version.{name}" for name in _VALUE_FIELDS]
        return self._table.read().select("transaction_id", *fields, "n_rows")
