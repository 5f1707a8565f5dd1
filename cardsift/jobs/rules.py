"""The cleaning configuration of a training run, persisted so that backfills can reuse it."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cardsift.schema import FIELDS, UNLABELED_FIELDS, text_schema
from cardsift.sources.filesystem import Folder

_FILE_NAME = "rules.json"


@dataclass(frozen=True)
class CleaningRules:
    """Options for cleaning historical data.

    Attributes:
        full_carry: Repair all parseable timestamps, not only those fixed by one carry per field.
        ignore_placeholders: Exclude negative terminal ids from statistics so they are never imputed.
        exact_medians: Compute exact medians, for deterministic reruns, instead of approximate ones.
        labeled: Whether the raw files have the two label columns.
    """

    full_carry: bool = False
    ignore_placeholders: bool = False
    exact_medians: bool = True
    labeled: bool = True

    @property
    def raw_schema(self) -> StructType:
        """The all-string schema of a raw file."""
        return text_schema(*(FIELDS if self.labeled else UNLABELED_FIELDS))

    def save(self, spark: SparkSession, statistics_path: str) -> None:
        """Write the rules as JSON alongside the statistics they produced."""
        Folder(spark, statistics_path).write_text(_FILE_NAME, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, statistics_path: str) -> CleaningRules:
        """Load the rules saved at ``statistics_path``."""
        return cls(
            **spark.read.json(f"{statistics_path}/{_FILE_NAME}").first().asDict()
        )


STANDARD_RULES = CleaningRules()
STRICT_RULES = CleaningRules(full_carry=True, ignore_placeholders=True)
