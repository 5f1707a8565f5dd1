"""Builders for small synthetic test corpora. Words are generated from random syllables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema

from cardsift.schema import as_struct
from tests.builders import make_df

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
SYLLABLES = {
    "aa": "ka lo mi na ru ta ve so pu di".split(),
    "bb": "sch ber ung ein ach öß tz pf keit ü".split(),
    "cc": "да ли ско во при на же ть ый ом".split(),
}
# Null, empty, whitespace-only, no letters, very short, unusual whitespace and non-BMP characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "123 ... 456",
    "x",
    "ONE two\tThree\nfour",
    "É é\xa0no-break\u2028line \x00 nul \x1f unit \u212aelvin İ",
    "😀 𝒜𝒷 😀 中文 😀 ▁piece <s> </s>",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "row found set size count start block origin row_key one rank words votes host content "
    "digest label features draw score stays tokens a.b`c"
).split()


def words(random: Random, count: int, lang: str = "aa") -> list[str]:
    return [
        "".join(random.choices(SYLLABLES[lang], k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int, lang: str = "aa") -> str:
    return " ".join(words(random, count, lang))


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index in random.sample(range(len(tokens)), n_edits):
        tokens[index] = f"edit{random.randrange(10**9)}"
    return " ".join(tokens)


def table(spark: SparkSession, name: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame for the named corpus table. Omitted trailing columns are null."""
    return make_df(spark, SCHEMAS[name], rows)


def documents(spark: SparkSession, texts: Sequence | Mapping) -> DataFrame:
    """Create a documents DataFrame from an id-to-text mapping, or a sequence with ids from 0."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return table(spark, "documents", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMN_NAMES
    ]
    return df.select("*", *extra_columns, create_map(lit("k"), lit(1)).alias("lookup"))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all corpus tables to ``folder`` and return its path. Omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(as_struct(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)
