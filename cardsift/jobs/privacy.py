"""Publish transactions with tokenized or encrypted identifiers."""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    concat,
    lit,
    substring_index,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from cardsift.functions.privacy import (
    decrypt_id,
    encrypt_id,
    pack_token,
    secret_column,
    tokenize_id,
    unpack_token,
)
from cardsift.operators.prepare import deduplicate_transactions
from cardsift.operators.statistics import Statistics
from cardsift.schema import CLEANED_SCHEMA, LABEL_FIELDS
from cardsift.sources.filesystem import Folder
from cardsift.sources.lookups import save_lookup_table
from cardsift.sources.raw_files import list_files
from cardsift.sources.scratch import save_table
from cardsift.sources.store import NULL_PARTITION, PartitionedStore
from cardsift.sources.tables import create_local_table

_TOKENIZED_ID_KINDS = ("transaction", "customer", "terminal")
_ENCRYPTED_ID_KINDS = ("customer", "terminal")
_PUBLISHED_SCHEMA = "folder string, fingerprint string"
_MONTH_PARTITION_PREFIX = "month_year="
_STATISTICS_FOLDER = "customer_stats"
# Terminal tokens repeat throughout a file, and Parquet's default dictionary holds only 15,000.
# The other tokens need no dictionary: transactions rarely repeat and a customer's rows are adjacent.
_TOKEN_PARQUET_OPTIONS = {
    "parquet.dictionary.page.size": 64 << 20,
    "parquet.enable.dictionary#transaction_token": False,
    "parquet.enable.dictionary#customer_token": False,
}


def tokenize_ids(df: DataFrame, salt: str) -> DataFrame:
    """Replace any transaction, customer and terminal id columns in ``df`` with salted tokens."""
    salt_col = secret_column(df.sparkSession, salt)
    token_cols = {
        f"{kind}_id": tokenize_id(f"{kind}_id", kind, salt_col).alias(f"{kind}_token")
        for kind in _TOKENIZED_ID_KINDS
    }
    return df.select(*(token_cols.get(name, name) for name in df.columns))


def _convert_tokens(df: DataFrame, convert: Callable[[str], Column]) -> DataFrame:
    token_names = [name for name in df.columns if name.endswith("_token")]
    return df.withColumns({name: convert(name) for name in token_names})


def join_by_token(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left join ``df`` to ``lookup`` on the token column ``join_key``.

    Every column named ``*_token`` must hold tokens. They are shuffled as binary, because shuffle
    compression is ineffective on their string form.
    """
    packed_df, packed_lookup = (
        _convert_tokens(side, pack_token) for side in (df, lookup)
    )
    joined = _convert_tokens(
        packed_df.join(packed_lookup, join_key, "left"), unpack_token
    )
    return joined.select(*df.columns, *lookup.drop(join_key).columns)


def _sort_and_tokenize(df: DataFrame, salt: str) -> DataFrame:
    """Cluster each partition by month and customer for compression, then apply ``tokenize_ids``.

    Rows are sorted before tokenization widens them, by a hash that does not leak the id order.
    """
    sort_key = xxhash64(
        tokenize_id("customer_id", "customer", secret_column(df.sparkSession, salt))
    )
    sorted_df = df.withColumn("place", sort_key).sortWithinPartitions(
        "month_year", "place"
    )
    return tokenize_ids(sorted_df.drop("place"), salt)


def _compute_fingerprints(spark: SparkSession, path: str, salt: str) -> dict[str, str]:
    """Return a fingerprint per subfolder, derived from its file names, file sizes and the salt."""
    file_hash = xxhash64("object_key", "size_bytes")
    files_by_folder = list_files(spark, path).groupBy(
        substring_index("object_key", "/", 1)
    )
    return {
        folder: hmac.digest(salt.encode(), str(folder_hash).encode(), "sha256").hex()
        for folder, folder_hash in files_by_folder.agg(bit_xor(file_hash)).collect()
    }


class AnonymizedStore:
    """A persistent copy of the cleaned store and its customer statistics, with all ids tokenized."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self._transactions = PartitionedStore(
            spark,
            f"{path}/transactions",
            rebalance=False,
            options=_TOKEN_PARQUET_OPTIONS,
        )

    def update(self, store_path: str, statistics_path: str, salt: str) -> None:
        """Publish only the month partitions and statistics that changed since the last update.

        Changing the salt triggers a full refresh, so that an id never has two tokens. If an update
        is interrupted, the next one reprocesses the same months.
        """
        spark = self._spark
        store = PartitionedStore(self._spark, store_path)
        current = _compute_fingerprints(spark, store_path, salt)
        current |= _compute_fingerprints(spark, statistics_path, salt)
        published = self._published()
        if current == published:
            return
        changed = {
            name
            for name in current | published
            if current.get(name) != published.get(name)
        }
        self._record(published | dict.fromkeys(changed, "under way"))

        if changed <= current.keys():
            partition_dir = concat(
                lit(_MONTH_PARTITION_PREFIX),
                coalesce("month_year", lit(NULL_PARTITION)),
            )
            changed_df = store.read().filter(partition_dir.isin(changed))
            self._transactions.replace_partitions(_sort_and_tokenize(changed_df, salt))
        else:
            # A month partition was removed, which only happens after a new training run.
            self._transactions.replace(_sort_and_tokenize(store.read(), salt))
        if _STATISTICS_FOLDER in changed:
            customers = tokenize_ids(
                Statistics.load(spark, statistics_path).customers, salt
            )
            # Keeping the source row order would leak the order of the ids.
            path = f"{self._folder.path}/{_STATISTICS_FOLDER}"
            save_lookup_table(customers, ["customer_token"], path)
        self._record(current)

    def transactions(self) -> DataFrame:
        """Read the published transactions."""
        fields = (
            (
                StructField(field.name.replace("_id", "_token"), StringType())
                if field.name.removesuffix("_id") in _TOKENIZED_ID_KINDS
                else field
            )
            for field in CLEANED_SCHEMA
        )
        return self._transactions.read(StructType(list(fields)))

    def customers(self) -> DataFrame:
        """Read the published customer statistics."""
        return self._spark.read.parquet(f"{self._folder.path}/{_STATISTICS_FOLDER}")

    def _published(self) -> dict[str, str]:
        paths = (
            [f"{self._folder.path}/published"]
            if self._folder.exists("published")
            else []
        )
        return dict(
            self._spark.read.schema(_PUBLISHED_SCHEMA).parquet(*paths).collect()
        )

    def _record(self, fingerprints: dict[str, str]) -> None:
        rows = [
            {"folder": name, "fingerprint": value}
            for name, value in fingerprints.items()
        ]
        fingerprints_df = create_local_table(
            self._spark, rows, _PUBLISHED_SCHEMA
        ).coalesce(1)
        save_table(fingerprints_df, f"{self._folder.path}/published")


def publish_pseudonymized(feed: DataFrame, path: str, salt: str) -> DataFrame:
    """Write the feed with all three ids replaced by salted tokens that still work as join keys.

    The id space is small enough to brute-force, so the tokens are only as secret as the salt.
    """
    id_columns = [f"{kind}_id" for kind in _TOKENIZED_ID_KINDS]
    deduplicated = deduplicate_transactions(feed).select(
        *id_columns, "tx_datetime", "tx_amount", *LABEL_FIELDS
    )
    return save_table(tokenize_ids(deduplicated, salt), path)


def publish_encrypted(feed: DataFrame, path: str, key: bytes) -> DataFrame:
    """Write the feed with customer and terminal ids encrypted under a 16, 24 or 32 byte key."""
    if len(key) not in (16, 24, 32):
        raise ValueError("an AES key has 16, 24 or 32 bytes")
    key_col = secret_column(feed.sparkSession, key)
    encrypted_cols = {
        f"{kind}_cipher": encrypt_id(f"{kind}_id", kind, key_col)
        for kind in _ENCRYPTED_ID_KINDS
    }
    plaintext_ids = [f"{kind}_id" for kind in _ENCRYPTED_ID_KINDS]
    return save_table(
        deduplicate_transactions(feed).withColumns(encrypted_cols).drop(*plaintext_ids),
        path,
    )


def with_decrypted_ids(encrypted_df: DataFrame, key: bytes) -> DataFrame:
    """Add the decrypted ``customer_id`` and ``terminal_id`` to output of ``publish_encrypted``."""
    key_col = secret_column(encrypted_df.sparkSession, key)
    return encrypted_df.withColumns(
        {
            f"{kind}_id": decrypt_id(f"{kind}_cipher", kind, key_col)
            for kind in _ENCRYPTED_ID_KINDS
        }
    )
