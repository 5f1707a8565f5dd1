"""Pseudonymization and encryption of identifiers in the online feed."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from cardsift.jobs.privacy import (
    publish_encrypted,
    publish_pseudonymized,
    with_decrypted_ids,
)
from cardsift.plans.inputs import EXAMPLE_SALT
from cardsift.sources.scratch import create_scratch_folder
from cardsift.sources.tables import read_table


def pseudonymize_transactions(
    spark: SparkSession, data_dir: str, salt: str = EXAMPLE_SALT
) -> DataFrame:
    """Publish and return the feed with its IDs replaced by deterministic salted tokens."""
    feed = read_table(spark, data_dir, "tx_online")
    return publish_pseudonymized(
        feed, f"{create_scratch_folder(spark)}/published", salt
    )


def encrypt_identifiers(
    spark: SparkSession, data_dir: str, key: bytes | None = None
) -> DataFrame:
    """Return the stored ciphertexts and their decrypted IDs, using an ephemeral key by default."""
    key = secrets.token_bytes(32) if key is None else key
    feed = read_table(spark, data_dir, "tx_online")
    encrypted_df = publish_encrypted(
        feed, f"{create_scratch_folder(spark)}/encrypted", key
    )
    ciphertext_df = encrypted_df.select(
        "transaction_id", "customer_cipher", "terminal_cipher"
    )
    return with_decrypted_ids(ciphertext_df, key)
