"""Tokenization and encryption of identifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_decrypt,
    aes_encrypt,
    col,
    concat,
    lit,
    lower,
    lpad,
    sha2,
    unhex,
)

# Maximum length of a 64-bit ID as a decimal string, including the sign.
_ID_WIDTH = 20


def secret_column(spark: SparkSession, value: str | bytes) -> Column:
    """Return a salt or key as a column without exposing it in query plans.

    A literal would appear in query plans and leak into Spark's event log. The value is passed as a
    scalar subquery over a single-row local table instead, whose contents never appear in plans.
    """
    if not value:
        raise ValueError("a salt or key must not be empty")
    return spark.createDataFrame(pa.table({"secret": [value]})).scalar()


def tokenize_id(id_col: str, id_type: str, salt: Column) -> Column:
    """Return the hex SHA-256 of ``salt:id_type:id``, a stable join key that differs by ID type."""
    return sha2(concat(salt, lit(f":{id_type}:"), col(id_col).cast("string")), 256)


def pack_token(text: str) -> Column:
    """Decode a 64-character hex token into 32 bytes."""
    return unhex(text)


def unpack_token(packed: str) -> Column:
    """Encode a packed token as lowercase hex, reversing ``pack_token``."""
    return lower(F.hex(packed))


def encrypt_id(id_col: str, id_type: str, key: Column) -> Column:
    """Encrypt an ID with AES-GCM and a random nonce, padding it to hide its length.

    ``id_type`` is used as additional authenticated data (AAD), so a ciphertext moved to another
    column fails to decrypt.
    """
    padded = lpad(col(id_col).cast("string"), _ID_WIDTH, " ")
    return aes_encrypt(padded, key, lit("GCM"), aad=lit(id_type))


def decrypt_id(ciphertext_col: str, id_type: str, key: Column) -> Column:
    """Decrypt an ID. A wrong key or tampered ciphertext fails the job."""
    padded = aes_decrypt(ciphertext_col, key, lit("GCM"), aad=lit(id_type))
    return padded.cast("string").cast("long")
