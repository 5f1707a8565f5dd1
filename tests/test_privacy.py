"""Tests for ID tokenization and encryption. The keys and salts are dummy test values."""

from pathlib import Path

import pytest

from cardsift.jobs.privacy import (
    publish_encrypted,
    publish_pseudonymized,
    with_decrypted_ids,
)
from cardsift.plans.privacy import encrypt_identifiers
from cardsift.plans.privacy import encrypt_identifiers
from tests.builders import make_online_row, table
from tests.compare import assert_matches_sql, records

KEY = b"made-up test key"


@pytest.fixture
def feed(spark):
    return table(
        spark,
        "tx_online",
        [make_online_row(7, customer_id=7, terminal_id=7), make_online_row(8)],
    )


def test_encrypted_ids_round_trip_with_correct_key(spark, odd_dir):
    result_df = encrypt_identifiers(spark, odd_dir, KEY)
    expected_sql = (
        "SELECT DISTINCT transaction_id, customer_id, terminal_id FROM tx_online"
    )
    assert_matches_sql(
        result_df.drop("customer_cipher", "terminal_cipher"), expected_sql, odd_dir
    )

    rows = records(result_df)
    assert all(
        (row["customer_cipher"] is None) == (row["customer_id"] is None) for row in rows
    )
    ciphertexts = [row["customer_cipher"] for row in rows if row["customer_cipher"]]
    assert len(set(ciphertexts)) == len(
        ciphertexts
    ), "equal ciphertexts would give the customer away"
    assert len(set(map(len, ciphertexts))) == 1


def test_decryption_fails_with_wrong_key(feed, tmp_path):
    encrypted_df = publish_encrypted(feed, str(tmp_path), KEY)
    assert not {"customer_id", "terminal_id"} & set(encrypted_df.columns)
    with pytest.raises(Exception, match="AES_CRYPTO_ERROR"):
        with_decrypted_ids(encrypted_df, KEY[::-1]).collect()


def test_key_does_not_leak_into_files_or_query_plans(feed, tmp_path: Path, capsys):
    decrypted_df = with_decrypted_ids(publish_encrypted(feed, str(tmp_path), KEY), KEY)
    decrypted_df.collect()
    decrypted_df.explain(extended=True)
    outputs = [
        capsys.readouterr().out.encode(),
        *(path.read_bytes() for path in tmp_path.iterdir()),
    ]
    assert not any(
        KEY in output or KEY.hex().encode() in output.lower() for output in outputs
    )


def test_tokens_differ_across_id_types_and_salts(feed, tmp_path):
    tokens = [
        token
        for salt in ("one", "another")
        for row in records(publish_pseudonymized(feed, f"{tmp_path}/{salt}", salt))
        for column, token in row.items()
        if column.endswith("_token")
    ]
    assert len(set(tokens)) == len(tokens) == 12


def test_rejects_invalid_keys_and_empty_salt(spark, feed, tmp_path, empty_dir):
    with pytest.raises(ValueError, match="AES key"):
        encrypt_identifiers(spark, empty_dir, b"")
    with pytest.raises(ValueError, match="must not be empty"):
        publish_pseudonymized(feed, str(tmp_path), "")
    with pytest.raises(ValueError, match="AES key"):
        publish_encrypted(feed, str(tmp_path), b"short")
