"""Tests for the storage and shuffle cost of tokens. The salt and IDs are dummy test values."""

import pyarrow.parquet as pq
import pytest

from cardsift.jobs import privacy
from cardsift.operators.statistics import Statistics
from cardsift.sources.store import PartitionedStore
from tests.builders import make_df
from tests.compare import assert_rows_equal, collect_tuples
from tests.metering import metered, measure_shuffle_bytes

SALT = "made-up salt"
N_ROWS = 20_000
TOKEN_LENGTH = 64


@pytest.fixture(scope="module")
def transactions(spark):
    return spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id AS transaction_id",
        "id % 101 AS customer_id",
        "id % 7 AS terminal_id",
        "float(10) AS tx_amount",
        "if(id % 2 = 0, '2023-1', NULL) AS month_year",
    )


@pytest.fixture(scope="module")
def published(spark, transactions, tmp_path_factory):
    """Return the Parquet files written by an initial update and the number of rows it shuffled."""
    root = tmp_path_factory.mktemp("publishing")
    PartitionedStore(spark, f"{root}/store").replace(transactions)
    Statistics.build(transactions, f"{root}/statistics")
    anonymized_store = privacy.AnonymizedStore(spark, f"{root}/copy")
    with metered(spark) as row_counts:
        anonymized_store.update(f"{root}/store", f"{root}/statistics", SALT)
    assert anonymized_store.transactions().count() == N_ROWS
    return list(root.glob("copy/transactions/*/*.parquet")), row_counts["Exchange"]


def test_publishing_does_not_shuffle_transactions(published):
    _, shuffled_rows = published
    assert shuffled_rows < N_ROWS / 100


def test_published_row_is_smaller_than_one_token_string(published):
    files, _ = published
    assert 0 < sum(file.stat().st_size for file in files) < N_ROWS * TOKEN_LENGTH * 0.7


def test_published_files_are_clustered_by_customer(published):
    files, _ = published
    for file in files:
        tokens = pq.ParquetFile(file).read(["customer_token"]).column(0).to_pylist()
        n_transitions = sum(
            previous != current for previous, current in zip(tokens, tokens[1:])
        )
        assert n_transitions == len(set(tokens)) - 1


def test_join_by_token_shuffles_fewer_bytes_than_string_join(transactions, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    tokenized_df = privacy.tokenize_ids(transactions, SALT)
    customers_df = transactions.limit(101).selectExpr(
        "customer_id", "tx_amount AS median_amount"
    )
    lookup_df = privacy.tokenize_ids(customers_df, SALT)
    string_join_bytes = measure_shuffle_bytes(
        tokenized_df.join(lookup_df, "customer_token", "left")
    )
    assert (
        measure_shuffle_bytes(
            privacy.join_by_token(tokenized_df, lookup_df, "customer_token")
        )
        < 0.7 * string_join_bytes
    )


def test_join_by_token_preserves_duplicates_nulls_and_unmatched_keys(spark):
    ids = [(1, 1), (1, 1), (None, 2), (2, None), (3, 9)]
    tokenized_df = privacy.tokenize_ids(
        make_df(spark, "transaction_id long, customer_id long", ids), SALT
    )
    customer_terminals = [(1, -1), (2, None), (None, 5), (4, 5)]
    lookup_df = privacy.tokenize_ids(
        make_df(spark, "customer_id long, terminal_id long", customer_terminals), SALT
    )
    joined_df = privacy.join_by_token(tokenized_df, lookup_df, "customer_token")
    expected_df = tokenized_df.join(lookup_df, "customer_token", "left").select(
        *tokenized_df.columns, "terminal_token"
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert_rows_equal(joined_df, collect_tuples(expected_df))
