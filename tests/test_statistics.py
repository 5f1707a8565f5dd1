"""Tests for imputation statistics and their fallback order."""

import math
from random import Random
from statistics import median_low

import numpy as np
import pytest

from cardsift.operators.impute import (
    BATCH_FIRST,
    HISTORY_FIRST,
    Batch,
    impute_from_history,
)
from cardsift.operators.medians import median_amounts
from cardsift.operators.statistics import (
    CUSTOMER_SCHEMA,
    GLOBAL_SCHEMA,
    Statistics,
    customer_statistics,
    global_statistics,
)
from tests.builders import make_df, raw_row, table
from tests.compare import assert_rows_equal

PURCHASES_SCHEMA = "customer_id bigint, terminal_id bigint, tx_amount float"


def make_statistics(spark, customer_rows: list[tuple], global_row: tuple) -> Statistics:
    customer_df = make_df(spark, CUSTOMER_SCHEMA, customer_rows)
    return Statistics(customer_df, make_df(spark, GLOBAL_SCHEMA, [global_row]))


@pytest.mark.parametrize("exact", [True, False])
def test_customer_statistics(spark, exact):
    tied_terminals = [(1, 5, 1.0), (1, 5, 2.0), (1, 3, 3.0), (1, 3, 10.0)]
    no_repeated_terminal = [
        (2, 9, 4.0),
        (2, 4, math.nan),
        (2, None, 0.0),
        (2, None, math.inf),
    ]
    no_valid_amount = [(3, -1, -5.0), (3, -1, None), (3, 8, None)]
    excluded_customers = [(4, 1, None), (None, 2, 7.0), (None, 2, 7.0)]
    rows = tied_terminals + no_repeated_terminal + no_valid_amount + excluded_customers
    stats_df = customer_statistics(make_df(spark, PURCHASES_SCHEMA, rows), exact=exact)
    assert_rows_equal(
        stats_df, [(1, 4.0, 2.0, 3), (2, 4.0, 4.0, None), (3, None, None, -1)]
    )


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(None, 9, 1.0), (1, 4, 5.0), (1, None, -1.0), (1, None, None)],
            (4, 3.0, 1.0),
        ),
        ([(1, None, math.nan)], (None, None, None)),
        ([], (None, None, None)),
    ],
    ids=["one visit is enough", "nothing valid", "no rows"],
)
def test_global_statistics(spark, rows, expected):
    assert_rows_equal(
        global_statistics(make_df(spark, PURCHASES_SCHEMA, rows)), [expected]
    )


def test_bucketed_medians_are_exact_for_extreme_distributions(spark):
    rng = Random(0)
    distributions = [
        [10 ** rng.uniform(-44, 38) for _ in range(501)],
        [1 + rng.random() / 1e5 for _ in range(500)],
        [2.0] * 250 + [float(np.nextafter(np.float32(2), np.float32(0)))] * 250,
        [7.0],
    ]
    groups = [np.float32(amounts).tolist() for amounts in distributions]
    rows = [
        (key, None, amount) for key, amounts in enumerate(groups) for amount in amounts
    ]
    purchases_df = make_df(spark, PURCHASES_SCHEMA, rows)
    assert_rows_equal(
        median_amounts(purchases_df, ["customer_id"]),
        enumerate(map(median_low, groups)),
    )
    assert_rows_equal(
        median_amounts(purchases_df, []), [(median_low(row[2] for row in rows),)]
    )


def test_invalid_values_are_imputed_from_customer_then_global_statistics(spark):
    history_stats = make_statistics(
        spark, [(1, 9.0, 2.0, 4), (2, None, None, -1)], (8, 9.0, 3.0)
    )
    expected_by_input = {
        (1, 0, 0.5): (1, 0, 0.5),
        (1, -1, 6.0): (1, 4, 6.0),
        (1, 6, math.nan): (1, 6, 2.0),
        (2, None, 0.0): (2, 8, 3.0),
        (3, -7, math.inf): (3, 8, 3.0),
        (None, None, -3.0): (None, 8, 3.0),
    }
    assert_rows_equal(
        impute_from_history(
            make_df(spark, PURCHASES_SCHEMA, expected_by_input), history_stats
        ),
        expected_by_input.values(),
    )


def test_imputation_uses_last_fallback_when_none_is_valid(spark):
    history_stats = make_statistics(spark, [(1, None, None, -2)], (-1, None, None))
    df = make_df(spark, PURCHASES_SCHEMA, [(1, -3, -5.0)])
    assert_rows_equal(impute_from_history(df, history_stats), [(1, -1, None)])


@pytest.mark.parametrize(
    ("order", "expected"),
    [
        (BATCH_FIRST, [(1, 4, 10.0), (2, 8, 10.0)]),
        (HISTORY_FIRST, [(1, 4, 2.0), (2, 8, 3.0)]),
    ],
    ids=["batch first", "history first"],
)
def test_terminals_are_imputed_from_history_when_batch_has_no_valid_terminal(
    spark, order, expected
):
    history_stats = make_statistics(spark, [(1, 9.0, 2.0, 4)], (8, 9.0, 3.0))
    invalid_rows = [
        raw_row(None, customer_id=customer, terminal_id=-1, tx_amount=0)
        for customer in (1, 2)
    ]
    batch = Batch.prepare(
        table(spark, "tx_arrivals", [raw_row(1, terminal_id=-1), *invalid_rows])
    )
    imputed_df = batch.filled(history_stats, order).filter("transaction_id IS NULL")
    assert_rows_equal(
        imputed_df.select("customer_id", "terminal_id", "tx_amount"), expected
    )
