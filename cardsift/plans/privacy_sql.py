"""DuckDB SQL for the pseudonymization query in ``privacy``."""

from cardsift.plans import sql_steps as sql
from cardsift.plans.inputs import EXAMPLE_SALT

PSEUDONYMIZED = f"""
    SELECT sha256('{EXAMPLE_SALT}:transaction:' || transaction_id) AS transaction_token,
        sha256('{EXAMPLE_SALT}:customer:' || customer_id) AS customer_token,
        sha256('{EXAMPLE_SALT}:terminal:' || terminal_id) AS terminal_token,
        tx_datetime, tx_amount, tx_fraud, tx_fraud_scenario
    FROM ({sql.DISTINCT_TRANSACTIONS})"""
