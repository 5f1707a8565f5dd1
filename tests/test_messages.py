"""Tests for request decoding against Python's JSON parser. All payloads are synthetic."""

import json
from random import Random

import pytest

from cardsift.operators.messages import decode_requests
from tests.builders import make_df
from tests.compare import assert_rows_equal

PAYLOADS = (
    *(
        None,
        "",
        " ",
        "{}",
        " {} \n",
        "null",
        "7",
        '"text"',
        "[]",
        "[{}]",
        "{}{}",
        "{},{}",
        "{} x",
    ),
    *(
        '{},{"seal":"1"}]',
        "{'tx_datetime':'a'}",
        '{"a":1,}',
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1.}',
    ),
    *(
        '{"a":-}',
        '{"a":"\t"}',
        '{"a":"\\x"}',
        '{"a":1}]',
        '{"a":1 2}',
        '{"a":1/* c */}',
    ),
    *(
        f'{{"tx_datetime":{value}}}'
        for value in ("1.50", "1E+3", "-0", "9" * 40, '""', '"=x"')
    ),
    *(
        f'{{"tx_datetime":{value}}}'
        for value in ("true", '"true"', "null", '["a"]', '{"a":"b"}')
    ),
    '{"tx_datetime":"first","tx_datetime":"last"}',
    '{"tx_datetime":"first","tx_datetime":null}',
    '{"TX_DATETIME":"other case","inner":{"tx_datetime":"nested"}}',
    '{ "list" : [1, {"a": 2.0}, "x:1"] ,\r\n\t"tx_datetime" : "spaced" }',
    '{"a:\\"1":"\\\\","tx\\u005fdatetime":"quote \\": 5, \\u0416 $1"}',
    json.dumps({"note": 'long "text": 1, ' * 5000, "tx_datetime": "after it"}),
    f'{{"deep":{"[" * 1200}{"]" * 1200},"tx_datetime":"after a deep member"}}',
    f'{{"customer_id":{"[" * 1200}{"]" * 1200},"tx_datetime":"after a deep field"}}',
    f'{{"long":[{"9" * 1200}],"tx_datetime":"after a long number"}}',
)


def refuse(constant: str) -> None:
    raise ValueError(constant)


def reference_decode(payload: str | None) -> tuple[str, str | None]:
    if not payload:
        return "empty", None
    try:
        parsed = json.loads(
            payload, parse_int=str, parse_float=str, parse_constant=refuse
        )
    except ValueError:
        return "malformed", None
    if not isinstance(parsed, dict):
        return "malformed", None
    tx_datetime = parsed.get("tx_datetime")
    return "ok", (tx_datetime or None) if isinstance(tx_datetime, str) else None


def generate_mutated_payloads(count: int) -> list[str]:
    rng = Random(0)
    valid_payload = '{"a":[1,{"b":null}],"tx_datetime":-1.5e2,"c":"x\\"y","tx_datetime":"2024-10-01 1:2"}'
    offsets = (rng.randrange(len(valid_payload)) for _ in range(count))
    return [
        valid_payload[:offset]
        + rng.choice(["", *'{}[]":,\\ 0.e-'])
        + valid_payload[offset + rng.randrange(3) :]
        for offset in offsets
    ]


@pytest.mark.parametrize(
    "payloads", [PAYLOADS, generate_mutated_payloads(2000)], ids=["chosen", "mutated"]
)
def test_decoding_matches_strict_json_parser(spark, payloads):
    messages_df = make_df(spark, "payload string", zip(payloads))
    decoded_df = decode_requests(messages_df).select("payload", "status", "tx_datetime")
    assert_rows_equal(
        decoded_df, [(payload, *reference_decode(payload)) for payload in payloads]
    )


def test_numeric_fields_are_cast_from_literal_text(spark):
    payload = '{"transaction_id":9007199254740993,"customer_id":5.0,"terminal_id":" 7","tx_amount":1e2}'
    decoded_df = decode_requests(make_df(spark, "payload string", [(payload,)]))
    numeric_df = decoded_df.select(
        "transaction_id", "customer_id", "terminal_id", "tx_amount"
    )
    assert_rows_equal(numeric_df, [(9007199254740993, None, 7, 100.0)])
