"""Generate small versions of the service's tables with a high rate of edge cases.

All data, including the malformed text, is synthetic. It is deliberately skewed: one customer, one
terminal, one reported transaction and one duplicated row each make up a large share of their table.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from random import Random

from cardsift.schema import FIELDS, UNLABELED_FIELDS
from tests.builders import CSV_HEADER

_BAD_INTEGERS = (
    *(None, "", " ", "n/a", "12.7", "1e3", "１２", "7\x00", "9" * 20),
    *(" 3", "+3", "003", "3\t", "-1", "-3", "-0", str(-(2**63)), str(2**31)),
)
_BAD_AMOUNTS = (
    *(None, "", "12,50", "5d", "0x10p0", "inf", "1e39", "$4"),
    *("NaN", "nan", "0", "-0.0", "-4.5", "5.", ".5", " 5.00 ", "1E2", "1e-40"),
)
_BAD_TIMES_OF_DAY = (
    *(
        " 24:10:00",
        " 47:59:59",
        " 48:00:00",
        " 10:60:05",
        " 23:60:00",
        " 10:59:60",
        " 23:59:60",
    ),
    *(
        " 7:5:3",
        " 10:15",
        "",
        "  ",
        " 10:15:00 ",
        " 10",
        "T10:15:00",
        " 9999:9999:9999",
    ),
)
_BAD_TIMESTAMPS = (
    None,
    "",
    " ",
    "soon",
    "2023-02-30 10:00:00",
    "05.01.2023 10:00:00",
    "1970-1-1 0:0",
)
_HISTORY_FILES = (
    "raw/2023-01.csv",
    "raw/2023-6.csv",
    "raw/dump_2023-10-31.txt",
    "raw/_undated",
)
_INCREMENTAL_FILES = (
    *(
        "raw/2023-10 late.csv",
        "raw/2024-01.csv",
        "raw/2024-1[b].csv",
        "raw/2024-02.csv",
    ),
    *("raw/2024-18.csv", "raw/2024-03/выгрузка.csv", "raw/2023-6.csv"),
)
_ONLINE_START = datetime(2024, 3, 31)
_SCORING_DELAY = timedelta(microseconds=700)


def _maybe_edge_case(
    rng: Random, default: object, edge_cases: Sequence, rate: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < rate else default


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _pick_skewed_key(rng: Random, hot_key: int, n_keys: int) -> int:
    return hot_key if rng.random() < 1 / 3 else rng.randrange(n_keys)


def _make_raw_row(rng: Random, days: Sequence[str], files: Sequence[str]) -> dict:
    time_of_day = f" {rng.randrange(24):02}:{rng.randrange(60):02}:00"
    timestamp = rng.choice(days) + _maybe_edge_case(
        rng, time_of_day, _BAD_TIMES_OF_DAY, 0.3
    )
    is_fraud = rng.random() < 0.2
    int_fields = {
        "transaction_id": 2**40 + rng.randrange(500),
        "customer_id": _pick_skewed_key(rng, 417, 90),
        "terminal_id": _pick_skewed_key(rng, -1, 6),
        "tx_time_seconds": rng.randrange(10**7),
        "tx_time_days": 30,
        "tx_fraud": int(is_fraud),
        "tx_fraud_scenario": rng.randrange(4) if is_fraud else 0,
    }
    row = {
        name: _maybe_edge_case(rng, str(n), _BAD_INTEGERS, 0.1)
        for name, n in int_fields.items()
    }
    amount = str(rng.randrange(1, 200) * (900.5 if is_fraud else 0.25))
    return row | {
        "tx_datetime": _maybe_edge_case(rng, timestamp, _BAD_TIMESTAMPS),
        "tx_amount": _maybe_edge_case(rng, amount, _BAD_AMOUNTS, 0.3),
        "source_file": rng.choice(files),
    }


def _make_upload_lines(rng: Random) -> list[dict]:
    headers = (
        CSV_HEADER,
        "\N{BYTE ORDER MARK}" + CSV_HEADER.upper(),
        ", ".join(f'"{name}"' for name in UNLABELED_FIELDS),
        *(",".join(reversed(FIELDS)), f"{CSV_HEADER},extra", "1,2,3", ""),
    )
    lines = [{"file_path": "up/header only.csv", "line_no": 1, "line_text": CSV_HEADER}]
    for file_index, header in enumerate(headers):
        file_lines = [header]
        for _ in range(30):
            row = _make_raw_row(rng, ["2024-04-30"], ["unused"])
            cells = (
                rng.choice(["{}", '"{}"']).format(row[name] or "") for name in FIELDS
            )
            line = ",".join(cells)
            malformed = (
                "",
                " ",
                header,
                line[:25],
                f"{line},more",
                f'{line}"',
                '"a""b",\\,"",c',
                ",",
            )
            file_lines.append(_maybe_edge_case(rng, line, malformed, 0.4))
        lines += [
            {
                "file_path": f"up/{file_index} é.csv",
                "line_no": 3 + 2 * index,
                "line_text": text,
            }
            for index, text in enumerate(file_lines)
        ]
    rng.shuffle(lines)
    return lines


def _make_store_objects(rng: Random) -> list[dict]:
    keys = {
        *_HISTORY_FILES,
        *_INCREMENTAL_FILES,
        *(
            "raw/",
            "raw/2025-00.csv",
            "raw/2025-123.csv",
            "RAW/2022-01.csv",
            "other/2022-02.csv",
        ),
        *(
            f"cleaned/month_year={month}/a.parquet"
            for month in ("2023-1", "2023-10", "2022-07")
        ),
        *(
            f"cleaned/month_year=2024-1/{name}"
            for name in ("", "_temporary/a.parquet", "a.crc")
        ),
        "cleaned/month_year=2024-13/2024-02.parquet",
    }
    return [
        {
            "object_key": key,
            "size_bytes": rng.randrange(3) * 2**33,
            "modified_at": datetime(2024, 4, rng.randrange(1, 3)),
        }
        for key in sorted(keys)
    ]


def _make_broker_messages(rng: Random) -> list[dict]:
    payloads = []
    for _ in range(120):
        row = _make_raw_row(rng, ["2024-10-01"], ["unused"])
        fields = {name: row[name] for name in UNLABELED_FIELDS if rng.random() < 0.95}
        non_string_values = (4, -1, True, [4], {"a": 4})
        fields["terminal_id"] = _maybe_edge_case(
            rng, row["terminal_id"], non_string_values
        )
        payload = json.dumps(fields)
        malformed = (
            None,
            "",
            " ",
            "{}",
            "7",
            f"[{payload}]",
            payload[:-9],
            payload + payload,
        )
        payloads.append({"payload": _maybe_edge_case(rng, payload, malformed, 0.25)})
    return [
        message
        | {
            "message_id": message_id,
            "partition_no": _pick_skewed_key(rng, 0, 3),
            "appended_at": datetime(2024, 10, 1, 12)
            + timedelta(seconds=rng.uniform(-2, 2)),
        }
        for message_id, message in enumerate(_add_duplicates(rng, payloads))
    ]


def _make_online_row(rng: Random, transaction_id: int) -> dict:
    """Build a row within a microsecond of a fixed timestamp to test ties and window boundaries."""
    event_time = _ONLINE_START + timedelta(
        days=rng.choice((0, 1, 2, 7, 8, 14, 30, 31, 37, 38, 120, 160)),
        minutes=rng.choice((0, 0, 30, 700)),
        microseconds=rng.choice((0, 0, -1, 1)),
    )
    edge_amounts = (None, math.nan, math.inf, 0.0, -3.0, 1e30, 1e-30)
    return {
        "transaction_id": transaction_id,
        "tx_datetime": _maybe_edge_case(
            rng, event_time, (None, datetime(1969, 12, 31, 23, 50)), 0.08
        ),
        "customer_id": _maybe_edge_case(
            rng, _pick_skewed_key(rng, 417, 25), (None, -(2**63), 2**63 - 1)
        ),
        "terminal_id": _maybe_edge_case(
            rng, _pick_skewed_key(rng, 7, 5), (None, -1, 2**63 - 1)
        ),
        "tx_amount": _maybe_edge_case(rng, rng.randrange(1, 60) * 0.5, edge_amounts),
        "tx_fraud": _maybe_edge_case(rng, int(rng.random() < 0.25), (None, 2)),
        "tx_fraud_scenario": rng.choice((None, 0, 1, 2)),
        "received_at": event_time + timedelta(days=_maybe_edge_case(rng, 0, (-1, 40))),
    }


def _make_prediction(rng: Random, prediction_id: int, transaction: dict) -> dict:
    edge_scores = (
        None,
        math.nan,
        -1.0,
        1.5,
        0.0,
        1.0,
        0.29,
        0.57,
        math.nextafter(0.5, 0),
    )
    return {
        "prediction_id": prediction_id,
        "transaction_id": _maybe_edge_case(
            rng, transaction["transaction_id"], (None, -5), 0.05
        ),
        "model_id": rng.choice((1, 1, 2, 3, 99)),
        "scored_at": transaction["received_at"] + rng.randrange(-1, 3) * _SCORING_DELAY,
        "score": _maybe_edge_case(rng, rng.randrange(41) / 40, edge_scores),
    }


def _make_report(rng: Random, feedback_id: int, transaction: dict) -> dict:
    delay = timedelta(
        days=rng.choice((0, 3, 30)), microseconds=rng.choice((0, 0, -1, 1))
    )
    edge_verdicts = (None, "", "unsure", " FRAUD ", "Legit", "fraud\t")
    return {
        "feedback_id": feedback_id,
        "transaction_id": _maybe_edge_case(
            rng, transaction["transaction_id"], (None, -5), 0.05
        ),
        "reported_at": transaction["received_at"] + delay,
        "verdict": _maybe_edge_case(
            rng, rng.choice(("fraud", "legit")), edge_verdicts, 0.3
        ),
    }


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Return rows keyed by table name. The output is deterministic for a given ``seed``."""
    rng = Random(seed)
    history_days = ("2023-01-31", "2023-6-1", "2023-08-15", "2023-10-31")
    history = [_make_raw_row(rng, history_days, _HISTORY_FILES) for _ in range(500)]
    arrival_days = ("2023-10-31", "2024-01-31", "2024-02-29")
    arrivals = [
        _make_raw_row(rng, arrival_days, _INCREMENTAL_FILES) for _ in range(300)
    ]
    arrivals += [row | {"source_file": _INCREMENTAL_FILES[0]} for row in history[:40]]
    online = [_make_online_row(rng, transaction_id) for transaction_id in range(400)]
    predictions = [
        _make_prediction(rng, n, online[_pick_skewed_key(rng, 3, 400)])
        for n in range(900)
    ]
    reports = [
        _make_report(rng, n, online[_pick_skewed_key(rng, 3, 150)]) for n in range(200)
    ]
    weights = {
        "intercept": -3.0,
        "log_amount": 0.4,
        "log_ratio": 0.5,
        "night": None,
        "away": 0.7,
    }
    return {
        "tx_history": _add_duplicates(rng, history),
        "tx_arrivals": _add_duplicates(rng, arrivals),
        "upload_lines": _make_upload_lines(rng),
        "store_objects": _make_store_objects(rng),
        "broker_messages": _make_broker_messages(rng),
        "tx_online": _add_duplicates(rng, online),
        "prediction_log": _add_duplicates(rng, predictions),
        "feedback_reports": _add_duplicates(rng, reports),
        "model_versions": [
            {"model_id": 1, "model_name": "remote", "threshold": 0.5},
            {
                "model_id": 2,
                "model_name": "linear",
                "threshold": 0.25,
                "weights": weights,
            },
            {"model_id": 3, "model_name": "never flags", "threshold": 1.1},
        ],
        "holiday_dates": [
            {"holiday_date": date(2024, 4, day), "holiday_name": f"day {day}"}
            for day in (1, 2)
        ],
    }
