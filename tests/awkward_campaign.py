"""A small campaign dataset covering edge cases.

All accounts, offers and malformed JSON lines are synthetic test data.
"""

import json
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from offerlens.schema import TIME

GUEST = "guest"

OFFER_FIELDS = (
    "id",
    "offer_type",
    "channels",
    "duration",
    "min_value",
    "discount_value",
)
OFFERS = [
    ("week", "bogo", ["web", "email"], 7.0, 10, 10),
    ("short", "discount", ["email", "email", "mobile"], 1.5, 5, 2),
    ("é", "discount", ["email"], 3.0, 20, 5),
    ("instant", "BOGO", [], 0.0, 0, 0),
    ("endless", None, None, None, None, None),
    ("unreadable", "informational", ["Web", None], math.nan, 0, 0),
    ("", "informational", ["Web", "social"], 2.0, 0, 3),
    ("unsent", "bogo", ["web"], 4.0, 1, 1),
]
NEGATIVE_DURATION_OFFERS = [
    ("backwards", "bogo", ["mobile"], -1.5, 5, 5),
    ("slightly backwards", "bogo", ["mobile"], -0.5, 5, 5),
]

LOG_SCHEMA = pa.schema(
    {
        "record_id": pa.int64(),
        "account_id": pa.string(),
        "event": pa.string(),
        TIME: pa.float64(),
        "value": pa.struct(
            {
                "offer id": pa.string(),
                "offer_id": pa.string(),
                "amount": pa.float64(),
                "reward": pa.float64(),
            }
        ),
        "load_day": pa.int32(),
    }
)

_ACCOUNTS = [
    "",
    "A",
    "a",
    " a",
    "ñandú",
    *(f"customer {number}" for number in range(145)),
]
_AMOUNTS = [
    0.1,
    0.2,
    1.005,
    2.675,
    -0.125,
    0.0,
    5.0,
    12.34,
    80.0,
    None,
    math.nan,
    math.inf,
]
_INVALID_EVENT_TYPES = [
    None,
    "Transaction",
    "offer dismissed",
    "Offer Received",
    "offer viewed ",
    "",
]
_EDGE_CASE_TIMES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    -2.5,
    4.0,
    5.0,
    29.0,
    30.0,
    41.5,
]
_MALFORMED_LINES = [
    "",
    "  ",
    "null",
    "{}",
    "export failed",
    '{"id": "cut',
    '{"id": "x"} junk',
    "[]",
]


def events(offer_ids: list[str], seed: int = 7) -> list[dict]:
    """Generate raw events on a half-day grid to force ties. GUEST has a third of the rows."""
    rng, log = random.Random(seed), []

    def emit(account_id, event_type, time, **payload) -> None:
        row = {
            "account_id": account_id,
            "event": event_type,
            TIME: time,
            "value": payload,
        }
        edge_case_values = {
            "account_id": None,
            "event": rng.choice(_INVALID_EVENT_TYPES),
            TIME: rng.choice(_EDGE_CASE_TIMES),
            "value": rng.choice(
                [None, {**payload, "offer id": "week", "offer_id": "short"}]
            ),
        }
        row |= {
            field: value
            for field, value in edge_case_values.items()
            if rng.random() < 0.02
        }
        for _ in range(rng.choice([1] * 12 + [2, 3])):
            log.append(row | {"load_day": int(time) + rng.choice([0] * 6 + [3, 9])})

    for account_id in _ACCOUNTS + [GUEST] * 75:
        for _ in range(rng.randint(0, 4)):
            offer = rng.choice([*offer_ids, "unknown"])
            sent_at = rng.choice([0, 0, 5, 6, 12, 18, 26]) + rng.choice(
                [0.0, 0.0, 0.5, 1.5, 3.0]
            )
            emit(account_id, "offer received", sent_at, **{"offer id": offer})
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                delay = rng.choice([0, 0, 0.5, 1.5, 2, 7])
                emit(account_id, "offer viewed", sent_at + delay, **{"offer id": offer})
            if rng.random() < 0.5:
                delay = rng.choice([0, 1, 1.5, 3, 7.5])
                reward = rng.choice([2.0, 10.0, None])
                emit(
                    account_id,
                    "offer completed",
                    sent_at + delay,
                    offer_id=offer,
                    reward=reward,
                )
        for _ in range(rng.randint(0, 14)):
            emit(
                account_id,
                "transaction",
                rng.randrange(60) / 2,
                amount=rng.choice(_AMOUNTS),
            )

    rng.shuffle(log)
    return [row | {"record_id": 2**53 + 3 * i} for i, row in enumerate(log)]


def profiles(seed: int) -> list[dict]:
    """Generate raw profiles. Some accounts have no profile, and some profiles have no events."""
    rng = random.Random(seed)
    dates = [
        "20170212",
        "20160229",
        "20190301",
        "20170229",
        "2017021",
        "2017-02-12",
        "",
        None,
    ]
    rows = [
        {
            "id": account_id,
            "age": rng.choice([118, None, -1, 0, 25, 29, 30, 64]),
            "credit_card_limit": rng.choice(
                [None, math.nan, 0.0, 5000.0, 5000.0, 9000.5]
            ),
            "gender": rng.choice([None, "", "F", "f", "M", "None"]),
            "registered_on": rng.choice([*dates, "20170212\n", "２０１７０２１２"]),
        }
        for account_id in [GUEST, f"idle {seed}", *_ACCOUNTS[:-10]]
    ]
    return rows + rows[:5]


def make_assignments(offer_ids: list[str], seed: int) -> pa.Table:
    """Generate wave assignments, including duplicate and conflicting rows.

    Wave 5 has no holdout group, and wave 6 has no treatment arm.
    """
    rng = random.Random(seed)
    choices = [*offer_ids, "unknown", None, None, None]
    rows = [(None, 6, 26, None), ("A", 5, 12, "week"), ("a", 5, 13, "week")]
    for account_id in [*_ACCOUNTS, None, f"idle {seed}", *[GUEST] * 75]:
        for wave, day in enumerate([-3, 0, 5, 26], start=1):
            rows += [(account_id, wave, day, rng.choice(choices))] * rng.choice(
                [0, 1, 1, 1, 2]
            )
            if rng.random() < 0.1:
                rows.append(
                    (account_id, wave, day + rng.randrange(2), rng.choice(choices))
                )
    columns = {
        "account_id": pa.string(),
        "wave": pa.int32(),
        "send_day": pa.int32(),
        "offer_id": pa.string(),
    }
    table = pa.table(list(zip(*rows)), schema=pa.schema(columns))
    return table.add_column(
        0, "assignment_id", pa.array(range(2**53, 2**53 + len(rows)))
    )


def _make_json_lines(records: list[dict], file_prefix: str) -> pa.Table:
    def to_json(record: dict) -> str:
        text = (
            json.dumps(record)
            .replace("-Infinity", '"None"')
            .replace("Infinity", '"42"')
        )
        return text.replace("NaN", '"nan"')

    return _make_numbered_lines(
        [*map(to_json, records), *_MALFORMED_LINES], file_prefix
    )


def _make_numbered_lines(texts: list[str], file_prefix: str) -> pa.Table:
    return pa.Table.from_pylist(
        [
            {
                "line_id": 2**53 + n,
                "file_name": f"{file_prefix}-{n % 3}.json",
                "json_text": text,
            }
            for n, text in enumerate(texts)
        ]
    )


def write(output_dir: Path, offers: list[tuple] = OFFERS, seed: int = 7) -> None:
    """Write the campaign's typed tables and raw JSON exports as Parquet files."""
    catalog = [dict(zip(OFFER_FIELDS, offer)) for offer in offers]
    log = events([offer["id"] for offer in catalog if offer["id"] != "unsent"], seed)
    offer_texts = [
        json.dumps([offer | {"duration": 1.0} for offer in catalog]),
        json.dumps([{"id": "week"}, {"id": None}, *catalog]).replace("NaN", '"long"'),
        json.dumps([{"id": "short"}, 5]),
        json.dumps([{"id": "short"}])[:-1],
        json.dumps({"id": "short"}),
    ]
    tables = {
        "offer_catalog": pa.Table.from_pylist(catalog),
        "account_profiles": pa.Table.from_pylist(profiles(seed)),
        "campaign_log": pa.Table.from_pylist(log, LOG_SCHEMA),
        "wave_assignments": make_assignments([offer["id"] for offer in catalog], seed),
        "offer_json_lines": _make_numbered_lines(offer_texts, "offers"),
        "profile_json_lines": _make_json_lines(
            profiles(seed + 1)[:90] + profiles(seed)[:30], "profile"
        ),
        "event_json_lines": _make_json_lines(log, "events"),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
