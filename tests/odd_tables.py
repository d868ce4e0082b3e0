"""Small input tables covering edge cases. All customers, messages and texts are synthetic."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections.abc import Mapping
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARRIVAL_FIELDS = {"received_at": pa.timestamp("us", "UTC")}
_EVENT_FIELDS = {"customer_id": pa.string(), "date": pa.date32()}
SCHEMAS = {
    "purchases": {
        **_EVENT_FIELDS,
        "amount": pa.float64(),
        "product": pa.string(),
        "purchase_freq_hint": pa.float64(),
        **_ARRIVAL_FIELDS,
    },
    "support_tickets": {
        **_EVENT_FIELDS,
        "text": pa.string(),
        "channel": pa.string(),
        "resolution_time_hours": pa.float64(),
        "author": pa.string(),
        **_ARRIVAL_FIELDS,
    },
    "social_mentions": {
        **_EVENT_FIELDS,
        "platform": pa.string(),
        "text": pa.string(),
        **_ARRIVAL_FIELDS,
    },
    "message_log": {
        "tweet_id": pa.int64(),
        "author_id": pa.string(),
        "inbound": pa.string(),
        "created_at": pa.string(),
        "text": pa.string(),
        "in_response_to_tweet_id": pa.int64(),
    },
    "risk_scores": {"customer_id": pa.string(), "risk": pa.float64()},
    "sentiment_weights": {"token": pa.string(), "weight": pa.int32()},
}

TEXTS = (
    "Great onboarding, the parcel came fast",
    "Great app and fast checkout, but a few bugs",
    "Please resend the invoice",
    "Slow replies and my case is unresolved",
    "TERRIBLE packaging",
    "Disappointed: bugs, bugs and more bugs",
    "great and fast, yet slow, terrible, bugs",
    '\t"Déçu", vraiment\r\nC:\\slow\N{NO-BREAK SPACE}',
    "\N{FULLWIDTH LATIN CAPITAL LETTER G}REAT \N{SLIGHTLY SMILING FACE}",
    "log " * 600 + "terrible",
    " \N{IDEOGRAPHIC SPACE}\n",
    "",
    None,
)
WEIGHTS = {
    "great": 1500,
    "slow": -900,
    "terrible": -2000,
    "bugs": -400,
    "déçu": -1200,
    "log": 0,
}
SKEWED_CUSTOMER_ID = "CUST-1"


def make_table(name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of the named input table."""
    columns = SCHEMAS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def write_tables(folder: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table to ``folder`` as a Parquet file and return the folder path."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def make_edge_case_tables(seed: int = 7) -> dict[str, pa.Table]:
    """Build tables with nulls, NaN, infinities, duplicates, ties, cycles and key skew.

    About a third of the event rows share one customer ID.
    """
    rng = random.Random(seed)
    customers = [f"CUST-{number}" for number in range(2, 60)]
    customers += ["cust-2", "CUST-2 ", "", "Ünï", None]
    tied_customers = [f"CUST-9{number:02}" for number in range(25)]

    def make_events(count: int, *choices: tuple | list) -> list[tuple]:
        rows = []
        for _ in range(count):
            customer = (
                SKEWED_CUSTOMER_ID if rng.random() < 1 / 3 else rng.choice(customers)
            )
            day = dt.date(2025, 1, 1) + dt.timedelta(rng.randrange(430))
            delay = rng.choice([0, 1, 23, 47, 48, 900])
            rows.append(
                (
                    customer,
                    day,
                    *map(rng.choice, choices),
                    _make_arrival_timestamp(day, delay),
                )
            )
        return rows + rng.sample(rows, count // 10)

    def make_purchases(customer: str, *amounts: float | None) -> list[tuple]:
        day = dt.date(2025, 12, 1)
        return [
            (customer, day, amount, "Core", 0.5, _make_arrival_timestamp(day, 2))
            for amount in amounts
        ]

    amounts = [None, math.nan, 0.0, -40.0, 0.1] + [
        round(rng.uniform(5, 400), 2) for _ in range(30)
    ]
    purchases = [
        *make_events(
            220, amounts, ("Core", "Plus", None), (0.3, None, math.nan, math.inf)
        ),
        *make_purchases("CUST-701", None, math.nan),
        *make_purchases("CUST-702", math.inf, 10.0),
        *make_purchases("CUST-703", -math.inf),
        *make_purchases("CUST-704", math.inf, -math.inf),
        *(
            row
            for customer in tied_customers
            for row in make_purchases(customer, 900.0)
        ),
    ]
    hours = (1.5, 30.0, 72.25, -2.0, None, math.nan, math.inf, -math.inf)
    risks = (0.0, 0.1, 0.3, 0.5, 0.6, 0.85, 0.9, 1.0, None, math.nan, 1.5, -0.1)
    rows_by_table = {
        "purchases": purchases,
        "support_tickets": make_events(
            350, TEXTS, ("chat", "Chat ", "EMAIL", None), hours, ("A", None)
        ),
        "social_mentions": make_events(300, ("forum", "Video", None), TEXTS),
        "message_log": _make_message_rows(rng),
        "risk_scores": [
            *(
                (customer, rng.choice(risks))
                for customer in customers[5:-1] + ["CUST-0"]
            ),
            *((customer, 0.9) for customer in tied_customers),
        ],
        "sentiment_weights": list(WEIGHTS.items()),
    }
    return {name: make_table(name, rows) for name, rows in rows_by_table.items()}


def _make_arrival_timestamp(day: dt.date, delay_hours: int) -> dt.datetime:
    return dt.datetime.combine(day, dt.time.min, dt.timezone.utc) + dt.timedelta(
        hours=delay_hours
    )


def _make_message_rows(rng: random.Random) -> list[tuple]:
    parent_ids = {
        **{
            tweet_id: rng.choice([None, 9_999, rng.randrange(tweet_id)])
            for tweet_id in range(1, 100)
        },
        **{tweet_id: tweet_id + 1 for tweet_id in range(100, 140)},
        **dict.fromkeys(range(200, 280), 5),
        **{300: 300, 301: 302, 302: 303, 303: 301, 304: 301, 305: 304},
    }
    rows = []
    for tweet_id, parent_id in parent_ids.items():
        created_at = dt.datetime(2025, 3, 8) + dt.timedelta(hours=rng.randrange(100))
        offset = rng.choice(["+0000", "-0800", "+0530"])
        timestamps = [created_at.strftime(f"%a %b %d %H:%M:%S {offset} %Y")] * 30
        timestamps += [None, "", "Wed Ju", "Sun Feb 30 10:15:00 +0000 2025"]
        author = rng.choice(["7", "7", "7", "07", "8", "9", "10", "HelpDesk", None])
        inbound = rng.choice(
            ["True", "False", "TRUE", "false"] * 6 + [" True", "1", "yes", None]
        )
        rows.append(
            (
                tweet_id,
                author,
                inbound,
                rng.choice(timestamps),
                rng.choice(TEXTS),
                parent_id,
            )
        )
    rows += rng.sample(rows, 25)
    rng.shuffle(rows)
    return rows
