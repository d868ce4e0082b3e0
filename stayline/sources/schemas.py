"""Input table schemas: table names, column types and required columns."""

from __future__ import annotations

from collections.abc import Container, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError

# Arrival timestamp, optional on any table. Only monitoring and point-in-time runs depend on it.
ARRIVAL_COLUMN = "received_at"


@dataclass(frozen=True)
class TableSpec:
    """The schema and required columns of an input table."""

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]

    @property
    def ddl(self) -> str:
        """The schema as a DDL string for Spark readers."""
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())

    def types_with(self, columns: Container[str]) -> Mapping[str, str]:
        """Return the declared types, plus the arrival timestamp if it is in ``columns``."""
        return (
            {**self.types, ARRIVAL_COLUMN: "timestamp"}
            if ARRIVAL_COLUMN in columns
            else self.types
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Validate required columns and cast columns by name to their declared types.

        Missing optional columns are added as nulls. Undeclared columns pass through unchanged.
        """
        require_columns(df, self.required, self.name)
        actual_types = dict(df.dtypes)
        casts = {
            column: (F.col(column) if column in actual_types else F.lit(None)).cast(
                dtype
            )
            for column, dtype in self.types_with(actual_types).items()
            if actual_types.get(column) != dtype
        }
        return df.withColumns(casts) if casts else df


def absent_columns(df: DataFrame, expected: Iterable[str]) -> list[str]:
    """Return the ``expected`` columns missing from ``df``, using exact name matching."""
    actual = set(df.columns)
    return [column for column in expected if column not in actual]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> None:
    """Raise a single ``InvalidInputError`` listing any missing required columns."""
    missing = absent_columns(df, required)
    if missing:
        raise InvalidInputError(
            f"{source} lacks required columns: {', '.join(missing)}"
        )


PURCHASES = TableSpec(
    "purchases",
    {
        "customer_id": "string",
        "date": "date",
        "amount": "double",
        "product": "string",
        "purchase_freq_hint": "double",
    },
    required=("customer_id", "date", "amount"),
)
TICKETS = TableSpec(
    "support_tickets",
    {
        "customer_id": "string",
        "date": "date",
        "text": "string",
        "channel": "string",
        "resolution_time_hours": "double",
        "author": "string",
    },
    required=("customer_id", "date", "text"),
)
MENTIONS = TableSpec(
    "social_mentions",
    {"customer_id": "string", "date": "date", "platform": "string", "text": "string"},
    required=("customer_id", "date", "text"),
)
MESSAGE_LOG = TableSpec(
    "message_log",
    {
        "tweet_id": "bigint",
        "author_id": "string",
        "inbound": "string",
        "created_at": "string",
        "text": "string",
        "in_response_to_tweet_id": "bigint",
    },
    required=(
        "tweet_id",
        "author_id",
        "inbound",
        "created_at",
        "text",
        "in_response_to_tweet_id",
    ),
)
UPLOADS = TableSpec(
    "csv_uploads",
    {"delivery_id": "bigint", "file_name": "string", "content": "string"},
    required=("delivery_id", "file_name", "content"),
)
RISK_SCORES = TableSpec(
    "risk_scores",
    {"customer_id": "string", "risk": "double"},
    required=("customer_id", "risk"),
)
RATED_TEXTS = TableSpec(
    "rated_texts",
    {"rating_id": "bigint", "text": "string", "label": "string"},
    required=("rating_id", "text", "label"),
)
SENTIMENT_WEIGHTS = TableSpec(
    "sentiment_weights",
    {"token": "string", "weight": "int"},
    required=("token", "weight"),
)

FEEDS = (PURCHASES, TICKETS, MENTIONS)

# Maps each feed's CSV file name to its table spec.
FEED_FILES = {
    "transactions.csv": PURCHASES,
    "support_tickets.csv": TICKETS,
    "social_mentions.csv": MENTIONS,
}
