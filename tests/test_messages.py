from __future__ import annotations

from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from stayline.errors import InvalidInputError, MissingTableError
from stayline.operators import conversations, messages
from stayline.plans.ingest import adapt_message_log
from stayline.queries import intake
from stayline.sources.inputs import read_feeds, read_message_log, read_table
from stayline.sources.schemas import MESSAGE_LOG
from tests.support import assert_same_rows, assert_same_table

# All messages in this file are synthetic test data.
NOON = "Tue Mar 04 12:00:00 +0000 2025"


def test_every_row_is_either_clean_or_rejected_with_a_reason(table):
    log_df = table(
        MESSAGE_LOG.ddl,
        (1, "7", "TRUE", NOON, " hello\n", None),
        (2, None, "True", NOON, "hello", None),
        (3, "7", "1", NOON, "hello", None),
        (4, "7", None, NOON, "hello", None),
        (5, "7", "True", NOON, "\t", None),
        (6, "7", "True", "yesterday", "hello", None),
    )
    clean_df = messages.clean_messages(log_df).select("tweet_id", "inbound", "text")
    assert_same_rows(clean_df, [(1, True, "hello")])
    _, rejected_df = messages.split_valid_invalid(messages.parse_messages(log_df))
    assert_same_table(rejected_df.drop("reason"), log_df.where("tweet_id > 1"))
    assert [row.reason for row in rejected_df.orderBy("tweet_id").collect()] == [
        "missing_author",
        "invalid_inbound",
        "invalid_inbound",
        "blank_text",
        "invalid_created_at",
    ]


@pytest.fixture(scope="module")
def spans(spark):
    return spark.range(3_000).selectExpr(
        "concat('TW-', id) AS customer_id",
        "if(id % 10 = 0, 500, id % 40 + 1) AS interactions",
        "timestamp '2025-03-04 23:30:00Z' AS first_at",
        "id % 9 AS span_days",
    )


def test_proxy_purchases_stay_within_bounds(spans):
    purchases = (
        messages.proxy_purchases(spans)
        .join(spans.drop("first_at"), "customer_id")
        .toPandas()
    )
    base_amount = 30 + np.minimum(240, 1.8 * purchases["interactions"])
    day_offsets = (
        pd.to_datetime(purchases["date"]) - pd.Timestamp("2025-03-04")
    ).dt.days
    assert (
        purchases["amount"]
        .between(0.55 * base_amount - 0.005, 1.25 * base_amount + 0.005)
        .all()
    )
    assert (purchases["amount"] / base_amount).mean() == pytest.approx(0.9, abs=0.01)
    assert day_offsets.between(0, np.maximum(1, purchases["span_days"])).all()
    assert set(day_offsets[purchases["span_days"] == 0]) == {0, 1}
    assert purchases["purchase_freq_hint"].between(0.05, 1).all()
    proportions = purchases["product"].value_counts(normalize=True).to_dict()
    assert proportions == pytest.approx(
        dict.fromkeys(messages.PRODUCTS, 0.25), abs=0.02
    )

    by_customer = purchases.groupby("customer_id")
    counts = by_customer.size()
    base_counts = by_customer["interactions"].first() // 3
    assert len(counts) == 3_000 and (by_customer["purchase_no"].max() == counts).all()
    assert counts.between(
        np.minimum(18, base_counts + 1), np.minimum(18, base_counts + 4)
    ).all()
    assert set((counts - base_counts)[base_counts < 14]) == {1, 2, 3, 4}


def test_proxy_purchases_depend_on_seed_but_not_partitioning(spans):
    purchases = messages.proxy_purchases(spans)
    assert_same_table(messages.proxy_purchases(spans.repartition(5)), purchases)
    assert purchases.intersect(messages.proxy_purchases(spans, seed=43)).count() < 10


def test_long_reply_chain_resolves_in_few_passes(spark, monkeypatch):
    store_pass_spy = Mock(wraps=conversations._store_pass)
    monkeypatch.setattr(conversations, "_store_pass", store_pass_spy)
    reply_chain = spark.range(1_000).selectExpr(
        "id AS tweet_id", "nullif(id + 1, 1000) AS in_response_to_tweet_id"
    )
    expected = [
        (tweet_id, 999, 999 - tweet_id, False, 1_000) for tweet_id in range(1_000)
    ]
    assert_same_rows(conversations.conversation_threads(reply_chain), expected)
    assert store_pass_spy.call_count <= 11


def test_reply_cycles_produce_no_threads(table):
    log_df = table(
        "tweet_id bigint, in_response_to_tweet_id bigint",
        (1, 1),
        (2, 3),
        (3, 2),
        (4, 2),
    )
    expected = [(tweet_id, None, None, None, None) for tweet_id in (1, 2, 3, 4)]
    assert_same_rows(conversations.conversation_threads(log_df), expected)


def test_adapter_writes_three_raw_tables_and_reports_row_counts(
    spark, odd_folder, store
):
    log_df = read_table(spark, odd_folder, MESSAGE_LOG)
    audit = adapt_message_log(log_df, store).first()
    feeds = read_feeds(spark, store.folder)

    assert_same_table(feeds.purchases, intake.proxy_purchases(spark, odd_folder))
    assert_same_table(feeds.tickets, intake.messages_to_tickets(spark, odd_folder))
    assert_same_table(feeds.mentions, intake.messages_to_mentions(spark, odd_folder))
    assert audit.asDict() == {
        "source_rows": log_df.count(),
        "clean_rows": messages.clean_messages(log_df).count(),
        "customers": intake.activity_span(spark, odd_folder).count(),
        "purchase_rows": feeds.purchases.count(),
        **dict.fromkeys(
            ["inbound_rows", "ticket_rows", "mention_rows"], feeds.tickets.count()
        ),
    }


def test_adapter_writes_nothing_without_inbound_messages(table, store):
    log_df = table(MESSAGE_LOG.ddl, (1, "HelpDesk", "False", NOON, "We are open", None))
    with pytest.raises(InvalidInputError, match="no usable message"):
        adapt_message_log(log_df, store)
    assert store.notes("support_tickets") is None


def test_read_message_log_resolves_csv_columns_by_name(spark, tmp_path):
    path = tmp_path / "log.csv"
    path.write_text(
        "text,tweet_id,author_id,inbound,created_at,answers,in_response_to_tweet_id\n"
        f'"Two\nlines, ""quoted""",9007199254740993,007,True,{NOON},"3,4",1.0\n'
        f"Hello,1,HelpDesk,False,{NOON},,\n"
    )
    parent_row = (1, "HelpDesk", "False", NOON, "Hello", None)
    reply_row = (9007199254740993, "007", "True", NOON, 'Two\nlines, "quoted"', 1)
    assert_same_rows(read_message_log(spark, str(path)), [parent_row, reply_row])
    with pytest.raises(MissingTableError, match="other.csv"):
        read_message_log(spark, str(tmp_path / "other.csv"))
