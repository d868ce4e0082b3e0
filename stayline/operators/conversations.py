"""Conversation analysis of the message log: reply threads, response times and resolution."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.config import DEFAULTS, SentimentRules
from stayline.functions.dates import hours_between
from stayline.operators import joins
from stayline.operators.joins import find_hot_keys, compute_salt_counts, salted_join
from stayline.operators.messages import clean_messages, author_customer_id
from stayline.operators.sentiment import with_keyword_score
from stayline.operators.totals import union_tables
from stayline.sources.scratch import materialize
from stayline.sources.small import measure

# With few unresolved messages, no key can be hot and overhead dominates, so batch hops per pass.
SMALL_INPUT_HOPS = 5


def first_response_times(log: DataFrame) -> DataFrame:
    """Count each customer's messages and those a company answered directly, with wait hours."""
    messages = materialize(clean_messages(log).drop("text").distinct())
    questions = messages.where("inbound").select(
        "tweet_id", "author_id", F.col("created_at").alias("asked_at")
    )
    answers = messages.where(~F.col("inbound")).select(
        F.col("in_response_to_tweet_id").alias("tweet_id"),
        F.col("tweet_id").alias("answer_id"),
        "created_at",
    )
    response_times = (
        salted_join(
            answers,
            questions,
            "tweet_id",
            find_hot_keys(answers, "tweet_id"),
            "answer_id",
        )
        .where(F.col("created_at") >= F.col("asked_at"))
        .groupBy("tweet_id", "author_id")
        .agg(F.min(hours_between("asked_at", "created_at")).alias("wait"))
    )
    return (
        union_tables(questions, response_times)
        .groupBy(author_customer_id())
        .agg(
            F.count("asked_at").alias("messages"),
            F.count("wait").alias("answered"),
            F.avg("wait").alias("avg_wait_hours"),
            F.max("wait").alias("max_wait_hours"),
        )
    )


def find_roots(log: DataFrame) -> DataFrame:
    """Return ``root_id``, ``depth`` and ``root_is_orphan`` for each distinct message.

    Uses pointer doubling: each pass replaces a message's ancestor with that ancestor's ancestor,
    so a chain of n replies takes at most log2(n) passes. Resolved messages skip later passes.
    If any unresolved message leads to a root, the nearest one reaches it in the next pass. Once a
    pass resolves nothing, the remaining messages must lead into a cycle, and get null values.
    """
    pointers, row_count, unresolved_count = _store_pass(_init_parent_pointers(log))
    resolved_batches: list[DataFrame] = []
    while 0 < unresolved_count < row_count:
        unresolved = pointers.where(~F.col("at_root"))
        all_pointers = union_tables(pointers, *resolved_batches)
        if unresolved_count > joins.ROWS_PER_TASK:
            unresolved = _jump_pointers(
                unresolved, all_pointers, find_hot_keys(unresolved, "ancestor")
            )
        else:
            for _ in range(SMALL_INPUT_HOPS):
                unresolved = _jump_pointers(unresolved, all_pointers, hot={})
        resolved_batches.append(pointers.where("at_root"))
        pointers, row_count, unresolved_count = _store_pass(unresolved)
    at_root = F.col("at_root")
    return union_tables(pointers, *resolved_batches).select(
        "tweet_id",
        F.when(at_root, F.col("ancestor")).alias("root_id"),
        F.when(at_root, F.col("depth").cast("int")).alias("depth"),
        F.when(at_root, F.col("root_is_orphan")).alias("root_is_orphan"),
    )


def conversation_threads(log: DataFrame) -> DataFrame:
    """Return the output of ``find_roots`` with each thread's message count as ``thread_size``."""
    roots = find_roots(log)
    resolved = roots.where(F.col("root_id").isNotNull())
    thread_sizes = materialize(
        resolved.groupBy("root_id").agg(F.count("*").alias("thread_size"))
    )
    salt_counts = compute_salt_counts(thread_sizes, "root_id", "thread_size")
    joined = salted_join(resolved, thread_sizes, "root_id", salt_counts, "tweet_id")
    return union_tables(roots.where(F.col("root_id").isNull()), joined)


def thread_resolution(
    log: DataFrame, rules: SentimentRules = DEFAULTS.sentiment
) -> DataFrame:
    """Summarize size, duration and opening and closing sentiment for each thread with a customer.

    Messages dropped by cleaning still link a thread together, but are not counted.
    """
    scored = with_keyword_score(clean_messages(log), rules)
    messages = scored.select(
        "tweet_id", "author_id", "inbound", "created_at", "sentiment_score"
    )
    inbound = F.col("inbound")
    customer_message = F.when(
        inbound, F.struct("created_at", "tweet_id", "sentiment_score")
    )
    threads = (
        messages.distinct()
        .join(find_roots(log).where(F.col("root_id").isNotNull()), "tweet_id")
        .groupBy("root_id")
        .agg(
            F.count_if(inbound).alias("inbound_messages"),
            F.count_if(~inbound).alias("company_messages"),
            F.count_distinct(F.when(inbound, F.col("author_id"))).alias("customers"),
            F.min(customer_message).alias("opening"),
            F.max(customer_message).alias("closing"),
            F.max(F.when(~inbound, F.col("created_at"))).alias("last_answer_at"),
        )
    )
    hours = hours_between("opening.created_at", "last_answer_at")
    return threads.where(F.col("inbound_messages") > 0).select(
        "root_id",
        "inbound_messages",
        "company_messages",
        "customers",
        F.col("opening.created_at").alias("opened_at"),
        F.when(hours >= 0, hours).alias("resolution_hours"),
        F.col("opening.sentiment_score").alias("opening_sentiment"),
        F.col("closing.sentiment_score").alias("closing_sentiment"),
    )


def _init_parent_pointers(log: DataFrame) -> DataFrame:
    """Deduplicate messages and point each at its parent, or at itself if none is in the log."""
    parent = F.col("parent")
    edges = materialize(
        log.groupBy("tweet_id").agg(F.max("in_response_to_tweet_id").alias("parent"))
    )
    replies = edges.where(parent.isNotNull())
    parent_lookup = edges.select(
        F.col("tweet_id").alias("parent"), F.lit(True).alias("parent_is_logged")
    )
    salt_counts = find_hot_keys(replies, "parent")
    joined = salted_join(
        replies, parent_lookup, "parent", salt_counts, "tweet_id", how="left"
    )
    is_root = F.col("parent_is_logged").isNull()
    return union_tables(joined, edges.where(parent.isNull())).select(
        "tweet_id",
        F.when(is_root, F.col("tweet_id")).otherwise(parent).alias("ancestor"),
        (~is_root).cast("bigint").alias("depth"),
        is_root.alias("at_root"),
        (is_root & parent.isNotNull()).alias("root_is_orphan"),
    )


def _jump_pointers(
    unresolved: DataFrame, all_pointers: DataFrame, hot: Mapping[int, int]
) -> DataFrame:
    """Point each unresolved message at its ancestor's ancestor. A root points at itself."""
    ancestors = all_pointers.withColumnsRenamed(
        {"ancestor": "further", "depth": "further_depth", "tweet_id": "ancestor"}
    )
    pointers = unresolved.select("tweet_id", "ancestor", "depth")
    return salted_join(pointers, ancestors, "ancestor", hot, "tweet_id").selectExpr(
        "tweet_id",
        "further AS ancestor",
        "depth + further_depth AS depth",
        "at_root",
        "root_is_orphan",
    )


def _store_pass(pointers: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize a pass's pointers and return them with their total and unresolved counts."""
    materialized = materialize(pointers)
    return materialized, *measure(
        materialized, size=F.count("*"), open=F.count_if(~F.col("at_root"))
    )
