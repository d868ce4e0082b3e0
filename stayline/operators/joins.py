"""Customer table joins, and salted many-to-one joins for skewed keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.rules import first_match

# Keys with more rows than this are salted across multiple tasks.
ROWS_PER_TASK = 100_000
# A key outside the N largest has fewer rows than an average task on N cores, so it needs no salt.
MAX_HOT_KEYS = 20_000


def join_customer_tables(customers: DataFrame, *tables: DataFrame) -> DataFrame:
    """Left join each table on ``customer_id``, adding only the columns not already present."""
    for table in tables:
        new_cols = [name for name in table.columns if name not in customers.columns]
        customers = customers.join(
            table.select("customer_id", *new_cols), "customer_id", "left"
        )
    return customers


def compute_salt_counts(key_counts: DataFrame, key: str, size: str) -> dict[Any, int]:
    """Return the salt bucket count for each hot key, given a table of one ``size`` per ``key``."""
    hot_keys = key_counts.where((F.col(size) > ROWS_PER_TASK) & F.col(key).isNotNull())
    top_keys = hot_keys.select(key, size).orderBy(F.desc(size)).take(MAX_HOT_KEYS)
    return {
        key_value: math.ceil(row_count / ROWS_PER_TASK)
        for key_value, row_count in top_keys
    }


def find_hot_keys(rows: DataFrame, key: str) -> dict[Any, int]:
    """Count rows per key and return each hot key's salt count from ``compute_salt_counts``."""
    return compute_salt_counts(rows.groupBy(key).count(), key, "count")


def salted_join(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    hot: Mapping[Any, int],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a ``lookup_table`` with unique keys, salting hot keys to avoid skew.

    Rows with a hot key are salted by a hash of ``salt_by``, and the matching lookup row is
    replicated for each salt. The result equals the unsalted join regardless of ``hot``.
    """
    if not hot:
        return rows.join(lookup_table, key, how)
    # Round salt counts up to powers of two, so a few set lookups cover any number of hot keys.
    keys_by_salt_count = defaultdict(list)
    for key_value, num_tasks in hot.items():
        keys_by_salt_count[1 << (num_tasks - 1).bit_length()].append(key_value)
    salt_count = first_match(
        ((F.col(key).isin(keys), count) for count, keys in keys_by_salt_count.items()),
        1,
    )
    salted_rows = rows.withColumn(
        "_share", F.pmod(F.xxhash64(salt_by), salt_count).cast("int")
    )
    replicated_lookup = lookup_table.withColumn(
        "_share", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_rows.join(replicated_lookup, [key, "_share"], how).drop("_share")
