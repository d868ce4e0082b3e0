"""Distributed ranks and running totals over a global sort order.

A window without a partition key sends every row to one task, and a low-cardinality key is little
better. Instead, rows are range-partitioned into consecutive slices of similar size. Each slice
computes its running total in its own window, offset by the sum of the preceding slices.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stayline.functions.numeric import zero_if_null
from stayline.sources.scratch import materialize
from stayline.sources.small import collect_at_most, create_small_dataframe

# Limit on collected subtotals: one per slice (shuffle partition), plus at most one more per group.
MAX_SLICES = 500_000


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    measures: Mapping[str, Column],
    within: Sequence[str] = (),
    head_percent: int | None = None,
) -> DataFrame:
    """Add an inclusive running total ``running_<name>`` and a total ``all_<name>`` per measure.

    ``order_by`` must not have ties; to treat tied rows as one, group by the sort key first. Totals
    reset for each ``within`` group. Group keys must be low-cardinality and non-null, but groups may
    be of any size. Null measure values count as 0. With ``head_percent``, slices that start beyond
    that percentage of the first measure's total are pruned; that measure must be non-negative.
    """
    measure_names = list(measures)
    keys = [*within, "_slice"]
    # Range bounds come from a sample, so materialize the slice ids before anything uses them.
    partitioned = materialize(
        df.withColumns(
            {f"_own_{name}": zero_if_null(expr) for name, expr in measures.items()}
        )
        .repartitionByRange(*within, *order_by)
        .withColumn("_slice", F.spark_partition_id())
    )
    offsets, num_slices = _compute_slice_offsets(
        partitioned, keys, measure_names, head_percent
    )
    partitioned = partitioned.where(F.col("_slice") < num_slices)
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = [
        (F.col(f"_start_{name}") + F.sum(f"_own_{name}").over(window)).alias(
            f"running_{name}"
        )
        for name in measure_names
    ]
    if num_slices > 1:
        # The window's default hash partitioning would give some tasks several slices, others none.
        partitioned = partitioned.repartitionById(num_slices, F.col("_slice"))
    return partitioned.join(F.broadcast(offsets), keys).select(
        *df.columns, *running_totals, *(f"all_{name}" for name in measure_names)
    )


def with_report_rank(report: DataFrame, rank_by: str, *tiebreakers: str) -> DataFrame:
    """Add a 1-based ``position`` to a small report: ``rank_by`` descending, then ``tiebreakers``."""
    entry = F.struct(
        -F.col(rank_by), *tiebreakers, F.struct(*report.columns).alias("row")
    )
    ordered = report.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    numbered = ordered.select(F.posexplode("entries").alias("index", "entry"))
    return numbered.select("entry.row.*", (F.col("index") + 1).alias("position"))


def _compute_slice_offsets(
    partitioned: DataFrame,
    keys: list[str],
    measure_names: list[str],
    head_percent: int | None,
) -> tuple[DataFrame, int]:
    """Return the offsets and group totals per group and slice, and the number of slices needed."""
    subtotals = partitioned.groupBy(*keys).agg(
        *(F.sum(f"_own_{name}").alias(name) for name in measure_names)
    )
    subtotal_rows = sorted(
        collect_at_most(subtotals, MAX_SLICES), key=lambda row: row["_slice"]
    )

    group_totals: defaultdict[tuple, Counter] = defaultdict(Counter)
    slice_offsets = []
    for row in subtotal_rows:
        group = row[: len(keys) - 1]
        slice_offsets.append(
            (
                group,
                row["_slice"],
                [group_totals[group][name] for name in measure_names],
            )
        )
        group_totals[group].update({name: row[name] for name in measure_names})
    offset_rows = [
        (
            *group,
            slice_id,
            *offsets,
            *(group_totals[group][name] for name in measure_names),
        )
        for group, slice_id, offsets in slice_offsets
    ]

    fields = [subtotals.schema[key] for key in keys] + [
        StructField(prefix + name, subtotals.schema[name].dataType)
        for prefix in ("_start_", "all_")
        for name in measure_names
    ]
    required_slice_ids = (
        slice_id
        for group, slice_id, offsets in slice_offsets
        if head_percent is None
        or offsets[0] * 100 <= group_totals[group][measure_names[0]] * head_percent
    )
    return (
        create_small_dataframe(
            partitioned.sparkSession, offset_rows, StructType(fields)
        ),
        max(required_slice_ids, default=0) + 1,
    )
