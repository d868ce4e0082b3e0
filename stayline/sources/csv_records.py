"""Parallel record reader for CSV files with multiline quoted fields.

Spark's built-in reader processes each multiline CSV file in a single task. This module reads the
file as lines, using normally sized input splits. A split's initial quote state is unknown, so its
lines are grouped into records for both states: outside and inside quotes. The actual state is
then resolved sequentially from the start of each file, using one small summary row per split.

Grouping only needs the *boundary lines*, where a quote can open or close, and not their text.
As a result, a line's text is only sorted if it is part of a multiline record.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from stayline.errors import InvalidInputError
from stayline.functions.csv_text import has_unclosed_quote
from stayline.sources.scratch import materialize
from stayline.sources.small import collect_at_most, measure, create_small_dataframe

MAX_SPLITS = 2_000_000
# A larger record indicates a stray quote that pairs with another much later in the file.
MAX_RECORD_BYTES = 256 << 20
# Approximate limit on the line numbers each task holds in memory to match multiline record parts.
PARTS_PER_TASK = 100_000
# Lines are partitioned in blocks to keep adjacent lines in the same task.
BLOCK_LINES = 1_000

_INITIAL_QUOTE_STATES = ("outside", "inside")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV records at ``path`` into ``file``, ``is_header`` and ``record`` columns.

    Only each record's terminator (LF or CRLF) is stripped. Empty lines between records are skipped.
    Raises ``InvalidInputError`` with the file name for an unclosed quote or invalid UTF-8.
    """
    lines_df = _read_lines(spark, path)
    if lines_df.where(F.col("opens")).isEmpty():
        records_df = _parse_single_line_records(lines_df)
    else:
        tagged_df = materialize(
            _with_record_starts(lines_df, _find_multiline_spans(lines_df))
        )
        is_multiline = F.col("first_line").isNotNull()
        parts = tagged_df.where(is_multiline).select("*", _is_header("first_line"))
        records_df = _parse_single_line_records(tagged_df.where(~is_multiline)).union(
            _parse_multiline_records(parts)
        )
    text = F.col("record")
    stripped = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return records_df.where(~_is_empty(text)).withColumn("record", stripped)


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _is_header(first_line_col: str) -> Column:
    return F.col(first_line_col).eqNullSafe(F.col("header")).alias("is_header")


def _line_order_window() -> WindowSpec:
    return Window.partitionBy("task", "split").orderBy("number")


def _count_read_tasks(lines_df: DataFrame) -> int:
    """Infer the number of read tasks from the materialized files, as each task writes one."""
    return max(1, len(lines_df.inputFiles()))


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with split metadata, materializing them to keep line numbers stable across passes.

    ``opens`` is true if a line ends inside quotes when it starts outside them. ``stays`` is true
    if it ends inside quotes when it starts inside them.
    """
    line = F.col("value")
    has_quote = line.contains('"')
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            F.spark_partition_id().alias("task"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("offset"),
            F.monotonically_increasing_id().alias("number"),
            line.alias("line"),
            (has_quote & has_unclosed_quote(line)).alias("opens"),
            (~has_quote | has_unclosed_quote(F.concat(F.lit('"'), line))).alias(
                "stays"
            ),
        )
    )
    return lines_df.join(F.broadcast(_split_metadata(lines_df)), ["file", "offset"])


def _split_metadata(lines_df: DataFrame) -> DataFrame:
    """Return each split's global index and its first, last and file header line numbers."""
    stats_df = lines_df.groupBy("file", "offset").agg(
        F.min("number").alias("first"),
        F.max("number").alias("last"),
        F.min(F.when(~_is_empty(F.col("line")), F.col("number"))).alias(
            "first_content"
        ),
        F.bool_and(F.is_valid_utf8("line")).alias("is_utf8"),
    )
    sorted_splits = sorted(
        collect_at_most(stats_df, MAX_SPLITS), key=lambda split: split[:2]
    )
    rows = []
    for file, splits in groupby(sorted_splits, lambda split: split.file):
        header = None
        for split in splits:
            if not split.is_utf8:
                raise InvalidInputError(f"{file} is not UTF-8 text")
            header = split.first_content if header is None else header
            rows.append(
                (file, split.offset, len(rows), split.first, split.last, header)
            )
    schema = "file string, offset long, split long, first long, last long, header long"
    return create_small_dataframe(lines_df.sparkSession, rows, schema)


def _select_boundary_lines(lines_df: DataFrame) -> DataFrame:
    """Select the lines that can open or close a quote, plus each split's first and last line.

    The result omits the text and has one partition per read task. ``file`` is only set on the
    last line of each split.
    """
    number = F.col("number")
    opens = F.col("opens")
    stays_open = F.col("stays")
    is_first = number == F.col("first")
    is_last = number == F.col("last")
    boundaries_df = lines_df.where(opens | ~stays_open | is_first | is_last).select(
        "task",
        "split",
        number,
        opens,
        stays_open,
        F.when(is_last, F.col("file")).alias("file"),
    )
    # The window's default hash partitioning would put more splits in each task as the file grows.
    boundaries_df = boundaries_df.repartitionById(
        _count_read_tasks(lines_df), F.col("task")
    )
    # Most lines with quotes end outside them regardless of the initial state. Only the first of
    # several consecutive such lines can change the state.
    closes = ~opens & ~stays_open
    is_redundant = (
        closes
        & F.lag(closes, default=False).over(_line_order_window())
        & F.col("file").isNull()
    )
    return (
        boundaries_df.withColumn("is_idle", is_redundant)
        .where(~F.col("is_idle"))
        .drop("is_idle")
    )


def _group_by_quote_state(lines_df: DataFrame) -> DataFrame:
    """Compute each boundary line's final quote state and record start for both initial states.

    Counting quotes is not enough, because a quote within an unquoted field is a literal character.
    Instead, each line is parsed starting both outside and inside quotes. If the results match, the
    line resets the state. Otherwise it propagates the state, toggling it if the line opens a quote
    when starting outside. The state applies ``through`` the line before the next boundary.
    """
    opens = F.col("opens").cast("int")
    resets = F.col("opens") == F.col("stays")
    line_window = _line_order_window()
    cumulative_window = line_window.rowsBetween(Window.unboundedPreceding, 0)
    flip_counts_df = (
        _select_boundary_lines(lines_df)
        .withColumn("flips", F.sum(opens).over(cumulative_window))
        .withColumn(
            "void_flips",
            F.max(F.when(resets, F.col("flips") - opens)).over(cumulative_window),
        )
    )
    states_df = flip_counts_df.withColumns(
        {
            initial_state: (F.col("flips") - F.coalesce("void_flips", F.lit(-parity)))
            % 2
            == 1
            for parity, initial_state in enumerate(_INITIAL_QUOTE_STATES)
        }
    )

    def build_state_struct(initial_state: str) -> Column:
        is_record_start = ~F.lag(initial_state, default=initial_state == "inside").over(
            line_window
        )
        first_line = F.max(F.when(is_record_start, F.col("number"))).over(
            cumulative_window
        )
        return F.struct(
            F.col(initial_state).alias("is_open"), first_line.alias("first_line")
        ).alias(initial_state)

    span_end = F.coalesce(F.lead("number").over(line_window) - 1, "number").alias(
        "through"
    )
    return states_df.select(
        "file",
        "split",
        "number",
        span_end,
        *map(build_state_struct, _INITIAL_QUOTE_STATES),
    )


def _collect_split_summaries(boundaries_df: DataFrame) -> list[Row]:
    """Collect each split's final state for both initial quote states, in split order."""
    summaries_df = boundaries_df.where(F.col("file").isNotNull()).select(
        "split", "file", *_INITIAL_QUOTE_STATES
    )
    return sorted(
        collect_at_most(summaries_df, MAX_SPLITS), key=lambda summary: summary.split
    )


def _resolve_split_boundaries(summaries: list[Row]) -> list[tuple]:
    """Pair each split with the first line of the record it continues, or None if there is none."""
    split_starts = []
    for file, splits in groupby(summaries, lambda split: split.file):
        open_record_start = None
        for split in splits:
            split_starts.append((split.split, open_record_start))
            end_state = split.outside if open_record_start is None else split.inside
            if not end_state.is_open:
                open_record_start = None
            elif end_state.first_line is not None:
                open_record_start = end_state.first_line
        if open_record_start is not None:
            raise InvalidInputError(f"{file} has an unclosed quote")
    return split_starts


def _find_multiline_spans(lines_df: DataFrame) -> DataFrame:
    """Find the line ranges (``start`` to ``end``) of multiline records, keyed by ``first_line``."""
    boundaries_df = materialize(_group_by_quote_state(lines_df))
    schema = "split long, inherited long"
    split_starts_df = create_small_dataframe(
        lines_df.sparkSession,
        _resolve_split_boundaries(_collect_split_summaries(boundaries_df)),
        schema,
    )
    state = F.when(F.col("inherited").isNull(), F.col("outside")).otherwise(
        F.col("inside")
    )
    number = F.col("number")
    first_line = F.coalesce(state["first_line"], "inherited")
    end = F.when(state["is_open"], F.col("through")).otherwise(number)
    return (
        boundaries_df.join(F.broadcast(split_starts_df), "split")
        .where(state["is_open"] | (first_line != number))
        .select(number.alias("start"), end.alias("end"), first_line.alias("first_line"))
    )


def _with_record_starts(lines_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Tag each line with its record's ``first_line``, or null for single-line records.

    Uses a shuffle hash join: each task holds its partition of the spans' line numbers in memory
    (the build side) and streams the text (the probe side).
    """
    start = F.col("start")
    end = F.col("end")
    chunk_start = F.col("piece")
    num_parts = measure(spans_df, parts=F.sum(end - start + 1)).parts
    num_partitions = max(
        _count_read_tasks(lines_df), math.ceil(num_parts / PARTS_PER_TASK)
    )
    # Expand in chunks, since a stray quote can make a span too long for a single array.
    chunks_df = spans_df.withColumn(
        "piece", F.explode(F.sequence(start, end, F.lit(BLOCK_LINES)))
    )
    line_numbers = F.sequence(chunk_start, F.least(chunk_start + BLOCK_LINES - 1, end))
    parts = chunks_df.select("first_line", F.explode(line_numbers).alias("number"))

    def repartition_by_block(df: DataFrame) -> DataFrame:
        partition_id = (F.expr(f"number div {BLOCK_LINES}") % num_partitions).cast(
            "int"
        )
        return df.withColumn("task", partition_id).repartitionById(
            num_partitions, F.col("task")
        )

    tagged_df = repartition_by_block(lines_df).join(
        repartition_by_block(parts).hint("shuffle_hash"), ["task", "number"], "left"
    )
    return tagged_df.select("file", "offset", "header", "number", "line", "first_line")


def _parse_single_line_records(lines_df: DataFrame) -> DataFrame:
    """Return one record per line."""
    return lines_df.select("file", _is_header("number"), F.col("line").alias("record"))


def _parse_multiline_records(parts: DataFrame) -> DataFrame:
    """Reassemble multiline records, raising an error if any exceeds ``MAX_RECORD_BYTES``."""
    grouped_parts = parts.groupBy("file", "is_header", "first_line")
    sizes_df = grouped_parts.agg(F.sum(F.octet_length("line") + 1).alias("size"))
    if oversized := sizes_df.where(F.col("size") > MAX_RECORD_BYTES).first():
        raise InvalidInputError(
            f"{oversized.file} has a quote left open for {oversized.size} bytes"
        )
    sorted_lines = F.sort_array(F.collect_list(F.struct("offset", "number", "line")))
    return grouped_parts.agg(
        F.array_join(sorted_lines["line"], "\n").alias("record")
    ).drop("first_line")
