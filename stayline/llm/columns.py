"""Column expressions for strings, arrays and spans. All of them run natively in the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every array element when a lambda references it.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def indices(count: Column) -> Column:
    """Return an array of the integers from 0 to ``count``, exclusive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array())


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash the keys to a bucket in ``[0, num_buckets)``. Deterministic across task retries."""
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


def cumulative_sums(numbers: Column) -> Column:
    """Return an array's prefix sums. The offset doubles each step, so long arrays stay cheap."""

    def scan_step(sums: Column, step: Column) -> Column:
        offset = F.pow(F.lit(2), step).cast("int")
        return F.transform(
            sums, lambda x, i: x + F.coalesce(F.get(sums, i - offset), F.lit(0))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            indices(F.ceil(F.log2(F.size(values) + 1))), values, scan_step
        )

    return let(numbers, scan)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    labels = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(labels, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with ``[KIND]``.

    Overlapping spans merge into one mask with the kind of the earliest span. Null text stays null.
    """

    def make_edge(pos: Column, step: int, kind: Column) -> Column:
        return F.struct(
            pos.alias("place"), F.lit(step).alias("step"), kind.alias("kind")
        )

    def keep_outermost(edges: Column) -> Column:
        def filter_by_depth(depths: Column) -> Column:
            return F.filter(
                edges, lambda edge, i: depths[i] == F.greatest(edge.step, F.lit(0))
            )

        return let(cumulative_sums(edges.step), filter_by_depth)

    def apply_masks(source: Column, edges: Column) -> Column:
        def text_after_edge(i: Column) -> Column:
            start = F.coalesce(F.get(edges, i).place, F.lit(0))
            end = F.coalesce(F.get(edges, i + 1).place, F.length(source))
            return F.substring(source, start + 1, end - start)

        def render(edge: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(edge.kind), F.lit("]"))
            return F.when(edge.step == 1, mask).otherwise(text_after_edge(i))

        return F.concat(
            text_after_edge(F.lit(-1)), F.array_join(F.transform(edges, render), "")
        )

    edge_pairs = F.transform(
        spans,
        lambda s: F.array(make_edge(s.start, 1, s.kind), make_edge(s.end, -1, s.kind)),
    )
    outer_edges = let(F.sort_array(F.flatten(edge_pairs)), keep_outermost)
    return let(
        text, lambda source: let(outer_edges, lambda edges: apply_masks(source, edges))
    )
