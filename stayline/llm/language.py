"""Language identification using prediction by partial matching (Cleary and Witten, 1984).

Training counts byte n-grams per language over all labelled texts. A text is assigned the language
whose static context tree compresses it best. Counts are pre-aggregated within each task before a
single shuffle. Trees that are small enough are broadcast, so scoring needs no shuffle. Larger ones
stay in a table (``code_table``) and give the same code lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.llm.code_table import code_table
from stayline.llm.context_tree import (
    PADDING_BYTE,
    ContextTree,
    search_sorted,
    extract_ngrams,
    suffix_keys,
)
from stayline.llm.tables import keeps_only_its_result, store, unique_column_name
from stayline.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    ship_library,
    concat_columns,
    rows_to_columns,
)
from stayline.sources.small import collect_at_most, measure

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 10_000
# Bytes of text that a task converts to n-grams at a time.
PORTION_BYTES = 1 << 21
_PREDICTION_FIELDS = ("lang_pred", "score", "bits_per_byte")
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_PARTIAL_SCORES_SCHEMA = (
    "row long, bits array<double>, gram array<long>, times array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """An in-memory model with one context tree per language, sorted by language name."""

    order: int
    trees: dict[str, ContextTree]

    @property
    def languages(self) -> list[str]:
        """The languages the model was trained on."""
        return list(self.trees)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits by text (row) and language (column), given UTF-8 bytes."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, chunks in _chunk_texts(texts, self.order):
            ngrams = pc.dictionary_encode(extract_ngrams(chunks, self.order))
            distinct = ngrams.dictionary.to_numpy()
            inverse = ngrams.indices.to_numpy().astype(np.intp)
            starts = np.cumsum([0] + [len(chunk) - self.order for chunk in chunks[:-1]])
            for lang_idx, tree in enumerate(self.trees.values()):
                costs = tree.code_lengths(distinct)[inverse]
                np.add.at(bits[:, lang_idx], rows, np.add.reduceat(costs, starts))
        return bits


@dataclass(frozen=True)
class StoredModel:
    """Context trees held in shared storage as a table of ``lang``, ``key`` and ``times``."""

    order: int
    languages: list[str]
    counts: DataFrame
    max_grams: int


def train_language_model(
    labelled: DataFrame, order: int = 3, max_grams: int = 1_000_000
) -> LanguageModel | StoredModel:
    """Train a model on the full ``text`` and the ``lang`` of every row where neither is null.

    Contexts are up to ``order`` bytes long. ``max_grams`` limits how many counts or code lengths
    are broadcast. It only affects the scoring strategy: counts are never pruned. Rows are not
    deduplicated. If there are no valid rows, the model has no languages.
    """
    if not 0 <= order <= MAX_ORDER or max_grams < 1:
        raise ValueError(
            f"order must be between 0 and {MAX_ORDER}, and max_grams at least 1"
        )
    examples = labelled.select(
        F.col("lang").cast("string"), _text_column().cast("binary")
    ).dropna()
    keys = F.array(
        *(suffix_keys(F.col("gram"), length) for length in range(1, order + 2))
    )
    suffixes = _count_ngrams(examples, order).select(
        "lang", F.explode(keys).alias("key"), "times"
    )
    counts = store(suffixes.groupBy("lang", "key").agg(F.sum("times").alias("times")))
    if counts.count() > max_grams:
        languages = collect_at_most(counts.select("lang").distinct(), MAX_LANGUAGES)
        return StoredModel(
            order, sorted(lang for (lang,) in languages), counts, max_grams
        )
    collected, trees = counts.toArrow(), {}
    for lang in sorted(collected["lang"].unique().to_pylist()):
        lang_counts = collected.filter(pc.field("lang") == lang)
        trees[lang] = ContextTree.from_counts(
            order, lang_counts["key"].to_numpy(), lang_counts["times"].to_numpy()
        )
    return LanguageModel(order, trees)


def identify_language(docs: DataFrame, model: LanguageModel | StoredModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to every row, based only on ``text``.

    The score is the posterior probability under a uniform prior over the model's languages. Ties
    go to the language that sorts first. Text that is null or has no letters is labelled ``und``,
    with score 0 and null ``bits_per_byte``, as is all text if the model has no languages. Text is
    never truncated. Ids are not used, so they may be null or duplicated. Existing columns are
    preserved, except that output columns overwrite any with the same name.
    """
    scored, pred_col = _with_prediction(docs, model)
    return scored.withColumns(
        {name: F.col(pred_col)[name] for name in _PREDICTION_FIELDS}
    ).drop(pred_col)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel | StoredModel,
    languages: Collection[str] | None = None,
    min_score: float = 0.65,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows of ``docs`` in ``languages`` (default: all model languages), unchanged.

    Drops texts that ``identify_language`` labels ``und``, that score below ``min_score``, or that
    exceed ``max_bits_per_byte`` even under the best tree, such as text in an unseen script.
    """
    scored, pred_col = _with_prediction(docs, model)
    pred = F.col(pred_col)
    is_allowed = pred["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    is_confident = (pred["score"] >= min_score) & (
        pred["bits_per_byte"] <= max_bits_per_byte
    )
    return scored.where(is_allowed & is_confident).drop(pred_col)


def _text_column() -> Column:
    return F.col("text").cast("string")


def _text_bytes_if_has_letters() -> Column:
    return F.when(_text_column().rlike(r"\p{L}"), _text_column().cast("binary"))


def _chunk_texts(
    texts: pa.Array, order: int
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield batches of row indices and text chunks. Each chunk is prefixed with its context."""
    rows, chunks, size = [], [], 0
    for row, text in enumerate(texts):
        padded = PADDING_BYTE * order + (text.as_py() or b"")
        for start in range(0, len(padded) - order, PORTION_BYTES):
            rows.append(row)
            chunks.append(padded[start : start + order + PORTION_BYTES])
            size += len(chunks[-1])
            if size >= PORTION_BYTES:
                yield rows, chunks
                rows, chunks, size = [], [], 0
    if rows:
        yield rows, chunks


def _count_ngrams(examples: DataFrame, order: int) -> DataFrame:
    """Compute partial n-gram counts per language from (language, text) rows."""
    return map_batches(
        examples,
        partial(_count_ngrams_in_partition, order),
        "lang string, gram long, times long",
    )


def _count_ngrams_in_partition(order: int, batches: Batches) -> Iterator[Columns]:
    for langs, texts in (batch.columns for batch in batches):
        counts_by_lang = defaultdict(list)
        for lang in langs.unique():
            for _, chunks in _chunk_texts(texts.filter(pc.equal(langs, lang)), order):
                counts_by_lang[lang.as_py()].append(
                    np.unique(extract_ngrams(chunks, order), return_counts=True)
                )
        for lang, partial_counts in counts_by_lang.items():
            ngrams, counts = concat_columns(partial_counts)
            distinct, inverse = np.unique(ngrams, return_inverse=True)
            yield [lang] * len(distinct), distinct, np.bincount(inverse, counts).astype(
                np.int64
            )


def _with_prediction(
    docs: DataFrame, model: LanguageModel | StoredModel
) -> tuple[DataFrame, str]:
    """Return ``docs`` with a prediction struct column, and that column's name."""
    ship_library(docs.sparkSession)
    pred_col = unique_column_name(docs, "guess")
    predict = (
        _predict_by_join if isinstance(model, StoredModel) else _predict_by_broadcast
    )
    return predict(docs, model, pred_col), pred_col


def _predict_by_broadcast(
    docs: DataFrame, model: LanguageModel, name: str
) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        bits = model_bc.value.code_lengths(texts.drop_null())
        return _select_best_languages(
            model_bc.value.languages, bits, pc.binary_length(texts)
        )

    return docs.withColumn(
        name, F.arrow_udf(predict, _PREDICTION_SCHEMA)(_text_bytes_if_has_letters())
    )


def _predict_by_join(docs: DataFrame, model: StoredModel, name: str) -> DataFrame:
    languages = model.languages
    row_id_col = unique_column_name(docs, "row")

    def predict(bits: pa.Array, sizes: pa.Array) -> pa.Array:
        matrix = bits.flatten().to_numpy().reshape(-1, len(languages))
        return _select_best_languages(languages, matrix, sizes)

    numbered = store(docs.withColumn(row_id_col, F.monotonically_increasing_id()))
    texts = numbered.select(
        F.col(row_id_col).alias("row"), _text_bytes_if_has_letters().alias("text")
    )
    joined = numbered.join(
        _compute_code_lengths_by_join(texts, model).toDF(row_id_col, name),
        row_id_col,
        "left",
    )
    predict_udf = F.arrow_udf(predict, _PREDICTION_SCHEMA)
    return joined.withColumn(
        name, predict_udf(name, F.octet_length(_text_bytes_if_has_letters()))
    ).drop(row_id_col)


@keeps_only_its_result
def _compute_code_lengths_by_join(texts: DataFrame, model: StoredModel) -> DataFrame:
    """Compute the per-language code lengths (``bits``) of each ``row`` that has text.

    Code lengths of common n-grams are broadcast. Their number is bounded, because fewer than k
    n-grams can each exceed 1/k of all occurrences. Only n-grams at or below that frequency are
    shuffled, so the join has no hot keys.
    """
    ngrams = _count_ngrams(texts.select(F.lit(""), "text"), model.order)
    ngrams = store(ngrams.groupBy("gram").agg(F.sum("times").alias("uses")))
    costs = code_table(ngrams, model.counts, model.languages, model.order)
    total_count = measure(ngrams, uses=F.sum("uses")).uses or 0
    num_langs = len(model.languages)
    common = (
        costs.where(F.col("uses") > total_count * num_langs / model.max_grams)
        .toArrow()
        .sort_by("gram")
    )
    # The sentinel -1 never matches a real n-gram and keeps the lookup table non-empty.
    common_ngrams = np.r_[-1, common["gram"].to_numpy()]
    bits = np.r_[
        np.zeros(num_langs), pc.list_flatten(common["bits"]).to_numpy()
    ].reshape(-1, num_langs)
    lookup_bc = texts.sparkSession.sparkContext.broadcast((common_ngrams, bits))
    partial_scores = store(
        map_batches(
            texts,
            partial(_score_common_ngrams, lookup_bc, model.order),
            _PARTIAL_SCORES_SCHEMA,
        )
    )
    rare = partial_scores.select("row", F.inline(F.arrays_zip("gram", "times"))).join(
        costs, "gram"
    )
    terms = rare.select("row", "times", "bits").union(
        partial_scores.select("row", F.lit(1), "bits")
    )
    sums = (
        F.sum(F.col("times") * F.col("bits")[lang_idx]) for lang_idx in range(num_langs)
    )
    return terms.groupBy("row").agg(F.array(*sums).alias("bits"))


def _score_common_ngrams(
    lookup_bc: Broadcast, order: int, batches: Batches
) -> Iterator[Columns]:
    """Yield, per text chunk, the total bits of its common n-grams and the counts of the rest."""
    common_ngrams, bits = lookup_bc.value

    def score_chunk(row_id: int, chunk: bytes) -> tuple:
        ngrams, counts = np.unique(extract_ngrams([chunk], order), return_counts=True)
        positions, is_common = search_sorted(common_ngrams, ngrams)
        common_bits = (counts[is_common, None] * bits[positions[is_common]]).sum(axis=0)
        return row_id, common_bits, ngrams[~is_common], counts[~is_common]

    for row_ids, texts in (batch.columns for batch in batches):
        for rows, chunks in _chunk_texts(texts, order):
            yield rows_to_columns(
                map(score_chunk, row_ids.take(rows).to_pylist(), chunks)
            )


def _select_best_languages(
    languages: Sequence[str], bits: np.ndarray, sizes: pa.Array
) -> pa.StructArray:
    """Return a prediction per text. ``bits`` has one row per non-null byte length in ``sizes``."""
    labels = np.full(len(sizes), UNDETERMINED, object)
    scores = np.zeros(len(sizes))
    bits_per_byte = np.full(len(sizes), np.nan)
    if languages:
        has_text = sizes.is_valid().to_numpy(zero_copy_only=False)
        min_bits = bits.min(axis=1)
        labels[has_text] = np.array(languages, object)[bits.argmin(axis=1)]
        scores[has_text] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
        bits_per_byte[has_text] = min_bits / sizes.drop_null().to_numpy()
    fields = [
        pa.array(labels, pa.string()),
        pa.array(scores),
        pa.array(bits_per_byte, mask=np.isnan(bits_per_byte)),
    ]
    return pa.StructArray.from_arrays(fields, _PREDICTION_FIELDS)
