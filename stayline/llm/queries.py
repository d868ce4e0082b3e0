"""Predefined ``(spark, folder)`` queries that run each operator on a full table with its defaults.

The folder holds ``documents``, ``benchmark``, ``embeddings`` and ``pages`` as ``<name>.parquet``.
Results contain counts and digests instead of large outputs, so that two runs are easy to compare.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm import embeddings, language, lines, near_duplicates, packing, warc
from stayline.llm.columns import format_spans
from stayline.llm.decontamination import find_contamination
from stayline.llm.personal_data import CORE_RECOGNIZERS, find_personal_data
from stayline.llm.repeats import remove_repeated_substrings
from stayline.llm.secret_rules import GENERIC_RULES
from stayline.llm.secret_scan import find_secrets
from stayline.sources import files
from stayline.sources.scratch import create_scratch_directory

TOKENIZER_FILE = "word_bpe_49k.json"


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from the corpus folder."""
    return spark.read.parquet(files.join(folder, f"{name}.parquet"))


def get_default_tokenizer_path() -> str:
    """Return the tokenizer file path, based on the TOKENIZER_DIR environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise RuntimeError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return files.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, with a quarter ``held_out`` of training for evaluation."""
    in_test_fold = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus_table(spark, folder).select(
        "doc_id",
        "text",
        "lang",
        F.coalesce(in_test_fold, F.lit(False)).alias("held_out"),
    )
    model = language.train_language_model(docs.where(~F.col("held_out")))
    return language.identify_language(docs, model).drop("text", "lang")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.75 on five-word shingles."""
    return near_duplicates.cluster_near_duplicates(read_corpus_table(spark, folder))


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the generic kinds, and all spans."""
    findings = find_secrets(read_corpus_table(spark, folder))
    return findings.select(
        "doc_id",
        *_span_report_columns("secrets", [rule.kind for rule in GENERIC_RULES]),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.98."""
    return embeddings.cluster_embeddings(read_corpus_table(spark, folder, "embeddings"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report personal data per document: counts and a digest of the core kinds, and all spans."""
    findings = find_personal_data(read_corpus_table(spark, folder))
    report = _span_report_columns(
        "personal_data", [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    )
    return findings.select(
        "doc_id", *report, F.array_max("personal_data.score").alias("top_score")
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines that duplicate an earlier one, and report the removed lines per document."""
    docs = read_corpus_table(spark, folder).select("doc_id", "text")
    return lines.remove_duplicate_lines(docs, removed_column="removed").select(
        "doc_id",
        F.size("removed").cast("long").alias("n_removed"),
        F.array_join(F.col("removed").cast("array<string>"), ",").alias(
            "removed_lines"
        ),
        "text",
    )


def packed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    chunks = packing.split_into_chunks(
        read_corpus_table(spark, folder), get_default_tokenizer_path()
    )
    return packing.assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, normalize them, and report the records read back."""
    raw_dir = create_scratch_directory(spark)
    normalized_dir = create_scratch_directory(spark)
    now = dt.datetime.now(dt.timezone.utc)
    warc.write_archives(read_corpus_table(spark, folder, "pages"), raw_dir, now)
    warc.normalize_archives(spark, raw_dir, normalized_dir)
    records = warc.read_archives(spark, normalized_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings, and hash the remaining bytes."""
    return remove_repeated_substrings(read_corpus_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and the items they match."""
    benchmark = read_corpus_table(spark, folder, "benchmark")
    return find_contamination(read_corpus_table(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def _span_report_columns(spans_column: str, kinds: Sequence[str]) -> list[Column]:
    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter(spans_column, lambda span: span.kind.isin(*selected_kinds))

    return [
        *(F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col(spans_column)).alias("spans"),
    ]
