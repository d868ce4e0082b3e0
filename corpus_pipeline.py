"""Pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written as Parquet to the
shared directory and read back as the next stage's input. All but the last preserve their input
columns. ``sf_dir`` is the directory containing ``documents.parquet`` and ``benchmark.parquet``.

Every stage handles texts of any length without truncation, returns no rows for empty input, and
tolerates extra columns regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.llm.decontamination import drop_contaminated
from stayline.llm.language import filter_by_language, train_language_model
from stayline.llm.lines import remove_duplicate_lines
from stayline.llm.near_duplicates import drop_near_duplicates
from stayline.llm.packing import pack_documents
from stayline.llm.queries import get_default_tokenizer_path, read_corpus_table
from stayline.llm.tables import store


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents and keep confidently classified ones.

    Filtering depends only on the text: a null ``lang`` or a null or duplicate id has no effect.
    Null, empty and letterless texts are dropped. If no document is labelled, all rows are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents left empty.

    Recomputes ``n_chars`` if present. Null or blank texts and rows with a null id pass through
    unchanged. Rows with the same id are deduplicated.
    """
    deduped = remove_duplicate_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts without words and rows with a null id are not clustered and are kept. Rows with the same
    id are deduplicated.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark.

    Each row is checked independently, regardless of its id. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk a position in a 4,096-token sequence.

    Every row is packed, regardless of its id. A null or empty text yields only the end token.
    ``stayline.llm.packing.assemble_sequences`` concatenates the chunks' token ids into sequences.
    """
    return pack_documents(docs, get_default_tokenizer_path()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", language_id),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("decontaminate", decontaminate),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
