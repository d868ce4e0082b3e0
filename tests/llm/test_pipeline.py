from __future__ import annotations

import random

import pytest

import corpus_pipeline
from stayline.llm import queries
from stayline.llm.tables import store
from tests.llm.support import (
    get_physical_plan,
    make_random_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def folder(table, tmp_path):
    rng = random.Random(14)
    body, footer, paragraph, question = (
        make_random_text(rng, size) for size in (80, 8, 200, 12)
    )
    texts = {
        1: f"{body}\n{footer}",
        2: "1234 5678",
        3: None,
        4: "",
        5: f"{make_random_text(rng, 50)}\n{footer}",
        6: f"{body}\n{footer}",
        7: paragraph,
        8: "\n".join(
            " ".join(paragraph.split()[start : start + 20])
            for start in range(0, 200, 20)
        ),
        9: f"{make_random_text(rng, 30)} {question}",
        10: make_random_text(rng, 9_000),
        None: make_random_text(rng, 40),
    }
    rows = [
        (doc_id, text, "xx", "web", text and len(text) or 0)
        for doc_id, text in texts.items()
    ]
    docs_df = table(
        DOCUMENTS_SCHEMA,
        *rows,
        rows[0],
        (11, make_random_text(rng, 40), None, None, None),
    )
    with_conflicting_columns(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    benchmark_df = table("item_id long, text string", (1, question))
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, folder):
    docs_df = queries.read_corpus_table(spark, folder)
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_ids = {row.doc_id for row in docs_df.collect()}
        docs_df = store(stage(spark, docs_df, folder))
        dropped_ids_by_stage[name] = input_ids - {
            row.doc_id for row in docs_df.collect()
        }
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids_by_stage == {
        "language_id": {2, 3, 4},
        "line_dedup": {6},
        "near_dedup": {8},
        "decontaminate": {9},
    }
    output_docs = {row.doc_id: row for row in docs_df.collect()}
    assert (
        docs_df.count() == len(output_docs)
        and "\n" in output_docs[1].text
        and "\n" not in output_docs[5].text
    )
    assert all(row.n_chars == len(row.text) for row in output_docs.values())
    chunks = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in chunks} == set(output_docs)
    assert {row.doc_id for row in chunks if row.piece} == {10}


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_each_stage_handles_empty_input(spark, table, sample_folder, name):
    assert dict(corpus_pipeline.STAGES)[name](
        spark, table(DOCUMENTS_SCHEMA), sample_folder
    ).isEmpty()


@pytest.mark.parametrize(
    "query",
    [
        queries.personal_data_findings,
        queries.deduplicated_lines,
        queries.benchmark_overlap,
    ],
)
def test_native_operators_avoid_python_udfs_and_cross_joins(
    spark, sample_folder, stored_plans, query
):
    plans = get_physical_plan(query(spark, sample_folder)) + "".join(stored_plans)
    assert not any(
        node in plans
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
