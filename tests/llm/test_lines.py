from __future__ import annotations

import random
import re

import pytest

from stayline.llm import queries, tables
from stayline.llm.lines import find_duplicate_lines, remove_duplicate_lines
from tests.llm import support
from tests.llm.support import (
    DOCS_SCHEMA,
    collect_by_id,
    apply_random_edits,
    make_random_text,
    with_conflicting_columns,
)


def reference_duplicates(texts, threshold_percent=75, width=5):
    shingles = {
        (doc_id, line_no): support.make_shingles(
            re.findall(r"[^ \t-\r]+", line.lower()), width
        )
        for doc_id, text in texts.items()
        for line_no, line in enumerate((text or "").split("\n"))
    }
    return {
        later_key
        for _, later_key in support.find_similar_pairs(shingles, threshold_percent)
    }


@pytest.mark.parametrize(("percent", "width"), [(75, 5), (80, 1), (50, 2)])
def test_candidate_filters_have_no_false_negatives(
    table, monkeypatch, like_a_cluster, percent, width
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", -1)
    rng = random.Random(8)
    lines = [make_random_text(rng, size) for size in (1, 4, 5, 8, 12, 30, 60, 60, 120)]
    for _ in range(500):
        line = rng.choice(lines)
        variants = [
            apply_random_edits(rng, line, 1),
            f"{line} {make_random_text(rng, 2)}",
            line.rsplit(" ", 1)[0],
            line.upper(),
        ]
        lines.append(rng.choice(variants))
    lines += [" ".join(rng.choices("ab", k=rng.randint(1, 12))) for _ in range(200)]
    rng.shuffle(lines)
    ids = rng.sample(range(-400, 400), len(lines))
    texts = {
        ids[start]: "\n".join(lines[start : start + 4])
        for start in range(0, len(lines), 4)
    }
    actual = find_duplicate_lines(
        table(DOCS_SCHEMA, *texts.items()), percent / 100, width
    ).collect()
    assert sorted(map(tuple, actual)) == sorted(
        reference_duplicates(texts, percent, width)
    )


def test_handles_edge_cases_and_similarity_at_threshold(table):
    long_line = make_random_text(random.Random(9), 40_000)
    cases = {
        1: (None, None),
        2: ("", ""),
        3: ("a b c d e f g\n\nmenu\n \nMENU\r\n", "a b c d e f g\n\nmenu\n \n"),
        4: ("a b c d e f g h\n\na b c d e f", "\na b c d e f"),
        5: (long_line, long_line),
        6: (f"{long_line} more\nmenu\n", ""),
        None: ("menu", "menu"),
    }
    rows = [(doc_id, text) for doc_id, (text, _) in cases.items()]
    docs_df = with_conflicting_columns(table(DOCS_SCHEMA, *rows, rows[2]))
    deduplicated_df = remove_duplicate_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    texts = {doc_id: row[0] for doc_id, row in collect_by_id(deduplicated_df).items()}
    assert texts == {doc_id: expected for doc_id, (_, expected) in cases.items()}
    filtered_df = remove_duplicate_lines(
        docs_df, drop_emptied=True, removed_column="gone"
    )
    removed_lines = {row.doc_id: row.gone for row in filtered_df.collect()}
    assert removed_lines == {1: [], 2: [], 3: [4], 4: [0], 5: [], None: []}


def test_handles_empty_input(table):
    assert remove_duplicate_lines(table(DOCS_SCHEMA)).isEmpty()


def test_sample_documents_match_brute_force(spark, larger_folder):
    texts = support.read_sample_column(larger_folder, "documents", "doc_id", "text")
    duplicates = reference_duplicates(texts)

    def build_expected_row(doc_id):
        lines = dict(enumerate(texts[doc_id].split("\n")))
        removed_lines = [
            line_no for line_no in lines if (doc_id, line_no) in duplicates
        ]
        cleaned_text = "\n".join(
            line for line_no, line in lines.items() if line_no not in removed_lines
        )
        return len(removed_lines), ",".join(map(str, removed_lines)), cleaned_text

    assert collect_by_id(queries.deduplicated_lines(spark, larger_folder)) == {
        i: build_expected_row(i) for i in texts
    }
