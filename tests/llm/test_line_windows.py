"""Tests for deduplicating three-line windows, keeping the first occurrence."""

import random

from hfc_analytics.llm import queries
from hfc_analytics.llm.line_windows import remove_repeated_lines
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    get_sample_corpus_path,
    read_sample_rows,
    sort_rows,
)


def brute_force_line_dedup(documents):
    seen = set()
    for doc_id, text in sorted(documents):
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window_indices in zip(
            nonblank_indices, nonblank_indices[1:], nonblank_indices[2:], strict=False
        ):
            window = tuple(lines[i].strip() for i in window_indices)
            removed_indices.update(window_indices if window in seen else ())
            seen.add(window)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, deduped_text, len(nonblank_indices), len(removed_indices)


def test_merges_overlapping_windows_and_keeps_first_occurrence(spark):
    documents = [(2, "x\na\nb\n\n c\r\nd\ny"), (1, "a\nb\nc\nd"), (3, "a\nb\nz\nc\nd")]
    documents += [(4, "q\nq\nq\nq\nq"), (None, "b\nc\nd")]
    assert sort_rows(
        remove_repeated_lines(create_documents_df(spark, documents)).collect()
    ) == [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "x\n\ny", 6, 4),
        (3, "a\nb\nz\nc\nd", 5, 0),
        (4, "q", 5, 4),
        (None, "", 3, 3),
    ]


def test_edge_case_documents_are_unchanged(spark):
    result_df = remove_repeated_lines(
        create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    ).select("doc_id", "text", "n_removed_lines")
    assert sort_rows(result_df.collect()) == sort_rows(
        (*document, 0) for document in EDGE_CASE_DOCUMENTS
    )


def test_dedup_matches_brute_force_on_random_and_long_documents(spark):
    rng = random.Random(0)
    lines = ["a", "b ", "c", "d", "e", "f", "", " "]
    documents = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(120)
    ]
    documents.append((200, "\n".join(str(i % 70_000) for i in range(100_000))))
    assert sort_rows(
        remove_repeated_lines(create_documents_df(spark, documents)).collect()
    ) == sort_rows(brute_force_line_dedup(documents))


def test_sample_corpus_dedup_matches_brute_force(spark):
    expected = brute_force_line_dedup(read_sample_rows("documents", "doc_id", "text"))
    assert sort_rows(
        queries.repeated_line_removal(spark, get_sample_corpus_path()).collect()
    ) == sort_rows(expected)
