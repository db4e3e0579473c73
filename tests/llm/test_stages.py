"""Tests for the pipeline stages and for how operators handle empty tables and column name conflicts."""

from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hfc_analytics.llm import __main__ as command_line
from hfc_analytics.llm.contamination import flag_contamination
from hfc_analytics.llm.licenses import scan_licenses
from hfc_analytics.llm.line_windows import remove_repeated_lines, get_original_texts
from hfc_analytics.llm.packing import pack_pieces
from hfc_analytics.llm.quality_classifier import QualityClassifier
from hfc_analytics.llm.quality_rules import run_cascade
from hfc_analytics.llm.queries import read_corpus_table
from hfc_analytics.llm.repeated_spans import remove_repeated_spans
from hfc_analytics.llm.stages import run_stages
from hfc_analytics.session import run_concurrently, create_scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    sort_rows,
)

BENCHMARK_TEXT = generate_text(500, 30)

# Names that operators use for their output or intermediate columns.
CONFLICTING_COLUMNS = (
    "Score contaminated n_lines n_removed_lines kept offset sequence_id text_hash row_key computed document row rank "
    "is_removed hits bucket set_id leader count lines a.b"
).split()


def write_corpus(corpus_dir, documents, labels=(), benchmark_items=()):
    def write_table(name, rows, **column_types):
        schema = pa.schema(column_types)
        table = pa.Table.from_pylist(
            [dict(zip(column_types, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, corpus_dir / f"{name}.parquet")

    document_rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in documents
    ]
    write_table(
        "documents",
        document_rows,
        doc_id="int64",
        text="string",
        lang="string",
        source="string",
        n_chars="int64",
    )
    write_table(
        "labels",
        [(*label, 0) for label in labels],
        doc_id="int64",
        quality="int32",
        toxic="int32",
    )
    write_table(
        "embeddings",
        [],
        vec_id="int64",
        embedding=pa.list_(pa.float32()),
        label="int32",
    )
    write_table("benchmark", benchmark_items, item_id="int64", text="string")
    return str(corpus_dir)


@pytest.fixture(scope="module")
def crowded(spark):
    """Return the edge-case documents with extra columns that operators must not confuse with their own."""
    extra_columns = {
        name: F.create_map(F.lit("from"), F.lit("the caller"))
        for name in CONFLICTING_COLUMNS
    }
    return create_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (1, "a\nb\nc\na\nb\nc")]
    ).withColumns(extra_columns)


def test_each_stage_removes_its_target_documents(spark, tmp_path):
    clean_docs = {doc_id: generate_text(doc_id, 120) for doc_id in range(40)}
    spam_docs = {doc_id: f"WIN$$$ {doc_id} " * 60 for doc_id in range(40, 60)}
    single_line_text = clean_docs[3].replace("\n", " ")
    injected_docs = {
        60: clean_docs[1],
        61: f"{clean_docs[2]}\nA line of its own",
        62: single_line_text,
        63: f"{generate_text(63, 50)} {BENCHMARK_TEXT.title()}",
    }
    lines = clean_docs[4].split("\n")
    unique_text = generate_text(65, 100)
    injected_docs[64] = "\n".join(
        [*lines[:4], f"edited {lines[4]}", *lines[5:], "edited"]
    )
    injected_docs[65] = "\n".join([*clean_docs[5].split("\n")[:3], unique_text])
    labels = [(doc_id, int(doc_id in clean_docs)) for doc_id in range(10, 55)]
    source = write_corpus(
        tmp_path,
        (clean_docs | spam_docs | injected_docs).items(),
        labels,
        [(0, BENCHMARK_TEXT)],
    )

    packed_rows = corpus_pipeline.run(
        spark, source, output=f"{tmp_path}/stages"
    ).collect()
    *stage_outputs, _ = (
        pq.read_table(tmp_path / "stages" / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES
    )
    assert [sorted(row["doc_id"] for row in rows) for rows in stage_outputs] == [
        [*clean_docs, *remaining_ids]
        for remaining_ids in (range(60, 66), range(61, 66), [63, 65], [65])
    ]
    assert sort_rows(row.values() for row in stage_outputs[-1]) == sort_rows(
        (doc_id, text, None, "web", len(text))
        for doc_id, text in (clean_docs | {65: unique_text}).items()
    )
    assert sorted(row.doc_id for row in packed_rows) == [*clean_docs, 65]
    assert all(
        len(row.ids) == 4 * row.length and row.offset + row.length <= 4096
        for row in packed_rows
    )


def test_original_text_is_returned_only_for_documents_with_removed_lines(spark):
    originals = [
        (1, "a\nb"),
        (2, "a\nb"),
        (3, "a\nb"),
        (4, "a\nb"),
        (4, "a\nc"),
        (None, "a\nb"),
        (5, "a"),
        (1, "a\nb"),
    ]
    docs = [
        (1, "b"),
        (1, "b"),
        (2, "a\nb"),
        (3, "other"),
        (4, "a"),
        (None, "a"),
        (5, None),
        (6, "new"),
    ]
    result_df = get_original_texts(
        create_documents_df(spark, docs), create_documents_df(spark, originals)
    )
    assert sort_rows(result_df.drop("text_hash").collect()) == [(1, "a\nb")]


def test_run_resumes_from_failed_stage_unless_corpus_changed(spark, tmp_path):
    source = write_corpus(tmp_path, [(1, "")])
    calls = []
    scratch_dirs = []

    def fake_stage(name, spark, docs_df, source):
        calls.append(name)
        scratch_dirs.append(Path(urlparse(create_scratch_folder(spark)).path))
        suffix = (
            F.raise_error("crash for the test") if calls == [*"abcd"] else F.lit(name)
        )
        return docs_df.withColumn("text", F.concat("text", suffix))

    def run_pipeline():
        stages = [(name, partial(fake_stage, name)) for name in "abcde"]
        return [
            row.text
            for row in run_stages(spark, source, stages, f"{tmp_path}/stages").collect()
        ]

    with pytest.raises(Exception, match="crash for the test"):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["abcde"] and calls == [*"abcdde"]
    write_corpus(tmp_path, [(1, "new ")])
    assert run_pipeline() == ["new abcde"]
    assert not any(scratch_dir.exists() for scratch_dir in scratch_dirs)


def test_stages_handle_edge_case_rows_and_preserve_conflicting_columns(
    spark, crowded, tmp_path
):
    source = write_corpus(tmp_path, [], [(None, None)], [(None, None)])

    def run_stage(stage):
        return stage(spark, crowded, source).collect()

    *stage_outputs, packed_rows = run_concurrently(
        spark, *(partial(run_stage, stage) for _, stage in corpus_pipeline.STAGES)
    )
    assert [len(rows) for rows in stage_outputs] == [16, 16, 14, 16]
    for row in (row for rows in stage_outputs for row in rows):
        assert list(row.asDict().items())[2:] == [
            (name, {"from": "the caller"}) for name in CONFLICTING_COLUMNS
        ]
    assert sum(row.piece == 0 for row in packed_rows) == 16


def test_operators_overwrite_only_their_output_columns(spark, crowded, tmp_path):
    source = write_corpus(
        tmp_path, [], [(903, 1)], [(0, BENCHMARK_TEXT), (1, BENCHMARK_TEXT)]
    )
    labels_df, benchmark_df = (
        read_corpus_table(spark, source, name) for name in ("labels", "benchmark")
    )
    expected_overwrites = {
        lambda df: QualityClassifier.fit(df, labels_df).score(df): ["Score"],
        partial(flag_contamination, benchmark=benchmark_df, block_sections=1): [
            "contaminated"
        ],
        lambda df: pack_pieces(df.withColumn("length", F.lit(3)), 10): [
            "offset",
            "sequence_id",
        ],
        remove_repeated_lines: ["n_lines", "n_removed_lines"],
        remove_repeated_spans: [],
        run_cascade: ["kept"],
        scan_licenses: [],
    }

    def get_overwritten_columns(operator):
        rows = operator(crowded).collect()
        assert len(rows) == 16
        return [
            name
            for name in CONFLICTING_COLUMNS
            if rows[0].asDict().get(name) != {"from": "the caller"}
        ]

    assert run_concurrently(
        spark,
        *(
            partial(get_overwritten_columns, operator)
            for operator in expected_overwrites
        ),
    ) == list(expected_overwrites.values())


def test_empty_corpus_returns_empty_results(spark, tmp_path):
    source = write_corpus(tmp_path, [])
    queries = (*command_line.QUERIES, corpus_pipeline.run)
    actions = (
        partial(lambda query: query(spark, source).collect(), query)
        for query in queries
    )
    assert run_concurrently(spark, *actions) == [[]] * 14


def test_cli_saves_query_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    source = write_corpus(tmp_path, [(1, "All rights reserved.")])
    command_line.main(
        ["license_findings", "--source", source, "--save", f"{tmp_path}/result"]
    )
    assert pq.read_table(tmp_path / "result")["licenses"].to_pylist() == [
        ["LicenseRef-All-Rights-Reserved"]
    ]
