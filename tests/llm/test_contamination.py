"""Tests for benchmark contamination detection, checked against unfiltered, unbanded alignment."""

import random
import re

import numpy as np
import pytest
from pyspark import TaskContext

from hfc_analytics.llm import contamination, gram_filter, queries, stages
from hfc_analytics.llm.contamination import flag_contamination
from hfc_analytics.llm.gram_filter import MatchConfig, PassageIndex
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
)


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def extract_passages(item, excerpts):
    text = normalize_text(item).strip()
    for length, stride in [
        (80, 20),
        *(excerpt for excerpt in excerpts if excerpt[0] < len(text)),
    ]:
        yield from (
            text[start : start + length]
            for start in range(0, len(text) - length, stride)
        )
        yield text[-length:]


def min_edit_distance(passage, text):
    codes = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    distances = np.zeros(len(text) + 1, np.int64)
    for character in passage:
        costs = distances + 1
        costs[1:] = np.minimum(costs[1:], distances[:-1] + (codes != ord(character)))
        distances = np.minimum.accumulate(costs - offsets) + offsets
    return distances.min()


def add_typos(text, num_edits, rng):
    """Apply random character deletions, substitutions and insertions to the text."""
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "q", "q" + text[pos]]) + text[pos + 1 :]
    return text


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    ("matching", "block_sections"),
    [(MatchConfig(), 2), (queries.BENCHMARK_MATCHING, 1000)],
)
def test_filter_keeps_all_matches_within_max_edit_distance(
    spark, matching, block_sections
):
    rng = random.Random(0)
    items = [
        (item_id, generate_text(item_id, num_words))
        for item_id, num_words in enumerate([3, 6, 12, 20, 30, 55])
    ]
    quotes = {
        doc_id: add_typos(rng.choice(items)[1], doc_id % 16, rng)
        for doc_id in range(100, 260)
    }
    documents = [
        (seed, generate_text(seed, seed % 3) + quote + generate_text(-seed, seed % 2))
        for seed, quote in quotes.items()
    ]
    expected = {
        (doc_id, item_id, passage_idx, edits)
        for item_id, item in items
        for passage_idx, passage in enumerate(extract_passages(item, matching.excerpts))
        for doc_id, text in documents
        if (edits := min_edit_distance(passage, normalize_text(text)))
        <= min(len(passage) // 10, len(passage) // 8 - 1)
    }
    benchmark_df = create_benchmark_df(spark, items)
    result_df = flag_contamination(
        create_documents_df(spark, documents),
        benchmark_df,
        matching,
        block_sections=block_sections,
    )
    assert {
        (row.doc_id, *match[:3])
        for row in result_df.collect()
        for match in row.benchmark_matches
    } == expected
    assert {edits for *_, edits in expected} == set(range(9))


def test_handles_edge_case_documents_and_items(spark):
    item = generate_text(1, 9)
    quote = item.upper().replace(" ", "!!  ")
    midpoint = len(item) // 2
    documents = [
        (1, f"{generate_text(5, 80_000)} 🙂 {quote}."),
        (2, item[:midpoint]),
        (3, item[midpoint:]),
        (None, item),
    ]
    documents += EDGE_CASE_DOCUMENTS
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "one"), (None, "x" * 200)]
    rows = flag_contamination(
        create_documents_df(spark, documents), create_benchmark_df(spark, items)
    ).collect()
    flagged = {row.doc_id: row for row in rows if row.contaminated}
    assert len(rows) == len(documents) and flagged.keys() == {1, None, -5}
    assert [
        flagged[1].text[match.start : match.end]
        for match in flagged[1].benchmark_matches
    ] == [quote]
    assert list(map(tuple, flagged[None].benchmark_matches)) == [
        (1, 0, 0, 0, len(item))
    ]


def test_detects_short_excerpts_and_long_passages_with_clustered_edits(spark, tmp_path):
    item = normalize_text(generate_text(1, 60))
    other_item = normalize_text(generate_text(2, 30)).replace(" ", "")[:80]
    contaminated = [
        (start, item[start : start + 55]) for start in range(len(item) - 54)
    ]
    # Inject eight consecutive edits that overlap every short passage of the item.
    contaminated.append((1000, other_item[:36] + "q" * 8 + other_item[44:]))
    clean = [(seed, generate_text(seed, 200)) for seed in range(2000, 2050)]
    create_documents_df(spark, contaminated + clean).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_benchmark_df(spark, [(1, item), (2, other_item)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = queries.benchmark_contamination(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in rows if row.contaminated} == dict(contaminated).keys()
    assert dict(
        stages.drop_contaminated(
            spark, create_documents_df(spark, contaminated + clean), str(tmp_path)
        ).collect()
    ) == dict(clean)


def test_indexes_are_built_in_tasks_from_bounded_blocks(spark, monkeypatch):
    def build_in_task(sections, matching):
        if TaskContext.get() is None or len(sections) > 4:
            raise RuntimeError(
                "An index was built outside a task or from too many sections"
            )
        return PassageIndex(sections, matching)

    monkeypatch.setattr(contamination, "PassageIndex", build_in_task)
    items = [(i, generate_text(i, 5)) for i in range(8)]
    rows = flag_contamination(
        create_documents_df(spark, items),
        create_benchmark_df(spark, items),
        block_sections=4,
    ).collect()
    actual = sorted(
        (row.doc_id, match.item_id) for row in rows for match in row.benchmark_matches
    )
    assert actual == [(i, i) for i in range(8)]


def test_reports_first_match_with_lowest_edit_distance(spark):
    item = normalize_text(generate_text(1, 6))
    text = f"{item[:9]}q{item[10:]} zz {item} zz {item}"
    [row] = flag_contamination(
        create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [(7, item)])
    ).collect()
    assert list(map(tuple, row.benchmark_matches)) == [
        (7, 0, 0, len(item) + 4, 2 * len(item) + 4)
    ]


def test_empty_benchmark_flags_no_documents(spark):
    assert (
        flag_contamination(
            create_documents_df(spark, EDGE_CASE_DOCUMENTS),
            create_benchmark_df(spark, []),
        )
        .filter("contaminated")
        .isEmpty()
    )


def test_matches_are_independent_of_hit_batch_size(monkeypatch):
    config, item = MatchConfig(), generate_text(1, 40)
    index = PassageIndex(config.sections(item.encode()), config)
    codes, *_ = config.normalise(
        [add_typos(item * 5, 100, random.Random(0)).encode()], index.reach
    )
    expected = set(index.search(codes))
    monkeypatch.setattr(gram_filter, "_HITS_AT_ONCE", 50)
    assert expected and set(index.search(codes)) == expected


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = [
        normalize_text(text).strip()
        for (text,) in read_sample_rows("benchmark", "text")
    ]
    documents = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    expected_ids = {
        doc_id for doc_id, text in documents if any(item in text for item in items)
    }
    rows = queries.benchmark_contamination(spark, get_sample_corpus_path()).collect()
    assert (
        expected_ids
        and {row.doc_id for row in rows if row.contaminated} == expected_ids
    )
