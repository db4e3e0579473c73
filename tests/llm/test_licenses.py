"""Tests for license detection, checked against brute-force Dice coefficients over all passages."""

from collections import Counter
from itertools import combinations, pairwise
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hfc_analytics.llm import queries
from hfc_analytics.llm.license_templates import TEMPLATES
from hfc_analytics.llm.licenses import AMBIGUOUS, TemplateIndex, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_text,
    get_sample_corpus_path,
    read_sample_rows,
)

word_lists = st.lists(st.sampled_from("abc"), max_size=18)


@settings(deadline=None, max_examples=400)
@given(word_lists, word_lists, st.sampled_from([50, 80, 100]))
def test_size_bounds_never_prune_best_passage(template, text, threshold_pct):
    template_counts = Counter(pairwise(template))
    bigrams = list(pairwise(text))
    passages = (
        Counter(bigrams[start:end])
        for start, end in combinations(range(len(bigrams) + 1), 2)
    )
    overlaps = (
        ((passage & template_counts).total(), (passage + template_counts).total())
        for passage in passages
    )
    dice_scores = [
        2 * overlap / total_size
        for overlap, total_size in overlaps
        if 200 * overlap >= threshold_pct * total_size
    ]
    [[matches]] = TemplateIndex([("name", " ".join(template))], threshold_pct).scan(
        [" ".join(text).encode()]
    )
    assert [match["dice"] for match in matches] == pytest.approx(
        sorted(dice_scores)[-1:]
    )


def test_each_template_matches_only_its_own_license():
    texts = [
        f"{generate_text(1, 20)}\n{text}\n{generate_text(2, 20)}".encode()
        for _, text in TEMPLATES
    ]
    [results] = TemplateIndex(TEMPLATES, 80).scan(texts)
    assert [
        [(match["license"], match["dice"]) for match in matches] for matches in results
    ] == [[(name, 1)] for name, _ in TEMPLATES]


def detect_license_names(text, templates=TEMPLATES):
    [[matches]] = TemplateIndex(templates, 80).scan([text.encode()])
    return [match["license"] for match in matches]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (
            "This work is licensed under the terms of a commercial agreement. Do not copy.",
            [],
        ),
        ("This work is licensed under the", []),
        ("Licensed under. Released under the. Distributed under a", []),
        ("This work is licensed under the GPL.", ["LicenseRef-GPL-Unversioned"]),
        ("Released under the GPL v3.", ["GPL-3.0"]),
        (
            "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International "
            "License.",
            ["CC-BY-NC-ND-4.0"],
        ),
        ("Licensed under the Apache License, Version 1.1.", ["Apache-1.1"]),
        ("Licensed under the Apache License, Version 7.5.", []),
        (
            "Licensed under the GNU Lesser General Public License, version 2.1.",
            ["LGPL-2.1"],
        ),
        ("GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991", ["LGPL-2.0"]),
        ("// SPDX-License-Identifier: MIT", ["MIT"]),
        ("# SPDX-License-Identifier: MIT-0", ["MIT-0"]),
    ],
)
def test_detection_requires_matching_license_name_and_version(text, expected):
    assert detect_license_names(text) == expected


@pytest.mark.parametrize(
    ("file", "expected"),
    [
        *(
            (name, name)
            for name in (
                "Apache-2.0",
                "CC0-1.0",
                "GFDL-1.2",
                "GFDL-1.3",
                "LGPL-2.1",
                "MPL-1.1",
                "MPL-2.0",
            )
        ),
        *(
            (name, f"{name}.0")
            for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
        ),
        ("Artistic", "Artistic-1.0"),
        ("BSD", "BSD-3-Clause"),
    ],
)
def test_identifies_system_license_files(file, expected):
    if not (path := Path("/usr/share/common-licenses", file)).exists():
        pytest.skip("This system ships no such licence text")
    assert set(detect_license_names(path.read_text())) - {
        "LicenseRef-All-Rights-Reserved"
    } == {expected}


def test_tied_licenses_are_reported_as_ambiguous():
    templates = [
        ("first", "a b c d e f x"),
        ("second", "a b c d e f y"),
        ("second", "b c d e f y z"),
    ]
    assert detect_license_names("a b c d e f", templates) == [AMBIGUOUS]
    assert detect_license_names("b c d e f y", templates) == ["second"]


def test_detects_modified_wrapped_and_combined_notices_among_edge_cases(spark):
    full_text = max((text for name, text in TEMPLATES if name == "MIT"), key=len)
    notice = "licensed under “CC BY-SA 4.0"
    documents = [
        (
            1,
            full_text.replace("\n", "\n * ")
            .replace("THE AUTHORS", "EXAMPLE LTD")
            .replace("merge, ", ""),
        ),
        (2, f"{generate_text(1, 80_000)} {notice}”. ALL RIGHTS\nRESERVED"),
        (3, "The licence was released under the old terms, and all rights were gone."),
    ]
    rows = scan_licenses(
        create_documents_df(spark, [*EDGE_CASE_DOCUMENTS, *documents])
    ).collect()
    matched_rows = {row.doc_id: row for row in rows if row.licenses}
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) + 3
    assert {doc_id: row.licenses for doc_id, row in matched_rows.items()} == {
        1: ["MIT"],
        2: ["CC-BY-SA-4.0", "LicenseRef-All-Rights-Reserved"],
    }
    assert 0.9 < matched_rows[1].license_matches[0].dice < 1
    assert (
        matched_rows[2].text[slice(*matched_rows[2].license_matches[0][2:])] == notice
    )


def test_detects_license_notices_in_sample_corpus(spark):
    keywords = {
        "Apache-2.0": "apache license",
        "CC-BY-NC-4.0": "cc by-nc",
        "GPL-3.0": "general public license",
        "LicenseRef-All-Rights-Reserved": "all rights reserved",
        "MIT": "mit license",
    }
    expected = {
        doc_id: [name for name, keyword in keywords.items() if keyword in text.lower()]
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    }
    assert any(expected.values())
    assert (
        dict(
            queries.license_findings(spark, get_sample_corpus_path())
            .select("doc_id", "licenses")
            .collect()
        )
        == expected
    )
