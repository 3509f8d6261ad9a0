"""Test patience alignment and license detection on synthetic documents."""

from itertools import combinations, pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    make_documents_from_texts,
    get_executed_plan,
    generate_text,
    read_texts,
)
from tillage.llm.license_templates import BSD_3, MIT, TEMPLATES, LicenseTemplate
from tillage.llm.licenses import patience_alignment, scan_licenses
from tillage.llm.queries import license_findings

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def strip_template_markers(template_text):
    return template_text.replace("{", "").replace("}", "").strip()


def scan_texts(spark, texts, **options):
    return [
        row.findings
        for row in scan_licenses(
            make_documents_from_texts(spark, texts), **options
        ).collect()
    ]


@settings(deadline=None, database=None)
@given(st.permutations(range(7)))
def test_unique_words_align_as_longest_increasing_subsequence(text):
    max_length = max(
        size
        for size in range(8)
        for subseq in combinations(text, size)
        if list(subseq) == sorted(subseq)
    )
    assert len(patience_alignment(range(7), text)) == max_length


@settings(deadline=None, database=None)
@given(st.text("abcdef", max_size=20), st.text("abcdefg", max_size=30))
def test_alignment_pairs_equal_words_in_order(template, text):
    pairs = sorted(patience_alignment(template, text).items())
    assert all(
        template[template_pos] == text[text_pos] for template_pos, text_pos in pairs
    )
    assert all(previous[1] < current[1] for previous, current in pairwise(pairs))


def test_words_unique_within_gap_become_anchors():
    assert patience_alignment("A1x2B3x4C", "A5x6B7x8C") == {
        0: 0,
        2: 2,
        4: 4,
        6: 6,
        8: 8,
    }


def test_distinguishes_each_template_from_similar_templates(spark):
    texts = [
        f"{generate_text(1)}\n{strip_template_markers(template.wording)}\n{generate_text(2)}"
        for template in TEMPLATES
    ]
    for template, text, findings in zip(TEMPLATES, texts, scan_texts(spark, texts)):
        (finding,) = findings
        assert (finding.license, finding.form, finding.coverage) == (
            template.license,
            template.form,
            1.0,
        )
        assert text[finding.start : finding.end] == strip_template_markers(
            template.wording
        ).rstrip("./")


def test_edits_reduce_coverage_and_fragments_are_ignored(spark):
    words = strip_template_markers(MIT).split()
    commented_mit = "\n# ".join(
        "Acme" if i % 10 == 9 else word.upper() for i, word in enumerate(words)
    )
    customized_bsd = strip_template_markers(BSD_3).replace(
        "the copyright holder", "Ünïque Widgets Limited"
    )
    truncated_mit = " ".join(words[:80])
    interleaved_mit = " ".join(
        f"{word} {generate_text(i, 5)}" for i, word in enumerate(words)
    )
    non_matching_texts = [
        " ".join(reversed(words)),
        "Released under the Acme License.",
        "the " * 500,
    ]
    mit_findings, bsd_findings, *other_findings = scan_texts(
        spark,
        [
            commented_mit,
            customized_bsd,
            truncated_mit,
            interleaved_mit,
            *non_matching_texts,
        ],
    )
    assert [
        (finding.license, 0.85 < finding.coverage < 1)
        for finding in mit_findings + bsd_findings
    ] == [
        ("MIT", True),
        ("BSD-3-Clause", True),
    ]
    assert other_findings == [[]] * 5
    assert scan_texts(spark, [truncated_mit], min_coverage=0.4)[0][0].license == "MIT"


def test_finds_adjacent_and_repeated_licenses(spark):
    notices = (
        "Licensed under the Apache License, Version 2.0. Licensed under CC BY-NC 4.0."
    )
    findings_per_text = scan_texts(
        spark,
        [
            notices,
            "All rights reserved. " * 3,
            strip_template_markers(MIT) + " " + strip_template_markers(MIT),
            "All rights",
            "reserved",
        ],
    )
    licenses = [
        [finding.license for finding in findings] for findings in findings_per_text
    ]
    assert licenses == [
        ["Apache-2.0", "CC-BY-NC-4.0"],
        [ALL_RIGHTS_RESERVED] * 3,
        ["MIT", "MIT"],
        [],
        [],
    ]


def test_breaks_ties_by_template_order(spark):
    tied_templates = [
        LicenseTemplate("Z", "notice", "Keep out"),
        LicenseTemplate("A", "notice", "keep OUT"),
    ]
    assert [
        finding.license
        for finding in scan_texts(spark, ["Keep out!"], templates=tied_templates)[0]
    ] == ["Z"]


def test_handles_null_empty_duplicate_and_long_inputs(spark):
    long_text = generate_text(3, 200_000) + " All rights reserved."
    scanned_df = scan_licenses(
        make_documents_df(
            spark,
            [
                (1, None),
                (2, ""),
                (None, long_text),
                (4, strip_template_markers(MIT)),
                (4, strip_template_markers(MIT)),
            ],
        )
    )
    expected = [
        (1, []),
        (2, []),
        (None, [ALL_RIGHTS_RESERVED]),
        (4, ["MIT"]),
        (4, ["MIT"]),
    ]
    assert [(row.doc_id, row.licenses) for row in scanned_df.collect()] == expected
    assert "Exchange" not in get_executed_plan(scanned_df)
    assert scan_texts(spark, []) == []


def test_corpus_licenses_match_substring_search(spark, medium_dir):
    phrase_by_license = {
        "MIT": "the mit license",
        "Apache-2.0": "apache license, version 2.0",
        "GPL-3.0": "general public license, version 3",
        "CC-BY-NC-4.0": "cc by-nc 4.0",
        ALL_RIGHTS_RESERVED: "all rights reserved",
    }
    rows_by_id = collect_by_id(license_findings(spark, medium_dir))
    for doc_id, text in read_texts(medium_dir).items():
        assert rows_by_id[doc_id].licenses == sorted(
            license_id
            for license_id, phrase in phrase_by_license.items()
            if phrase in text.lower()
        )
