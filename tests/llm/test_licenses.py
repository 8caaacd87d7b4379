"""Tests for license notice detection. Notices with altered wording are synthetic test data."""

import random
import re
import textwrap

import pytest

from tests.llm.samples import (
    assert_conflicting_columns_preserved,
    create_df,
    random_text,
    stored,
    with_conflicting_columns,
)
from viewmart.llm import queries
from viewmart.llm.license_templates import TEMPLATES, Template
from viewmart.llm.licenses import CONFIRMING_VERDICTS, NoticeScanner, scan_licenses

SCANNER = NoticeScanner()
LONGEST_TEMPLATES = {
    template.license: template.text
    for template in sorted(TEMPLATES, key=lambda template: len(template.text))
}
MIT_GRANT, _, MIT_TERMS = LONGEST_TEMPLATES["MIT"].partition("\n\n")
NON_COMMERCIAL_CLAUSE = "The Software shall not be used commercially."


def split_words(text: str) -> list[str]:
    return re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())


def scan_with_filler_text(text: str, seed: int = 30) -> list:
    return list(SCANNER.scan(f"{random_text(1, seed)}. {text} {random_text(2, 30)}"))


def min_edit_distance(template: list[str], words: list[str]) -> int:
    """Return the minimum word-level edit distance between the template and any contiguous span of ``words``."""
    row = [0] * (len(words) + 1)
    for template_word in template:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (word != template_word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_matches_every_template_in_full_regardless_of_line_wrapping():
    for seed, template in enumerate(TEMPLATES * 5):
        lines = textwrap.wrap(
            template.text.upper() if seed % 2 else template.text,
            40,
            break_long_words=False,
        )
        notice_text = "\n * ".join(lines)
        text = f"😀 {random_text(seed, seed)}. {notice_text}\n{random_text(-seed, seed % 50).title()}"
        (notice,) = SCANNER.scan(text)
        assert (notice.license, notice.verdict) == (
            template.license,
            "partial" if template.is_excerpt else "exact",
        )
        assert (
            text[notice.start : notice.end] == notice_text.rstrip(".:")
            and notice.saving > 0.5
        )


@pytest.mark.parametrize(
    "text, expected",
    [
        (
            "Shared under the Apache License, Version 2.0.",
            ("Apache-2.0", "altered", [("licensed", "shared")]),
        ),
        (
            "Licensed under the Apache Licence, Version 2.0.",
            ("Apache-2.0", "equivalent", [("license", "licence")]),
        ),
        (
            "Licensed under the Apache License, Version 1.1.",
            ("Apache-2.0", "altered", [("2.0", "1.1")]),
        ),
        (
            "It is not\nlicensed under CC BY-NC 4.0.",
            ("CC-BY-NC-4.0", "altered", [("", "it is not")]),
        ),
        (
            "This file isn't licensed under the MIT License.",
            ("MIT", "altered", [("", "this file isn t")]),
        ),
        (
            "No longer licensed under the MIT License.",
            ("MIT", "altered", [("", "no longer")]),
        ),
        (
            "Licensed under the MIT License until May.",
            ("MIT", "altered", [("", "until may")]),
        ),
        (
            "x\n// SPDX-License-Identifier: GPL-2.0-or-later\nimport",
            ("GPL-2.0-or-later", "exact", []),
        ),
        (
            "SPDX-License-Identifier: MIT AND Other\n",
            ("MIT", "altered", [("", "and other")]),
        ),
        (
            LONGEST_TEMPLATES["MIT"].replace("granted", "denied"),
            ("MIT", "altered", [("granted", "denied")]),
        ),
        (
            LONGEST_TEMPLATES["MIT"].replace("free of charge", "for a fee"),
            ("MIT", "altered", [("free of charge", "for a fee")]),
        ),
        (
            re.sub(r"\d\.", "*", LONGEST_TEMPLATES["BSD-2-Clause"]),
            ("BSD-2-Clause", "equivalent", [("1", ""), ("2", "")]),
        ),
    ],
    ids=lambda param: str(param)[:40],
)
def test_wording_differences_determine_verdict(text, expected):
    (notice,) = scan_with_filler_text(text)
    assert (notice.license, notice.verdict, notice.differences) == expected


def test_negated_restricted_and_truncated_licenses_are_reported_but_not_confirmed():
    for text in (
        LONGEST_TEMPLATES["BSD-3-Clause"].replace("permitted", "prohibited"),
        LONGEST_TEMPLATES["AGPL-3.0-or-later"].replace("can ", "cannot "),
        f"{MIT_GRANT}\n\n",
        f"{MIT_GRANT} {NON_COMMERCIAL_CLAUSE}",
        f"{MIT_GRANT} {NON_COMMERCIAL_CLAUSE} {MIT_TERMS}",
        f"{MIT_GRANT} {MIT_TERMS}\n\n{NON_COMMERCIAL_CLAUSE}",
    ):
        (notice,) = scan_with_filler_text(text)
        assert notice.verdict not in CONFIRMING_VERDICTS


@pytest.mark.parametrize(
    "before, after, verdict",
    [
        ("", "Not for commercial use.", "restricted"),
        ("For personal use only!", "", "restricted"),
        (
            "",
            f"{random_text(3, 500)}. This text may not be used to train any model.",
            "restricted",
        ),
        ("All rights reserved.", "Free for commercial use.", "exact"),
    ],
    ids=lambda param: param[-30:],
)
def test_restriction_in_separate_sentence_prevents_confirmation(before, after, verdict):
    for license_text in ("Released under the MIT License.", LONGEST_TEMPLATES["MIT"]):
        notices = scan_with_filler_text(f"{before} {license_text} {after}")
        assert [notice.verdict for notice in notices if notice.license == "MIT"] == [
            verdict
        ] and len(notices) > 1


def test_detects_full_license_with_any_single_word_substitution():
    words = split_words(LONGEST_TEMPLATES["MIT"])
    for i, word in enumerate(words):
        (notice,) = scan_with_filler_text(
            " ".join([*words[:i], "zork", *words[i + 1 :], "."]), seed=3 * i
        )
        assert (notice.license, notice.differences) == ("MIT", [(word, "zork")])


def test_block_and_compression_filters_match_exhaustive_alignment():
    rng = random.Random(0)
    templates = [
        (template.license, split_words(template.text)) for template in TEMPLATES
    ]
    for _, template_words in templates:
        words = template_words.copy()
        for _ in range(rng.randint(0, len(words) // 4 + 1)):
            index = rng.randrange(len(words))
            words[index : index + rng.randint(0, 1)] = rng.choice(
                [[], ["zork"], ["the"]]
            )
        text = f"{'lorem ipsum ' * rng.randrange(12)}. {' '.join(words)}. Dolor sit."
        alignments = [
            (name, len(template), min_edit_distance(template, split_words(text)))
            for name, template in templates
        ]
        scores = [
            ((size - 2 * edits, -edits), name)
            for name, size, edits in alignments
            if edits <= size // 4
        ]
        best_licenses, notices = {
            name for score, name in scores if score == max(scores)[0]
        }, list(SCANNER.scan(text))
        assert (
            best_licenses & {notice.license for notice in notices}
            if best_licenses
            else not notices
        ), text


def test_custom_templates_require_at_least_two_words_but_no_keyword():
    (notice,) = NoticeScanner([Template("Mine", "Do as you please with it.")]).scan(
        "Hello. Do as you please with it!"
    )
    assert (notice.license, notice.verdict) == ("Mine", "exact")
    with pytest.raises(ValueError, match="Mine"):
        NoticeScanner([Template("Mine", "Free.")])


def test_handles_edge_case_rows(spark):
    multi_notice_text = (
        "All rights reserved. All rights reserved.\nReleased under the MIT License."
    )
    rows = [
        (1, None),
        (2, ""),
        (None, multi_notice_text),
        (None, multi_notice_text),
        (3, f"{random_text(1, 200_000)} Licensed under CC BY 4.0"),
    ]
    rows += [(4, "Released under the MIT License.\n" * 1000)]
    scanned_df = scan_licenses(
        with_conflicting_columns(create_df(spark, rows)).selectExpr("*", "1 AS notices")
    )
    assert [len(row.notices) for row in scanned_df.collect()] == [0, 0, 3, 3, 1, 1000]
    assert_conflicting_columns_preserved(scanned_df)
    assert scan_licenses(create_df(spark, [])).count() == 0


def test_query_matches_substring_search(spark, small_folder):
    results_by_id = {
        row.doc_id: row for row in queries.scan_licenses(spark, small_folder).collect()
    }
    for doc_id, text in stored(small_folder, "documents", "doc_id", "text"):
        expected_licenses = {
            template.license
            for template in TEMPLATES
            if template.text.lower() in text.lower()
        }
        assert results_by_id[doc_id].licenses == ",".join(sorted(expected_licenses))
    assert sum(row.n_notices for row in results_by_id.values()) > 10
