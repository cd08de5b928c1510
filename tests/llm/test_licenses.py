"""Test the filtered similarity join against a brute-force comparison of every block with every license template."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from roadsense.llm import queries
from roadsense.llm.license_templates import (
    APACHE,
    BSD,
    GNU_LICENSES,
    GNU_NOTICE,
    ISC,
    MIT,
    Template,
)
from roadsense.llm.licenses import (
    LicenseSearchConfig,
    find_matching_blocks,
    scan_licenses,
)
from tests.llm.support import bare_words, make_dataframe, generate_text, word_ngrams
from tests.support import assert_same_rows, to_sorted_tuples


def find_all_matches(rows: list[tuple], config: LicenseSearchConfig) -> list[tuple]:
    templates_by_block_size = defaultdict(list)
    for template_id, (label, text, required_phrase) in enumerate(config.templates):
        block_size = min(
            n
            for k in range(9)
            if (n := config.block_words * 4**k) >= 2 * len(bare_words(text))
        )
        templates_by_block_size[block_size].append(
            (
                template_id,
                label,
                set(bare_words(text)),
                tuple(bare_words(required_phrase)),
            )
        )
    matches = []
    for doc_id, text, *_ in rows:
        words = bare_words(text)
        for block_size, templates in templates_by_block_size.items():
            for start in range(0, len(words), block_size // 2):
                block = words[start : start + block_size]
                block_terms = set(block)
                for template_id, label, template_terms, required_phrase in templates:
                    containment = len(template_terms & block_terms) / len(
                        template_terms
                    )
                    if (
                        containment >= config.threshold
                        and required_phrase in word_ngrams(block, len(required_phrase))
                    ):
                        matches.append((doc_id, start, template_id, label, containment))
    return matches


def test_phrases_labels_and_scores_match_brute_force_search(
    spark, corpus_dir, documents
):
    phrases = {
        "under the mit license": "mit",
        "apache license version 2": "apache-2",
        "cc by nc": "cc-by-nc",
    }
    best_scores = defaultdict(float)
    template_labels = defaultdict(set)
    for doc_id, *_, label, containment in find_all_matches(
        documents, LicenseSearchConfig()
    ):
        template_labels[doc_id].add(label)
        best_scores[doc_id] = max(best_scores[doc_id], containment)
    expected = []
    for doc_id, text, _ in documents:
        words = bare_words(text)
        candidates = (
            (start, " ".join(ngram))
            for n in (3, 4)
            for start, ngram in enumerate(word_ngrams(words, n))
        )
        matches = {
            start: phrases[phrase] for start, phrase in candidates if phrase in phrases
        }
        offset_bounds, labels = (
            min(matches, default=None),
            max(matches, default=None),
        ), ",".join(sorted(set(matches.values())))
        all_labels = ",".join(sorted({*matches.values(), *template_labels[doc_id]}))
        expected.append(
            (
                doc_id,
                len(words),
                len(matches),
                *offset_bounds,
                labels,
                all_labels,
                best_scores[doc_id],
            )
        )

    result = queries.license_labels(spark, corpus_dir).toArrow()
    assert_same_rows(result, expected)
    labels = to_sorted_tuples(result, "base_labels", "labels")
    assert all(
        set(baseline.split(",")) <= {"", *detected.split(",")}
        for baseline, detected in labels
    )
    assert ("", "gpl-3") in labels


@pytest.mark.parametrize("threshold", [0.3, 0.6, 0.7, 1.0])
def test_candidate_filters_have_no_false_negatives(spark, threshold):
    rng = random.Random(2)

    def generate_skewed_text(n_words: int) -> str:
        return " ".join(f"t{int(rng.paretovariate(0.5)) % 40}" for _ in range(n_words))

    texts = [generate_skewed_text(1 + n % 12) for n in range(30)] + [
        generate_skewed_text(n) for n in (13, 40, 49)
    ]
    templates = [
        Template(f"l{i}", text, " ".join(text.split()[: i % 3]))
        for i, text in enumerate(texts)
    ]
    config = LicenseSearchConfig(templates, (), threshold, block_words=24)
    rows = [(i, generate_skewed_text(rng.randrange(80))) for i in range(150)]
    expected = find_all_matches(rows, config)
    assert len(expected) > 100
    assert_same_rows(
        find_matching_blocks(make_dataframe(spark, rows), config), expected
    )


def test_detects_notice_variants_at_any_offset(spark):
    bsd = "Redistribution and use in SOURCE or binary forms, with or\n * without changes, are permitted provided that"
    notices = {
        f"{bsd} the\n * following conditions are met:": ["bsd"],
        "GNU Lesser General Public License (version 3)": ["lgpl-3"],
        "version 3 of the GNU General Public License": ["gpl-3"],
        "CC BY-NC 4.0; also under the MIT license": ["cc-by-nc", "mit"],
        "A general license for the public is under way.": [],
        "This work is licensed under CC BY-ND 4.0.": ["cc-by-nd"],
        "The 250 cc engine built by Honda goes from 0 to 60 in 4 seconds.": [],
        "All seats in the hall were reserved for the talk on human rights.": [],
        "Under the GNU General Public License version 2. Requires Python 3.": ["gpl-2"],
    }
    cases = [
        ("filler " * offset + notice, labels)
        for notice, labels in notices.items()
        for offset in range(0, 50, 3)
    ]
    result_df = scan_licenses(
        make_dataframe(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    )
    assert to_sorted_tuples(result_df, "doc_id", "labels") == [
        (i, labels) for i, (_, labels) in enumerate(cases)
    ]


def test_full_notice_matching_tolerates_small_edits_and_distinguishes_versions(spark):
    gnu = {
        label: GNU_NOTICE.format(title=title, version=version)
        for label, (title, version) in GNU_LICENSES.items()
    }
    notices = {"mit": MIT, "bsd": BSD, "isc": ISC, "apache-2": APACHE, **gnu}
    commented = (text.replace("\n", "\n * ") for text in notices.values())
    edited = (
        text.replace("program", "library").replace("ANY", "A") for text in commented
    )
    docs_df = make_dataframe(
        spark,
        [
            (i, f"{generate_text(i, 111 * i)} {text} {generate_text(i, 50)}")
            for i, text in enumerate(edited)
        ],
    )
    assert to_sorted_tuples(scan_licenses(docs_df), "doc_id", "labels") == [
        (i, [label]) for i, label in enumerate(notices)
    ]

    templates = LicenseSearchConfig().templates
    matches = {
        (doc_id, templates[template_id].text)
        for doc_id, template_id in to_sorted_tuples(
            find_matching_blocks(docs_df), "doc_id", "template"
        )
    }
    assert matches >= set(enumerate(notices.values()))


@pytest.mark.parametrize(
    "template", [Template("x", "?!"), Template("x", "two words", "other words")]
)
def test_rejects_unmatchable_template(template):
    with pytest.raises(ValueError, match="word"):
        LicenseSearchConfig([template])
