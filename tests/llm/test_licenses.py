"""Test license rule matching and the resolution of overlapping matches."""

import random
import re
import string

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from refrange.llm.license_rules import MENTION, NAME, RULES, Rule
from refrange.llm.licenses import compile_pattern, scan_licenses
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "// SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"],
    "See the GNU Lesser General Public\n * License for details.": ["lgpl"],
    "the GNU Affero General Public License, or the Apache License, Version 2.0": [
        "agpl",
        "apache",
    ],
    "This file is not licensed under the GNU General Public License.": [],
    "Licensed under CC BY-NC-SA 4.0": ["cc-by-nc-sa"],
    "Creative Commons Attribution-NonCommercial 4.0": ["cc-by-nc"],
    "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
    "the 3-clause BSD license": ["bsd-3-clause"],
    "© 2020. Tous droits réservés.": ["all-rights-reserved"],
    "Submit licenses mit Freude; the Apache rode by.": [],
}


def test_notices_get_their_most_specific_label(spark):
    scan_df = scan_licenses(documents(spark, list(NOTICES)))
    assert dict(zip(NOTICES, collect_by_doc_id(scan_df, "labels"))) == NOTICES
    assert [score > 0 for score in collect_by_doc_id(scan_df, "score")] == [
        bool(labels) for labels in NOTICES.values()
    ]


@settings(
    deadline=None,
    database=None,
    max_examples=4,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)
@given(st.data())
def check_keyword(rule, data):
    pattern_without_lookaheads = re.sub(
        r"\(\?!(?:[^()]|\([^()]*\))*\)", "", rule.pattern
    )
    text = data.draw(st.from_regex(pattern_without_lookaheads, fullmatch=True))
    assert rule.keyword in text.split() and compile_pattern(rule.pattern).search(
        text.replace(" ", "  ")
    )
    assert not set(text) & set(string.ascii_uppercase + string.punctuation)


def test_no_rule_can_match_without_its_keyword():
    assert len(RULES) >= 200
    for rule in RULES:
        check_keyword(rule)


def scan_licenses_naive(text):
    """Run every rule without the keyword prefilter, suppressing matches that overlap an already accepted match."""
    normalized = re.sub(
        "[^0-9a-z\x80-\U0010ffff]",
        " ",
        re.sub("[A-Z]", lambda match: match[0].lower(), text),
    )
    matches = sorted(
        (-rule.priority, match.start() - match.end(), rule_index, *match.span())
        for rule_index, rule in enumerate(RULES)
        for match in compile_pattern(rule.pattern).finditer(normalized)
    )
    detections = []
    for *_, rule_index, start, end in matches:
        suppressed = any(
            start < hi and lo < end
            for lo, hi, *_, other_suppressed in detections
            if not other_suppressed
        )
        detections.append(
            (
                start,
                end,
                rule_index,
                len(re.findall("[^ ]+", normalized[:start])),
                suppressed,
            )
        )
    return sorted(detections)


def test_detections_match_naive_scan(spark):
    rng = random.Random(1)
    texts = [
        rng.choice([" ", "\n", ""]).join(rng.choices(list(NOTICES), k=size % 6))
        for size in range(90)
    ]
    actual = collect_by_doc_id(scan_licenses(documents(spark, texts)), "detections")
    actual = [
        [(d.start, d.end, d.rule, d.word, d.suppressed) for d in detections]
        for detections in actual
    ]
    assert actual == [scan_licenses_naive(text) for text in texts]


def test_overlaps_are_resolved_by_priority_then_length_then_rule_order(spark):
    rules = [
        Rule("inside", MENTION, "b", "b"),
        Rule("around", MENTION, "b", "a b c"),
        Rule("tied", MENTION, "b", "a b c"),
        Rule("stronger", NAME, "d", "c d"),
    ]
    scan_df = scan_licenses(documents(spark, ["é, A b-c b", "a b c d"]), rules)
    detections = collect_by_doc_id(scan_df, "detections")[0]
    assert [(d.label, d.start, d.end, d.word, d.suppressed) for d in detections] == [
        ("around", 3, 8, 1, False),
        ("tied", 3, 8, 1, True),
        ("inside", 5, 6, 2, True),
        ("inside", 9, 10, 4, False),
    ]
    assert collect_by_doc_id(scan_df, "labels")[1] == ["inside", "stronger"]


def test_counts_words_in_edge_case_texts_and_scans_long_texts_in_full(spark):
    texts = [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1] + "MIT\tlicense"]
    word_counts = [
        len(re.findall("[0-9A-Za-z\x80-\U0010ffff]+", text or "")) for text in texts
    ]
    expected = [
        *[(count, []) for count in word_counts[:-1]],
        (word_counts[-1], ["mit"]),
    ]
    assert (
        collect_by_doc_id(scan_licenses(documents(spark, texts)), "n_words", "labels")
        == expected
    )
