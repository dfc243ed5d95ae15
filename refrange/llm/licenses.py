"""Detect licenses in documents using ordered signature rules. The default rules are in ``license_rules``.

Each text is normalised and split into words once. A rule runs only if its keyword is among those words, so most
texts skip regex matching entirely, regardless of the number of rules.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from refrange.llm.frames import with_text_results
from refrange.llm.license_rules import MENTION, NAME, NOTICE, RULES, TAG, WORDING, Rule
from refrange.llm.texts import ALPHANUMERIC

# Confidence that a license applies, given a detection of each priority.
CONFIDENCE_BY_PRIORITY = {MENTION: 0.5, NAME: 0.7, NOTICE: 0.9, WORDING: 0.95, TAG: 1.0}

_NORMALISATION_TABLE = bytes(
    byte if is_alnum else ord(" ") for byte, is_alnum in enumerate(ALPHANUMERIC)
).lower()
_DETECTION_SCHEMA = "struct<rule int, label string, confidence double, start long, end long, word long, suppressed boolean>"


def scan_licenses(
    documents: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text"
) -> DataFrame:
    """Scan each document for licenses, adding ``n_words``, ``detections``, ``labels`` and ``score`` columns.

    Each detection has its ``rule`` index, ``label``, ``confidence``, ``start`` and ``end`` offsets in code points
    (zero-based, end exclusive) and the index of its first ``word``. Detections are accepted by descending priority,
    then descending length, then rule order. Any that overlaps an already accepted one is marked ``suppressed``.

    ``labels`` holds the sorted distinct labels of the accepted detections, and ``score`` their highest confidence.
    A null or empty text has no words, no detections and a score of 0.
    """
    rules = tuple(rules)

    def scan_batch(texts: pa.Array) -> dict[str, object]:
        n_words, detections = zip(
            *map(_get_scanner(rules).scan, texts.cast(pa.large_binary()).to_pylist())
        )
        return {"n_words": n_words, "detections": detections}

    scanned = with_text_results(
        documents,
        text,
        scan_batch,
        f"n_words long, detections array<{_DETECTION_SCHEMA}>",
    )
    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    labels = F.array_sort(F.array_distinct(accepted.label))
    score = F.array_max(accepted.confidence)
    return scanned.withColumns(
        {"labels": labels, "score": F.coalesce(score, F.lit(0.0))}
    )


def compile_pattern(pattern: str) -> re.Pattern[str]:
    """Compile a rule's pattern to match whole words separated by one or more spaces."""
    return re.compile("(?<![^ ])(?:" + pattern.replace(" ", "(?: +)") + ")(?![^ ])")


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._by_keyword: dict[bytes, list[tuple[int, re.Pattern[str]]]] = defaultdict(
            list
        )
        for rule_id, rule in enumerate(rules):
            self._by_keyword[rule.keyword.encode()].append(
                (rule_id, compile_pattern(rule.pattern))
            )
        self._keywords = frozenset(self._by_keyword)

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        normalised = text.translate(_NORMALISATION_TABLE)
        words = normalised.split()
        keywords = self._keywords.intersection(words)
        return len(words), (
            self._detect(normalised.decode(), keywords) if keywords else []
        )

    def _detect(self, normalised: str, keywords: frozenset[bytes]) -> list[tuple]:
        matches = sorted(
            (*match.span(), rule_id)
            for keyword in keywords
            for rule_id, pattern in self._by_keyword[keyword]
            for match in pattern.finditer(normalised)
        )
        covered = bytearray(len(normalised))
        accepted = set()
        for start, end, rule_id in sorted(matches, key=self._precedence):
            if covered.find(1, start, end) < 0:
                covered[start:end] = b"\x01" * (end - start)
                accepted.add((start, rule_id))
        detections, word_index, prev_start = [], 0, 0
        for start, end, rule_id in matches:
            word_index = word_index + len(normalised[prev_start:start].encode().split())
            prev_start = start
            label = self._rules[rule_id].label
            confidence = CONFIDENCE_BY_PRIORITY.get(self._rules[rule_id].priority)
            detections.append(
                (
                    rule_id,
                    label,
                    confidence,
                    start,
                    end,
                    word_index,
                    (start, rule_id) not in accepted,
                )
            )
        return detections

    def _precedence(self, match: tuple[int, int, int]) -> tuple[int, int, int]:
        start, end, rule_id = match
        return -self._rules[rule_id].priority, start - end, rule_id


@lru_cache(maxsize=1)
def _get_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    return _Scanner(rules)
