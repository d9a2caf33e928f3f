"""Licence detection in text using ordered pattern-matching rules.

Text is normalised to lower-case words separated by single spaces, so rules can ignore punctuation, comment markers
and line breaks. A keyword prefilter runs each rule only on texts that contain one of its keywords, which skips most
texts. Overlapping detections are then resolved so that "GNU Lesser General Public License" is not also reported as GPL.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from importlib import resources
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, array_max, sort_array, zeroifnull

from fleetwake.llm.batches import (
    PUNCTUATION_SPLIT_TABLE,
    WordBatch,
    arrow_schema,
    parts,
    split_words,
)
from fleetwake.llm.documents import DocumentFields

MAX_PRIORITY = 100

_SCAN_SCHEMA = (
    "doc_id bigint, n_words bigint, detections array<struct<"
    "rule: int, label: string, priority: int, start: bigint, end: bigint, suppressed: boolean>>"
)


class LicenseRule(NamedTuple):
    """A detection rule. ``pattern`` is a regex over whole words, and every match must contain one of the ``keywords``.

    A rule without a label reports no licence. It suppresses false positives on text that only resembles one.
    """

    label: str | None
    priority: int
    keywords: tuple[str, ...]
    pattern: str


def load_default_rules() -> list[LicenseRule]:
    """Load the rules from ``license_rules.txt`` in file order."""
    text = (
        resources.files(__package__)
        .joinpath("license_rules.txt")
        .read_text(encoding="utf-8")
    )
    rows = (
        line.split(None, 3)
        for line in text.splitlines()
        if line and not line.startswith("#")
    )
    return [
        LicenseRule(
            None if label == "-" else label,
            int(priority),
            tuple(keywords.split(",")),
            pattern,
        )
        for label, priority, keywords, pattern in rows
    ]


def phrase_rule(phrase: str, label: str, priority: int = 40) -> LicenseRule:
    """Build a rule that matches an exact lower-case phrase."""
    return LicenseRule(
        label, priority, (max(phrase.split(), key=len),), re.escape(phrase)
    )


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] | None = None,
    fields: DocumentFields = DocumentFields(),
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``detections``, ``labels`` and ``score`` for every input row, regardless of its id.

    A word is a run of digits, letters and non-ASCII characters. Each detection has its ``rule`` index and a zero-based
    word span from ``start`` to ``end`` (exclusive). Detections are processed by descending priority, then descending
    length, then rule order. A detection is ``suppressed`` if it is contained in an already accepted one, or overlaps an
    accepted one of higher priority. ``labels`` holds the sorted labels of the accepted detections, and ``score`` is their
    highest priority divided by 100. A text without detections, such as an empty one, has no labels and a score of 0.
    """
    rules = load_default_rules() if rules is None else list(rules)
    if not all(0 < rule.priority <= MAX_PRIORITY and rule.keywords for rule in rules):
        raise ValueError(
            f"every rule needs a keyword, and a priority from 1 to {MAX_PRIORITY}"
        )
    scanner = _LicenseScanner(rules)
    schema = arrow_schema(_SCAN_SCHEMA)

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts(batches, "text"):
            words = split_words(part["text"], PUNCTUATION_SPLIT_TABLE)
            yield pa.record_batch(
                [part["doc_id"], np.diff(words.bounds), scanner.detections(words)],
                schema=schema,
            )

    accepted = F.filter(
        "detections",
        lambda detection: ~detection.suppressed & detection.label.isNotNull(),
    )
    score = zeroifnull(array_max(accepted["priority"])) / MAX_PRIORITY
    scanned = docs.select(fields.doc_id(), fields.whole_text()).mapInArrow(
        scan_partition, _SCAN_SCHEMA
    )
    return scanned.withColumns({"labels": sorted_labels(accepted), "score": score})


def sorted_labels(detections: Column) -> Column:
    return sort_array(array_distinct(detections["label"]))


class _LicenseScanner:
    def __init__(self, rules: list[LicenseRule]) -> None:
        self.rules = rules
        self.patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        keywords = sorted({keyword for rule in rules for keyword in rule.keywords})
        self.keywords = pa.array(
            [f"{keyword} ".encode() for keyword in keywords], pa.binary()
        )
        self.gated = [
            [rule_id for rule_id, rule in enumerate(rules) if keyword in rule.keywords]
            for keyword in keywords
        ]

    def detections(self, words: WordBatch) -> list[list[tuple]]:
        """Return the detections for each text, sorted by word span."""
        keyword_ids = (
            pc.index_in(words.to_arrow(), value_set=self.keywords)
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(keyword_ids >= 0)
        candidate_rules: dict[int, set[int]] = {}
        for text_id, keyword_id in set(
            zip(
                np.searchsorted(words.bounds, positions, "right") - 1,
                keyword_ids[positions],
            )
        ):
            candidate_rules.setdefault(text_id, set()).update(self.gated[keyword_id])
        results = [[] for _ in words.bounds[1:]]
        for text_id, rule_ids in candidate_rules.items():
            offsets = words.edges[words.bounds[text_id] : words.bounds[text_id + 1] + 1]
            matches = self._matches(
                b" " + words.letters[offsets[0] : offsets[-1]].tobytes(),
                offsets - offsets[0],
                rule_ids,
            )
            results[text_id] = sorted(
                self._resolve(matches, len(offsets)),
                key=lambda detection: detection[3:5],
            )
        return results

    def _matches(
        self, text: bytes, offsets: np.ndarray, rule_ids: set[int]
    ) -> Iterator[tuple[int, int, int]]:
        for rule_id in rule_ids:
            for match in self.patterns[rule_id].finditer(text):
                yield rule_id, *offsets.searchsorted(match.span()).tolist()

    def _resolve(
        self, matches: Iterator[tuple[int, int, int]], n_words: int
    ) -> Iterator[tuple]:
        """Resolve overlaps by tracking, per word, the highest priority and furthest end of the accepted detections covering it."""
        max_priority = np.zeros(n_words, np.int8)
        max_end = np.zeros(n_words, np.int64)
        ranked = sorted(
            (-self.rules[rule_id].priority, start - end, rule_id, start, end)
            for rule_id, start, end in matches
        )
        for _, _, rule_id, start, end in ranked:
            label, priority = self.rules[rule_id][:2]
            suppressed = bool(
                max_end[start] >= end or max_priority[start:end].max() > priority
            )
            if not suppressed:
                max_priority[start:end] = priority
                max_end[start:end] = np.maximum(max_end[start:end], end)
            yield rule_id, label, priority, start, end, suppressed
